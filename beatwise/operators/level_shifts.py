"""When a monthly series moved to a lasting new level: the best split into segments of constant mean.

Counts are first freed from the season.  Every split of a series into segments of
at least a year is considered, by dynamic programming over one entity's months,
so the result is the best one and not an approximation.  A penalty for each
further segment, set against the usual change from month to month, keeps single
bad months from counting as a new level.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_MONTHS = 12
TIE = 1e-6


def segment_starts(values: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """Where the segments of the cheapest split begin, the first at 0.

    Of splits that cost the same, the one with the fewest segments is taken,
    then the one whose second segment begins first, and so on.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    penalty = 2 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))

    def spread(first: int, stops: np.ndarray) -> np.ndarray:
        """The squared differences from their mean of the values from ``first`` to before each of ``stops``."""
        return squares[stops] - squares[first] - (total[stops] - total[first]) ** 2 / (stops - first)

    # least_cost[m][i] is the lowest cost of m + 1 segments from i to the end.
    end = np.array([n])
    least_cost = [np.array([spread(i, end)[0] if n - i >= least else math.inf for i in range(n)])]
    for _ in range(n // least - 1):
        cost = np.full(n, math.inf)
        for i in range(n - 2 * least + 1):
            stops = np.arange(i + least, n - least + 1)
            cost[i] = (spread(i, stops) + least_cost[-1][stops]).min() + penalty
        least_cost.append(cost)
    limit = min(cost[0] for cost in least_cost) + TIE
    further = next(m for m, cost in enumerate(least_cost) if cost[0] <= limit)
    starts, spent = [0], 0.0
    for m in range(further - 1, -1, -1):
        stops = np.arange(starts[-1] + least, n - least + 1)
        ways = spent + spread(starts[-1], stops) + penalty + least_cost[m][stops]
        stop = int(stops[np.flatnonzero(ways <= max(limit, ways.min()))[0]])
        spent += spread(starts[-1], np.array([stop]))[0] + penalty
        starts.append(stop)
    return starts


def level_shifts(panel: DataFrame, entity: str, value: str = "shootings") -> DataFrame:
    """One row per segment of each entity's series in ``panel`` (``month_date``, ``month_number``, no gaps).

    ``mean_<value>`` is the segment's mean, ``level_change`` how much its level
    differs from the one before, free from the season.  A task holds the
    months of one entity at a time.
    """
    season = Window.partitionBy(entity, "month_number")
    rows = panel.select(entity, "month_date", F.col(value).cast("double").alias("value"), (F.col(value) - F.avg(value).over(season)).alias("adjusted"))

    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month_date")
        starts = segment_starts(series["adjusted"].to_numpy(float))
        segments = [series.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
        levels = pd.Series([s["adjusted"].mean() for s in segments])
        return pd.DataFrame(
            {
                entity: series[entity].iloc[0],
                "month_date": [s["month_date"].iloc[0] for s in segments],
                "months": [len(s) for s in segments],
                "mean": [s["value"].mean() for s in segments],
                "level_change": levels.diff().astype(object).where(levels.index > 0, None),
            }
        )

    kind = panel.schema[entity].dataType.simpleString()
    schema = f"{entity} {kind}, month_date date, months int, mean double, level_change double"
    return rows.groupBy(entity).applyInPandas(split, schema).withColumnRenamed("mean", f"mean_{value}")
