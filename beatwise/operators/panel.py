"""Counts, gap-free panels and the window features computed over them.

Counting always happens first, with map-side partial aggregation, so only
one row per entity and period crosses the network even when one entity holds
a large share of the events.  Panels are then densified on that small table:
each entity's month spine is generated with ``explode(sequence(...))`` whose
bounds are scalar subqueries, so no cross join and no driver collect is
needed, and zero rows are merged in with a union plus aggregate.  The sparse
counts are checkpointed to the shared checkpoint folder before they are
densified: bounds, key grid and zero fill all read them, and without the
checkpoint each of those reads would rescan the event table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import month_sequence, month_start
from beatwise.sources.store import materialize


def monthly_counts(rows: DataFrame, keys: Sequence[str], count_name: str = "shootings") -> DataFrame:
    """Sparse counts per ``keys`` and month (``month_date`` is the month's first day)."""
    return rows.groupBy(*keys, month_start(F.col("occur_date")).alias("month_date")).agg(
        F.count(F.lit(1)).alias(count_name)
    )


def yearly_counts(rows: DataFrame, keys: Sequence[str], count_name: str = "shootings") -> DataFrame:
    """Sparse counts per ``keys`` and calendar year."""
    return rows.groupBy(*keys, F.col("year")).agg(F.count(F.lit(1)).alias(count_name))


def zero_fill(
    grid: DataFrame, counts: DataFrame, keys: Sequence[str], value: str = "shootings"
) -> DataFrame:
    """Every ``grid`` row with its ``value`` from ``counts``, 0 where counts has none.

    Implemented as union-then-sum: one exchange on the grid keys, no join.
    ``counts`` must hold only keys that are in the grid.
    """
    zeros = grid.select(*keys, F.lit(0).cast("long").alias(value))
    return (
        zeros.unionByName(counts.select(*keys, F.col(value).cast("long").alias(value)))
        .groupBy(*keys)
        .agg(F.sum(value).alias(value))
    )


def month_panel(
    counts: DataFrame,
    keys: Sequence[str],
    first_month: Column,
    last_month: Column,
    value: str = "shootings",
) -> DataFrame:
    """Dense panel: every key tuple seen in ``counts`` times every month in the bounds.

    ``first_month`` and ``last_month`` are month-start date columns (literals
    or scalar subqueries).  ``counts`` is checkpointed first.
    """
    return _densify(materialize(counts), keys, first_month, last_month, value)


def _densify(
    counts: DataFrame, keys: Sequence[str], first_month: Column, last_month: Column, value: str
) -> DataFrame:
    grid = counts.select(*keys).distinct().select(
        *keys, F.explode(month_sequence(first_month, last_month)).alias("month_date")
    )
    return zero_fill(grid, counts, [*keys, "month_date"], value)


def observed_month_panel(
    counts: DataFrame, keys: Sequence[str], value: str = "shootings", further_months: int = 0
) -> DataFrame:
    """Dense panel over the observed month range (earliest to latest month in ``counts``), and zeros for ``further_months``."""
    counts = materialize(counts)
    bounds = counts.agg(
        F.struct(F.min("month_date").alias("lo"), F.max("month_date").alias("hi"))
    ).scalar()
    return _densify(counts, keys, bounds["lo"], F.add_months(bounds["hi"], further_months), value)


def whole_year_panel(counts: DataFrame, keys: Sequence[str], value: str = "shootings") -> DataFrame:
    """Dense panel over whole calendar years, from January of the earliest year to December of the latest."""
    counts = materialize(counts)
    years = counts.agg(
        F.struct(F.min(F.year("month_date")).alias("lo"), F.max(F.year("month_date")).alias("hi"))
    ).scalar()
    first = F.make_date(years["lo"], F.lit(1), F.lit(1))
    last = F.make_date(years["hi"], F.lit(12), F.lit(1))
    return _densify(counts, keys, first, last, value)


def single_year_panel(counts: DataFrame, keys: Sequence[str], year: int, value: str = "shootings") -> DataFrame:
    """Dense panel of one year's 12 months for every key tuple active in that year."""
    in_year = counts.where(F.year("month_date") == year)
    first = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    last = F.make_date(F.lit(year), F.lit(12), F.lit(1))
    return month_panel(in_year, keys, first, last, value)


def add_calendar_keys(panel: DataFrame) -> DataFrame:
    """Add ``year`` and ``month_number`` from ``month_date``."""
    return panel.withColumns(
        {"year": F.year("month_date"), "month_number": F.month("month_date")}
    )


def series_window(keys: Sequence[str], order: str = "month_date") -> Window:
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(order)


def complete_mean(value: Column, window: Window, k: int) -> Column:
    """Mean of the ``k`` rows before the current one; NULL unless all ``k`` exist and are non-null."""
    frame = window.rowsBetween(-k, -1)
    return F.when(F.count(value).over(frame) == k, F.avg(value).over(frame))


def complete_sd(value: Column, window: Window, k: int) -> Column:
    """Sample standard deviation of the ``k`` rows before the current one, guarded like :func:`complete_mean`."""
    frame = window.rowsBetween(-k, -1)
    return F.when(F.count(value).over(frame) == k, F.stddev_samp(value).over(frame))


def with_change(panel: DataFrame, keys: Sequence[str], value: str = "shootings", name: str = "monthly_change") -> DataFrame:
    """Add ``value`` minus the previous row's ``value`` within each series (NULL first)."""
    w = series_window(keys)
    return panel.withColumn(name, F.col(value) - F.lag(value, 1).over(w))


def with_trailing_total(
    panel: DataFrame, keys: Sequence[str], months: int = 12, value: str = "shootings"
) -> DataFrame:
    """Add the sum of this and the ``months - 1`` previous rows and how many rows it covers."""
    frame = series_window(keys).rowsBetween(-(months - 1), 0)
    return panel.withColumns(
        {
            f"trailing_{months}_total": F.sum(value).over(frame).cast("long"),
            "months_in_window": F.count(F.lit(1)).over(frame).cast("int"),
        }
    )


def lag_features(panel: DataFrame, keys: Sequence[str], value: str = "shootings") -> DataFrame:
    """Previous count, previous change, change, and complete trailing means and sd.

    Features at month t read only months before t, except ``monthly_change``
    which is the current count minus the previous one.  One shared window
    partitioning and order serves all of them.
    """
    w = series_window(keys)
    prev = F.lag(value, 1).over(w)
    prev2 = F.lag(value, 2).over(w)
    return panel.withColumns(
        {
            "previous_month_shootings": prev.cast("long"),
            "previous_month_change": (prev - prev2).cast("long"),
            "monthly_change": (F.col(value) - prev).cast("long"),
            "rolling_3_month_average": complete_mean(F.col(value), w, 3),
            "rolling_6_month_average": complete_mean(F.col(value), w, 6),
            "rolling_3_month_sd": complete_sd(F.col(value), w, 3),
        }
    )


FEATURE_COLUMNS = [
    "previous_month_shootings",
    "previous_month_change",
    "monthly_change",
    "rolling_3_month_average",
    "rolling_6_month_average",
    "rolling_3_month_sd",
]


def drop_warmup(panel: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Drop rows where any feature is missing, i.e. each series' warm-up months."""
    return panel.dropna(subset=list(features))
