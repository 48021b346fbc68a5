"""Emerging hotspots and quartile risk tiers.

Both work on per-entity aggregates, which are small next to the event
rows: the event rows are counted once (partial aggregation first), and the
rest happens on one row per entity and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.labels import percent_label, rounded, short_decimal_label
from beatwise.operators.panel import month_panel, monthly_counts, yearly_counts, zero_fill
from beatwise.functions.dates import month_sequence
from beatwise.sources.store import materialize

# Risk tier names, lowest to highest, and their order numbers 1-4.
TIER_LEVELS = ["Low", "Moderate", "High", "Very High"]


def tier_order(level: Column) -> Column:
    """1 for Low, 2 Moderate, 3 High, 4 Very High; NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(x) for x in TIER_LEVELS]), level)
    return F.when(pos > 0, pos.cast("int"))


def tier_of(value: Column, q1: Column, q2: Column, q3: Column) -> Column:
    """Very High at or above q3, High at or above q2, Moderate at or above q1, else Low.

    Both sides are rounded to 9 decimals first, so a value equal to an
    interpolated cut lands in the higher tier.
    """
    v = rounded(value)
    return (
        F.when(v >= rounded(q3), F.lit("Very High"))
        .when(v >= rounded(q2), F.lit("High"))
        .when(v >= rounded(q1), F.lit("Moderate"))
        .otherwise(F.lit("Low"))
    )


def period_averages(
    counted: DataFrame,
    entity: str,
    periods: dict[str, tuple[int, int]],
) -> DataFrame:
    """Mean yearly count per entity for each named inclusive year range, in one aggregate.

    Years without rows are skipped (not zero); an entity with no row in a
    range gets NULL for it.  ``years_<name>`` counts its years with rows.
    """
    first = min(lo for lo, _ in periods.values())
    last = max(hi for _, hi in periods.values())
    yearly = yearly_counts(counted.where(F.col("year").between(first, last)), [entity])
    aggs = []
    for name, (lo, hi) in periods.items():
        in_range = F.col("year").between(lo, hi)
        aggs.append(F.avg(F.when(in_range, F.col("shootings"))).alias(name))
        aggs.append(F.count_if(in_range).cast("int").alias(f"years_{name}"))
    return yearly.groupBy(entity).agg(*aggs)


def average_changes(
    counted: DataFrame,
    entity: str = "precinct",
    baseline: tuple[int, int] = (2019, 2021),
    recent: tuple[int, int] = (2022, 2024),
    min_baseline: float = 10.0,
) -> DataFrame:
    """Change of the average yearly count from ``baseline`` to ``recent``, one row per entity.

    Entities must have rows in both ranges and a baseline average of at
    least ``min_baseline``.
    """
    avgs = period_averages(counted, entity, {"historical_avg": baseline, "recent_avg": recent})
    return (
        avgs.where(
            F.col("historical_avg").isNotNull()
            & F.col("recent_avg").isNotNull()
            & (F.col("historical_avg") >= min_baseline)
        )
        .withColumn("shooting_change", F.col("recent_avg") - F.col("historical_avg"))
        .withColumn("percent_change", F.col("shooting_change") * 100 / F.col("historical_avg"))
    )


def emerging_hotspots(
    counted: DataFrame,
    entity: str = "precinct",
    baseline: tuple[int, int] = (2019, 2021),
    recent: tuple[int, int] = (2022, 2024),
    min_baseline: float = 10.0,
    k: int = 15,
) -> DataFrame:
    """Top ``k`` entities of :func:`average_changes` by percent change.

    Falls are ranked too.  Ties go to the lower entity; ``rank`` runs 1..k
    and ``label`` is the whole-number percent.
    """
    candidates = average_changes(counted, entity, baseline, recent, min_baseline)
    return top_by(candidates, "percent_change", entity, k).select(
        entity,
        "historical_avg",
        "recent_avg",
        "shooting_change",
        "percent_change",
        "rank",
        percent_label(F.col("percent_change")).alias("label"),
    )


def _monthly_statistics(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    return panel.groupBy(*keys).agg(
        (F.sum("shootings") / 12.0).alias("avg_monthly_shootings"),
        F.sum("shootings").cast("long").alias("total_shootings"),
        F.max("shootings").cast("long").alias("max_monthly_shootings"),
        F.stddev_samp("shootings").alias("monthly_variability"),
    )


def risk_statistics(counted: DataFrame, year: int, entity: str = "precinct") -> DataFrame:
    """Statistics of the 12 zero-filled monthly counts of ``year`` for each entity active that year."""
    counts = monthly_counts(counted.where(F.col("year") == year), [entity])
    first = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    last = F.make_date(F.lit(year), F.lit(12), F.lit(1))
    panel = month_panel(counts, [entity], first, last)
    return _monthly_statistics(panel, [entity])


def quartile_cuts(stats: DataFrame, value: str = "avg_monthly_shootings") -> Column:
    """Scalar subquery: array of the exact 25th, 50th and 75th percentiles of ``value``."""
    return stats.agg(F.percentile(F.col(value), [0.25, 0.5, 0.75])).scalar()


def risk_classification(counted: DataFrame, year: int = 2024, entity: str = "precinct") -> DataFrame:
    """Monthly statistics of ``year`` and a quartile tier for every entity active that year."""
    stats = risk_statistics(counted, year, entity)
    cuts = quartile_cuts(stats)
    return stats.withColumn(
        "risk_level", tier_of(F.col("avg_monthly_shootings"), cuts[0], cuts[1], cuts[2])
    )


def yearly_risk_tiers(counted: DataFrame, entity: str = "precinct") -> DataFrame:
    """Tiers computed afresh for every year with rows: ``entity``, ``year``, statistics, ``risk_level``.

    Each (entity, year) with rows gets its 12 months zero-filled; the cuts of
    a year come from a window partitioned by year over the per-entity rows.
    The sparse monthly counts are checkpointed, so the key grid and the zero
    fill read them instead of rescanning the events.
    """
    counts = materialize(monthly_counts(counted, [entity]).withColumn("year", F.year("month_date")))
    active = counts.select(entity, "year").distinct()
    grid = active.select(
        entity,
        "year",
        F.explode(
            month_sequence(
                F.make_date(F.col("year"), F.lit(1), F.lit(1)),
                F.make_date(F.col("year"), F.lit(12), F.lit(1)),
            )
        ).alias("month_date"),
    )
    panel = zero_fill(grid, counts, [entity, "year", "month_date"])
    stats = _monthly_statistics(panel, [entity, "year"])
    cuts = F.percentile(F.col("avg_monthly_shootings"), [0.25, 0.5, 0.75]).over(
        Window.partitionBy("year")
    )
    return stats.withColumn("_cuts", cuts).withColumn(
        "risk_level", tier_of(F.col("avg_monthly_shootings"), F.col("_cuts")[0], F.col("_cuts")[1], F.col("_cuts")[2])
    ).drop("_cuts")


def top_by(df: DataFrame, measure: str, entity: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (ties by lower ``entity``) with ``rank`` 1..k."""
    order = [F.desc(measure), F.asc(entity)]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def decimal_label(c: Column) -> Column:
    """One-decimal label in shortest form."""
    return short_decimal_label(c, 1)
