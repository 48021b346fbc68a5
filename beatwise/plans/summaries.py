"""Questions answered from small stored summaries instead of the tables: delays of any period, overlap of sources.

Summaries are sketches of bounded size that can be merged, so the tables behind
them are read once, when a summary is made.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.dates import utc_month
from beatwise.operators import revisions as rev
from beatwise.plans.inputs import raw_victims, revisions
from beatwise.sources import archive, feed
from beatwise.sources.store import publish_tables, read_published, run_folder
from beatwise.sources.tables import ARCHIVE_LINES, FEED_LINES, read_table

PERCENTILES = [50, 90, 99]
# Ranks are off by less than 0.2 % of the rows, far within the 1 % that readers may count on.
DELAY_SKETCH_SIZE = 4096
# 2^17 keys give estimates within 0.3 % of the keys of both sources, one standard deviation.
KEY_SKETCH_LOG_SIZE = 17


def delay_summaries(revision_rows: DataFrame) -> DataFrame:
    """Per month (UTC) in which revisions arrived: their number and a sketch of their delays in hours."""
    delays = rev.distinct_revisions(revision_rows).select(utc_month(F.col("received_at")).alias("month_date"), rev.delay_hours().alias("hours"))
    return delays.groupBy("month_date").agg(F.count(F.lit(1)).alias("revisions"), F.kll_sketch_agg_double("hours", DELAY_SKETCH_SIZE).alias("delays"))


def delays_of_periods(summaries: DataFrame, periods: DataFrame, percentiles: list[int]) -> DataFrame:
    """Percentiles of the delays in each of ``periods`` (``first_month``, ``last_month``) that has a revision."""
    months = F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month_date")
    merged = (
        periods.select("first_month", "last_month", months)
        .join(summaries, "month_date")
        .groupBy("first_month", "last_month")
        .agg(F.sum("revisions").alias("revisions"), F.kll_merge_agg_double("delays").alias("delays"))
    )
    values = [
        F.struct(F.lit(p).alias("percentile"), F.kll_sketch_get_quantile_double("delays", F.lit(p / 100)).alias("value"))
        for p in percentiles
    ]
    return merged.select("first_month", "last_month", "revisions", F.inline(F.array(*values)))


def delay_percentiles_by_period(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """How long revisions took to arrive, for the year up to each month, from stored monthly summaries."""
    root = run_folder(spark, "delay_summaries")
    publish_tables(spark, {"delays": delay_summaries(revisions(spark, data_dir))}, root)
    summaries = read_published(spark, root, "delays")
    span = summaries.agg(F.min("month_date").alias("first"), F.max("month_date").alias("last"))
    last = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("last_month"))
    periods = last.withColumn("first_month", F.add_months("last_month", 1 - months))
    return delays_of_periods(summaries, periods, PERCENTILES).drop("first_month").select("last_month", "percentile", "revisions", "value")


def incident_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The incident keys that each source delivered, copies included."""
    key = F.col("incident_key").cast("long").alias("incident_key")
    delivered = feed.accepted_rows(feed.judge_lines(read_table(spark, data_dir, FEED_LINES)))
    archived = archive.accepted_rows(archive.judge_lines(read_table(spark, data_dir, ARCHIVE_LINES)))
    sources = {"history": raw_victims(spark, data_dir), "feed": delivered, "archive": archived, "revisions": revisions(spark, data_dir)}
    return {name: rows.select(key) for name, rows in sources.items()}


def key_summaries(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per source, in order, with a sketch of its distinct keys."""
    made = [
        rows.agg(F.lit(i).alias("place"), F.lit(name).alias("source"), F.theta_sketch_agg("incident_key", KEY_SKETCH_LOG_SIZE).alias("keys"))
        for i, (name, rows) in enumerate(sources.items())
    ]
    return reduce(DataFrame.unionByName, made)


def overlaps(summaries: DataFrame) -> DataFrame:
    """Estimated distinct keys of every two sources and how many they share; there is one row per source to compare."""
    a, b = summaries.alias("a"), summaries.alias("b")
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return a.join(b, F.col("a.place") < F.col("b.place")).select(
        F.col("a.source").alias("source_a"),
        F.col("b.source").alias("source_b"),
        count("a.keys").alias("incidents_a"),
        count("b.keys").alias("incidents_b"),
        count(F.theta_intersection("a.keys", "b.keys")).alias("shared"),
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many incidents the sources share, from stored summaries, to notice double deliveries before merging them."""
    root = run_folder(spark, "key_summaries")
    publish_tables(spark, {"keys": key_summaries(incident_sources(spark, data_dir))}, root)
    return overlaps(read_published(spark, root, "keys"))
