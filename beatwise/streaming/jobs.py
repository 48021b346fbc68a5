"""Streaming jobs: latest revision per incident, feed counts per precinct-month, distinct raw rows.

Each job is a Structured Streaming query over arriving Parquet files with
its state in a checkpoint below the shared checkpoint folder, writing an
exactly-once changelog (:mod:`beatwise.streaming.changelog`).  The
``(spark, data_dir)`` functions run the query over everything delivered so
far and return the final result table.

State sizes: revision deduplication keeps one entry per revision id and the
latest-revision aggregate one per incident; feed counts keep one per
precinct-month; distinct raw rows keep one per distinct row.  State is
hash-partitioned by key across ``spark.sql.shuffle.partitions`` state-store
shards; for very large state use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.dates import month_start
from beatwise.operators import revisions as rev
from beatwise.operators.cleaning import counted_rows
from beatwise.sources import feed
from beatwise.sources.store import run_folder
from beatwise.sources.tables import FEED_LINES, RAW_VICTIM_COLUMNS, REVISIONS, VICTIMS, table_path
from beatwise.streaming.changelog import file_stream, latest_per_key, run_to_end


def latest_revision_updates(revisions: DataFrame) -> DataFrame:
    """Streaming aggregate: per incident, its latest valid revision, distinct revision count and last arrival.

    Repeated deliveries are dropped by revision id before counting, so a copy
    arriving in a later batch is not counted twice.  Late revisions simply
    update the aggregate: the latest is chosen by (``recorded_at``,
    ``revision_id``), not by arrival.
    """
    valid = rev.distinct_revisions(revisions).where(rev.is_valid())
    latest = F.max(F.struct("recorded_at", "revision_id", rev.change_type().alias("change_type")))
    return valid.groupBy("incident_key").agg(
        latest.alias("latest"),
        F.count(F.lit(1)).alias("revision_count"),
        F.max("received_at").alias("last_received_at"),
    ).select(
        "incident_key",
        F.col("latest.revision_id").alias("revision_id"),
        F.col("latest.change_type").alias("change_type"),
        F.col("latest.recorded_at").alias("recorded_at"),
        "revision_count",
        "last_received_at",
    )


def run_latest_revisions(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the latest-revision stream over ``source`` with state and output in ``folder``; return the result."""
    stream = latest_revision_updates(file_stream(spark, source, max_files_per_trigger))
    run_to_end(stream, f"{folder}/changelog", f"{folder}/checkpoint")
    return latest_per_key(spark, f"{folder}/changelog", ["incident_key"])


def latest_incident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident, the latest valid revision as revisions stream in (late ones included)."""
    return run_latest_revisions(spark, table_path(data_dir, REVISIONS), run_folder(spark, "latest_revisions"))


def feed_count_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: accepted, cleaned feed rows with precinct and date, counted per precinct-month.

    Lines are validated one by one, so a file's lines may arrive in any
    batch.  A late incident counts in its own month, whatever its delivery.
    """
    rows = counted_rows(feed.accepted_rows(feed.judge_lines(lines)))
    return rows.groupBy("precinct", month_start(F.col("occur_date")).alias("month_date")).agg(
        F.count(F.lit(1)).alias("shootings")
    )


def run_feed_counts(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the feed-count stream over ``source`` with state and output in ``folder``; return the result."""
    stream = feed_count_updates(file_stream(spark, source, max_files_per_trigger))
    run_to_end(stream, f"{folder}/changelog", f"{folder}/checkpoint")
    return latest_per_key(spark, f"{folder}/changelog", ["precinct", "month_date"])


def stream_feed_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed victims per precinct and month, counted as delivered files stream in."""
    return run_feed_counts(spark, table_path(data_dir, FEED_LINES), run_folder(spark, "feed_counts"))


DISTINCT_OUTPUT = [
    "INCIDENT_KEY",
    "OCCUR_DATE",
    "OCCUR_TIME",
    "BORO",
    "PRECINCT",
    "STATISTICAL_MURDER_FLAG",
    "VIC_AGE_GROUP",
    "VIC_SEX",
    "VIC_RACE",
    "Latitude",
    "Longitude",
    "copies",
]


def copy_count_updates(victims: DataFrame) -> DataFrame:
    """Streaming aggregate: each distinct raw row (all 21 columns, NULL and NaN equal) with its arrivals."""
    return victims.groupBy(*RAW_VICTIM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def run_distinct_victims(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the copy-count stream over ``source`` with state and output in ``folder``; return the result."""
    stream = copy_count_updates(file_stream(spark, source, max_files_per_trigger))
    run_to_end(stream, f"{folder}/changelog", f"{folder}/checkpoint")
    return latest_per_key(spark, f"{folder}/changelog", RAW_VICTIM_COLUMNS)


def stream_distinct_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw victim row once, with how many times it arrived, as rows stream in."""
    rows = run_distinct_victims(spark, table_path(data_dir, VICTIMS), run_folder(spark, "distinct_victims"))
    return rows.select(*DISTINCT_OUTPUT)
