"""Feed jobs: ingest delivered delta files once each, quarantine bad lines, merge into counts.

Ingestion is restart-safe without a transactional table format:

* every run gets a fresh ``batch`` id; accepted rows and rejected lines of
  that run are written to partition ``batch=<id>``;
* the manifest (one row per processed file, with its batch) is appended
  last, and it is the commit: readers only read a file's rows from the batch
  that the manifest names for it, even if only part of an append is visible;
* a run that stops before its manifest append leaves an uncommitted batch
  that readers ignore; the restart finds the same files unprocessed and
  ingests them again under a new batch, so no file's rows appear twice.

The monthly count table is kept as committed snapshots (see
:mod:`beatwise.sources.store`); each snapshot also stores the list of feed
files merged into it, written before the commit marker, so a retried merge
never counts a file twice.
"""

from __future__ import annotations

import uuid
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.dates import utc_date
from beatwise.operators.cleaning import CLEAN_COLUMNS, counted_rows
from beatwise.operators.panel import monthly_counts
from beatwise.plans.inputs import clean_victims
from beatwise.sources import archive, feed
from beatwise.sources.store import latest_version, materialize, path_exists, read_snapshot, run_folder, write_snapshot
from beatwise.sources.tables import ARCHIVE_LINES, FEED_LINES, INGEST_LOG, RAW_VICTIM_COLUMNS, read_table

INGEST_OUTPUT = [
    "file_name",
    "line_no",
    "delivered_at",
    "incident_key",
    "occur_date",
    "occur_time",
    "boro",
    "precinct",
    "statistical_murder_flag",
    "location_desc",
    "vic_age_group",
    "vic_sex",
    "vic_race",
    "latitude",
    "longitude",
    "year",
    "month_number",
    "hour",
    "weekend",
]


LINES = "file_name string, line_no int, line string, delivered_at timestamp"

ARCHIVE_OUTPUT = ["file_name", "line_no", *CLEAN_COLUMNS]


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered feed lines."""
    return read_table(spark, data_dir, FEED_LINES)


def _committed(spark: SparkSession, store: str, table: str, layout: ModuleType = feed) -> DataFrame | None:
    manifest_path = f"{store}/manifest"
    data_path = f"{store}/{table}"
    if not (path_exists(spark, manifest_path) and path_exists(spark, data_path)):
        return None
    lines = layout.judge_lines(spark.createDataFrame([], LINES))
    schema = (layout.accepted_rows(lines) if table == "clean" else layout.rejected_lines(lines)).schema
    names = list(schema.names)
    files = spark.read.parquet(manifest_path).select("batch", "file_name").distinct()
    rows = spark.read.schema(schema.add("batch", "string")).parquet(data_path)
    return rows.join(files, ["batch", "file_name"], "left_semi").select(*names)


def processed_files(spark: SparkSession, store: str) -> DataFrame | None:
    """The manifest of files already ingested into ``store`` (None before the first run)."""
    path = f"{store}/manifest"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def ingest_feed(spark: SparkSession, lines: DataFrame, store: str, layout: ModuleType = feed) -> DataFrame:
    """Ingest every file of ``lines`` not yet recorded in the manifest at ``store``.

    ``layout`` is the module of :mod:`beatwise.sources` that reads such files.
    Writes the accepted, cleaned rows to ``store/clean`` (all 27 clean
    columns plus the line identity), the rejected lines to
    ``store/quarantine`` and, last, one manifest row per file.  Returns the
    committed clean rows of all runs so far.
    """
    done = processed_files(spark, store)
    pending = lines if done is None else lines.join(done.select("file_name"), "file_name", "left_anti")
    batch = uuid.uuid4().hex
    judged = layout.judge_lines(pending).withColumn("batch", F.lit(batch)).persist()
    try:
        manifest = layout.file_manifest(judged).withColumn("batch", F.lit(batch))
        if manifest.limit(1).count() > 0:
            accepted = layout.accepted_rows(judged).withColumn("batch", F.lit(batch))
            accepted.write.mode("append").partitionBy("batch").parquet(f"{store}/clean")
            layout.rejected_lines(judged).withColumn("batch", F.lit(batch)).write.mode(
                "append"
            ).partitionBy("batch").parquet(f"{store}/quarantine")
            manifest.write.mode("append").parquet(f"{store}/manifest")
    finally:
        judged.unpersist()
    return committed_feed_rows(spark, store, layout)


def committed_feed_rows(spark: SparkSession, store: str, layout: ModuleType = feed) -> DataFrame:
    """Accepted feed rows of committed batches in ``store``."""
    rows = _committed(spark, store, "clean", layout)
    if rows is None:
        raise ValueError(f"nothing ingested at {store}")
    return rows


def committed_quarantine(spark: SparkSession, store: str, layout: ModuleType = feed) -> DataFrame:
    """Rejected feed lines of committed batches in ``store``."""
    rows = _committed(spark, store, "quarantine", layout)
    if rows is None:
        raise ValueError(f"nothing ingested at {store}")
    return rows


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean delivered feed files, store accepted rows, quarantine and manifest.

    Returns one row per accepted line with its file, line number, delivery
    time and the main clean columns.
    """
    rows = ingest_feed(spark, feed_lines(spark, data_dir), run_folder(spark, "feed_store"))
    return rows.select(*INGEST_OUTPUT)


def import_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load older CSV exports, matching columns by header name, and return every accepted line as a clean row.

    Accepted rows, rejected lines and a manifest, which names the columns at
    fault in files that can't be used, are stored as for the feed.
    """
    lines = read_table(spark, data_dir, ARCHIVE_LINES)
    return ingest_feed(spark, lines, run_folder(spark, "archive_store"), archive).select(*ARCHIVE_OUTPUT)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected feed line with the reason it failed: empty, field_count or bad_key."""
    return feed.rejected_lines(feed.judge_lines(feed_lines(spark, data_dir)))


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines read, accepted, rejected and whether its header is right."""
    return feed.file_manifest(feed.judge_lines(feed_lines(spark, data_dir))).select(
        "file_name", "delivered_at", "lines", "accepted", "rejected", "header_ok"
    )


def estimate_undelivered_victims(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Reported and expected victims per date from the first to the last delivery, as the latest ones aren't all in yet.

    How complete a date is follows from the share of rows that earlier dates
    had received at the same age.  Only counts per date and delay are kept.
    """
    accepted = feed.accepted_rows(feed.judge_lines(feed_lines(spark, data_dir)))
    dated = accepted.select("occur_date", utc_date(F.col("delivered_at")).alias("delivered_on"))
    delay = F.greatest(F.date_diff("delivered_on", "occur_date"), F.lit(0))
    counts = materialize(dated.groupBy("occur_date", "delivered_on", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n")))
    span = counts.agg(F.struct(F.min("delivered_on").alias("first"), F.max("delivered_on").alias("last"))).scalar()
    seen = counts.where(F.col("occur_date").between(span["first"], span["last"]) & (F.col("delay") <= days))

    ages = seen.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(days)))).where(F.date_diff(span["last"], "occur_date") >= F.col("k"))
    earlier, until = (F.sum(F.when(c, F.col("n")).otherwise(0)) for c in (F.col("delay") < F.col("k"), F.col("delay") <= F.col("k")))
    shares = ages.groupBy("k").agg(F.coalesce(earlier / F.nullif(until, F.lit(0)), F.lit(1.0)).alias("share"))
    # A date of some age still lacks what arrives at every later age.
    later = shares.select("share", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("age"))
    complete = later.groupBy("age").agg(F.product("share").alias("completeness"))

    dates = counts.limit(1).select(F.explode(F.sequence(span["first"], span["last"])).alias("occur_date"))
    reported = seen.groupBy("occur_date").agg(F.sum("n").alias("n"))
    age = F.date_diff(span["last"], "occur_date").alias("age")
    found = dates.join(reported, "occur_date", "left").select("occur_date", F.coalesce("n", F.lit(0)).alias("reported"), age)
    found = found.join(complete, "age", "left").withColumn("completeness", F.coalesce("completeness", F.lit(1.0)))
    expected = F.col("reported") / F.nullif("completeness", F.lit(0.0))
    return found.select("occur_date", "reported", "completeness", expected.alias("expected"))


def feed_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: its first committed batch, the minutes from delivery to it, and the share of rejected lines.

    Files never committed have no batch and no latency.
    """
    committed = F.upper(F.trim("status")) == "COMMITTED"
    log = (
        read_table(spark, data_dir, INGEST_LOG)
        .groupBy("file_name")
        .agg(
            F.min(F.when(committed, F.struct("logged_at", "batch_id"))).alias("first"),
            F.count_distinct("batch_id").alias("batches"),
        )
    )
    files = (
        feed.judge_lines(feed_lines(spark, data_dir))
        .groupBy("file_name")
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            F.avg(F.when(~F.col("is_header"), (~F.col("accepted")).cast("int"))).alias("quarantined_share"),
        )
    )
    micros = F.unix_micros("first.logged_at") - F.unix_micros("delivered_at")
    return files.join(log, "file_name", "left").select(
        "file_name",
        "delivered_at",
        "first.batch_id",
        F.col("first.logged_at").alias("committed_at"),
        (micros / 6e7).alias("latency_minutes"),
        F.coalesce("batches", F.lit(0).cast("long")).alias("batches"),
        "quarantined_share",
    )


def _count_rows(rows: DataFrame, from_feed: bool) -> DataFrame:
    counts = monthly_counts(counted_rows(rows), ["precinct"])
    return counts.select(
        "precinct",
        "month_date",
        F.col("shootings").cast("long"),
        (F.col("shootings") if from_feed else F.lit(0)).cast("long").alias("feed_rows"),
    )


def merge_feed_counts(spark: SparkSession, table_root: str, clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the counts of feed files not yet merged into the precinct-month table at ``table_root``.

    The first call builds the table from ``clean``.  Later calls add the
    per precinct-month counts of new files' accepted rows: existing
    precinct-months are updated and new ones inserted, by one
    union-then-aggregate over the current table and the new counts.
    """
    version = latest_version(spark, table_root)
    if version is None:
        base = _count_rows(clean, False)
        files = lines.sparkSession.createDataFrame([], "file_name string")
        write_snapshot(base, table_root, 1, {"files": files})
        version = 1
    current = read_snapshot(spark, table_root, version)
    merged_files = read_snapshot(spark, table_root, version, "files")
    pending = lines.join(merged_files, "file_name", "left_anti")
    new_files = pending.select("file_name").distinct()
    delta = _count_rows(feed.accepted_rows(feed.judge_lines(pending)), True)
    upserted = (
        current.unionByName(delta)
        .groupBy("precinct", "month_date")
        .agg(F.sum("shootings").cast("long").alias("shootings"), F.sum("feed_rows").cast("long").alias("feed_rows"))
    )
    return write_snapshot(upserted, table_root, version + 1, {"files": merged_files.unionByName(new_files)})


def merge_feed_into_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precinct-month counts of the main table with accepted feed rows merged in."""
    root = run_folder(spark, "monthly_counts")
    return merge_feed_counts(spark, root, clean_victims(spark, data_dir), feed_lines(spark, data_dir))



# Reference SQL (DuckDB) stating what each job returns, used by the tests.
_LINE_CTES = """
WITH t AS (
  SELECT file_name, line_no, line, delivered_at, regexp_replace(line, '\\r$', '') AS text FROM feed_lines
),
j AS (
  SELECT *,
    length(regexp_replace(text, '(^|,)"([^"]|"")*("|$)', '\\1', 'g'))
      - length(replace(regexp_replace(text, '(^|,)"([^"]|"")*("|$)', '\\1', 'g'), ',', '')) + 1 AS fields,
    trim(CASE WHEN starts_with(text, '"')
              THEN replace(regexp_extract(text, '^"((?:[^"]|"")*)"', 1), '""', '"')
              ELSE split_part(text, ',', 1) END) AS first_field
  FROM t
),
r AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN NULL
         WHEN regexp_full_match(text, '\\s*') THEN 'empty'
         WHEN fields <> 21 THEN 'field_count'
         WHEN NOT regexp_full_match(first_field, '[+-]?[0-9]+') THEN 'bad_key' END AS reason
  FROM j
)
"""
REJECTED_LINES_SQL = _LINE_CTES + "SELECT file_name, line_no, reason, line FROM r WHERE line_no <> 1 AND reason IS NOT NULL"
FILE_MANIFEST_SQL = _LINE_CTES + (
    "SELECT file_name, max(delivered_at) AS delivered_at, count(*) AS lines,"
    " count(*) FILTER (WHERE line_no <> 1 AND reason IS NULL) AS accepted,"
    " count(*) FILTER (WHERE line_no <> 1 AND reason IS NOT NULL) AS rejected,"
    " coalesce(bool_or(line_no = 1 AND lower(regexp_replace(text, '^" + feed.BYTE_ORDER_MARK + "', '')) = '"
    + ",".join(RAW_VICTIM_COLUMNS).lower()
    + "'), FALSE) AS header_ok FROM r GROUP BY file_name"
)
COMMIT_DELAYS_SQL = _LINE_CTES + """
, f AS (
  SELECT file_name, min(delivered_at) AS delivered_at,
         count(*) FILTER (WHERE line_no <> 1 AND reason IS NOT NULL) / nullif(count(*) FILTER (WHERE line_no <> 1), 0)
           AS quarantined_share
  FROM r GROUP BY file_name
),
c AS (
  SELECT file_name, batch_id, logged_at,
         row_number() OVER (PARTITION BY file_name ORDER BY logged_at, batch_id) AS k
  FROM ingest_log WHERE upper(trim(status)) = 'COMMITTED'
),
b AS (SELECT file_name, count(DISTINCT batch_id) AS batches FROM ingest_log GROUP BY file_name)
SELECT f.file_name, delivered_at, c.batch_id, c.logged_at AS committed_at,
       (epoch_us(c.logged_at) - epoch_us(delivered_at)) / 6e7 AS latency_minutes,
       coalesce(batches, 0) AS batches, quarantined_share
FROM f LEFT JOIN c ON c.file_name = f.file_name AND k = 1 LEFT JOIN b ON b.file_name = f.file_name
"""
EXPECTED_VICTIMS_SQL = _LINE_CTES + """
, a AS (
  SELECT CAST(delivered_at AS DATE) AS delivered, CASE WHEN regexp_full_match(v, '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}')
           THEN CAST(try_strptime(replace(v, '-', '/'), '%m/%d/%Y') AS DATE) END AS d
  FROM (SELECT *, trim(split_part(text, ',', 2), ' "') AS v FROM r WHERE line_no <> 1 AND reason IS NULL)
),
s AS (SELECT min(delivered) AS f, max(delivered) AS l FROM a),
x AS (SELECT d, greatest(delivered - d, 0) AS delay FROM a, s WHERE d BETWEEN f AND l AND greatest(delivered - d, 0) <= 30),
g AS (
  SELECT k, coalesce(count(*) FILTER (WHERE delay < k) / nullif(count(*) FILTER (WHERE delay <= k), 0), 1) AS g
  FROM range(1, 31) AS t(k), s LEFT JOIN x ON d <= l - CAST(k AS INT) GROUP BY k
),
dates AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d, l FROM s),
c AS (
  SELECT d, (SELECT count(*) FROM x WHERE x.d = dates.d) AS n,
         coalesce((SELECT product(g) FROM g WHERE k > l - dates.d), 1) AS complete FROM dates
)
SELECT d AS occur_date, n AS reported, complete AS completeness, n / nullif(complete, 0) AS expected FROM c
"""
