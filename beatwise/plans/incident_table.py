"""One up-to-date table of clean victim rows from the history, delivered feed files and all revisions.

The table is stored in parts by incident key.  A run reads and rewrites only the
parts to which new rows or revisions belong.  Each revised row keeps the values it
was delivered with, and deleted incidents stay as marked rows, so a revision that
arrives late, or before its incident, gives the same table as one in time.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.operators import revisions as rev
from beatwise.operators.cleaning import CLEAN_COLUMNS, CLEAN_SCHEMA, clean_incidents
from beatwise.plans.feed import feed_lines
from beatwise.plans.inputs import raw_victims, revisions
from beatwise.sources import feed
from beatwise.sources.parts import PART, PartedTables, bucket_of, part_of
from beatwise.sources.store import run_folder

ROWS_PER_PART = 2_000_000
LEAST_PARTS = 16
REVISED_COLUMNS = list(rev.REVISED_FIELDS.values())
HISTORY = "history"
FEED = "feed"

DELIVERED = T.StructType([CLEAN_SCHEMA[c] for c in REVISED_COLUMNS])
ROWS = T.StructType(
    [*CLEAN_SCHEMA.fields, T.StructField("source", T.StringType()), T.StructField("deleted", T.BooleanType()), T.StructField("delivered", DELIVERED)]
)
DELIVERIES = T.StructType([T.StructField("source", T.StringType()), T.StructField("file_name", T.StringType())])
REJECTED = T.StructType(
    [T.StructField(name, kind) for name, kind in (("file_name", T.StringType()), ("line_no", T.IntegerType()), ("reason", T.StringType()), ("line", T.StringType()))]
)


def _as_delivered(rows: DataFrame) -> DataFrame:
    """Stored rows with the values that they had before any revision."""
    changed = F.col("delivered").isNotNull()
    original = {c: F.when(changed, F.col(f"delivered.{c}")).otherwise(F.col(c)) for c in REVISED_COLUMNS}
    return rows.withColumns(original).select(*CLEAN_COLUMNS, "source", PART)


def _revised(rows: DataFrame, revision_rows: DataFrame, parts: int) -> DataFrame:
    """Delivered rows with all revisions applied, in the stored layout.

    Rows are moved once, to where their part is written, and each incident's
    revisions go there with them.  What follows from other columns is added afterwards.
    """
    effects = rev.incident_effects(revision_rows)
    told = F.struct(*[c for c in effects.columns if c != "incident_key"]).alias("effects")
    both = rows.unionByName(effects.select("incident_key", part_of("incident_key", parts), told), allowMissingColumns=True)
    both = both.withColumn("bucket", bucket_of("incident_key", parts)).repartition("bucket")
    # Rows are written by part, so they are sorted by it first.
    incident = Window.partitionBy(PART, "bucket", "incident_key")
    found = both.withColumn("effects", F.first("effects", ignorenulls=True).over(incident)).where("source IS NOT NULL")
    kept = found.withColumn("delivered", F.struct(*REVISED_COLUMNS)).select("*", "effects.*")
    merged = rev.with_effects(kept)
    same = F.struct(*REVISED_COLUMNS).eqNullSafe(F.col("delivered"))
    return merged.withColumn("delivered", F.when(~same, F.col("delivered"))).select(*ROWS.names, PART)


def update_incident_table(
    spark: SparkSession,
    root: str,
    history: DataFrame | None = None,
    lines: DataFrame | None = None,
    revision_rows: DataFrame | None = None,
    parts: int | None = None,
) -> PartedTables:
    """Bring the tables at ``root`` up to date with raw victim rows, feed lines and revisions, any of them new or not.

    The history is taken once, each feed file once by its name, and each
    revision once by its id, so repeated deliveries and repeated or restarted
    runs change nothing.  Besides ``incidents`` there are ``quarantine`` (rejected
    feed lines), ``orphans`` (revisions without an incident or a usable type) and
    ``revisions``.  A new table gets one of its ``parts`` for every two million
    rows of the history unless told otherwise.
    """
    if parts is None:
        parts = max(LEAST_PARTS, -(-history.count() // ROWS_PER_PART)) if history is not None else LEAST_PARTS
    tables = PartedTables(spark, root, parts)
    part = part_of("incident_key", tables.parts)
    done = tables.read("deliveries", DELIVERIES)

    arrived, deliveries = [], []
    if history is not None and (not tables.version or done.where(F.col("source") == HISTORY).isEmpty()):
        arrived.append(clean_incidents(history).withColumn("source", F.lit(HISTORY)))
        deliveries.append(spark.range(1).select(F.lit(HISTORY).alias("source"), F.lit(None).cast("string").alias("file_name")))
    if lines is not None:
        pending = lines.join(done.where(F.col("source") == FEED).select("file_name"), "file_name", "left_anti")
        judged = feed.judge_lines(pending)
        arrived.append(feed.accepted_rows(judged).select(*CLEAN_COLUMNS, F.lit(FEED).alias("source")))
        tables.write(feed.rejected_lines(judged).select(*REJECTED.names, F.lit(0).alias(PART)), "quarantine")
        deliveries.append(pending.select(F.lit(FEED).alias("source"), "file_name").distinct())

    changed: set[int] = set()
    log = T.StructType([])
    if revision_rows is not None:
        log = revision_rows.schema
        known = tables.read("revisions", log).select("revision_id")
        new = rev.distinct_revisions(revision_rows).join(known, "revision_id", "left_anti")
        changed |= tables.write(new.select(*log.names, part), "revisions")
    elif any(table == "revisions" for table, _, _ in tables.valid):
        log = spark.read.parquet(f"{root}/revisions").drop("run", PART).schema
    if tables.version:
        for rows in arrived:
            changed |= {r[PART] for r in rows.select(part).distinct().collect()}
    else:
        changed = set(range(tables.parts))

    if changed:
        rows = _as_delivered(tables.read("incidents", ROWS, changed))
        for new in arrived:
            rows = rows.unionByName(new.withColumn(PART, part))
        if log.names:
            told = tables.read("revisions", log, changed).drop(PART)
            current = _revised(rows, told, tables.parts)
            tables.write(current, "incidents", changed, gathered=True)
            keys = tables.read("incidents", ROWS, changed).select("incident_key")
            tables.write(rev.orphan_revisions(told, keys).withColumn(PART, part), "orphans", changed)
        else:
            unrevised = {"deleted": F.lit(False), "delivered": F.lit(None).cast(DELIVERED)}
            tables.write(rows.withColumns(unrevised).select(*ROWS.names, PART), "incidents", changed)
    if deliveries:
        tables.write(functools.reduce(DataFrame.unionByName, deliveries).withColumn(PART, F.lit(0)), "deliveries")
    tables.commit()
    return tables


def current_incidents(tables: PartedTables) -> DataFrame:
    """The rows that are valid now: 27 clean columns and the source that delivered them."""
    return tables.read("incidents", ROWS).where("NOT deleted").select(*CLEAN_COLUMNS, "source")


def current_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and feed with all revisions applied, stored and kept up to date by later runs of the same name."""
    tables = update_incident_table(
        spark, run_folder(spark, "current_incidents"), raw_victims(spark, data_dir), feed_lines(spark, data_dir), revisions(spark, data_dir)
    )
    return current_incidents(tables)
