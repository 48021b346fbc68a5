"""Jobs that write tables or keep state: restarts and reruns must not lose or double rows."""

from __future__ import annotations

import csv
from collections import Counter
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from beatwise.operators import revisions as rev
from beatwise.plans import feed as feed_jobs
from beatwise.plans.incident_table import current_incidents, update_incident_table
from beatwise.plans.inputs import clean_victims, raw_victims
from beatwise.sources import feed
from beatwise.sources.tables import RAW_VICTIM_COLUMNS, table_path
from beatwise.streaming import jobs as streaming


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def small(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


def test_line_validation_matches_python_csv(spark, data_root):
    lines = spark.read.parquet(table_path(small(data_root), "feed_lines"))
    judged = {(r.file_name, r.line_no): r.reason for r in feed.judge_lines(lines).where("line_no > 1").collect()}
    for r in lines.where("line_no > 1").collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text.strip() == "":
            want = "empty"
        else:
            fields = next(csv.reader([text]))
            if len(fields) != len(RAW_VICTIM_COLUMNS):
                want = "field_count"
            elif not fields[0].strip().lstrip("+-").isdigit():
                want = "bad_key"
            else:
                want = None
        assert judged[(r.file_name, r.line_no)] == want, (r.file_name, r.line_no, r.line)


def test_accepted_fields_match_python_csv(spark, data_root):
    lines = spark.read.parquet(table_path(small(data_root), "feed_lines"))
    rows = feed.accepted_rows(feed.judge_lines(lines)).select("file_name", "line_no", "incident_key", "location_desc").collect()
    text = {(r.file_name, r.line_no): r.line.rstrip("\r") for r in lines.collect()}
    for r in rows:
        fields = next(csv.reader([text[(r.file_name, r.line_no)]]))
        assert r.incident_key == int(fields[0])
        place = fields[8].strip()
        assert r.location_desc == (None if place in ("", "NA") else place.lower())


def test_feed_restart_ingests_each_file_once(spark, data_root):
    lines = spark.read.parquet(table_path(small(data_root), "feed_lines"))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = lines.where(F.col("file_name").isin(files[: len(files) // 2]))
    store = scratch()
    feed_jobs.ingest_feed(spark, first, store)
    # A run that stopped after writing rows but before its manifest left an
    # uncommitted batch; simulate it by writing rows of a batch never committed.
    orphan = feed.accepted_rows(feed.judge_lines(lines)).withColumn("batch", F.lit("stopped-run"))
    orphan.write.mode("append").partitionBy("batch").parquet(f"{store}/clean")
    feed_jobs.ingest_feed(spark, lines, store)
    again = feed_jobs.ingest_feed(spark, lines, store)
    once = feed.accepted_rows(feed.judge_lines(lines))
    assert again.count() == once.count()
    assert again.select("file_name", "line_no").distinct().count() == once.count()
    manifest = spark.read.parquet(f"{store}/manifest")
    assert manifest.count() == len(files) == manifest.select("file_name").distinct().count()


def test_merge_counts_once_per_file_in_any_order(spark, data_root):
    lines = spark.read.parquet(table_path(small(data_root), "feed_lines"))
    clean = clean_victims(spark, small(data_root))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    root = scratch()
    feed_jobs.merge_feed_counts(spark, root, clean, lines.where(F.col("file_name").isin(files[::2])))
    feed_jobs.merge_feed_counts(spark, root, clean, lines)
    final = feed_jobs.merge_feed_counts(spark, root, clean, lines)
    feed_rows = feed.accepted_rows(feed.judge_lines(lines)).select(*clean.columns)
    combined = clean.unionByName(feed_rows).where("precinct IS NOT NULL AND occur_date IS NOT NULL")
    want = {
        (r.precinct, r.m): r.n
        for r in combined.groupBy("precinct", F.trunc("occur_date", "month").alias("m")).count().withColumnRenamed("count", "n").collect()
    }
    got = {(r.precinct, r.month_date): r.shootings for r in final.collect()}
    assert got == want
    assert final.agg(F.sum("feed_rows")).collect()[0][0] == feed_rows.where("precinct IS NOT NULL AND occur_date IS NOT NULL").count()


def test_revision_merge_rerun_changes_nothing(spark, data_root):
    root = scratch()
    revisions = spark.read.parquet(table_path(small(data_root), "incident_revisions"))
    once = current_incidents(update_incident_table(spark, root, raw_victims(spark, small(data_root)), None, revisions))
    twice = current_incidents(update_incident_table(spark, root, revision_rows=revisions))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    deleted = rev.incident_effects(revisions).where("deleted").select("incident_key")
    assert twice.join(deleted, "incident_key").count() == 0


def split_into_files(spark, df, folder, parts):
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


@pytest.mark.parametrize(
    "run,updates,keys,table",
    [
        (streaming.run_latest_revisions, streaming.latest_revision_updates, ["incident_key"], "incident_revisions"),
        (streaming.run_feed_counts, streaming.feed_count_updates, ["precinct", "month_date"], "feed_lines"),
        (streaming.run_distinct_victims, streaming.copy_count_updates, RAW_VICTIM_COLUMNS, "incident_victims"),
    ],
    ids=["latest_revisions", "feed_counts", "distinct_victims"],
)
def test_stream_restart_gives_batch_result(spark, data_root, run, updates, keys, table):
    source = spark.read.parquet(table_path(small(data_root), table))
    staged = scratch()
    files = split_into_files(spark, source, f"{staged}/all", 4)
    arrivals = f"{staged}/arrivals"
    os.makedirs(arrivals)
    state = f"{staged}/job"
    # First run sees half the files; the restart with the same checkpoint sees the rest.
    for f in files[:2]:
        os.link(f, os.path.join(arrivals, os.path.basename(f)))
    run(spark, arrivals, state, 1)
    for f in files[2:]:
        os.link(f, os.path.join(arrivals, os.path.basename(f)))
    streamed = run(spark, arrivals, state, 1)
    batch = updates(source)
    cols = batch.columns
    assert Counter(map(tuple, streamed.select(*cols).collect())) == Counter(map(tuple, batch.collect()))
