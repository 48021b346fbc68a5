"""Reading delivered files: columns by name, long fields, and commits that are only partly visible."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from beatwise.operators.quantiles import bracketed_percentiles
from beatwise.plans import feed as feed_jobs
from beatwise.sources import feed
from beatwise.sources.tables import RAW_VICTIM_COLUMNS, scan_csv

HEADER = ",".join(RAW_VICTIM_COLUMNS)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def lines(spark, files: dict[str, list[str]]):
    rows = [
        (name, number, text, datetime(2025, 1, 2))
        for name, texts in files.items()
        for number, text in enumerate([HEADER, *texts], start=1)
    ]
    return spark.createDataFrame(rows, feed_jobs.LINES)


def record(key: int, place: str = "") -> str:
    fields = [""] * len(RAW_VICTIM_COLUMNS)
    fields[0], fields[8] = str(key), place
    return ",".join(fields)


def write(path: str, header: list[str], row: list[str]) -> str:
    with open(path, "w") as f:
        f.write(",".join(header) + "\n" + ",".join(row) + "\n")
    return path


def test_csv_columns_are_matched_by_name(spark):
    folder = scratch()
    values = {c: f"v{i}" for i, c in enumerate(RAW_VICTIM_COLUMNS)}
    order = ["extra", *reversed(RAW_VICTIM_COLUMNS)]
    path = write(f"{folder}/a.csv", ["﻿" + order[0], *[c.lower() for c in order[1:]]], [values.get(c, "x") for c in order])
    assert scan_csv(spark, path).collect()[0].asDict() == values


def test_csv_without_a_column_is_refused(spark):
    path = write(f"{scratch()}/a.csv", RAW_VICTIM_COLUMNS[1:], ["x"] * 20)
    with pytest.raises(ValueError, match="INCIDENT_KEY"):
        scan_csv(spark, path)


def test_very_long_quoted_fields_are_accepted(spark):
    place = '"' + "a, " * 15_000 + '""' * 2_000 + '"'
    judged = feed.judge_lines(lines(spark, {"f": [record(1, place)]})).where("line_no > 1").collect()
    assert [r.accepted for r in judged] == [True]


@pytest.mark.parametrize("texts", [["", "cut off"], [record(1)]])
def test_deliveries_with_only_bad_or_only_good_lines(spark, texts):
    store = scratch()
    kept = feed_jobs.ingest_feed(spark, lines(spark, {"f": texts}), store)
    good = len([t for t in texts if t.count(",") == 20])
    assert kept.count() == good
    assert feed_jobs.committed_quarantine(spark, store).count() == len(texts) - good


def test_a_partly_visible_manifest_doubles_no_rows(spark):
    store, files = scratch(), {f"f{i}": [record(3 * i + k) for k in range(3)] for i in range(4)}
    feed_jobs.ingest_feed(spark, lines(spark, files), store)
    part = spark.read.parquet(f"{store}/manifest").where("file_name = 'f0'").collect()
    stopped = scratch()
    for table in ("clean", "quarantine"):
        os.symlink(f"{store}/{table}", f"{stopped}/{table}")
    spark.createDataFrame(part).write.parquet(f"{stopped}/manifest")
    again = feed_jobs.ingest_feed(spark, lines(spark, files), stopped)
    assert sorted(r.incident_key for r in again.collect()) == list(range(12))


def test_a_named_run_continues(spark):
    folder = scratch()
    lines(spark, {"f": [record(1), record(2)]}).write.parquet(f"{folder}/feed_lines.parquet")
    spark.conf.set("spark.beatwise.run", os.path.basename(folder))
    try:
        assert [feed_jobs.ingest_feed_files(spark, folder).count() for _ in range(2)] == [2, 2]
    finally:
        spark.conf.unset("spark.beatwise.run")


def test_percentiles_of_a_large_group_with_heavy_ties(spark):
    values = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50_000)
    rows = spark.range(120_000).select(F.lit("a").alias("k"), values.cast("double").alias("v"))
    got = {r.p: r.value for r in bracketed_percentiles(rows, "v", [0.1, 0.5, 0.9], ["k"]).collect()}
    want = rows.toPandas()["v"].quantile([0.1, 0.5, 0.9]).to_dict()
    assert got == pytest.approx(want)
