"""CSV exports with a column order of their own, against Python's csv module and the same rows in another order."""

from __future__ import annotations

import csv
import os
import random
import re
import tempfile
from collections import Counter

import pytest

from beatwise.operators.cleaning import KEPT_COLUMNS, clean_incidents
from beatwise.plans.feed import ingest_feed, committed_quarantine, import_archive_files, processed_files
from beatwise.sources import archive

LINES = "file_name string, line_no int, line string"


def plain_rows(spark, lines: list) -> Counter:
    """Clean rows of all usable lines, split with Python's csv module."""
    files: dict[str, dict[int, str]] = {}
    for r in lines:
        files.setdefault(r.file_name, {})[r.line_no] = r.line.removesuffix("\r")
    rows = []
    for name, found in files.items():
        header = [re.sub(r'^[\s"]+|[\s"]+$', "", x).lower() for x in found.get(1, "").removeprefix("﻿").split(",")]
        if any(header.count(c) != 1 for c in KEPT_COLUMNS):
            continue
        for number, line in found.items():
            fields = next(csv.reader([line]), [])
            record = dict(zip(header, fields))
            if number > 1 and len(fields) == len(header) and re.fullmatch(r"\s*[+-]?\d{1,18}\s*", record["incident_key"]):
                rows.append((name, number, *(record[c] or None for c in KEPT_COLUMNS)))
    schema = ", ".join(["file_name string", "line_no int", *(f"{c} string" for c in KEPT_COLUMNS)])
    return Counter(clean_incidents(spark.createDataFrame(rows, schema), ["file_name", "line_no"]).collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_archive_equals_the_csv_module(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lines = spark.read.parquet(os.path.join(folder, "archive_lines.parquet")).collect()
    assert Counter(import_archive_files(spark, folder).collect()) == plain_rows(spark, lines) != Counter()


def test_column_order_and_header_style_do_not_matter(spark):
    """Made-up files: the same two records under shuffled, quoted, spaced and extended headers."""
    records = [{c: f"{i}" for i, c in enumerate(KEPT_COLUMNS)}, {c: None for c in KEPT_COLUMNS} | {"incident_key": " 7 ", "boro": 'a, "b"'}]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if "," in v else v
    styles = [lambda c: c, str.upper, lambda c: f'"{c}"', lambda c: f" {c} ", lambda c: c.title()]
    rows = []
    for i, style in enumerate(styles):
        columns = [*KEPT_COLUMNS, *["extra"] * i]
        random.Random(i).shuffle(columns)
        end = "\r" if i % 2 else ""
        rows.append((f"file {i}", 1, "﻿" * (i % 2) + ",".join(map(style, columns)) + end))
        rows += [(f"file {i}", 2 + j, ",".join(quoted(r.get(c, "x, y")) for c in columns) + end) for j, r in enumerate(records)]
    found = archive.accepted_rows(archive.judge_lines(spark.createDataFrame(rows, LINES))).drop("file_name")
    assert found.count() == 10 and found.distinct().count() == 2
    assert {r.boro for r in found.collect()} == {"3", 'a, "b"'}


def test_unusable_files_and_lines_are_reported(spark):
    """Made-up files: no header, a missing column, a repeated column, and one good line among bad ones."""
    good, values = ",".join(KEPT_COLUMNS), ",".join(["1"] * 20)
    rows = [("none", 2, values), ("lacks", 1, good.replace("precinct,", "")), ("lacks", 2, values), ("twice", 1, good + ",BORO"), ("twice", 2, values + ",1")]
    rows += [("fine", i + 1, x) for i, x in enumerate([good, values, "", "1,2", values.replace("1", "x", 1)])]
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    for _ in range(2):
        assert [(r.file_name, r.line_no) for r in ingest_feed(spark, spark.createDataFrame(rows, LINES), store, archive).collect()] == [("fine", 2)]
    faults = {r.file_name: (r.header_ok, r.missing_columns, r.repeated_columns) for r in processed_files(spark, store).collect()}
    assert faults == {"none": (False, None, None), "lacks": (False, ["precinct"], []), "twice": (False, [], ["boro"]), "fine": (True, [], [])}
    rejected = {(r.file_name, r.line_no, r.reason) for r in committed_quarantine(spark, store, archive).collect()}
    assert rejected == {("none", 2, "header"), ("lacks", 2, "header"), ("twice", 2, "header"), ("fine", 3, "empty"), ("fine", 4, "field_count"), ("fine", 5, "bad_key")}


def test_each_line_is_parsed_once(spark):
    """One parse for the header and one for the line, however many columns and filters read its fields."""
    lines = spark.createDataFrame([("file", 1, ",".join(KEPT_COLUMNS)), ("file", 2, "7" + "," * (len(KEPT_COLUMNS) - 1))], LINES)
    found = archive.accepted_rows(archive.judge_lines(lines))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 1 and plan.count("from_csv") == 2
