"""The stored incident table: same rows whatever the order of deliveries, and only changed parts rewritten."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatwise.operators import revisions as rev
from beatwise.operators.cleaning import CLEAN_COLUMNS, clean_incidents
from beatwise.plans import incident_table
from beatwise.plans.feed import feed_lines
from beatwise.plans.inputs import raw_victims, revisions
from beatwise.sources import feed


def new_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/incidents"


def rows_of(df) -> Counter:
    return Counter(map(str, df.select(*CLEAN_COLUMNS, "source").collect()))


def data_files(root: str) -> dict[str, float]:
    found = [os.path.join(d, f) for d, _, names in os.walk(f"{root}/incidents") for f in names if f.endswith(".parquet")]
    return {f: os.path.getmtime(f) for f in found}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def delivered(spark, data_root, request):
    """The three inputs and the table that one merge of all of them gives."""
    folder = os.path.join(data_root, request.param)
    history, lines, changes = raw_victims(spark, folder), feed_lines(spark, folder), revisions(spark, folder)
    clean = clean_incidents(history).withColumn("source", F.lit("history"))
    clean = clean.unionByName(feed.accepted_rows(feed.judge_lines(lines)).select(*CLEAN_COLUMNS, F.lit("feed").alias("source")))
    return history, lines, changes, rows_of(rev.revised_rows(clean, changes).where("NOT deleted"))


def test_one_run_equals_one_merge(spark, delivered):
    history, lines, changes, want = delivered
    root = new_root()
    tables = incident_table.update_incident_table(spark, root, history, lines, changes, parts=4)
    assert rows_of(incident_table.current_incidents(tables)) == want
    before = data_files(root)
    again = incident_table.update_incident_table(spark, root, history, lines, changes)
    assert rows_of(incident_table.current_incidents(again)) == want and data_files(root) == before
    rejected = again.read("quarantine", incident_table.REJECTED)
    assert rejected.count() == feed.rejected_lines(feed.judge_lines(lines)).count()


def test_order_and_splits_of_deliveries_do_not_matter(spark, delivered):
    """Revisions first and backwards, then half of the files, then the history, then the rest."""
    history, lines, changes, want = delivered
    root = new_root()
    late = F.col("revision_id") % 2 == 0
    half = F.crc32("file_name") % 2 == 0
    incident_table.update_incident_table(spark, root, revision_rows=changes.where(late), parts=3)
    incident_table.update_incident_table(spark, root, lines=lines.where(half))
    incident_table.update_incident_table(spark, root, history=history)
    tables = incident_table.update_incident_table(spark, root, lines=lines, revision_rows=changes)
    assert rows_of(incident_table.current_incidents(tables)) == want
    orphans = tables.read("orphans", spark.read.parquet(f"{root}/orphans").drop("run", "part").schema).drop("part")
    keys = clean_incidents(history).select("incident_key").union(feed.accepted_rows(feed.judge_lines(lines)).select("incident_key"))
    assert Counter(orphans.collect()) == Counter(rev.orphan_revisions(changes, keys).select(*orphans.columns).collect())


def test_a_revision_rewrites_only_the_part_of_its_incident(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    history, changes = raw_victims(spark, folder), revisions(spark, folder)
    root = new_root()
    tables = incident_table.update_incident_table(spark, root, history, parts=8)
    before, files = rows_of(incident_table.current_incidents(tables)), data_files(root)
    key = history.first()["INCIDENT_KEY"]
    one = changes.limit(1).withColumns({"incident_key": F.lit(key), "change_type": F.lit("DELETE")})
    tables = incident_table.update_incident_table(spark, root, revision_rows=one)
    gone = before - rows_of(incident_table.current_incidents(tables))
    assert gone and all(f"incident_key={key}," in row for row in gone)
    after = data_files(root)
    assert files.items() <= after.items()
    assert len({f.split("part=")[1].split("/")[0] for f in after.keys() - files.keys()}) == 1


def test_a_run_that_stops_early_leaves_the_table_as_it_was(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    root = new_root()
    tables = incident_table.update_incident_table(spark, root, raw_victims(spark, folder), parts=2)
    before = rows_of(incident_table.current_incidents(tables))

    def stop(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(incident_table.PartedTables, "commit", stop)
        incident_table.update_incident_table(spark, root, lines=feed_lines(spark, folder))
    tables = incident_table.PartedTables(spark, root, 2)
    assert rows_of(incident_table.current_incidents(tables)) == before
    tables = incident_table.update_incident_table(spark, root, lines=feed_lines(spark, folder))
    added = feed.accepted_rows(feed.judge_lines(feed_lines(spark, folder))).count()
    assert incident_table.current_incidents(tables).count() == sum(before.values()) + added


def test_rows_move_once_to_take_their_revisions(spark, data_root):
    """The plan deals rows together with the revisions and joins nothing; revisions alone are grouped before."""
    folder = os.path.join(data_root, "sf0.001")
    rows = clean_incidents(raw_victims(spark, folder)).withColumns({"source": F.lit("history"), "part": incident_table.part_of("incident_key", 16)})
    plan = incident_table._revised(rows, revisions(spark, folder), 16)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(bucket") == 1 and plan.count("Exchange") == 3 and "Join" not in plan
