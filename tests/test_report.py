"""The published report is one consistent version, and next month's scores don't depend on that month."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from beatwise.operators import model as increase_model
from beatwise.plans import exploration, modeling, report
from beatwise.plans.inputs import counted_victims
from beatwise.sources import store


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stored"


def test_report_tables_agree_and_replace_the_version_before(spark, data_root, monkeypatch):
    table_dir, root = os.path.join(data_root, "sf0.001"), new_folder()
    listed = {r.table_name: r.rows for r in report.publish_analysis_report(spark, table_dir, root).collect()}
    assert len(listed) == 10 and "increase_model_roc" not in listed
    read = {name: store.read_published(spark, root, name) for name in [*listed, "increase_model_roc"]}
    assert {name: read[name].count() for name in listed} == listed
    cells = {(r.meaningful_increase, r.pred_class): r.n for r in read["confusion_matrix"].collect()}
    assert len(cells) == 4 and sum(cells.values()) == listed["predict_increases"]
    metrics = {r.metric: r.estimate for r in read["evaluate_increase_model"].collect()}
    assert metrics["accuracy"] == pytest.approx((cells["yes", "yes"] + cells["no", "no"]) / sum(cells.values()))
    assert read["emerging_hotspots"].exceptAll(exploration.emerging_hotspots(spark, table_dir)).isEmpty()

    broken = {"emerging_hotspots": spark.range(3), "risk": spark.range(1).select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))}
    with pytest.raises(Exception, match="stopped"):
        store.publish_tables(spark, broken, root)
    assert store.read_published(spark, root, "emerging_hotspots").count() == listed["emerging_hotspots"]
    store.publish_tables(spark, {"emerging_hotspots": spark.range(3)}, root)
    assert store.read_published(spark, root, "emerging_hotspots").count() == 3


def test_scores_of_next_month_stay_when_its_counts_arrive(spark, data_root):
    """The month after the data is scored before and after made-up victims of that month are added."""
    table_dir, path = os.path.join(data_root, "sf0.001"), new_folder()
    train, _ = modeling.labelled_sets(spark, table_dir)
    increase_model.fit_increase_model(train, path)
    early = {(r.precinct, r.boro): r for r in modeling.predict_next_month(spark, table_dir, path).collect()}
    series = modeling.feature_panel(spark, table_dir).select("precinct", "boro").distinct().count()
    assert len(early) == series and {r.month_date.isoformat() for r in early.values()} == {"2025-01-01"}

    counted = counted_victims(spark, table_dir, "boro").select("precinct", "boro", "occur_date")
    arrived = counted.where("precinct % 2 = 0").limit(200).withColumn("occur_date", F.lit("2025-01-15").cast("date"))
    panel = modeling.build_feature_panel(counted.unionByName(arrived)).where("month_date = '2025-01-01'")
    late = increase_model.score(PipelineModel.load(path), panel).collect()
    assert len(late) == series
    for r in late:
        row = early[r.precinct, r.boro]
        assert r.pred_yes == pytest.approx(row.pred_yes, abs=1e-12) and r.pred_class == row.pred_class
        assert all(r[c] == pytest.approx(row[c]) for c in modeling.NEXT_MONTH_OUTPUT[3:8])
