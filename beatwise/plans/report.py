"""The whole analysis as one set of stored tables that all describe the same input and the same fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators import evaluation
from beatwise.operators import model as increase_model
from beatwise.plans import audits, exploration, modeling
from beatwise.sources.store import job_folder, materialize, publish_tables, run_folder

UNLISTED = ["increase_model_roc"]
TRUTH, CLASS, SCORE = increase_model.OUTCOME, "pred_class", "pred_yes"


def report_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every table of the report by name; the model is fitted, and saved, once for all of them."""
    train, test = modeling.labelled_sets(spark, data_dir)
    model = increase_model.fit_increase_model(train, job_folder(spark, "increase_model"))
    scored = materialize(increase_model.score(model, test).select(*modeling.PREDICTION_COLUMNS))
    return {
        "data_quality_report": audits.data_quality_report(spark, data_dir),
        "emerging_hotspots": exploration.emerging_hotspots(spark, data_dir),
        "risk_tier_distribution": exploration.risk_tier_distribution(spark, data_dir),
        "top_risk_precincts": exploration.top_risk_precincts(spark, data_dir),
        "change_quantiles": exploration.change_quantiles(spark, data_dir),
        "change_histogram": exploration.change_histogram(spark, data_dir),
        "outcome_class_distribution": modeling.label_shares(train),
        "predict_increases": scored,
        "evaluate_increase_model": evaluation.metric_table(scored, TRUTH, CLASS, SCORE),
        "confusion_matrix": evaluation.confusion_matrix(scored, TRUTH, CLASS),
        "increase_model_roc": evaluation.roc_curve(scored, TRUTH, SCORE),
    }


def publish_analysis_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the report's tables, replacing the version before, and list them with their rows.

    They are read with :func:`beatwise.sources.store.read_published`.  Without
    ``root`` they go below the shared checkpoint folder.
    """
    stored = publish_tables(spark, report_tables(spark, data_dir), root or run_folder(spark, "analysis_report"))
    return stored.where(~F.col("table_name").isin(UNLISTED))
