"""The increase model against an independent Newton fit of the same likelihood.

The design matrix repeats the model's encoding in NumPy (intercept, one
indicator per training level, the six numeric predictors), and Newton's
method with minimum-norm steps handles the collinear indicators.  Only
probabilities are compared: coefficients of collinear columns are not unique.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from beatwise.operators import evaluation
from beatwise.operators import model as increase_model
from beatwise.plans import modeling


def design(rows, levels):
    cols = [np.ones(len(rows))]
    for c in increase_model.NOMINAL_PREDICTORS:
        values = np.array([str(r[c]) if r[c] is not None else "unknown" for r in rows])
        cols += [(values == level).astype(float) for level in levels[c]]
    for c in increase_model.NUMERIC_PREDICTORS:
        cols.append(np.array([float(r[c]) for r in rows]))
    return np.column_stack(cols)


def newton_probabilities(x_train, y, x_test, iterations=60):
    mean, sd = x_train[:, 1:].mean(axis=0), x_train[:, 1:].std(axis=0)
    sd[sd == 0] = 1.0

    def scale(x):
        return np.column_stack([x[:, 0], (x[:, 1:] - mean) / sd])

    a, b = scale(x_train), scale(x_test)
    beta = np.zeros(a.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-(a @ beta)))
        w = np.clip(p * (1 - p), 1e-12, None)
        step = np.linalg.lstsq(a.T @ (a * w[:, None]), a.T @ (y - p), rcond=1e-12)[0]
        beta = beta + step
    return 1 / (1 + np.exp(-(b @ beta)))


def test_probabilities_match_newton_fit(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    train, test = modeling.labelled_sets(spark, table_dir)
    fitted = increase_model.fit_increase_model(train)
    scored = increase_model.score(fitted, test).orderBy("precinct", "boro", "month_date").collect()
    train_rows = train.collect()
    levels = {c: fitted.stages[2 * i].labels for i, c in enumerate(increase_model.NOMINAL_PREDICTORS)}
    y = np.array([1.0 if r["meaningful_increase"] == "yes" else 0.0 for r in train_rows])
    expected = newton_probabilities(design(train_rows, levels), y, design(scored, levels))
    got = np.array([r["pred_yes"] for r in scored])
    # Categories without any yes in training diverge toward 0; both fits agree
    # there only loosely, so compare where the likelihood has a finite optimum.
    settled = (expected > 1e-4) & (expected < 1 - 1e-4)
    assert settled.sum() > 0.5 * len(expected)
    assert np.max(np.abs(got[settled] - expected[settled])) < 1e-3
    assert np.all((got >= 0.5) == (np.array([r["pred_class"] for r in scored]) == "yes"))


def test_model_is_saved_with_its_encoders(spark, data_root, tmp_path):
    table_dir = os.path.join(data_root, "sf0.001")
    train, test = modeling.labelled_sets(spark, table_dir)
    path = str(tmp_path / "model")
    fitted = increase_model.fit_increase_model(train, path)
    reloaded = PipelineModel.load(path)
    a = increase_model.score(fitted, test).select("pred_yes").agg(F.sum("pred_yes")).collect()[0][0]
    b = increase_model.score(reloaded, test).select("pred_yes").agg(F.sum("pred_yes")).collect()[0][0]
    assert abs(a - b) < 1e-9


def test_scaling_statistics_cover_every_level(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    stats = {r.predictor: r for r in modeling.feature_scaling_statistics(spark, table_dir).collect()}
    panel = modeling.feature_panel(spark, table_dir)
    boros = {r.boro for r in panel.select("boro").distinct().collect()}
    for b in boros:
        assert f"boro_{b}" in stats
    for c in increase_model.NOMINAL_PREDICTORS:
        assert stats[f"{c}_unknown"].zero_variance is True
    assert all(f"month_number_{m}" in stats for m in range(1, 13))
    assert set(increase_model.NUMERIC_PREDICTORS) <= set(stats)


def test_reported_coefficients_give_the_predicted_probabilities(spark, data_root):
    train, test = modeling.labelled_sets(spark, os.path.join(data_root, "sf0.001"))
    fitted = increase_model.fit_increase_model(train)
    terms = dict(increase_model.coefficient_table(fitted))
    rows = increase_model.score(fitted, test).limit(200).collect()
    for row in rows:
        z = terms["(Intercept)"]
        for c in increase_model.NOMINAL_PREDICTORS:
            z += terms.get(f"{c}_{row[f'{c}_level']}", terms[f"{c}_(unseen)"])
        z += sum(terms[c] * row[c] for c in increase_model.NUMERIC_PREDICTORS)
        assert 1 / (1 + math.exp(-z)) == pytest.approx(row["pred_yes"], abs=1e-9)


def test_saved_model_gives_the_metrics_of_its_predictions(spark, data_root, tmp_path):
    table_dir, path = os.path.join(data_root, "sf0.001"), str(tmp_path / "model")
    scored = modeling.held_out_scores(spark, table_dir, save_to=path).collect()
    saved = PipelineModel.load(path)
    metrics = {r.metric: r.estimate for r in modeling.evaluate_increase_model(spark, table_dir, saved).collect()}
    assert metrics["accuracy"] == pytest.approx(np.mean([r.pred_class == r.meaningful_increase for r in scored]))
    deciles = modeling.calibration_table(spark, table_dir, saved).orderBy("decile").collect()
    assert sum(r.rows for r in deciles) == len(scored)
    cuts = np.quantile([r.pred_yes for r in scored], np.arange(1, 10) / 10)
    for row in deciles:
        own = [r for r in scored if 1 + sum(np.round(cuts, 9) <= round(r.pred_yes, 9)) == row.decile]
        assert row.rows == len(own)
        assert row.observed_rate == pytest.approx(np.mean([r.meaningful_increase == "yes" for r in own]))
        assert row.mean_predicted == pytest.approx(np.mean([r.pred_yes for r in own]))


def test_equal_scores_share_a_decile(spark):
    rows = [("yes", 0.5)] * 6 + [("no", 0.5)] * 6 + [("no", 0.1)]
    table = evaluation.calibration(spark.createDataFrame(rows, "truth string, score double"), "truth", "score")
    found = {r.decile: (r.rows, r.observed_rate) for r in table.collect()}
    assert found == {1: (1, 0.0), 10: (12, 0.5)}
    assert evaluation.calibration(spark.createDataFrame([], "truth string, score double"), "truth", "score").count() == 0


def test_drift_compares_plain_means_and_deviations(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    drift = {r.predictor: r for r in modeling.feature_panel_drift(spark, table_dir).collect()}
    sides = [rows.toPandas() for rows in modeling.labelled_sets(spark, table_dir)]
    assert len(drift) == modeling.feature_scaling_statistics(spark, table_dir).count()
    for name in [*increase_model.NUMERIC_PREDICTORS, "month_number_7", "boro_unknown"]:
        a, b = [
            d[name].astype(float) if name in d else (d[name.rpartition("_")[0]].astype(str) == name.rpartition("_")[2]).astype(float)
            for d in sides
        ]
        row = drift[name]
        assert [row.training_mean, row.training_sd] == pytest.approx([a.mean(), a.std()])
        assert [row.heldout_mean, row.heldout_sd] == pytest.approx([b.mean(), b.std()])
        if a.std():
            assert row.mean_shift == pytest.approx((b.mean() - a.mean()) / a.std(), abs=1e-8)
            assert row.drifted == (abs(row.mean_shift) > 0.25)
        else:
            assert row.mean_shift is None and row.drifted is None


def test_models_are_compared_on_past_periods(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    rows = modeling.select_increase_model(spark, table_dir).orderBy("period").collect()
    metrics = {r.metric: r.estimate for r in modeling.evaluate_increase_model(spark, table_dir).collect()}
    assert [r.period for r in rows] == [1, 2, 3, 4] and rows[0].logistic_auc == pytest.approx(metrics["roc_auc"], abs=1e-3)
    panel = modeling.feature_panel(spark, table_dir).toPandas()
    last = panel["month_date"].max()
    for r in rows:
        ages = panel["month_date"].map(lambda d: (last.year - d.year) * 12 + last.month - d.month) // 24 + 1
        own, before = panel[ages == r.period], panel[ages > r.period]
        cut = round(before["monthly_change"].quantile(0.8), 9)
        assert (r.first_month, r.rows, r.yes_rows) == (own["month_date"].min(), len(own), (own["monthly_change"] >= cut).sum())
    better = sum(r.nonlinear_auc for r in rows) > sum(r.logistic_auc for r in rows)
    assert {r.chosen for r in rows} == {"nonlinear" if better else "logistic"}


def test_borough_and_precinct_models_are_measured_alike(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    rows = {r.metric: r for r in modeling.borough_increase_model(spark, table_dir).collect()}
    metrics = {r.metric: r.estimate for r in modeling.evaluate_increase_model(spark, table_dir).collect()}
    assert set(rows) == {*metrics, "yes_share"}
    for metric, value in metrics.items():
        assert rows[metric].precinct_estimate == (None if value is None else pytest.approx(value, abs=1e-3))
    assert 0 < rows["yes_share"].borough_estimate < 1
