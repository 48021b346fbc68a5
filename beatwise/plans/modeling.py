"""Modelling jobs: feature panel, train/test sets, the increase model and its evaluation.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
The feature panel is keyed by (precinct, borough) series; the last 24
months are held out; the label compares the month-to-month change with the
80th percentile of training changes, inclusively by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.labels import rounded
from beatwise.operators import evaluation
from beatwise.operators import model as increase_model
from beatwise.operators.panel import (
    add_calendar_keys,
    drop_warmup,
    lag_features,
    monthly_counts,
    observed_month_panel,
)
from beatwise.plans.inputs import counted_victims, with_clean
from beatwise.sources.store import job_folder, materialize

SERIES_KEYS = ["precinct", "boro"]
PANEL_COLUMNS = [
    "precinct",
    "boro",
    "month_date",
    "year",
    "month_number",
    "shootings",
    "previous_month_shootings",
    "previous_month_change",
    "monthly_change",
    "rolling_3_month_average",
    "rolling_6_month_average",
    "rolling_3_month_sd",
]


def build_feature_panel(counted: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Dense series x month panel with lag and trailing features, warm-up removed; ``keys`` name a series."""
    counts = monthly_counts(counted, keys)
    panel = add_calendar_keys(observed_month_panel(counts, keys))
    featured = drop_warmup(lag_features(panel, keys))
    return featured.select(
        *keys,
        "month_date",
        F.col("year").cast("int"),
        F.col("month_number").cast("int"),
        F.col("shootings").cast("long"),
        *PANEL_COLUMNS[6:],
    )


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense series-by-month panel with lag, change and complete trailing-window features."""
    return build_feature_panel(counted_victims(spark, data_dir, "boro"))


def next_month_features(counted: DataFrame) -> DataFrame:
    """The model's predictors for the month after the last one with a row, one row per series.

    They only read earlier months, so that month's own counts don't matter.
    """
    counts = monthly_counts(counted, SERIES_KEYS)
    panel = materialize(add_calendar_keys(observed_month_panel(counts, SERIES_KEYS, further_months=1)))
    latest = panel.agg(F.max("month_date")).scalar()
    return drop_warmup(lag_features(panel, SERIES_KEYS).where(F.col("month_date") == latest))


def labelled_sets(spark: SparkSession, data_dir: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Labelled training and test rows of the feature panel.

    The panel (one row per series and month) is checkpointed once, so the
    cutoff, the threshold and both sets read it instead of rescanning events.
    """
    panel = materialize(feature_panel(spark, data_dir))
    return increase_model.split_and_label(panel, strict=strict)


def model_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-panel months before the last 24, labelled against the training 80th percentile."""
    train, _ = labelled_sets(spark, data_dir)
    return train.select(*PANEL_COLUMNS, "meaningful_increase")


def model_training_set_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows labelled yes only when the change exceeds the training 80th percentile."""
    train, _ = labelled_sets(spark, data_dir, strict=True)
    return train.select("precinct", "boro", "month_date", "monthly_change", "meaningful_increase")


def model_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 24 feature-panel months, labelled with the training threshold."""
    _, test = labelled_sets(spark, data_dir)
    return test.select(*PANEL_COLUMNS, "meaningful_increase")


def outcome_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of yes and no labels among training rows."""
    return label_shares(labelled_sets(spark, data_dir)[0])


def label_shares(train: DataFrame) -> DataFrame:
    """Rows and percent of each label of ``train``."""
    counts = train.groupBy("meaningful_increase").agg(F.count(F.lit(1)).alias("n"))
    total = train.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("percent", F.col("n") * 100.0 / total)


def increase_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80th-percentile change threshold over the whole change panel and over training rows."""
    from beatwise.plans.exploration import change_panel, exploration_threshold

    whole = exploration_threshold(change_panel(spark, data_dir)).select(
        F.lit("exploration").alias("scope"), "threshold", "rows"
    )
    train, _ = labelled_sets(spark, data_dir)
    training = train.agg(
        F.percentile(F.col("monthly_change"), increase_model.INCREASE_QUANTILE).alias("threshold"),
        F.count(F.lit(1)).alias("rows"),
    ).select(F.lit("training").alias("scope"), "threshold", "rows")
    return whole.unionByName(training)


def predictor_statistics(rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Mean, sample sd and constant flag over ``rows`` of every predictor, indicators included.

    Indicators cover every level of precinct, borough and month number seen
    anywhere in ``panel``, plus ``unknown``; their statistics follow from the
    level counts, so no indicator column is ever materialised.  A mean of no
    rows and an sd of fewer than two are NULL.
    """
    rows = increase_model.with_nominal_text(rows)
    n = rows.agg(F.count(F.lit(1)).cast("double")).scalar()
    names = increase_model.NOMINAL_PREDICTORS

    numeric = rows.agg(
        *[
            F.struct(
                F.lit(c).alias("predictor"),
                F.avg(c).cast("double").alias("mean"),
                F.stddev_samp(c).cast("double").alias("sd"),
                (F.min(c) == F.max(c)).alias("zero_variance"),
            ).alias(c)
            for c in increase_model.NUMERIC_PREDICTORS
        ]
    ).select(F.inline(F.array(*increase_model.NUMERIC_PREDICTORS)))

    def levels_of(df: DataFrame) -> DataFrame:
        levels = [F.struct(F.lit(c).alias("variable"), F.col(f"{c}_level").alias("level")) for c in names]
        return df.select(F.inline(F.array(*levels)))

    unknown = [F.struct(F.lit(c).alias("variable"), F.lit(increase_model.UNKNOWN_LEVEL).alias("level")) for c in names]
    all_levels = levels_of(increase_model.with_nominal_text(panel)).unionByName(
        panel.sparkSession.range(1).select(F.inline(F.array(*unknown)))
    ).distinct()
    level_counts = levels_of(rows).groupBy("variable", "level").agg(F.count(F.lit(1)).alias("c"))
    c = F.coalesce(F.col("c"), F.lit(0)).cast("double")
    indicators = all_levels.join(level_counts, ["variable", "level"], "left").select(
        F.concat_ws("_", "variable", "level").alias("predictor"),
        (c / F.nullif(n, F.lit(0.0))).alias("mean"),
        F.sqrt(c * (n - c) / F.nullif(n * (n - 1), F.lit(0.0))).alias("sd"),
        ((c == 0) | (c == n)).alias("zero_variance"),
    )
    return numeric.unionByName(indicators)


def feature_scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean, sample sd and constant flag of every predictor, indicators included."""
    panel = materialize(feature_panel(spark, data_dir))
    train, _ = increase_model.split_and_label(panel)
    return predictor_statistics(train, panel)


def feature_panel_drift(spark: SparkSession, data_dir: str, max_shift: float = 0.25) -> DataFrame:
    """Every predictor's mean and sd in training and held-out months, flagged where the mean has drifted.

    ``mean_shift`` counts training standard deviations; it is NULL for
    predictors that are constant in training.
    """
    panel = materialize(feature_panel(spark, data_dir))
    train, test = increase_model.split_and_label(panel)
    sides = [
        predictor_statistics(rows, panel).select(
            "predictor", F.col("mean").alias(f"{side}_mean"), F.col("sd").alias(f"{side}_sd")
        )
        for side, rows in (("training", train), ("heldout", test))
    ]
    shift = (F.col("heldout_mean") - F.col("training_mean")) / F.nullif(F.col("training_sd"), F.lit(0.0))
    return sides[0].join(sides[1], "predictor").withColumn("mean_shift", rounded(shift)).withColumn(
        "drifted", F.abs("mean_shift") > max_shift
    )


PREDICTION_COLUMNS = [
    "precinct",
    "boro",
    "month_date",
    "meaningful_increase",
    "pred_class",
    "pred_no",
    "pred_yes",
]


def held_out_scores(
    spark: SparkSession, data_dir: str, model: PipelineModel | None = None, save_to: str | None = None
) -> DataFrame:
    """The held-out months scored by ``model``, or else by one fitted now and saved to ``save_to`` if given."""
    train, test = labelled_sets(spark, data_dir)
    model = model or increase_model.fit_increase_model(train, save_to)
    return materialize(increase_model.score(model, test).select(*PREDICTION_COLUMNS))


def predict_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic increase model on training months and score every test month.

    The fitted pipeline (encoders and model) is saved below the shared
    checkpoint folder.  Loaded with ``PipelineModel.load``, it serves the
    evaluation jobs below, which otherwise fit their own.
    """
    return held_out_scores(spark, data_dir, save_to=job_folder(spark, "increase_model"))


NEXT_MONTH_OUTPUT = [
    "precinct",
    "boro",
    "month_date",
    "previous_month_shootings",
    "previous_month_change",
    "rolling_3_month_average",
    "rolling_6_month_average",
    "rolling_3_month_sd",
    "pred_yes",
    "pred_class",
]


def predict_next_month(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the first month after the data with the increase model saved at ``model_path``.

    Nothing is fitted again, so a month's scores stay the same once its counts
    arrive.  Without a path, the model that :func:`predict_increases` fits is
    saved first.
    """
    if model_path is None:
        model_path = job_folder(spark, "increase_model")
        increase_model.fit_increase_model(labelled_sets(spark, data_dir)[0], model_path)
    rows = next_month_features(counted_victims(spark, data_dir, "boro"))
    return increase_model.score(PipelineModel.load(model_path), rows).select(*NEXT_MONTH_OUTPUT)


def evaluate_increase_model(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC of the increase model on the test months."""
    scored = held_out_scores(spark, data_dir, model)
    return evaluation.metric_table(scored, "meaningful_increase", "pred_class", "pred_yes")


def increase_model_roc(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Exact ROC curve points of the increase model on the test months."""
    return evaluation.roc_curve(held_out_scores(spark, data_dir, model), "meaningful_increase", "pred_yes")


def calibration_table(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Predicted probabilities of the test months by decile, against the observed rate of increases."""
    return evaluation.calibration(held_out_scores(spark, data_dir, model), "meaningful_increase", "pred_yes")


def borough_increase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increase model fitted on boroughs beside that on precincts, to see whether coarser series predict better.

    Each model is measured on its own held-out months; ``yes_share`` tells how
    many of them are increases.  The borough model is saved.
    """
    counted = counted_victims(spark, data_dir, "boro")
    nominal = [c for c in increase_model.NOMINAL_PREDICTORS if c != "precinct"]
    sides = {"borough": (["boro"], nominal), "precinct": (SERIES_KEYS, increase_model.NOMINAL_PREDICTORS)}
    tables = []
    for side, (keys, predictors) in sides.items():
        train, test = increase_model.split_and_label(materialize(build_feature_panel(counted, keys)))
        model = increase_model.fit_increase_model(train, job_folder(spark, f"{side}_increase_model"), predictors)
        scored = materialize(increase_model.score(model, test, predictors).select(increase_model.OUTCOME, "pred_class", "pred_yes"))
        metrics = evaluation.metric_table(scored, increase_model.OUTCOME, "pred_class", "pred_yes").select("metric", "estimate")
        share = scored.agg(F.lit("yes_share").alias("metric"), F.avg((F.col(increase_model.OUTCOME) == "yes").cast("int")).alias("estimate"))
        tables.append(metrics.unionByName(share).withColumnRenamed("estimate", f"{side}_estimate"))
    return tables[0].join(tables[1], "metric")


def select_increase_model(spark: SparkSession, data_dir: str, periods: int = 4, months: int = increase_model.TEST_MONTHS) -> DataFrame:
    """Test the logistic model and a random forest on several past periods and keep the better one.

    Each period is scored by models that know only the months before it.  The
    kind with the higher mean ROC AUC is fitted again on all months and saved.
    """
    panel = materialize(feature_panel(spark, data_dir))
    span = panel.agg(F.min("month_date").alias("first"), F.max("month_date").alias("last")).first()
    kinds = {"logistic": increase_model.logistic_classifier, "nonlinear": increase_model.forest_classifier}
    rows = []
    for period in range(1, periods + 1):
        known = panel.where(F.col("month_date") <= F.add_months(F.lit(span["last"]), -months * (period - 1)))
        train, test = increase_model.split_and_label(known, months)
        if span["first"] is None or train.isEmpty():
            break
        sizes = test.agg(F.min("month_date"), F.count(F.lit(1)), F.count_if(F.col(increase_model.OUTCOME) == "yes")).first()
        found = [period, *sizes]
        for classifier in kinds.values():
            scored = increase_model.score(increase_model.fit_increase_model(train, classifier=classifier()), test)
            scored = materialize(scored.select(increase_model.OUTCOME, "pred_yes"))
            auc = evaluation.roc_auc_value(scored, increase_model.OUTCOME, "pred_yes")
            found.append(spark.range(1).select(auc).first()[0])
        rows.append(found)
    comparable = [r[4:] for r in rows if None not in r[4:]]
    chosen = "nonlinear" if sum(b - a for a, b in comparable) > 0 else "logistic"
    if rows:
        labelled = increase_model.label_increase(panel, increase_model.training_threshold(panel))
        increase_model.fit_increase_model(labelled, job_folder(spark, "selected_model"), classifier=kinds[chosen]())
    schema = "period int, first_month date, rows long, yes_rows long, logistic_auc double, nonlinear_auc double, chosen string"
    return spark.createDataFrame([(*r, chosen) for r in rows], schema)


def fit_increase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted coefficients of the logistic increase model: ``term`` and ``estimate``.

    Coefficients of collinear indicators are not unique (any split between a
    precinct and its borough gives the same probabilities); they are
    reported as the fit found them.
    """
    train, _ = labelled_sets(spark, data_dir)
    rows = increase_model.coefficient_table(increase_model.fit_increase_model(train))
    return spark.createDataFrame(rows, "term string, estimate double")


def heuristic_scores(test: DataFrame) -> DataFrame:
    """A fixed trend score on labelled rows: z = sum of the six previous counts - 6 x previous count,
    score = 0.5 + z / (2 (|z| + 60)), predicted yes when score >= 0.5."""
    z = F.round(F.col("rolling_6_month_average") * 6).cast("long") - 6 * F.col("previous_month_shootings")
    s = 0.5 + z / (2 * (F.abs(z) + 60))
    return test.withColumns({"score": s}).withColumn(
        "pred_class", F.when(F.col("score") >= 0.5, F.lit("yes")).otherwise(F.lit("no"))
    )


def heuristic_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics of the fixed trend score on the model test months."""
    _, test = labelled_sets(spark, data_dir)
    scored = materialize(heuristic_scores(test))
    return evaluation.metric_table(
        scored, "meaningful_increase", "pred_class", "score", with_counts=True
    )


def heuristic_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of the fixed trend score on the model test months."""
    _, test = labelled_sets(spark, data_dir)
    return evaluation.roc_curve(materialize(heuristic_scores(test)), "meaningful_increase", "score")


def approx_heuristic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the fixed trend score from 10,000 score bins, with exact class totals."""
    _, test = labelled_sets(spark, data_dir)
    return evaluation.binned_roc_auc(heuristic_scores(test), "meaningful_increase", "score")


# Reference SQL (DuckDB) stating what each job returns, used by the tests.
_PANEL_CTES = """
    , rows AS (SELECT precinct, boro, CAST(date_trunc('month', occur_date) AS DATE) AS m
               FROM counted WHERE boro IS NOT NULL),
    series AS (SELECT DISTINCT precinct, boro FROM rows),
    months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month_date FROM rows),
    c AS (SELECT precinct, boro, m, count(*) AS n FROM rows GROUP BY ALL),
    dense AS (
      SELECT s.precinct, s.boro, mo.month_date, coalesce(c.n, 0) AS shootings
      FROM series s CROSS JOIN months mo
      LEFT JOIN c ON c.precinct = s.precinct AND c.boro = s.boro AND c.m = mo.month_date
    ),
    f AS (
      SELECT *, lag(shootings, 1) OVER w AS prev, lag(shootings, 2) OVER w AS prev2,
             CASE WHEN count(shootings) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
                  THEN avg(shootings) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS r3,
             CASE WHEN count(shootings) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6
                  THEN avg(shootings) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS r6,
             CASE WHEN count(shootings) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
                  THEN stddev_samp(shootings) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS sd3
      FROM dense WINDOW w AS (PARTITION BY precinct, boro ORDER BY month_date)
    ),
    panel AS (
      SELECT precinct, boro, month_date, CAST(year(month_date) AS INT) AS year,
             CAST(month(month_date) AS INT) AS month_number, shootings,
             prev AS previous_month_shootings, prev - prev2 AS previous_month_change,
             shootings - prev AS monthly_change, r3 AS rolling_3_month_average,
             r6 AS rolling_6_month_average, sd3 AS rolling_3_month_sd
      FROM f
      WHERE prev IS NOT NULL AND prev2 IS NOT NULL AND r3 IS NOT NULL AND r6 IS NOT NULL AND sd3 IS NOT NULL
    ),
    cut AS (SELECT CAST(max(month_date) - INTERVAL 23 MONTH AS DATE) AS cutoff FROM panel),
    train AS (SELECT * FROM panel WHERE month_date < (SELECT cutoff FROM cut)),
    test AS (SELECT * FROM panel WHERE month_date >= (SELECT cutoff FROM cut)),
    threshold AS (SELECT quantile_cont(monthly_change, 0.8) AS t FROM train),
    train_labelled AS (
      SELECT *, CASE WHEN round(monthly_change, 9) >= round((SELECT t FROM threshold), 9) THEN 'yes' ELSE 'no' END
        AS meaningful_increase FROM train
    ),
    test_labelled AS (
      SELECT *, CASE WHEN round(monthly_change, 9) >= round((SELECT t FROM threshold), 9) THEN 'yes' ELSE 'no' END
        AS meaningful_increase FROM test
    ),
    scored AS (
      SELECT meaningful_increase,
             0.5 + z / (2.0 * (abs(z) + 60)) AS score
      FROM (SELECT meaningful_increase,
                   CAST(round(rolling_6_month_average * 6) AS BIGINT) - 6 * previous_month_shootings AS z
            FROM test_labelled)
    )
"""
FEATURE_PANEL_SQL = with_clean(_PANEL_CTES + "SELECT * FROM panel")
TRAINING_ROWS_SQL = with_clean(_PANEL_CTES + "SELECT * FROM train_labelled")
TRAINING_ROWS_STRICT_SQL = with_clean(
    _PANEL_CTES
    + """
    SELECT precinct, boro, month_date, monthly_change,
           CASE WHEN round(monthly_change, 9) > round((SELECT t FROM threshold), 9) THEN 'yes' ELSE 'no' END
             AS meaningful_increase
    FROM train
    """
)
TEST_ROWS_SQL = with_clean(_PANEL_CTES + "SELECT * FROM test_labelled")
LABEL_SHARES_SQL = with_clean(
    _PANEL_CTES
    + """
    SELECT meaningful_increase, count(*) AS n, count(*) * 100.0 / (SELECT count(*) FROM train) AS percent
    FROM train_labelled GROUP BY meaningful_increase
    """
)
TREND_SCORE_METRICS_SQL = with_clean(
    _PANEL_CTES
    + """
    , cm AS (
      SELECT count(*) FILTER (WHERE meaningful_increase = 'yes' AND score >= 0.5) AS tp,
             count(*) FILTER (WHERE meaningful_increase = 'no' AND score >= 0.5) AS fp,
             count(*) FILTER (WHERE meaningful_increase = 'yes' AND score < 0.5) AS fn,
             count(*) FILTER (WHERE meaningful_increase = 'no' AND score < 0.5) AS tn
      FROM scored
    ),
    by_score AS (
      SELECT score, count(*) FILTER (WHERE meaningful_increase = 'yes') AS pos,
             count(*) FILTER (WHERE meaningful_increase = 'no') AS neg
      FROM scored GROUP BY score
    ),
    auc AS (
      SELECT sum(pos * (coalesce(neg_below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) AS v
      FROM (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
            FROM by_score)
    ),
    m AS (
      SELECT tp, fp, fn, tn,
             (tp + tn) / (tp + fp + fn + tn) AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
             (SELECT v FROM auc) AS roc_auc
      FROM cm
    )
    SELECT 'true_positive' AS metric, 'True positives' AS metric_name, CAST(tp AS DOUBLE) AS estimate FROM m
    UNION ALL SELECT 'false_positive', 'False positives', fp FROM m
    UNION ALL SELECT 'false_negative', 'False negatives', fn FROM m
    UNION ALL SELECT 'true_negative', 'True negatives', tn FROM m
    UNION ALL SELECT 'accuracy', 'Accuracy', accuracy FROM m
    UNION ALL SELECT 'precision', 'Precision', precision FROM m
    UNION ALL SELECT 'recall', 'Recall', recall FROM m
    UNION ALL SELECT 'f_meas', 'F1 score',
      CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END FROM m
    UNION ALL SELECT 'roc_auc', 'ROC AUC', roc_auc FROM m
    """
)
TREND_SCORE_ROC_SQL = with_clean(
    _PANEL_CTES
    + """
    , totals AS (SELECT count(*) FILTER (WHERE meaningful_increase = 'yes') AS p,
                        count(*) FILTER (WHERE meaningful_increase = 'no') AS n FROM scored),
    thresholds AS (SELECT DISTINCT score AS threshold FROM scored)
    SELECT t.threshold,
           CASE WHEN n > 0 THEN (SELECT count(*) FROM scored s WHERE s.meaningful_increase = 'no'
                                   AND s.score < t.threshold) / n END AS specificity,
           CASE WHEN p > 0 THEN (SELECT count(*) FROM scored s WHERE s.meaningful_increase = 'yes'
                                   AND s.score >= t.threshold) / p END AS sensitivity
    FROM thresholds t, totals
    UNION ALL SELECT '-infinity'::DOUBLE, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 1.0 END FROM totals
    UNION ALL SELECT 'infinity'::DOUBLE, CASE WHEN n > 0 THEN 1.0 END, CASE WHEN p > 0 THEN 0.0 END FROM totals
    """
)
