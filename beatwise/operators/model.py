"""The meaningful-increase model: labels, feature encoding, logistic fit and scoring.

Preprocessing and estimator form one MLlib ``Pipeline`` so the fitted
``PipelineModel`` carries its encoders and can be saved and reused to score
new months.  Nominal predictors get a missing level ``unknown`` and one
indicator per level; the logistic regression is unpenalised and unweighted,
fitted with L-BFGS, which handles the collinear indicators (precinct
determines borough) without failing: the fitted probabilities are unique
even when coefficients are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.functions.labels import rounded

NOMINAL_PREDICTORS = ["precinct", "boro", "month_number"]
NUMERIC_PREDICTORS = [
    "year",
    "previous_month_shootings",
    "previous_month_change",
    "rolling_3_month_average",
    "rolling_6_month_average",
    "rolling_3_month_sd",
]
UNKNOWN_LEVEL = "unknown"
OUTCOME = "meaningful_increase"
TEST_MONTHS = 24
INCREASE_QUANTILE = 0.8


def test_cutoff(panel: DataFrame, months: int = TEST_MONTHS) -> Column:
    """Scalar subquery: first month of the test period, the latest month minus ``months - 1``."""
    return panel.agg(F.add_months(F.max("month_date"), -(months - 1))).scalar()


def training_threshold(train: DataFrame, p: float = INCREASE_QUANTILE) -> Column:
    """Scalar subquery: exact ``p`` percentile of training ``monthly_change`` (all signs)."""
    return train.agg(F.percentile(F.col("monthly_change"), p)).scalar()


def label_increase(df: DataFrame, threshold: Column, strict: bool = False) -> DataFrame:
    """Add ``meaningful_increase``: yes when change reaches (or with ``strict`` exceeds) the threshold."""
    change, cut = rounded(F.col("monthly_change")), rounded(threshold)
    hit = change > cut if strict else change >= cut
    return df.withColumn(OUTCOME, F.when(hit, F.lit("yes")).when(~hit, F.lit("no")))


def split_and_label(
    panel: DataFrame, months: int = TEST_MONTHS, p: float = INCREASE_QUANTILE, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Training rows (before the last ``months``) and test rows, both labelled with the training threshold."""
    cut = test_cutoff(panel, months)
    train = panel.where(F.col("month_date") < cut)
    test = panel.where(F.col("month_date") >= cut)
    threshold = training_threshold(train, p)
    return label_increase(train, threshold, strict), label_increase(test, threshold, strict)


def with_nominal_text(df: DataFrame, nominal: Sequence[str] = NOMINAL_PREDICTORS) -> DataFrame:
    """Nominal predictors as text, missing values as the level ``unknown``."""
    return df.withColumns(
        {f"{c}_level": F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN_LEVEL)) for c in nominal}
    )


def logistic_classifier(max_iter: int = 2000, tol: float = 1e-10) -> LogisticRegression:
    return LogisticRegression(family="binomial", regParam=0.0, standardization=True, maxIter=max_iter, tol=tol)


def forest_classifier(trees: int = 60, depth: int = 7) -> RandomForestClassifier:
    """A model that can follow thresholds and interactions of the predictors."""
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=1)


def increase_pipeline(
    nominal: Sequence[str] = NOMINAL_PREDICTORS,
    numeric: Sequence[str] = NUMERIC_PREDICTORS,
    classifier: Estimator | None = None,
) -> Pipeline:
    """Indexers, one-hot encoders, assembler and ``classifier``, by default an unpenalised logistic regression.

    Indexers keep unseen levels in an extra slot that the encoder drops, so
    a level never seen in training contributes nothing, as a constant
    column would.
    """
    stages = []
    encoded = []
    for c in nominal:
        stages.append(
            StringIndexer(
                inputCol=f"{c}_level",
                outputCol=f"{c}_index",
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            )
        )
        stages.append(
            OneHotEncoder(
                inputCol=f"{c}_index", outputCol=f"{c}_vector", dropLast=True, handleInvalid="keep"
            )
        )
        encoded.append(f"{c}_vector")
    stages.append(VectorAssembler(inputCols=[*encoded, *numeric], outputCol="features"))
    stages.append(classifier or logistic_classifier())
    return Pipeline(stages=stages)


def model_input(df: DataFrame, nominal: Sequence[str] = NOMINAL_PREDICTORS) -> DataFrame:
    """Rows ready for the pipeline: nominal levels as text and a 0/1 ``label``."""
    return with_nominal_text(df, nominal).withColumn(
        "label", F.when(F.col(OUTCOME) == "yes", 1.0).otherwise(0.0)
    )


def fit_increase_model(
    train: DataFrame,
    model_path: str | None = None,
    nominal: Sequence[str] = NOMINAL_PREDICTORS,
    classifier: Estimator | None = None,
) -> PipelineModel:
    """Fit the pipeline once on labelled training rows; optionally save it to ``model_path``."""
    rows = model_input(train, nominal).persist()
    try:
        model = increase_pipeline(nominal, classifier=classifier).fit(rows)
    finally:
        rows.unpersist()
    regression = model.stages[-1]
    if isinstance(regression, LogisticRegressionModel) and regression.summary.totalIterations >= regression.getMaxIter():
        raise RuntimeError(f"the fit has not converged after {regression.getMaxIter()} iterations")
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score(model: PipelineModel, df: DataFrame, nominal: Sequence[str] = NOMINAL_PREDICTORS) -> DataFrame:
    """Add ``pred_yes``, ``pred_no`` and ``pred_class`` (yes when ``pred_yes`` >= 0.5)."""
    scored = model.transform(with_nominal_text(df, nominal))
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumns({"pred_yes": p, "pred_no": 1 - p}).withColumn(
        "pred_class", F.when(F.col("pred_yes") >= 0.5, F.lit("yes")).otherwise(F.lit("no"))
    )


def coefficient_table(model: PipelineModel, nominal: Sequence[str] = NOMINAL_PREDICTORS,
                      numeric: Sequence[str] = NUMERIC_PREDICTORS) -> list[tuple[str, float]]:
    """Intercept and one coefficient per encoded predictor, named ``variable_level`` or the column.

    Each nominal variable has a further slot, ``variable_(unseen)``, for
    levels that training rows don't have.
    """
    stages = model.stages
    names: list[str] = []
    for i, c in enumerate(nominal):
        labels = stages[2 * i].labels
        names.extend(f"{c}_{level}" for level in labels)
        names.append(f"{c}_(unseen)")
    names.extend(numeric)
    lr = stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    return [("(Intercept)", float(lr.intercept)), *zip(names, coefs, strict=True)]
