"""Classifier evaluation over any scored table: confusion counts, metrics, exact ROC and AUC.

The positive class is a parameter (default ``yes``).  Counts come from one
aggregate of ``count_if``; a zero denominator gives NULL.  ROC and AUC first
group rows by distinct score (partial aggregation, so the rows themselves
never move), then accumulate class totals over the ordered distinct scores;
ties at one score earn half credit.  The distinct-score table is as large as
the number of distinct scores, not the number of rows, and its running
totals are computed range-partitioned (:func:`beatwise.operators.quality.running_sums`),
so no step gathers the scores into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.labels import rounded
from beatwise.operators.quality import running_sums

# Metric keys and the display names reported beside them.
METRIC_NAMES = {
    "true_positive": "True positives",
    "false_positive": "False positives",
    "false_negative": "False negatives",
    "true_negative": "True negatives",
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f_meas": "F1 score",
    "roc_auc": "ROC AUC",
}


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den)


def confusion_counts(df: DataFrame, truth: str, estimate: str, positive: str = "yes") -> DataFrame:
    """One row: ``tp``, ``fp``, ``fn``, ``tn`` counted over rows with a truth and an estimate."""
    t = F.col(truth) == positive
    e = F.col(estimate) == positive
    return df.agg(
        F.count_if(t & e).cast("long").alias("tp"),
        F.count_if(~t & e).cast("long").alias("fp"),
        F.count_if(t & ~e).cast("long").alias("fn"),
        F.count_if(~t & ~e).cast("long").alias("tn"),
    )


def confusion_matrix(df: DataFrame, truth: str, estimate: str, positive: str = "yes", negative: str = "no") -> DataFrame:
    """One row for each pair of ``truth`` and ``estimate`` with its number of rows ``n``, also if that is 0."""
    pairs = [(positive, positive, "tp"), (negative, positive, "fp"), (positive, negative, "fn"), (negative, negative, "tn")]
    rows = [F.struct(F.lit(t).alias(truth), F.lit(e).alias(estimate), F.col(n).alias("n")) for t, e, n in pairs]
    return confusion_counts(df, truth, estimate, positive).select(F.inline(F.array(*rows)))


def score_classes(df: DataFrame, truth: str, score: str, positive: str = "yes") -> DataFrame:
    """Positive and negative row counts per distinct score."""
    t = F.col(truth) == positive
    return (
        df.where(F.col(truth).isNotNull() & F.col(score).isNotNull())
        .groupBy(F.col(score).cast("double").alias("score"))
        .agg(F.count_if(t).cast("long").alias("pos"), F.count_if(~t).cast("long").alias("neg"))
    )


def roc_auc_value(df: DataFrame, truth: str, score: str, positive: str = "yes") -> Column:
    """Scalar subquery: P(random positive scores above random negative), ties half."""
    by_score = score_classes(df, truth, score, positive)
    pairs = running_sums(by_score, "score", {"neg_below": "neg"}, inclusive=False)
    return pairs.agg(
        _ratio(
            F.sum(F.col("pos") * F.col("neg_below") + 0.5 * F.col("pos") * F.col("neg")),
            F.sum("pos") * F.sum("neg"),
        )
    ).scalar()


def binned_roc_auc(df: DataFrame, truth: str, score: str, positive: str = "yes", bins: int = 10_000) -> DataFrame:
    """AUC from a fixed number of equal-width score bins over [0, 1], with exact class totals.

    Rows within one bin count as ties, so the error is at most half the share
    of positive-negative pairs that share a bin.  The binned table has at
    most ``bins + 1`` rows whatever the data size.
    """
    t = F.col(truth) == positive
    rows = df.where(F.col(truth).isNotNull() & F.col(score).isNotNull())
    binned = rows.groupBy(
        F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins)).alias("bin")
    ).agg(F.count_if(t).cast("long").alias("pos"), F.count_if(~t).cast("long").alias("neg"))
    below = F.coalesce(
        F.sum("neg").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return binned.withColumn("neg_below", below).agg(
        _ratio(
            F.sum(F.col("pos") * F.col("neg_below") + 0.5 * F.col("pos") * F.col("neg")),
            F.sum("pos") * F.sum("neg"),
        ).alias("roc_auc"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
    )


def roc_curve(df: DataFrame, truth: str, score: str, positive: str = "yes") -> DataFrame:
    """Exact ROC points: one per distinct score t (positive when score >= t), plus -Inf and +Inf."""
    by_score = score_classes(df, truth, score, positive)
    totals = by_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    p_all = totals.select("P").scalar()
    n_all = totals.select("N").scalar()
    points = running_sums(by_score, "score", {"tp": "pos", "fp": "neg"}, descending=True).select(
        F.col("score").alias("threshold"),
        _ratio(n_all - F.col("fp"), n_all).alias("specificity"),
        _ratio(F.col("tp"), p_all).alias("sensitivity"),
    )
    ends = by_score.sparkSession.range(1).select(
        F.explode(
            F.array(
                F.struct(
                    F.lit(float("-inf")).alias("threshold"),
                    _ratio(F.lit(0), n_all).alias("specificity"),
                    _ratio(p_all, p_all).alias("sensitivity"),
                ),
                F.struct(
                    F.lit(float("inf")).alias("threshold"),
                    _ratio(n_all, n_all).alias("specificity"),
                    _ratio(F.lit(0), p_all).alias("sensitivity"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    return points.unionByName(ends)


def calibration(df: DataFrame, truth: str, score: str) -> DataFrame:
    """One row per decile of ``score``: its range and mean, and the share of rows whose ``truth`` is yes.

    ``df`` is read twice.  Equal scores share a decile, so some deciles may
    have no row.
    """
    cuts = df.agg(F.percentile(F.col(score), [i / 10 for i in range(1, 10)])).scalar()
    decile = sum(((rounded(cuts[i]) <= rounded(F.col(score))).cast("int") for i in range(9)), F.lit(1))
    return df.groupBy(decile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(score).alias("min_predicted"),
        F.avg(score).alias("mean_predicted"),
        F.max(score).alias("max_predicted"),
        F.avg((F.col(truth) == "yes").cast("int")).alias("observed_rate"),
    )


def metric_table(
    df: DataFrame,
    truth: str,
    estimate: str,
    score: str,
    positive: str = "yes",
    with_counts: bool = False,
) -> DataFrame:
    """Long table ``metric``, ``metric_name``, ``estimate``: accuracy, precision, recall, F1, ROC AUC.

    With ``with_counts`` the four confusion counts come first.
    """
    cm = confusion_counts(df, truth, estimate, positive)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    values = {
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
        "precision": precision,
        "recall": recall,
        "f_meas": F.when(precision + recall != 0, 2 * precision * recall / (precision + recall)),
        "roc_auc": roc_auc_value(df, truth, score, positive),
    }
    if with_counts:
        values = {
            "true_positive": tp.cast("double"),
            "false_positive": fp.cast("double"),
            "false_negative": fn.cast("double"),
            "true_negative": tn.cast("double"),
            **values,
        }
    rows = [
        F.struct(
            F.lit(k).alias("metric"),
            F.lit(METRIC_NAMES[k]).alias("metric_name"),
            v.cast("double").alias("estimate"),
        )
        for k, v in values.items()
    ]
    return cm.select(F.inline(F.array(*rows)))
