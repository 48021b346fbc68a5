"""Exact and approximate percentiles.

Exact percentiles interpolate linearly between order statistics (sorted
x1..xn, h = (n-1)p, value x(floor h + 1) + (h - floor h)(next - that)),
Hyndman and Fan type 7.

Two exact strategies:

* :func:`exact_percentiles` uses Spark's ``percentile`` aggregate, which
  keeps a value-to-count map merged across partitions.  Its memory grows
  with the number of *distinct* values, so it suits integer changes, counts,
  day numbers and per-entity averages.
* :func:`bracketed_percentiles` suits continuous values (delays) of very
  large groups: a sketch (``percentile_approx``) brackets each wanted rank,
  only the rows inside the bracket are sorted, and the exact order
  statistics are read off with the rows below the bracket as offset.  No
  task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(value: Column, probs: Sequence[float]) -> Column:
    """Aggregate expression: array of exact type-7 percentiles of ``value``."""
    return F.percentile(value, [float(p) for p in probs])


def exact_percentile(value: Column, prob: float) -> Column:
    """Aggregate expression: one exact type-7 percentile of ``value``."""
    return F.percentile(value, float(prob))


def percentile_table(
    df: DataFrame, value: str, probs: Sequence[float], labels: Sequence, label_name: str = "percentile",
    label_type: str = "int",
) -> DataFrame:
    """Long form: one row per wanted percentile with its exact value, over non-null ``value``."""
    pairs = F.arrays_zip(
        F.array(*[F.lit(x).cast(label_type) for x in labels]).alias("label"),
        exact_percentiles(F.col(value), probs).alias("value"),
    )
    return (
        df.where(F.col(value).isNotNull())
        .agg(pairs.alias("pairs"))
        .select(F.inline("pairs"))
        .select(F.col("label").alias(label_name), F.col("value").cast("double").alias("value"))
    )


def approx_percentile_table(
    df: DataFrame, value: str, probs: Sequence[float], labels: Sequence, label_type: str = "int",
    accuracy: int = 100_000,
) -> DataFrame:
    """Like :func:`percentile_table` but from a bounded-memory sketch.

    ``percentile_approx`` returns an actual value whose rank lies within
    ``n / accuracy`` of the wanted rank; memory is ``O(accuracy)`` per group
    regardless of the row count.
    """
    pairs = F.arrays_zip(
        F.array(*[F.lit(x).cast(label_type) for x in labels]).alias("label"),
        F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy).alias("value"),
    )
    return (
        df.where(F.col(value).isNotNull())
        .agg(pairs.alias("pairs"))
        .select(F.inline("pairs"))
        .select(F.col("label").alias("percentile"), F.col("value").cast("double").alias("value"))
    )


def bracketed_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact type-7 percentiles per group of ``keys`` without holding a group in one task.

    Returns ``keys``, ``p`` and ``value`` (one row per group and wanted ``p``)
    over non-null values.  The sketch's guaranteed rank error is ``n /
    accuracy`` and brackets are three times as wide, so only a group of fewer
    than ``accuracy`` rows can have a bracket that misses the wanted ranks.
    Such a small group is ranked as a whole, which keeps every result exact.
    """
    keys = list(keys)
    whole = not keys
    if whole:
        # One group: a constant key; the per-group tables then hold len(probs)
        # rows, a proven bound, and are broadcast below.
        df = df.withColumn("_group", F.lit(0))
        keys = ["_group"]
    rows = df.select(*keys, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    small = F.broadcast if whole else (lambda t: t)
    margin = 3.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]

    sketch = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", lows, accuracy).alias("lows"),
        F.percentile_approx("v", highs, accuracy).alias("highs"),
    )
    wanted = sketch.select(
        *keys,
        "n",
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("i", "p"),
        "lows",
        "highs",
    ).select(
        *keys,
        "n",
        "p",
        F.col("lows")[F.col("i")].alias("lo_v"),
        F.col("highs")[F.col("i")].alias("hi_v"),
        (F.floor((F.col("n") - 1) * F.col("p")) + 1).cast("long").alias("r1"),
        ((F.col("n") - 1) * F.col("p") - F.floor((F.col("n") - 1) * F.col("p"))).alias("frac"),
    ).withColumn("r2", F.least(F.col("r1") + 1, F.col("n")))

    # Rows strictly below and inside each bracket, per group and p.
    joined = rows.join(small(wanted), keys)
    counted = joined.groupBy(*keys, "p").agg(
        F.count_if(F.col("v") < F.col("lo_v")).alias("below"),
        F.count_if((F.col("v") >= F.col("lo_v")) & (F.col("v") <= F.col("hi_v"))).alias("inside"),
    )
    brackets = wanted.join(counted, [*keys, "p"]).withColumn(
        "ok",
        (F.col("below") < F.col("r1")) & (F.col("below") + F.col("inside") >= F.col("r2")),
    ).select(
        *keys,
        "p",
        "r1",
        "r2",
        "frac",
        F.when(F.col("ok"), F.col("lo_v")).alias("lo_v"),
        F.when(F.col("ok"), F.col("hi_v")).alias("hi_v"),
        F.when(F.col("ok"), F.col("below")).otherwise(F.lit(0)).alias("below"),
    )

    # Equal values are merged before the shuffle, so heavy ties cost one row each.
    cand = (
        rows.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("times"))
        .join(small(brackets), keys)
        .where(F.col("lo_v").isNull() | ((F.col("v") >= F.col("lo_v")) & (F.col("v") <= F.col("hi_v"))))
    )
    w = Window.partitionBy(*keys, "p").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = cand.withColumn("last", F.sum("times").over(w) + F.col("below"))
    holds = lambda rank: (F.col("last") >= F.col(rank)) & (F.col("last") - F.col("times") < F.col(rank))
    result = ranked.where(holds("r1") | holds("r2")).groupBy(*keys, "p").agg(
        ((1 - F.first("frac")) * F.min("v") + F.first("frac") * F.max("v")).alias("value")
    )
    return result.drop("_group") if whole else result
