"""Records of two tables that describe the same thing although some field differs.

Only records that agree on all columns of a block are compared, and each pair once.
How much an agreement or a difference in a field tells is learnt from the data,
without known pairs: how often unrelated records agree follows from how often each
value occurs, and how often related ones do from the pairs themselves (expectation
and maximisation over the few distinct patterns of agreement).  An agreement on a
rare value range thus weighs more than one on a common one, and a missing value
says nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.sources.store import materialize, stored

ROUNDS = 200
LEAST, MOST = 1e-4, 1 - 1e-4


@dataclass
class FieldWeights:
    """The log odds that an agreement and a difference in each field add, and those that each block starts from."""

    agreement: dict[str, float]
    difference: dict[str, float]
    start: list[float]


def chance_agreement(left: DataFrame, right: DataFrame, fields: Sequence[str]) -> dict[str, float]:
    """For each field, how likely a record of ``left`` and one of ``right`` have the same value by chance."""

    def shares(df: DataFrame, name: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
        counts = df.select(F.inline(values)).where("value IS NOT NULL").groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
        totals = counts.groupBy("field").agg(F.sum("n").alias("total"))
        return counts.join(totals, "field").select("field", "value", (F.col("n") / F.col("total")).alias(name))

    both = shares(left, "a").join(shares(right, "b"), ["field", "value"]).groupBy("field").agg(F.sum(F.col("a") * F.col("b")).alias("u"))
    found = {r.field: r.u for r in both.collect()}
    return {f: min(max(found.get(f, 0.0), 1e-6), MOST) for f in fields}


def candidate_pairs(left: DataFrame, right: DataFrame, key: str, fields: Sequence[str], blocks: Sequence[Sequence[str]]) -> DataFrame:
    """``left_key``, ``right_key``, the number of the ``block`` and, per field, 1 for equal, 0 for different, null for unknown.

    A field of the pair's block is unknown too, as all pairs there agree on it.
    """
    a, b = left.alias("a"), right.alias("b")

    def same(columns: Sequence[str]) -> Column:
        return reduce(Column.__and__, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in columns])

    found = []
    for i, block in enumerate(blocks):
        pairs = a.join(b, same(block))
        for earlier in blocks[:i]:
            pairs = pairs.where(~F.coalesce(same(earlier), F.lit(False)))
        compared = [(F.lit(None) if f in block else F.col(f"a.{f}") == F.col(f"b.{f}")).cast("int").alias(f) for f in fields]
        found.append(pairs.select(F.col(f"a.{key}").alias("left_key"), F.col(f"b.{key}").alias("right_key"), F.lit(i).alias("block"), *compared))
    return reduce(DataFrame.unionByName, found)


def learn_weights(patterns: np.ndarray, counts: np.ndarray, block: np.ndarray, chance: np.ndarray, fields: Sequence[str]) -> FieldWeights:
    """Weights from the distinct ``patterns`` of agreement (1, 0, or -1 for unknown) and how many pairs have each."""
    related = np.full(len(fields), 0.9)
    share = np.full(int(block.max(initial=0)) + 1, 0.5)
    equal, different = (patterns == 1).astype(float), (patterns == 0).astype(float)
    for _ in range(ROUNDS):
        odds = np.log(share / (1 - share))[block] + equal @ np.log(related / chance) + different @ np.log((1 - related) / (1 - chance))
        weight = counts / (1 + np.exp(-np.clip(odds, -500, 500)))
        before = related
        known = weight @ (equal + different)
        related = np.where(known > 0, np.clip(weight @ equal / np.where(known > 0, known, 1), LEAST, MOST), related)
        total = np.bincount(block, counts, len(share))
        share = np.clip(np.bincount(block, weight, len(share)) / np.maximum(total, 1), LEAST, MOST)
        if np.abs(related - before).max(initial=0) < 1e-9:
            break
    return FieldWeights(
        dict(zip(fields, np.log(related / chance).tolist())),
        dict(zip(fields, np.log((1 - related) / (1 - chance)).tolist())),
        np.log(share / (1 - share)).tolist(),
    )


def link_records(
    left: DataFrame, right: DataFrame, key: str, fields: Sequence[str], blocks: Sequence[Sequence[str]], least: float = 0.5
) -> DataFrame:
    """Pairs of keys of which some records are the same with a ``probability`` of at least ``least``.

    Returns ``left_key``, ``right_key`` and the probability of the best pair of
    records.  Repeated records change nothing; ``key`` takes no part in the
    comparison.  Records that agree on no whole block aren't found.
    """
    columns = [key, *dict.fromkeys([*fields, *(c for block in blocks for c in block)])]
    # Both sides are read by every block and for the chance agreement, so they are worked out once.
    left, right = (stored(side.select(*columns).distinct(), "linkage") for side in (left, right))
    pairs = materialize(candidate_pairs(left, right, key, fields, blocks))
    seen = pairs.groupBy("block", *fields).count().collect()
    patterns = np.array([[-1 if r[f] is None else r[f] for f in fields] for r in seen]).reshape(len(seen), len(fields))
    chance = chance_agreement(left, right, fields)
    weights = learn_weights(
        patterns,
        np.array([r["count"] for r in seen], float),
        np.array([r["block"] for r in seen], int),
        np.array([chance[f] for f in fields]),
        fields,
    )
    start = F.array(*map(F.lit, weights.start))[F.col("block")]
    told = [F.when(F.col(f) == 1, weights.agreement[f]).when(F.col(f) == 0, weights.difference[f]).otherwise(0.0) for f in fields]
    odds = reduce(Column.__add__, told, start)
    scored = pairs.select("left_key", "right_key", (1 / (1 + F.exp(-odds))).alias("probability"))
    return scored.where(F.col("probability") >= least).groupBy("left_key", "right_key").agg(F.max("probability").alias("probability"))
