"""Linked records on made-up people: changed fields are forgiven, chance agreements aren't."""

from __future__ import annotations

import random

import numpy as np
import pytest

from beatwise.operators import linkage

FIELDS = ["name", "born", "city", "job", "pet"]
BLOCKS = [["name", "born"], ["born", "city"], ["name", "city"]]
SCHEMA = "id long, name string, born int, city string, job string, pet string"


def people(count: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    return [
        (i, f"n{draw.randrange(200)}", draw.randrange(1950, 2000), f"c{draw.randrange(40)}", f"j{draw.randrange(60)}", draw.choice(["cat", "dog", None]))
        for i in range(count)
    ]


def test_records_with_one_changed_field_are_linked(spark):
    draw, left = random.Random(5), people(1500, 1)
    right = []
    for row in left[:500]:
        row, at = list(row), draw.randrange(1, 6)
        row[at] = None if draw.random() < 0.5 else (1900 if at == 2 else "changed")
        right.append((row[0] + 10_000, *row[1:]))
    right += [(i + 20_000, *rest) for i, *rest in people(500, 2)]
    frames = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right * 2, SCHEMA)
    found = {(r.left_key, r.right_key) for r in linkage.link_records(*frames, "id", FIELDS, BLOCKS).collect()}
    true = {(i, i + 10_000) for i in range(500)}
    blocked = {(a, b) for a, b in true if sum(x == y and x is not None for x, y in zip(left[a][1:4], right[a][1:4])) >= 2}
    assert len(found & blocked) > 0.95 * len(blocked) and len(found & true) > 0.93 * len(found)
    assert linkage.link_records(frames[0].limit(0), frames[1], "id", FIELDS, BLOCKS).count() == 0


def test_chance_agreement_equals_all_pairs(spark):
    left, right = people(80, 3), people(50, 4)
    found = linkage.chance_agreement(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), FIELDS)
    for i, field in enumerate(FIELDS, 1):
        pairs = [a[i] == b[i] for a in left for b in right if a[i] is not None and b[i] is not None]
        assert found[field] == pytest.approx(max(np.mean(pairs), 1e-6))


def test_learnt_weights_recover_how_records_were_made():
    """Patterns drawn from known rates of agreement for related and unrelated pairs."""
    draw = np.random.default_rng(0)
    related, chance = np.array([0.95, 0.8, 0.6]), np.array([0.05, 0.2, 0.5])
    is_related = draw.random(40_000) < 0.3
    agree = (draw.random((40_000, 3)) < np.where(is_related[:, None], related, chance)).astype(int)
    patterns, counts = np.unique(agree, axis=0, return_counts=True)
    weights = linkage.learn_weights(patterns, counts.astype(float), np.zeros(len(patterns), int), chance, ["a", "b", "c"])
    assert list(weights.agreement.values()) == pytest.approx(np.log(related / chance), abs=0.1)
    assert weights.start[0] == pytest.approx(np.log(0.3 / 0.7), abs=0.15)


def test_records_are_worked_out_once(spark):
    """Both sides are read by several steps, which don't compute them again."""
    made = spark.sparkContext.accumulator(0)

    def counted(row: tuple) -> tuple:
        made.add(1)
        return row

    sides = [spark.createDataFrame(spark.sparkContext.parallelize(people(200, seed), 2).map(counted), SCHEMA) for seed in (1, 1)]
    assert linkage.link_records(*sides, "id", FIELDS, BLOCKS).count() and made.value == 400
