"""Exact copies, the conversation trie and whitening, each against a direct calculation on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwise.llm import conversation_trie, exact_copies, whitening

TURNS = "conv_id long, turn long, role string, text string"


def plain_copies(rows: list[tuple]) -> Counter:
    """What stays of equal texts, from (id, text) rows."""
    content = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in rows]
    out = []
    for i, text in enumerate(content):
        group = [j for j, other in enumerate(content) if other == text]
        best = min(group, key=lambda j: (-len(rows[j][1] or ""), rows[j][0] is None, rows[j][0] or 0))
        sha = hashlib.sha256(text.encode()).hexdigest()
        out.append((rows[i][0], rows[best][0], len(group), sha))
    return Counter(out)


@pytest.mark.parametrize("letters", [32, 1])
def test_copies_equal_a_direct_comparison(spark, odd_docs, letters):
    """With digests of one letter, most groups mix different texts."""
    more = spark.createDataFrame([(100 + i, f"text {i % 7}" + " " * (i % 3)) for i in range(60)], "doc_id long, text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    found = exact_copies.equal_documents(docs, lambda c: F.unhex(F.rpad(F.substring(F.md5(c), 1, letters), 32, "0"))).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == plain_copies([(r.doc_id, r.text) for r in docs.collect()])
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_no_documents_have_no_copies(no_docs):
    assert exact_copies.equal_documents(no_docs).count() == 0


def plain_nodes(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """Every node of the trie from a dictionary of all sequences of first turns."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    return {
        (
            min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, found in members.items()
    }


@pytest.mark.parametrize(("block", "seed"), [(20_000, 0), (1, 1), (2, 2), (3, 3), (7, 4)])
def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch, block, seed):
    """Made-up chats of few distinct turns, one of them said very often; small blocks leave many nodes unfinished."""
    monkeypatch.setattr(conversation_trie, "BLOCK_CONVERSATIONS", block)
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 2)
    draw = random.Random(seed)
    said = [("user", "hi"), ("user", ""), ("bot", "hi"), ("", "a longer answer")]
    chats = {i * 7 - 50: [draw.choice(said) for _ in range(draw.randrange(6))] for i in range(80)}
    chats |= {1000 + i: [said[0], said[3]] for i in range(60)} | {5000: [said[1]] * 300, 5001: [said[1]] * 299 + [said[0]]}
    rows = [(c, turn, role or None, text or None) for c, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no chat")], TURNS).withColumn("depth", F.lit("clash"))
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = [tuple(r) for r in conversation_trie.conversation_nodes(turns, ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_nodes(chats)


def test_trie_of_unordered_and_missing_turns(spark):
    """A turn without a number comes first; repeated rows are turns of their own."""
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 5, "user", "a")]
    turns = spark.createDataFrame(rows, TURNS)
    a, b = ("user", "a"), ("user", "b")
    assert {tuple(r) for r in conversation_trie.conversation_nodes(turns).collect()} == plain_nodes({1: [a, b, b], 2: [a]})
    assert conversation_trie.conversation_nodes(turns.limit(0)).count() == 0


def whole_vectors(spark, x: np.ndarray):
    return spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "id long, vector array<bigint>").repartition(5)


@pytest.mark.parametrize("dimensions", [1, 2, 7, 16])
def test_components_equal_an_eigenvalue_solver(spark, dimensions):
    draw = np.random.default_rng(dimensions)
    spread = 2.0 ** np.arange(3, 3 + dimensions)
    x = np.floor(draw.normal(size=(400, dimensions)) * spread @ draw.normal(size=(dimensions, dimensions))).astype(np.int64) + 1_000_000
    x[:150] = x[0]
    model = whitening.fit_whitening(frame := whole_vectors(spark, x), "vector", 5)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True).reshape(dimensions, dimensions))
    k = min(5, dimensions)
    assert model.variances == pytest.approx(values[::-1][:k], rel=1e-9)
    assert np.abs((vectors[:, ::-1][:, :k] * model.components).sum(0)) == pytest.approx(np.ones(k), abs=1e-9)
    assert whitening.identity_error(frame, "vector", model) < 1e-9
    rows = whitening.whiten(frame.withColumn("whitened", F.lit("clash")), "vector", model).orderBy("id").collect()
    found = np.array([r.whitened for r in rows])
    assert np.cov(found.T, bias=True).reshape(k, k) == pytest.approx(np.eye(k), abs=1e-9)
    assert [r.deviation for r in rows] == [sum(int(400 * a - s) ** 2 for a, s in zip(row, x.sum(0))) for row in x.tolist()]


def test_dimensions_without_variance_give_no_component(spark):
    base = np.random.default_rng(0).integers(-50, 50, (100, 2))
    model = whitening.fit_whitening(whole_vectors(spark, np.hstack([base, base.sum(1, keepdims=True), np.full((100, 1), 9)])), "vector", 4)
    assert model.components.shape == (4, 2)
    frame = whole_vectors(spark, np.full((3, 4), 5))
    constant = whitening.fit_whitening(frame, "vector", 4)
    assert len(constant.variances) == 0 and whitening.identity_error(frame, "vector", constant) == 0
    assert [r.whitened for r in whitening.whiten(frame, "vector", constant).collect()] == [[]] * 3
    none = whitening.fit_whitening(frame.limit(0), "vector", 4)
    assert none.n == 0 and whitening.whiten(frame.limit(0), "vector", none).count() == 0


def test_only_complete_finite_vectors_are_used(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")])]
    frame = spark.createDataFrame(rows, "id long, vector array<float>")
    assert [r.id for r in whitening.usable_vectors(frame, "vector").collect()] == [0]
