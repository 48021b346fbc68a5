"""Texts that share at least 80 % of their five-word shingles, found by chosen paths.

Each distinct set of shingles is one class of exact copies and has a signature
of 128 min-hash tokens.  In each of several runs, sets choose a few of their
tokens at random and meet those that chose the same; buckets that stay large
are split again on further tokens.  Two sets that are 80 % alike keep meeting,
unlike ones soon part.  Buckets that are small, or so alike that splitting them
is no use, are compared outright.  Each split may also part two sets that are
alike, so the deeper the splits went, the more runs follow, until the share of
such pairs that have met at least once reaches the target.

Signatures only propose groups.  Inside each group, every pair is then compared
by its whole shingle sets, in blocks of bounded size, and only counts leave the
task.  So links are exact, and a group of many near copies is never written out
as pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.components import connected_components
from beatwise.llm.scratch import small_side
from beatwise.llm.words import mixed, shingles, task_batches
from beatwise.sources.store import materialize
from beatwise.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_JACCARD = 0.8
TOKENS = 128
FIRST_RUNS = 12
TARGET_RECALL = 0.95
BUCKET_SETS = 1000
BLOCK_SHINGLES = 1_000_000
MAX_DEPTH = 10
# A bucket that kept this share of the one it came from holds sets too alike to be split.
ALIKE = 0.5
# Four standard deviations of a similarity estimated from the signature.
MARGIN = 4 * (MIN_JACCARD * (1 - MIN_JACCARD) / TOKENS) ** 0.5

MULTIPLIERS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
PLACES = np.arange(TOKENS, dtype=np.uint64) << np.uint64(32)
CHOSEN_BELOW = np.uint64(2**64 / (MIN_JACCARD * TOKENS))


def signature(hashes: np.ndarray) -> np.ndarray:
    """32 bits of the smallest shingle under each of 128 hash functions."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        least = np.minimum(least, (hashes[at : at + 1024, None] * MULTIPLIERS).min(axis=0))
    return (mixed(least) >> np.uint64(32)).astype("<u4")


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _marked(docs: DataFrame) -> DataFrame:
    """Each row's shingle set as a digest, its size and its signature; null for a text without words."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in task_batches(batches):
            digests, sizes, signatures = [], [], []
            for text in batch.column("text"):
                hashes = shingles(text.as_py(), SHINGLE_WORDS)
                sizes.append(len(hashes))
                digests.append(_digest(hashes) if len(hashes) else None)
                signatures.append(signature(hashes).tobytes() if len(hashes) else None)
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(digests, pa.binary())]
            columns += [pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "n_shingles", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        mark, "doc_id long, digest binary, n_shingles long, signature binary"
    )


def _choices(paths: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the buckets that each goes to from its bucket: one for every token it chooses there."""
    drawn = mixed(mixed(PLACES | signatures) ^ paths[:, None])
    rows, tokens = np.nonzero(drawn < CHOSEN_BELOW)
    return rows, mixed(drawn[rows, tokens] + paths[rows])


def runs_needed(splits: int, recall: float = TARGET_RECALL) -> int:
    """How many runs let a pair of the least similarity meet with probability ``recall`` after so many splits.

    Such a pair shares one chosen token per split on average, Poisson
    distributed, and stays together if one of the shared ones leads on.
    """
    together = 1.0
    for _ in range(splits):
        together = 1 - math.exp(-together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together)) if together < 1 else 1


def _split(sets: DataFrame, runs: range) -> DataFrame:
    """The buckets that ``sets`` (``bucket``, ``size``, ``node``, ``signature``) go to, once for each of ``runs``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in task_batches(batches):
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u4").reshape(-1, TOKENS)
                old = batch.column("bucket").to_numpy().astype(np.uint64)
                for run in runs:
                    rows, new = _choices(mixed(old + np.uint64(run)), marks.astype(np.uint64))
                    columns = [new.astype(np.int64), batch.column("size").to_numpy()[rows], batch.column("node").to_numpy()[rows]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "parent", "node"])

    return sets.select("bucket", "size", "node", "signature").mapInArrow(split, "bucket long, parent long, node long")


def _buckets(classes: DataFrame, runs: range) -> tuple[DataFrame, int]:
    """``bucket``, ``size`` and ``node`` for each bucket that is to be compared outright, and how many splits it took."""
    everything = F.lit(0).cast("long").alias("bucket"), F.lit(1 << 62).alias("size"), "node", "signature"
    members, ready = _split(classes.select(*everything), runs), []
    for depth in range(1, MAX_DEPTH + 1):
        members = materialize(members)
        sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        members = materialize(members.join(sizes, "bucket"))
        done = (F.col("size") <= BUCKET_SETS) | (F.col("size") > ALIKE * F.col("parent")) | F.lit(depth == MAX_DEPTH)
        ready.append(members.where(done).select("bucket", "size", "node"))
        members = members.where(~done)
        if members.isEmpty():
            break
        members = _split(members.join(classes.select("node", "signature"), "node"), range(1))
    return reduce(DataFrame.union, ready), len(ready)


def _all_buckets(classes: DataFrame) -> DataFrame:
    """The buckets of as many runs as the depth of their splits calls for."""
    found, done, needed = [], 0, FIRST_RUNS
    while done < needed:
        buckets, splits = _buckets(classes, range(done, needed))
        found.append(buckets)
        done, needed = needed, max(needed, runs_needed(splits))
    return reduce(DataFrame.union, found)


def _in_blocks(members: DataFrame, group: str, blocks: str, payload: str) -> DataFrame:
    """Members of each group in rows of bounded size, so that every two of them meet in one row.

    A group of several blocks has a row for each pair of blocks; ``side``
    tells a member's block and is 0 for all in a row of one block.
    """
    return (
        members.withColumn("own", F.expr(f"pmod(xxhash64(node), {blocks})"))
        .withColumn("other", F.explode(F.expr(f"sequence(0L, {blocks} - 1)")))
        .groupBy(group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list(F.struct("node", F.expr("int(own > other)").alias("side"), payload)).alias("members"))
        .select("members")
    )


def _groups(batches: Iterator[pa.RecordBatch], payload: str) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """The distinct nodes of each row of ``members``, their sides and payloads."""
    for batch in task_batches(batches):
        for members in batch.column(0):
            values = members.values
            nodes, first = np.unique(values.field("node").to_numpy(), return_index=True)
            payloads = values.field(payload).take(pa.array(first)).to_pylist()
            yield nodes, values.field("side").to_numpy()[first], payloads


def _roots(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first of the items 0 to n-1 that each is connected to; ``similar`` compares one item with others."""
    root, rest = np.arange(n), np.arange(n)
    while len(rest):
        start, waiting, rest = rest[0], [rest[0]], rest[1:]
        while waiting and len(rest):
            near = similar(waiting.pop(), rest)
            root[rest[near]] = start
            waiting += rest[near].tolist()
            rest = rest[~near]
    return root


def _candidate_links(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Links that join all sets of a bucket whose signatures are alike enough."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, _, payloads in _groups(batches, "signature"):
            marks = np.frombuffer(b"".join(payloads), "<u4").reshape(-1, TOKENS)
            least = (MIN_JACCARD - MARGIN) * TOKENS
            root = _roots(len(nodes), lambda i, rest: (marks[rest] == marks[i]).sum(axis=1) >= least)
            linked = np.flatnonzero(root != np.arange(len(nodes)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[root[linked]]), pa.array(nodes[linked])], ["a", "b"])

    members = buckets.join(classes.select("node", "signature"), "node")
    members = members.withColumn("blocks", F.expr(f"bigint(ceil(size / {BUCKET_SETS}))"))
    return _in_blocks(members, "bucket", "blocks", "signature").mapInArrow(link, "a long, b long")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` (sorted, distinct) share.

    Elements that the same sets have are counted together, so near copies of a
    long text cost little more than their differences.
    """
    sizes = [len(s) for s in sets]
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.append(True, np.diff(values) != 0))
    times = np.diff(np.append(first, len(values)))
    having = np.add.reduceat(mixed(np.arange(1, len(sets) + 1, dtype=np.uint64))[owner], first)
    _, pick, weight = np.unique(having, return_index=True, return_counts=True)
    out = np.zeros((len(sets), len(sets)))
    for at in range(0, len(pick), 4096):
        begins, n = first[pick[at : at + 4096]], times[pick[at : at + 4096]]
        columns = np.repeat(np.arange(len(n)), n)
        places = np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum())
        has = np.zeros((len(sets), len(n)), np.float32)
        has[owner[places], columns] = 1
        out += (has * weight[at : at + 4096].astype(np.float32)) @ has.T
    return out


def _exact_links(docs: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """``node``, ``root`` and ``links`` in each block: how many sets of the block it is similar to, and their first."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in task_batches(batches):
            hashes = [shingles(text.as_py(), SHINGLE_WORDS) for text in batch.column("text")]
            same = pa.array([_digest(h) == d.as_py() for h, d in zip(hashes, batch.column("digest"))], pa.bool_())
            sets = pa.array([h.tobytes() for h in hashes], pa.binary())
            columns = [batch.column(c) for c in ("component", "blocks", "node")]
            yield pa.RecordBatch.from_arrays([*columns, sets], ["component", "blocks", "node", "shingles"]).filter(same)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, side, payloads in _groups(batches, "shingles"):
            sets = [np.frombuffer(p, "<u8") for p in payloads]
            sizes = np.array([len(s) for s in sets])
            common = common_shingles(sets)
            similar = common >= MIN_JACCARD * (sizes[:, None] + sizes - common) - 1e-6
            np.fill_diagonal(similar, False)
            if side.any():
                similar &= side[:, None] != side
            root = _roots(len(nodes), lambda i, rest: similar[i, rest])
            columns = [nodes, nodes[root], similar.sum(axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "root", "links"])

    members = groups.join(classes.select("node", "digest", "n_shingles", F.col("first_id").alias("doc_id")), "node")
    blocks = F.expr(f"bigint(greatest(ceil(count(1) / {BUCKET_SETS}), ceil(sum(n_shingles) / {BLOCK_SHINGLES})))")
    members = members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component")
    texts = docs.select("doc_id", "text").join(small_side(members.drop("n_shingles")), "doc_id")
    sets = texts.select("component", "blocks", "node", "digest", "text").mapInArrow(
        read, "component long, blocks long, node long, shingles binary"
    )
    return _in_blocks(sets, "component", "blocks", "shingles").mapInArrow(compare, "node long, root long, links long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links, n_copies`` for each row of ``docs`` (``doc_id``, ``text``; more columns are ignored).

    Documents that are linked, directly or through others, have one
    ``class_id``, the smallest ``doc_id`` among them.  ``n_links`` counts the
    other distinct shingle sets that are at least 80 % alike, ``n_copies`` the
    rows with the same set.  A text of fewer than five words is one shingle.
    Texts without words are like no other: each is its own class.  Rows
    without an id are left out of all comparisons and have no class.
    """
    marked = materialize(_marked(docs))
    comparable = marked.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    classes = comparable.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.count(F.lit(1)).alias("n_copies"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"),
    )
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()))
    groups = connected_components(_candidate_links(_all_buckets(classes), classes))
    exact = materialize(_exact_links(docs, classes, groups))
    linked = connected_components(exact.where("node != root").select(F.col("root").alias("a"), F.col("node").alias("b")))
    known = classes.select("digest", "first_id", "n_copies", "node").join(linked, "node", "left")
    known = known.join(exact.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left")
    firsts = known.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = known.join(firsts, "component", "left").select(
        "digest", F.coalesce("class_id", "first_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"
    )
    return marked.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest")).join(
        small_side(known), "digest", "left"
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
    )


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-equal texts that each row of ``documents`` belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))
