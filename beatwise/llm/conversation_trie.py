"""The trie of all conversations: which first turns they share, and what computing shared turns once would save.

Conversations are sorted by their turns' digests, so those with common first
turns are neighbours.  Each block of sorted conversations builds its own forest:
the links between neighbours, as deep as the turns they share, are taken from
the deepest up and join their two sides (union-find); each depth at which sides
are joined is a branching node.  Nodes that the neighbouring blocks may also have
lie on the way to a block's first or last conversation.  These few are handed on
as partial sums, which add up to the whole node; all others are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.llm.scratch import Scratch, small_side
from beatwise.sources.store import materialize

DIGEST = 16
BLOCK_CONVERSATIONS = 20_000
BLOCK_TURNS = 1_000_000
IDS_AT_ONCE = 500
FOREST = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 binary, ends string"
)
FIELDS = [x.split()[0] for x in FOREST.split(", ")]


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST : middle * DIGEST] == b[low * DIGEST : middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def _keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns of ``path``; none if ``depth`` is -1."""
    running, out = hashlib.blake2b(digest_size=DIGEST), []
    for d in range(depth + 1):
        running.update(path[(d - 1) * DIGEST : d * DIGEST] if d else b"")
        out.append(running.copy().digest())
    return out


class _Block:
    """Sorted conversations that lie side by side, and the trie nodes above them.

    ``before`` and ``after`` are the turns that the first and the last one
    share with their neighbours outside the block, -1 where there is none.
    """

    def __init__(self, rows: list[tuple[int, bytes, list[int]]], before: int, after: int):
        self.ids, self.paths, sizes = zip(*rows)
        self.before, self.after = before, after
        self.length = [len(p) // DIGEST for p in self.paths]
        self.chars = [list(accumulate(s, initial=0)) for s in sizes]
        self.shared = [before, *(shared_turns(a, b) for a, b in zip(self.paths, self.paths[1:]))]
        following = [*self.shared[1:], after]
        # Running totals over the conversations: which end in a childless node, and the characters shared with the one before.
        self.leaves = list(accumulate((x < n for x, n in zip(following, self.length)), initial=0))
        self.saved = list(accumulate((c[max(x, 0)] for c, x in zip(self.chars, self.shared)), initial=0))
        self.first_keys, self.last_keys = _keys(self.paths[0], before), _keys(self.paths[-1], after)

    def nodes(self) -> Iterator[list]:
        """[first row, last row, upper depth, lower depth, smallest id, children below, node above] of each node.

        One node stands for all depths between two branchings.  The last one is
        the top.  Children that an earlier block has begun aren't counted.
        """
        n = len(self.ids)
        nodes = [[i, i, 0, self.length[i], self.ids[i], 0, None] for i in range(n)]
        owner, top = list(range(n)), list(range(n))

        def find(i: int) -> int:
            while owner[i] != i:
                owner[i] = i = owner[owner[i]]
            return i

        for i in sorted(range(1, n), key=lambda i: -self.shared[i]):
            depth, a, b = self.shared[i], find(i - 1), find(i)
            left, right = nodes[top[a]], nodes[top[b]]
            if left[3] > depth:
                left[2], left[6] = depth + 1, len(nodes)
                top[a] = len(nodes)
                nodes.append([left[0], 0, 0, depth, left[4], int(left[0] > 0 or self.before <= depth), None])
            node = nodes[top[a]]
            right[2], right[6] = depth + 1, top[a]
            node[5] += right[3] > depth
            node[1], node[4] = right[1], min(node[4], right[4])
            owner[b] = a
        self.tree = nodes
        return (x for x in nodes if x[2] <= x[3])

    def key(self, node: list, depth: int) -> bytes | None:
        """What other blocks call the node at ``depth``, or None if they can't have it."""
        if node[0] == 0 and depth <= self.before:
            return self.first_keys[depth]
        return self.last_keys[depth] if node[1] == len(self.ids) - 1 and depth <= self.after else None

    def forest(self) -> Iterator[tuple]:
        """A row of ``FOREST`` for each node and depth, and further ones with the ids that end in an unfinished node."""
        for node in self.nodes():
            first, last, upper, lower, smallest, children, above = node
            chars, others = self.chars[first], last - first
            leaves, saved = self.leaves[last + 1] - self.leaves[first], self.saved[last + 1] - self.saved[first + 1]
            parent = self.tree[above] if above is not None else None
            parent_key, parent_id = (self.key(parent, upper - 1), parent[4]) if parent else (None, None)
            for depth in range(upper, lower + 1):
                key, before = self.key(node, depth), chars[max(depth - 1, 0)]
                all_saved = saved - others * before
                if first == 0 and depth <= self.before:
                    all_saved += chars[self.before] - before
                below = children if depth == lower else int(first > 0 or self.before <= depth)
                ends = None
                if depth == lower == self.length[first]:
                    stop = next((i for i in range(first, last + 1) if self.length[i] > depth), last + 1)
                    ids = [str(x) for x in self.ids[first:stop]]
                    if key is None:
                        ends = hashlib.sha256(",".join(ids).encode()).digest()
                    else:
                        for at in range(0, len(ids), IDS_AT_ONCE):
                            yield (key, None, int(ids[at]), *[None] * 7, ",".join(ids[at : at + IDS_AT_ONCE]))
                yield (key, parent_key, smallest, depth, None if parent_key else parent_id, others + 1, below, leaves, all_saved, ends, None)
                parent_key, parent_id = key, smallest


def _forests(batches: Iterator[pa.RecordBatch], edges: dict[int, int], following: dict[int, int]) -> Iterator[tuple]:
    """The forests of one sorted partition, cut into blocks; ``edges`` has the turns shared with the partition before."""
    rows: list[tuple[int, bytes, list[int]]] = []
    before, turns, part = -1, 0, None
    for batch in batches:
        for conv_id, path, sizes, number in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes", "part"))):
            if part is None:
                part, before = number, edges[number]
            if len(rows) >= BLOCK_CONVERSATIONS or turns >= BLOCK_TURNS:
                after = shared_turns(rows[-1][1], path)
                yield from _Block(rows, before, after).forest()
                rows, before, turns = [], after, 0
            rows.append((conv_id, path, sizes))
            turns += len(sizes)
    if rows:
        yield from _Block(rows, before, following[part]).forest()


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "int": pa.int32()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``path``, its turns' digests in order, and ``sizes``, their texts' code points."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    told = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return told.select(
        "conv_id",
        F.unhex(F.array_join("said.digest", "")).alias("path"),
        F.col("said.size").alias("sizes"),
    )


def _joined_ends(pieces: DataFrame) -> DataFrame:
    """``key`` and ``ends_sha256`` from pieces of id lists, which are read in order and never held together."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, running = None, None
        for batch in batches:
            for new, ids in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if new != key:
                    if key is not None:
                        yield key, running.digest()
                    key, running = new, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
        if key is not None:
            yield key, running.digest()

    schema = "key binary, ends_sha256 binary"
    ordered = pieces.select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
    return ordered.mapInArrow(lambda batches: _batches(digests(batches), _arrow(schema)), schema)


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every distinct sequence of first turns, from the empty one (depth 0), that ``turns`` has.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are equal
    if role and text are; null counts as empty.  They are ordered by ``turn``,
    null first, and equal numbers in an order that is the same for equal
    turns.  Ids in ``conversations`` count even without turns; rows without a
    ``conv_id`` belong to none.  Without conversations there is no node.

    Members are the conversations that start with the node's turns.
    ``conv_id`` is the smallest of them and ``parent_conv_id`` that of the node
    one turn shorter.  ``n_leaves`` counts childless nodes from this one down,
    ``saved_tokens`` adds up, over the same nodes, the code points of the last
    text for all members but one.  ``ends_sha256`` is the digest of the ids of
    members that end here, in ascending order with commas between.

    One conversation's digests (20 bytes per turn) have to fit in a task.
    """
    paths = conversation_paths(turns, conversations)
    order = ["path", "conv_id"]
    sorted_paths = materialize(paths.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))

    outer = sorted_paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    outer = outer.withColumn("before", F.lag("last").over(Window.orderBy("part"))).select("part", "first", "before")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part, first, before in zip(*(c.to_pylist() for c in batch.columns)):
                yield part, -1 if before is None else shared_turns(before, first)

    schema = "part int, shared int"
    edges = {r.part: r.shared for r in outer.mapInArrow(lambda b: _batches(compare(b), _arrow(schema)), schema).collect()}
    parts = sorted(edges)
    following = dict(zip(parts, [*(edges[p] for p in parts[1:]), -1]))
    forests = sorted_paths.mapInArrow(lambda b: _batches(_forests(b, edges, following), _arrow(FOREST)), FOREST)
    forests = Scratch(turns.sparkSession, "conversation_trie").write(forests, "forests")

    unfinished = forests.where("key IS NOT NULL AND ends IS NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    ends = _joined_ends(forests.where("ends IS NOT NULL"))
    merged = materialize(unfinished.join(ends, "key", "left"))
    nodes = forests.where("key IS NULL").select(*FIELDS[1:-1]).unionByName(merged.drop("key"), allowMissingColumns=True)
    parents = small_side(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id",
        "depth",
        F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"),
        *["n_convs", "n_children", "n_leaves", "saved_tokens"],
        F.coalesce(F.lower(F.hex("ends_sha256")), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
