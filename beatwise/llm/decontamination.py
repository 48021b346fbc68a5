"""Documents that contain benchmark items, also in reordered parts, by greedy string tiling.

Windows of five words that an item and a document share are the seeds.  The
longest common run of words is marked as a tile, then the longest among the
words not yet marked, until no run of five is left.  If tiles cover most of the
item, the document gives it away, in whatever order its passages stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.words import task_batches, window_fingerprints, word_fingerprints
from beatwise.sources.store import materialize
from beatwise.sources.tables import read_table

SEED_WORDS = 5
MIN_COVERAGE = 0.6
BLOCK_WORDS = 2_000_000
FILTER_BITS = 22
LEAK = "doc_id long, item_id long, coverage double, n_tiles int"


def tiles(item_at: np.ndarray, doc_at: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs as (place in the item, place in the document, words), longest first.

    ``item_at`` and ``doc_at`` are the places of equal windows of ``size``
    words.  Of runs of one length the first in the item is taken, then the
    first in the document.
    """
    found = []
    while len(item_at):
        order = np.lexsort((item_at, doc_at - item_at))
        item_at, doc_at = item_at[order], doc_at[order]
        shift = doc_at - item_at
        begins = np.flatnonzero(np.append(True, (np.diff(shift) != 0) | (np.diff(item_at) != 1)))
        lengths = np.diff(np.append(begins, len(item_at))) + size - 1
        best = np.lexsort((doc_at[begins], item_at[begins], -lengths))[0]
        i, j, n = int(item_at[begins[best]]), int(doc_at[begins[best]]), int(lengths[best])
        found.append((i, j, n))
        free = ((item_at + size <= i) | (item_at >= i + n)) & ((doc_at + size <= j) | (doc_at >= j + n))
        item_at, doc_at = item_at[free], doc_at[free]
    return found


class SeedIndex:
    """The seed windows of a block of benchmark items, all of ``size`` words."""

    def __init__(self, items: list[tuple[int, np.ndarray]], size: int):
        self.size = size
        self.ids = [i for i, _ in items]
        self.sizes = np.array([len(words) for _, words in items])
        windows = [window_fingerprints(words, size) for _, words in items]
        seeds = np.concatenate(windows)
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = np.repeat(np.arange(len(items)), [len(w) for w in windows])[order]
        self.place = np.concatenate([np.arange(len(w)) for w in windows])[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def leaks(self, words: np.ndarray, min_coverage: float) -> Iterator[tuple[int, float, int]]:
        """Items of which tiles in ``words`` cover at least ``min_coverage``, with coverage and number of tiles."""
        windows = window_fingerprints(words, self.size)
        doc_at = np.flatnonzero(self.maybe[windows >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(self.seeds, windows[doc_at], "left")
        times = np.searchsorted(self.seeds, windows[doc_at], "right") - first
        if not times.any():
            return
        doc_at = np.repeat(doc_at, times)
        at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        # One sort brings each item's matches together; most items have too few different ones to reach the coverage.
        order = np.lexsort((self.place[at], self.item[at]))
        items, places, doc_at = self.item[at][order], self.place[at][order], doc_at[order]
        new = np.append(True, (np.diff(items) != 0) | (np.diff(places) != 0))
        different = np.bincount(items[new], minlength=len(self.ids))
        for item in np.flatnonzero((different > 0) & (self.size * different >= min_coverage * self.sizes)):
            begin, end = np.searchsorted(items, [item, item + 1])
            found = tiles(places[begin:end], doc_at[begin:end], self.size)
            coverage = sum(n for _, _, n in found) / self.sizes[item]
            if coverage >= min_coverage:
                yield self.ids[item], float(coverage), len(found)


def seed_indexes(items: list[tuple[int, np.ndarray]]) -> list[SeedIndex]:
    """One index for items of five words and more, and one for each smaller length, as a short item is one seed."""
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item in items:
        by_size.setdefault(min(SEED_WORDS, len(item[1])), []).append(item)
    return [SeedIndex(group, size) for size, group in by_size.items()]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items' words in blocks of bounded size; an item without a word is nowhere."""
    block, words = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = word_fingerprints(row["text"])
        if len(item):
            block.append((row["item_id"], item))
            words += len(item)
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: ``doc_id, item_id, coverage, n_tiles``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; more columns are ignored, null texts have no words, and repeated
    rows give repeated pairs.  An item of fewer than five words is contained
    where all its words stand together; in scripts without spaces each
    character is a word.  The benchmark is sent to the executors in
    blocks of at most two million words, so a large one costs more passes over
    the documents, not more memory.
    """
    spark = docs.sparkSession
    results = []
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(seed_indexes(block))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in task_batches(batches):
                rows = []
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    words = word_fingerprints(text.as_py())
                    rows += [(doc_id, *leak) for index in shared.value for leak in index.leaks(words, min_coverage)]
                columns = [[r[k] if k else r[k].as_py() for r in rows] for k in range(4)]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "coverage", "n_tiles"]
                )

        results.append(materialize(docs.select("doc_id", "text").mapInArrow(search, LEAK)))
        shared.unpersist()
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], LEAK)


def leaking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each row of ``documents`` contains, for those that contain any."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
