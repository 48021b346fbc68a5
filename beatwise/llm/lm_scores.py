"""How usual a document's text is, scored by a language model counted from all the other documents.

The model is a table of how often each token and each pair of tokens occurs in
the corpus, partitioned by the pair's hash.  A token's score is its share among
the followers of the token before it, or 0.4 times its share of all tokens if
the pair occurs nowhere else.  Documents are scored in blocks: the distinct
pairs of a block are joined to the table once, whatever number of its documents
has them, and each block then sums the scores of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.scratch import Scratch
from beatwise.llm.tokens import default_tokenizer, encoded_texts, stored_id_type
from beatwise.sources.tables import read_table

BACKOFF = 0.4
BLOCK_TOKENS = 1_000_000
BLOCK = "block long, doc_ids array<long>, sizes array<long>, ids binary"
SCORES = "doc_id long, n_tokens long, log10_score double"


def _token_blocks(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of about a million tokens of neighbouring documents per row."""

    kind = stored_id_type(tokenizer)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            names, texts = zip(*held)
            columns = [names], [[len(t) for t in texts]], [np.concatenate(texts).tobytes()]
            kinds = pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_ids", "sizes", "ids"])

        for part, texts in encoded_texts(batches, tokenizer):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), texts):
                held.append((doc_id, np.frombuffer(ids, "<u4").astype(kind)))
                size += len(ids) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    rows = docs.select("doc_id", "text").mapInArrow(gather, BLOCK.partition(", ")[2])
    return rows.select(F.monotonically_increasing_id().alias("block"), "*")


def _pairs(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token with the one before it as one number, and alone; a document's first token follows none."""
    before = np.concatenate([[0], ids[:-1].astype(np.int64) + 1])[: len(ids)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return before << 32 | ids, ids.astype(np.int64)


def _distinct_pairs(blocks: DataFrame, kind: str) -> DataFrame:
    """Every distinct pair, and every single token, of each block with how often it occurs there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, singles = _pairs(np.frombuffer(row["ids"], kind), np.array(row["sizes"], np.int64))
                # A first token's pair is the token alone, which is counted once.
                grams, n = np.unique(np.concatenate([pairs[pairs >> 32 > 0], singles]), return_counts=True)
                block = np.full(len(grams), row["block"])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block, grams, n)], ["block", "gram", "n"])

    return blocks.select("block", "sizes", "ids").mapInArrow(count, "block long, gram long, n long")


def _own_counts(grams: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How often each gram occurs in its own document."""
    order = np.lexsort((grams, doc))
    new = np.append(True, (np.diff(grams[order]) != 0) | (np.diff(doc[order]) != 0))[: len(grams)]
    run = np.cumsum(new) - 1
    out = np.empty(len(grams), np.int64)
    out[order] = np.bincount(run)[run] if len(grams) else 0
    return out


def token_scores(
    ids: np.ndarray, sizes: np.ndarray, grams: np.ndarray, counts: np.ndarray, total: int
) -> np.ndarray:
    """The log10 score of every token of some documents, given the corpus counts of their sorted ``grams``.

    A document's own occurrences are taken out of every count.  A token that
    occurs nowhere else scores as if it did half a time.
    """
    doc = np.repeat(np.arange(len(sizes)), sizes)
    pairs, singles = _pairs(ids, sizes)
    follows = pairs >> 32 > 0

    def elsewhere(wanted: np.ndarray, own: np.ndarray) -> np.ndarray:
        return counts[np.searchsorted(grams, wanted)] - own

    own_single = _own_counts(singles, doc)
    single = elsewhere(singles, own_single)
    pair = np.where(follows, elsewhere(pairs, _own_counts(pairs, doc)), 0)
    before = np.concatenate([[1], single[:-1]])[: len(ids)]
    alone = np.maximum(single, 0.5) / np.maximum(total - sizes[doc], 1)
    return np.log10(np.where(pair > 0, pair / np.maximum(before, 1), np.where(follows, BACKOFF, 1) * alone))


def language_model_scores(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, log10_score`` of each row of ``docs`` (``doc_id``, ``text``; more columns are ignored).

    ``log10_score`` is the sum over the document's tokens.  A null or empty
    text has no tokens and scores 0.  Copies of a document count as other
    documents, so much copied text scores as usual text.
    """
    scratch = Scratch(docs.sparkSession, "lm_scores")
    blocks = scratch.write(_token_blocks(docs, tokenizer), "blocks")
    total = blocks.select(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)"))).first()[0] or 0
    kind = stored_id_type(tokenizer)
    pairs = _distinct_pairs(blocks, kind)
    table = pairs.groupBy("gram").agg(F.sum("n").alias("n"))
    wanted = pairs.select("block", "gram").join(table, "gram")

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        grams, counts = found["gram"].to_numpy(), found["n"].to_numpy()
        order = np.argsort(grams)
        grams, counts, rows = grams[order], counts[order], []
        for row in texts.to_pylist():
            sizes = np.array(row["sizes"], np.int64)
            scores = token_scores(np.frombuffer(row["ids"], kind), sizes, grams, counts, total)
            sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), scores, len(sizes))
            rows += zip(row["doc_ids"], sizes.tolist(), sums.tolist())
        columns = zip(*rows)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_tokens", "log10_score"])

    return blocks.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(score, SCORES)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every row of ``documents`` and its perplexity per token; null for a text without tokens."""
    scores = language_model_scores(read_table(spark, data_dir, "documents"), default_tokenizer())
    perplexity = F.when(F.col("n_tokens") > 0, F.pow(F.lit(10.0), -F.col("log10_score") / F.col("n_tokens")))
    return scores.withColumn("perplexity", perplexity)
