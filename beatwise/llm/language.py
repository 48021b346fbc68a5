"""Language of texts by how few bits each language's byte statistics need to code them.

Prediction by partial matching: a byte is coded from the counts of what
followed the last three bytes in a language's training texts; if it never did,
an escape is coded and the last two bytes are asked, and so on down to all 256
bytes alike.  Counts are frozen after training, so the cost of every byte after
every context is a fixed number, and a text's code length is a sum of lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.scratch import small_side
from beatwise.llm.words import text_slices
from beatwise.sources.tables import read_table

CONTEXT_BYTES = 3
TRAINING_DOCS = 1000
BYTES_AT_ONCE = 1 << 19
UNDETERMINED = "und"

# Digits, punctuation and control characters count as spaces.
FOLDED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the three before it as one number, and where each text begins; spaces stand before a text."""
    raw = [b"   " + t.lower().encode("utf-8", "replace") + b" " for t in texts]
    sizes = np.array([len(x) for x in raw])
    data = FOLDED[np.frombuffer(b"".join(raw), np.uint8)].astype(np.uint32)
    grams = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    ends = np.cumsum(sizes)
    inside = np.ones(len(data), bool)
    for i in range(1, CONTEXT_BYTES + 1):
        inside[ends - i] = False
    starts = ends - sizes - CONTEXT_BYTES * np.arange(len(texts))
    return grams[inside[: len(grams)]], starts


class LanguageModel:
    """Code lengths in bits, per language, of each byte after each context."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has ``lang``, ``gram`` (four bytes) and ``n``."""
        self.languages = sorted(counts["lang"].unique())
        column = counts["lang"].map({x: i for i, x in enumerate(self.languages)}).to_numpy()
        grams, n = counts["gram"].to_numpy(np.uint32), counts["n"].to_numpy(np.float64)
        self.seen: list[np.ndarray] = []
        self.bits: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.escapes: list[np.ndarray] = []
        for order in range(CONTEXT_BYTES + 1):
            suffix = grams & np.uint32((1 << 8 * (order + 1)) - 1)
            seen, at = np.unique(suffix, return_inverse=True)
            table = np.zeros((len(seen), len(self.languages)))
            np.add.at(table, (at, column), n)
            contexts, parent = np.unique(seen >> np.uint32(8), return_inverse=True)
            total = np.zeros((len(contexts), len(self.languages)))
            kinds = np.zeros_like(total)
            np.add.at(total, parent, table)
            np.add.at(kinds, parent, table > 0)
            room = np.maximum(total + kinds, 1)
            escapes = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / room), 0)
            lower = self._lower(seen, order)
            bits = np.where(table > 0, -np.log2(np.maximum(table, 1) / room[parent]), escapes[parent] + lower)
            self.seen.append(seen)
            self.bits.append(bits.astype(np.float32))
            self.contexts.append(contexts)
            self.escapes.append(escapes.astype(np.float32))

    def _lower(self, grams: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full((len(grams), len(self.languages)), 8.0, np.float32)
        return self.costs(grams & np.uint32((1 << 8 * order) - 1), order - 1)

    def costs(self, grams: np.ndarray, order: int = CONTEXT_BYTES) -> np.ndarray:
        """Bits for the last byte of each gram after the ``order`` bytes before it, one column per language."""
        seen = self.seen[order]
        at = np.minimum(np.searchsorted(seen, grams), len(seen) - 1)
        out = self.bits[order][at]
        new = np.flatnonzero(seen[at] != grams)
        if len(new):
            contexts, before = self.contexts[order], grams[new] >> np.uint32(8)
            known = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            escape = np.where((contexts[known] == before)[:, None], self.escapes[order][known], 0)
            out[new] = escape + self._lower(grams[new], order)
        return out

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits to code each text, one column per language."""
        grams, starts = _grams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(grams), BYTES_AT_ONCE):
            costs = self.costs(grams[at : at + BYTES_AT_ONCE]).astype(np.float64)
            cuts = np.concatenate([[0], (starts - at)[(starts > at) & (starts < at + len(costs))]])
            first = np.searchsorted(starts, at, side="right") - 1
            total[first : first + len(cuts)] += np.add.reduceat(costs, cuts, axis=0)
        return total


def learn_languages(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageModel | None:
    """A model from the columns ``text`` and ``lang``; None if no row has both.

    About ``docs_per_language`` whole texts of each language are drawn evenly
    from all rows, which bounds what reaches the driver: the distinct
    four-byte sequences of the sample.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = small_side(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")))
    draw = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) / (1 << 30)
    sample = rows.withColumn("draw", draw).join(sizes, "lang").where(F.col("draw") * F.col("docs") < docs_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for lang, texts in table.groupby("lang")["text"]:
                grams, n = np.unique(_grams(list(texts))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )

    parts = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    counts = parts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return LanguageModel(counts) if len(counts) else None


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the language's probability if all were equally likely
    before.  A text that is null or has no letter gets ``und`` with score 0,
    and so does every text if there is no model.  Ties go to the first
    language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch in text_slices(whole, most_bytes=BYTES_AT_ONCE):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                lang, score, rate = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
                if model:
                    bits = model.code_lengths(texts)
                    best = bits.argmin(axis=1)
                    least = bits.min(axis=1)
                    score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                    rate = least / [len(t.encode("utf-8", "replace")) + 1 for t in texts]
                    lang = [model.languages[b] for b in best]
                    for i, text in enumerate(texts):
                        if not any(map(str.isalpha, text)):
                            lang[i], score[i], rate[i] = UNDETERMINED, 0.0, 0.0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(lang), pa.array(score), pa.array(rate)],
                    ["doc_id", "lang_pred", "score", "bits_per_byte"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, bits_per_byte double"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``; a quarter of them, by id, is kept out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    predicted = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")
