"""Training sequences that never cross documents: each document is cut into pieces of power-of-two length.

A document of n tokens becomes n // max_length full sequences and one piece
for every binary digit of the rest, longest first.  Each piece is a sequence
by itself, so nothing is padded, and sequences of one length form a bucket
from which batches of equal shape are drawn.  No step shuffles any data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.tokens import default_tokenizer, encoded_texts
from beatwise.sources.tables import read_table

END_OF_DOCUMENT = 1
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(tokens: int, max_length: int) -> list[int]:
    """Lengths of a document's pieces, in order: full sequences, then falling powers of two."""
    full, rest = divmod(tokens, max_length)
    return [max_length] * full + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack_documents(
    docs: DataFrame, tokenizer: str, max_length: int = 2048, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, doc_tokens, ids, sequence_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``ids``
    holds ``length`` little-endian unsigned 32-bit token ids, ``start`` counts
    the document's ids before them and ``doc_tokens`` all its ids with the
    closing ``end_id``.  A null or empty text is that one id.  Repeated rows
    and null ids are packed like any other row.  ``max_length`` has to be a
    power of two.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in encoded_texts(batches, tokenizer):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), texts):
                ids, start = ids + end, 0
                total = len(ids) // 4
                for length in piece_lengths(total, max_length):
                    rows.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    rows = docs.select("doc_id", "text").mapInArrow(pieces, PIECE)
    return rows.withColumn("sequence_id", F.monotonically_increasing_id())


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, for batches of equal shape."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of ``documents`` went: one row per sequence with a checksum of its ids."""
    sequences = pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
    return sequences.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
