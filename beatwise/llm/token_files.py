"""Token ids of a corpus in compressed files: Huffman-coded blocks in document order.

A dataset folder holds two Parquet tables.  ``codebook`` has the code length
of every id, from counts over the whole corpus.  ``blocks`` has one row per
document, in ascending ``doc_id`` order over all files: its coded ids and the
bit offset of every 64th id, from which decoding can begin.  Each row can be
read without any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.llm.huffman import Codebook, code_lengths
from beatwise.llm.scratch import Scratch
from beatwise.llm.tokens import default_tokenizer, encoded_texts, stored_id_type
from beatwise.sources.store import job_folder
from beatwise.sources.tables import read_table

END_OF_DOCUMENT = 1
IDS_PER_CHECKPOINT = 64
MAX_CODE_BITS = 18
CODEBOOK = "symbol long, bits int"
BLOCKS = "doc_id long, n_tokens long, payload binary, checkpoints binary, position long"


def _token_rows(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, and a last row of each task with ``counts``, how often it had each id."""
    end, kind = end_id.to_bytes(4, "little"), stored_id_type(tokenizer)
    names = ["doc_id", "ids", "counts"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for part, texts in encoded_texts(batches, tokenizer):
            texts = [np.frombuffer(x + end, "<u4") for x in texts]
            found = np.bincount(np.concatenate(texts), minlength=len(total))
            found[: len(total)] += total
            total = found
            ids = pa.array([x.astype(kind).tobytes() for x in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), ids, pa.nulls(len(ids), pa.binary())], names)
        counts = [pa.array([None], pa.int64()), pa.array([None], pa.binary()), pa.array([total.tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(counts, names)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, counts binary")


def _id_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs, from the counts of all tasks."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                total = np.frombuffer(counts, np.int64)
                symbols = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(symbols), pa.array(total[symbols])], ["symbol", "n"])

    parts = tokens.where("counts IS NOT NULL").select("counts").mapInArrow(read, "symbol long, n long")
    return parts.groupBy("symbol").agg(F.sum("n").alias("n"))


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_DOCUMENT, max_bits: int = MAX_CODE_BITS
) -> None:
    """Write the ids of every text of ``docs`` (``doc_id``, ``text``; more columns are ignored) to ``path``.

    A null or empty text has only ``end_id``.  Rows without an id come first
    and repeated ids stay apart.  The driver gets one count per id of the
    vocabulary, never more.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token_files")
    tokens = scratch.write(_token_rows(docs, tokenizer, end_id), "tokens")
    kind = stored_id_type(tokenizer)
    counts = _id_counts(tokens).toPandas().sort_values("symbol")
    symbols = counts["symbol"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64), max_bits) if len(counts) else np.empty(0, np.uint8)
    rows = [(int(s), int(b)) for s, b in zip(symbols, lengths)]
    spark.createDataFrame(rows, CODEBOOK).coalesce(1).write.parquet(f"{path}/codebook")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(symbols, lengths) if len(symbols) else None
        for batch in batches:
            sizes, payloads, offsets = [], [], []
            for ids in batch.column("ids").to_pylist():
                ids = np.frombuffer(ids, kind)
                payload, starts = book.encode(ids, IDS_PER_CHECKPOINT)
                sizes.append(len(ids))
                payloads.append(payload)
                offsets.append(starts.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary()), pa.array(offsets, pa.binary())],
                ["doc_id", "n_tokens", "payload", "checkpoints"],
            )

    (
        tokens.where("counts IS NULL")
        .drop("counts")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(pack, BLOCKS.rpartition(",")[0])
        .withColumn("position", F.monotonically_increasing_id())
        .write.parquet(f"{path}/blocks")
    )
    scratch.remove("tokens")


def map_token_blocks(
    spark: SparkSession, path: str, function: Callable[[int, np.ndarray], tuple], schema: str
) -> DataFrame:
    """``function(doc_id, ids)`` of every document in the token files at ``path``.

    ``schema`` names what it returns; the document's ``position`` in file
    order follows as the last column.
    """
    book_rows = spark.read.schema(CODEBOOK).parquet(f"{path}/codebook").toPandas()
    symbols, lengths = book_rows["symbol"].to_numpy(np.int64), book_rows["bits"].to_numpy(np.uint8)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    out = blocks.select().schema.fromDDL(f"{schema}, position long")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        book = Codebook(symbols, lengths) if len(symbols) else None
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sizes = batch.column("n_tokens").to_numpy()
                payloads = batch.column("payload").to_pylist()
                begins = np.cumsum([0, *map(len, payloads)])[:-1] * 8
                starts = [np.frombuffer(x, "<u4").astype(np.int64) for x in batch.column("checkpoints").to_pylist()]
                runs = [np.minimum(IDS_PER_CHECKPOINT, n - IDS_PER_CHECKPOINT * np.arange(len(s))) for n, s in zip(sizes, starts)]
                ids = book.decode(
                    b"".join(payloads), np.concatenate([s + b for s, b in zip(starts, begins)]), np.concatenate(runs)
                )
                texts = np.split(ids, np.cumsum(sizes)[:-1])
                rows = [
                    (*function(d, x), p)
                    for d, x, p in zip(batch.column("doc_id").to_pylist(), texts, batch.column("position").to_pylist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), to_arrow_schema(out))], schema=to_arrow_schema(out)
                )

    return blocks.mapInArrow(unpack, out)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the token files at ``path`` with its decoded ``ids`` and its ``position`` in file order."""
    return map_token_blocks(spark, path, lambda doc_id, ids: (doc_id, ids.tolist()), "doc_id long, ids array<long>")


def with_start(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` of the token files at ``path`` with ``start``, the number of ids in all documents before each.

    Positions name the file and the row in it, so one sum per file, from the
    stored sizes, and a running sum inside each file are enough.
    """
    part = F.shiftright("position", 33).alias("part")
    parts = documents.select("*", part)
    sizes = documents.sparkSession.read.schema(BLOCKS).parquet(f"{path}/blocks").select("n_tokens", part)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(before, "part")
        .withColumn("start", F.col("before") + F.col("inside"))
        .drop("part", "before", "inside")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` to token files and say, from the files, where each document lies in them."""
    import zlib

    path = job_folder(spark, "token_dataset")
    write_token_files(read_table(spark, data_dir, "documents"), path, default_tokenizer())
    found = map_token_blocks(
        spark,
        path,
        lambda doc_id, ids: (doc_id, len(ids), zlib.crc32(ids.astype("<u4").tobytes())),
        "doc_id long, n_tokens long, ids_crc32 long",
    )
    return with_start(found, path).select("doc_id", "start", "n_tokens", "ids_crc32")
