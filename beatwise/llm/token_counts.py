"""Token counts of documents from a cache of counts by content, so that each distinct text is encoded once, ever.

The cache is a Parquet table of content digest, tokenizer digest and count.
A run looks its texts up there, encodes only the distinct ones that are
missing and appends their counts.  Texts that differ only in runs of white
space have one digest if the vocabulary drops white space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.tokens import default_tokenizer, encoded_texts, text_encoder
from beatwise.sources.store import job_folder, path_exists
from beatwise.sources.tables import read_table

MAX_TOKENS = 2048
CACHE = "digest binary, tokenizer string, n_tokens long"


def content_digest(text: Column, by_word: bool) -> Column:
    """SHA-256 of the content as the tokenizer sees it; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.regexp_replace(text, "[ \\n]+", " ") if by_word else text, 256))


def counted_texts(docs: DataFrame, cache: str, tokenizer: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of ids of each whole ``text``, after updating the table at ``cache``.

    A null or empty text has none.  A column ``n_tokens`` of ``docs`` is
    replaced.  Counts from other vocabulary files lie in the same table and
    aren't mixed up, as each row names the digest of its file.  If two runs
    append the same text, either row serves.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    digest = content_digest(F.col("text"), text_encoder(tokenizer).by_word)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in encoded_texts(batches, tokenizer):
            yield pa.RecordBatch.from_arrays(
                [part.column("digest"), pa.array([len(x) // 4 for x in texts], pa.int64())], ["digest", "n_tokens"]
            )

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    # Equal texts are merged before and after the shuffle, so a text with many copies fills no task.
    missing = docs.groupBy(digest.alias("digest")).agg(F.first("text").alias("text"))
    if path_exists(spark, cache):
        missing = missing.join(stored(), "digest", "left_anti")
    counts = missing.mapInArrow(count, "digest binary, n_tokens long")
    counts.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    kept = [c for c in docs.columns if c != "n_tokens"]
    keyed = docs.select(*kept, digest.alias("_digest"))
    found = stored().withColumnRenamed("digest", "_digest")
    return keyed.join(found, "_digest", "left").select(*kept, "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of every row of ``documents`` in bytes and tokens, and whether it exceeds a training sequence."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = counted_texts(sized, f"{job_folder(spark, 'token_counts')}/cache", default_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
