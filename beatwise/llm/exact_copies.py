"""Documents with equal content: grouped by a 128-bit digest and compared byte by byte, and which one of them stays.

White space doesn't count as content.  Texts are only compared if their digest
occurs more than once.  Groups are merged before each shuffle, so one with very
many copies fills no task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.scratch import BROADCAST_ROWS, Scratch, small_side
from beatwise.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_content(text: Column) -> Column:
    """``text`` without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def content_digest(content: Column) -> Column:
    return F.unhex(F.md5(content))


def _with_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the size of their group of equal ``keys`` and, for groups of several, its ``first`` row."""
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("first"))
    return rows.join(small_side(groups.where("group_size > 1")), list(keys), "left")


def equal_documents(docs: DataFrame, digest: Callable[[Column], Column] = content_digest) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): the id of the row that stays for its content.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the text without white space.  Of equal
    texts the longest in code points stays, with white space, then the one
    with the smallest id; a row without an id only if all are.  Of repeated
    rows one is kept.  Null and blank texts are all equal.  Different texts
    whose ``digest`` happens to be the same form groups of their own.
    """
    scratch = Scratch(docs.sparkSession, "exact_copies")
    n_chars = F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")
    texts = docs.select("doc_id", n_chars, text_content(F.col("text")).alias("content"))
    texts = texts.withColumns({"digest": digest(F.col("content")), "sha256": F.unhex(F.sha2("content", 256))})
    rows = scratch.write(texts.drop("content").withColumn("row", F.monotonically_increasing_id()), "rows")

    repeated = scratch.write(rows.groupBy("digest").count().where("count > 1").select("digest"), "repeated")
    compared = texts.select("digest", "content")
    if repeated.count() <= BROADCAST_ROWS:
        compared = compared.join(F.broadcast(repeated), "digest", "left_semi")
    mixed = compared.distinct().groupBy("digest").count().where("count > 1").select("digest")
    mixed = scratch.write(mixed, "mixed")

    if mixed.isEmpty():
        grouped = _with_groups(rows, ["digest"])
    else:
        apart = texts.join(mixed, "digest", "left_semi").withColumn("row", F.monotonically_increasing_id())
        alike = _with_groups(rows.join(mixed, "digest", "left_anti"), ["digest"])
        grouped = alike.unionByName(_with_groups(scratch.write(apart, "apart"), ["digest", "content"]).drop("content"))
    alone = F.col("first").isNull()
    return grouped.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with the row that stays for its content."""
    return equal_documents(read_table(spark, data_dir, "documents"))
