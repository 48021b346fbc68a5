"""From raw documents to training sequences: filter, de-duplicate, decontaminate, redact and pack.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm import decontamination, host_rules, jaccard_join, packing, secret_scan
from beatwise.llm.scratch import Scratch, row_key, small_side, without_rows
from beatwise.llm.tokens import default_tokenizer
from beatwise.sources.store import materialize
from beatwise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from hosts that mostly do; null texts have no words."""
    # Packed into one column, the documents' own columns can't clash with the rules' ones.
    packed = docs.select("source", "text", F.struct(*docs.columns).alias("_document"))
    # The counts take most of the time, so the rows are stored with them and not counted again for the verdicts.
    counted = materialize(host_rules.with_rule_counts(packed).drop("text"))
    judged = host_rules.with_verdicts(counted, host_rules.host_failure_rates(counted))
    return judged.where("kept").select("_document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal or nearly equal texts, the one with the smallest id.

    Repeated rows go too.  Rows that share an id but not their text are judged
    each for itself.  A row without an id stays only if no row with one has
    such a text.
    """
    rows = materialize(docs.groupBy(row_key().alias("key")).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n")))
    repeated = small_side(rows.where("n > 1").select(F.col("key").alias("_key")))
    if not repeated.isEmpty():
        same = row_key() == F.col("_key")
        once = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
        docs = docs.join(repeated, same, "left_anti").unionByName(once)
    classes = jaccard_join.similar_documents(docs.select(row_key().alias("doc_id"), "text"))
    alike = classes.where("n_links > 0 OR n_copies > 1").select(F.col("doc_id").alias("key"), "class_id")
    alike = materialize(alike.join(rows, "key"))
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "key")
    firsts = alike.groupBy("class_id").agg(F.min(order).alias("first")).select("first.key")
    return without_rows(docs, alike.join(firsts, "key", "left_anti"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    texts = docs.select(row_key().alias("doc_id"), "text")
    leaks = decontamination.leaked_items(texts, read_table(spark, sf_dir, "benchmark"))
    return without_rows(docs, leaks.select(F.col("doc_id").alias("key")))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts."""
    clean = secret_scan.redact_secrets(docs, secret_scan.find_secrets(docs, default_tokenizer(), "source"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token sequences of power-of-two length."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("secret scan", secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again so that a lost executor costs one stage at most."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            scratch.remove(f"stage-{number - 1}")
    return docs
