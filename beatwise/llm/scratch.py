"""Intermediate tables of a job in the shared folder, and joins that check a side's size before they broadcast it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.sources.store import job_folder, materialize

BROADCAST_ROWS = 200_000


class Scratch:
    """Parquet tables of one run, in a new folder that every machine of the cluster can reach."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = job_folder(spark, job)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as table ``name`` and read back, so later steps don't compute it again."""
        df.write.option("compression", "zstd").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def remove(self, name: str) -> None:
        """Delete table ``name``, which this run wrote and nothing reads any more."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def small_side(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if its rows, which should be narrow, are few; otherwise Spark shuffles the join."""
    df = materialize(df)
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def row_key() -> Column:
    """What tells rows apart by ``doc_id`` and ``text`` together, as ids may be missing or stand on several texts."""
    return F.xxhash64("doc_id", "text")


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose :func:`row_key` isn't in the column ``key`` of ``keys``."""
    keys = small_side(keys.select(F.col("key").alias("_key")).distinct())
    return docs.join(keys, row_key() == F.col("_key"), "left_anti")
