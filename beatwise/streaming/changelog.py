"""Exactly-once result tables for streaming aggregations on plain Parquet.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
value of every key it touched.  :func:`write_changelog` appends those rows
to a Parquet table partitioned by batch id with dynamic partition
overwrite, so a micro-batch replayed after a restart replaces its own
partition instead of adding rows.  :func:`latest_per_key` reads the final
table: for each key, the row of its highest batch.  State lives in the
query's checkpoint, so a restart resumes where the last committed batch
ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

BATCH = "_batch_id"


def write_changelog(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's updated rows to ``path`` idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the highest batch that updated it."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_latest")
    return log.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream.

    ``path`` is a folder of Parquet files, or a single Parquet file (then its
    folder is watched for that file name).  The schema is taken from the
    files present now; later files must match it.
    """
    schema = spark.read.parquet(path).schema
    reader: DataStreamReader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isFile():
        reader = reader.option("pathGlobFilter", hadoop_path.getName())
        return reader.parquet(hadoop_path.getParent().toString())
    return reader.parquet(path)


def run_to_end(stream: DataFrame, sink_path: str, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop (a bounded run of a continuous job)."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_changelog(sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
