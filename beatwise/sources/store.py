"""Where jobs keep tables they write: the cluster's shared checkpoint folder.

Jobs never pick a machine-local folder.  They read ``spark.checkpoint.dir``
(or the directory set with ``SparkContext.setCheckpointDir``) from the session
and place their tables, streaming checkpoints and snapshots below it.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    sc = spark.sparkContext
    path = None
    getter = getattr(sc, "getCheckpointDir", None)
    if getter is not None:
        path = getter()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the cluster "
            "(or call SparkContext.setCheckpointDir) before running jobs that write tables"
        )
    return path.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/beatwise/{job}/{uuid.uuid4().hex}"


def run_folder(spark: SparkSession, job: str) -> str:
    """The folder of the run that the session setting ``spark.beatwise.run`` names, or else a new one.

    A job that keeps state there continues where the stopped run of that name ended.
    """
    run = spark.conf.get("spark.beatwise.run", None)
    return f"{checkpoint_root(spark)}/beatwise/{job}/run-{run}" if run else job_folder(spark, job)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by pointing it at the configured shared folder."""
    sc = spark.sparkContext
    getter = getattr(sc, "getCheckpointDir", None)
    if getter is not None and getter():
        return
    sc.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and return it with its lineage cut.

    Used for small intermediate tables (per-entity panels, scored test rows)
    that several later steps and scalar subqueries read, so the event-level
    scan behind them runs once, and a lost executor recovers from the
    checkpoint rather than from the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of ``job`` and read back.

    Used for large intermediate tables that several later steps read, each only some columns of them.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _committed_versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/_commits")
    fs = path.getFileSystem(hadoop_conf)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            versions.append(int(name[1:]))
    return sorted(versions)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed snapshot number of the table at ``root``, or None."""
    versions = _committed_versions(spark, root)
    return versions[-1] if versions else None


def read_snapshot(
    spark: SparkSession, root: str, version: int | None = None, part: str = "data"
) -> DataFrame | None:
    """Table ``part`` of the committed snapshot ``version`` (default: latest) at ``root``."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{root}/v{version}/{part}")


def write_snapshot(
    df: DataFrame, root: str, version: int, extras: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Write ``df`` (and any ``extras`` tables) as snapshot ``version`` at ``root`` and commit it.

    Data goes to ``root/v<version>/data`` (and ``root/v<version>/<name>``)
    first, in overwrite mode so a retried attempt replaces a half-written
    one; the commit marker is written last, so readers only ever see
    complete snapshots and their extras together.  Returns the committed data.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{root}/v{version}/data")
    for name, extra in (extras or {}).items():
        extra.write.mode("overwrite").parquet(f"{root}/v{version}/{name}")
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{root}/_commits/v{version}")
    return spark.read.parquet(f"{root}/v{version}/data")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store all ``tables`` as one new version at ``root``; returns each one's ``table_name`` and number of ``rows``.

    Tables go to a new folder first.  The list that names the folder is written
    last, so readers see either all tables of the version before or all new ones.
    """
    folder = uuid.uuid4().hex
    sizes = []
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
        stored = spark.read.schema(table.schema).parquet(f"{root}/{folder}/{name}")
        sizes.append(stored.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    listed = functools.reduce(DataFrame.unionByName, sizes).withColumn("folder", F.lit(folder)).coalesce(1)
    version = (latest_version(spark, root) or 0) + 1
    return write_snapshot(listed, root, version).select("table_name", "rows")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the latest version published at ``root``."""
    listed = read_snapshot(spark, root)
    if listed is None:
        raise ValueError(f"nothing published at {root}")
    return spark.read.parquet(f"{root}/{listed.first()['folder']}/{name}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(hadoop_conf).exists(p))


__all__ = [
    "checkpoint_root",
    "ensure_checkpoint_dir",
    "job_folder",
    "latest_version",
    "materialize",
    "path_exists",
    "publish_tables",
    "read_published",
    "read_snapshot",
    "run_folder",
    "stored",
    "write_snapshot",
]
