"""A stored table split into parts by a key, where an update writes only the parts that changed.

Every run writes new folders, ``root/<table>/run=<id>/part=<number>``, and ends
with a small list of the folders that are valid from then on.  Readers follow the
latest list, so they see the state before or after a run and nothing between, and
the files of parts that didn't change stay as they are.  A run that stops early
leaves folders that no list names.  One run at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.sources.store import latest_version, read_snapshot, write_snapshot

PART = "part"
BUCKETS_PER_PART = 16


def part_of(key: str, parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(PART)


def bucket_of(key: str, parts: int) -> Column:
    """A finer division of the parts: each bucket belongs to one part."""
    return F.pmod(F.xxhash64(key), F.lit(parts * BUCKETS_PER_PART)).cast("int")


class PartedTables:
    """The tables below ``root`` as of the last finished run, and the changes of a new one.

    The number of parts is settled when the tables are created and kept.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int):
        self.spark, self.root, self.run = spark, root, uuid.uuid4().hex
        self.version = latest_version(spark, root) or 0
        self.valid: set[tuple[str, int, str]] = set()
        self.parts = parts
        if self.version:
            listed = read_snapshot(spark, root, self.version).collect()
            self.parts = max(r.parts for r in listed)
            self.valid = {(r.table, r.part, r.run) for r in listed if r.table is not None}

    def read(self, table: str, schema: T.StructType, parts: Iterable[int] | None = None) -> DataFrame:
        """Rows of ``table`` with their part, all or those of the given ``parts``."""
        wanted = None if parts is None else set(parts)
        folders = [
            f"{self.root}/{table}/run={run}/{PART}={part}"
            for name, part, run in sorted(self.valid)
            if name == table and (wanted is None or part in wanted)
        ]
        stored = T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])
        if not folders:
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).option("basePath", f"{self.root}/{table}").parquet(*folders).select(*stored.names)

    def write(self, df: DataFrame, table: str, replaced: Iterable[int] = (), gathered: bool = False) -> set[int]:
        """Write ``df``, which has the column ``part``, as this run's rows of ``table``; returns the parts written.

        Rows of earlier runs stay valid but for the ``replaced`` parts.  Spark
        splits a part that is much larger than others over several tasks.  With
        ``gathered``, rows were repartitioned by :func:`bucket_of` and stay where they are.
        """
        path = f"{self.root}/{table}/run={self.run}"
        (df if gathered else df.hint("rebalance", F.col(PART))).write.partitionBy(PART).parquet(path)
        gone = set(replaced)
        self.valid = {x for x in self.valid if x[0] != table or x[1] not in gone}
        written = self._written(path)
        self.valid |= {(table, part, self.run) for part in written}
        return written

    def _written(self, path: str) -> set[int]:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)
        names = [f.getPath().getName() for f in files]
        return {int(name.removeprefix(f"{PART}=")) for name in names if name.startswith(f"{PART}=")}

    def commit(self) -> None:
        """Make this run's changes the valid state."""
        rows = [(table, part, run, self.parts) for table, part, run in sorted(self.valid)] or [(None, None, None, self.parts)]
        listed = self.spark.createDataFrame(rows, "table string, part int, run string, parts int")
        self.version += 1
        write_snapshot(listed.coalesce(1), self.root, self.version)
