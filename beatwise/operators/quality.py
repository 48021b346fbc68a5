"""Data-quality audits: missing values, copies, distinct values, ranges, ordering.

All audits are single aggregates or one shuffle; rows equal in every column
are grouped with ``groupBy`` (nulls and NaN compare equal as grouping keys),
so a group of copies is collapsed map-side before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.sources.store import ensure_checkpoint_dir, job_folder


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long form ``column_name``, ``missing``: NULL count of every column, one aggregate."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "missing").select(
        "column_name", F.col("missing").cast("long")
    )


def distinct_counts(df: DataFrame, groups: Sequence[Sequence[str]]) -> DataFrame:
    """Per column: distinct values counting NULL as a value, and distinct non-null values.

    Columns of one group should have few combinations, or follow from one of
    them as a year does from a date.  Each group is reduced to its distinct
    combinations, which reads only its own columns and collapses repeats
    before the shuffle; columns are counted on these.
    """
    parts = []
    for columns in groups:
        wide = df.select(*columns).distinct().agg(
            *[F.count_distinct(c).alias(f"d_{c}") for c in columns],
            *[F.coalesce(F.max(F.col(c).isNull().cast("long")), F.lit(0)).alias(f"n_{c}") for c in columns],
        )
        rows = [f"struct('{c}' AS column_name, d_{c} + n_{c} AS distinct_values, d_{c} AS distinct_non_null)" for c in columns]
        parts.append(wide.select(F.expr(f"inline(array({', '.join(rows)}))")))
    return reduce(DataFrame.union, parts)


def copy_groups(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` with ``copies``, how many input rows equal each."""
    columns = list(columns or df.columns)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def surplus_copies(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Scalar: rows minus distinct rows (three identical rows add 2), as a scalar subquery."""
    groups = copy_groups(df, columns)
    return groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long")).scalar()


def expand_counts(groups: DataFrame, count_col: str, chunk: int = 65_536) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks.

    A row with count c first becomes ceil(c / chunk) chunk rows, which are
    hash-partitioned so that one very large group is spread over many tasks,
    and each chunk then emits at most ``chunk`` rows.  No task materialises
    a whole group.
    """
    c = F.col(count_col)
    chunks = groups.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c - 1) / chunk).cast("long")))
    )
    spread = chunks.repartition(F.col("_chunk"), *[F.col(x) for x in groups.columns])
    return spread.withColumn(
        "_i",
        F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(chunk).cast("long"), c - F.col("_chunk") * chunk))),
    ).drop("_chunk", "_i")


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every copy of rows that occur more than once, with ``copies`` the size of its group."""
    groups = copy_groups(df, columns).where(F.col("copies") > 1)
    return expand_counts(groups, "copies")


def sort_keys(columns: Sequence[str]) -> list[Column]:
    """Ascending sort keys with NULLs last in every column."""
    return [F.col(c).asc_nulls_last() for c in columns]


def first_rows(df: DataFrame, order: Sequence[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, NULLs last) with ``position`` 1..n.

    Planned as a distributed top-k (``TakeOrderedAndProject``): each task
    keeps its best ``n`` rows and only those reach the final merge.
    """
    top = df.orderBy(*sort_keys(order)).limit(n)
    w = Window.orderBy(*sort_keys(order))
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def with_global_position(df: DataFrame, order: Sequence[str], output: Sequence[str]) -> DataFrame:
    """Columns ``output`` of all rows sorted by ``order`` (ascending, NULLs last) with their 1-based ``position``.

    Distributed: rows are range-partitioned on the sort keys and sorted within
    partitions; ``monotonically_increasing_id`` then encodes (partition,
    index in partition).  The sorted ``output`` is written below the shared
    checkpoint folder, which fixes those ids; positions are the partition's
    offset plus the index.  The offsets table has one row per partition, so it
    is broadcast.
    """
    keys = sort_keys(order)
    path = job_folder(df.sparkSession, "sorted_rows")
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged.select(*output, F.monotonically_increasing_id().alias("_id")).write.parquet(path)
    placed = df.sparkSession.read.parquet(path).withColumns(
        {"_part": F.shiftright("_id", 33), "_index": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = offsets.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_index") + 1).cast("long").alias("position"), *output
    )


def running_sums(
    df: DataFrame,
    order: str,
    sums: dict[str, str],
    descending: bool = False,
    inclusive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with running totals along a global order, computed without a single-task window.

    ``sums`` maps each new column to the column it totals over the rows
    before the current one in ``order`` (and the current row too when
    ``inclusive``).  ``order`` must be unique per row, as it is for a table
    grouped by that column.  Rows are range-partitioned on ``order`` and
    checkpointed so partition ids are fixed; per-partition totals (one row
    per partition) give each partition's offset, and a window within each
    partition adds the local running total.
    """
    ensure_checkpoint_dir(df.sparkSession)
    key = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
    count = [partitions] if partitions else []
    ranged = df.repartitionByRange(*count, key).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sources = sorted(set(sums.values()))
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_total_{c}") for c in sources])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_total_{c}").over(before), F.lit(0)).alias(f"_offset_{c}") for c in sources]
    )
    local = Window.partitionBy("_part").orderBy(key).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    joined = ranged.join(F.broadcast(offsets), "_part")
    return joined.select(
        *df.columns,
        *[
            (F.col(f"_offset_{src}") + F.coalesce(F.sum(src).over(local), F.lit(0))).alias(name)
            for name, src in sums.items()
        ],
    )
