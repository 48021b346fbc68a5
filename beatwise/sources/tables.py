"""Table readers and the raw victim-table layout.

Tables are read lazily with ``spark.read.parquet`` so Catalyst can push
filters and column pruning into the scan.  The raw victim table arrives as
delivered: upper-case names, text dates and times, dirty categories.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 21 columns of a delivered victim file, in delivery order.
RAW_VICTIM_COLUMNS = [
    "INCIDENT_KEY",
    "OCCUR_DATE",
    "OCCUR_TIME",
    "BORO",
    "LOC_OF_OCCUR_DESC",
    "PRECINCT",
    "JURISDICTION_CODE",
    "LOC_CLASSFCTN_DESC",
    "LOCATION_DESC",
    "STATISTICAL_MURDER_FLAG",
    "PERP_AGE_GROUP",
    "PERP_SEX",
    "PERP_RACE",
    "VIC_AGE_GROUP",
    "VIC_SEX",
    "VIC_RACE",
    "X_COORD_CD",
    "Y_COORD_CD",
    "Latitude",
    "Longitude",
    "Lon_Lat",
]

# Every raw column as text: the schema for CSV scans and feed lines, which
# are parsed and typed by the cleaning step rather than by the reader.
RAW_VICTIM_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_VICTIM_COLUMNS]
)

VICTIMS = "incident_victims"
REVISIONS = "incident_revisions"
FEED_LINES = "feed_lines"
REGISTRY = "precinct_registry"
POPULATION = "precinct_population"
INGEST_LOG = "ingest_log"
ARCHIVE_LINES = "archive_lines"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (a Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str] = tuple(RAW_VICTIM_COLUMNS)) -> DataFrame:
    """Read headered CSV files with every column as text, taking ``columns`` by their header names.

    Case, spaces around a name and a byte-order mark don't matter, nor do the
    order of columns or further ones; a missing one raises an error, and so
    does a file whose header differs from the first one's.  Fields are only
    split (double-quoted fields may hold commas, doubled quotes stand for one
    quote).  Typing, trimming and null tokens are left to
    :func:`beatwise.operators.cleaning.clean_incidents`.
    """
    reader = spark.read.options(header=True, quote='"', escape='"', multiLine=False, mode="PERMISSIVE")
    header = reader.csv(path).schema
    places = {name.strip("\ufeff \"").lower(): i for i, name in enumerate(header.names)}
    missing = [c for c in columns if c.lower() not in places]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    rows = reader.schema(header).option("enforceSchema", False).csv(path)
    return rows.toDF(*[f"_{i}" for i in range(len(header))]).select(
        *[F.col(f"_{places[c.lower()]}").alias(c) for c in columns]
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Column names, 1-based positions and simple type names of ``df``, with its dimensions.

    The column list comes from the schema (metadata, no data); the row count
    is one distributed ``count`` aggregate, attached to every column row.
    """
    rows = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.inline(F.array(*rows)),
        F.col("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
    )
