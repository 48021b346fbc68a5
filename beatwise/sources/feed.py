"""Delivered CSV delta files, held line by line: validation and parsing.

A feed table has one row per delivered line (``file_name``, ``line_no``,
``line``, ``delivered_at``).  Line 1 of each file is its header.  Every other
line is judged on its own, so validation is a per-row projection with no
shuffle, and lines of one file may be processed in any task or batch:

* a trailing carriage return is removed;
* an empty or white-space line is rejected as ``empty``;
* a line that does not split into exactly 21 CSV fields (double-quoted
  fields may hold commas, doubled quotes stand for one quote) is rejected as
  ``field_count``;
* a line whose first field, trimmed, is not an integer is rejected as
  ``bad_key``;
* anything else is accepted, parsed with ``from_csv`` into the 21 raw
  columns (empty fields are NULL) and cleaned like the main table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.functions.text import is_integer_text
from beatwise.operators.cleaning import clean_incidents
from beatwise.sources.tables import RAW_VICTIM_COLUMNS

FIELD_COUNT = len(RAW_VICTIM_COLUMNS)
TEXT_SCHEMA_DDL = ", ".join(f"`{c}` STRING" for c in RAW_VICTIM_COLUMNS)
# A double-quoted field that starts a line or follows a comma, up to its closing
# quote (or the end of a truncated line); doubled quotes inside are part of it.
QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+("|$)'
BYTE_ORDER_MARK = "\ufeff"


def line_text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def field_count(text: Column) -> Column:
    """Number of CSV fields: commas outside quoted fields, plus one."""
    unquoted = F.regexp_replace(text, QUOTED_FIELD, "$1")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def parse_fields(text: Column) -> Column:
    """Struct of the 21 raw columns as text, parsed from one CSV line."""
    return F.from_csv(text, F.lit(TEXT_SCHEMA_DDL), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def header_ok(text: Column) -> Column:
    """True when the header names the 21 raw columns in order, ignoring case and a leading byte-order mark."""
    expected = ",".join(RAW_VICTIM_COLUMNS).lower()
    stripped = F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")
    return F.coalesce(F.lower(stripped) == F.lit(expected), F.lit(False))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``, ``is_header``, ``reason`` (NULL when accepted) and ``accepted`` to feed lines."""
    text = line_text(F.col("line"))
    judged = lines.withColumns({"text": text, "is_header": F.col("line_no") == 1})
    fields = parse_fields(F.col("text"))
    reason = (
        F.when(F.col("is_header"), F.lit(None).cast("string"))
        .when(F.col("text").rlike(r"^\s*$"), F.lit("empty"))
        .when(field_count(F.col("text")) != FIELD_COUNT, F.lit("field_count"))
        .when(~is_integer_text(fields[RAW_VICTIM_COLUMNS[0]]), F.lit("bad_key"))
    )
    return judged.withColumn("reason", reason).withColumn(
        "accepted", ~F.col("is_header") & F.col("reason").isNull()
    )


def accepted_rows(judged: DataFrame) -> DataFrame:
    """Accepted lines parsed and cleaned: ``file_name``, ``line_no``, ``delivered_at`` and the 27 clean columns."""
    ids = ["file_name", "line_no", "delivered_at"]
    parsed = judged.where(F.col("accepted")).select(
        *ids, parse_fields(F.col("text")).alias("f")
    ).select(*ids, *[F.col(f"f.{c}").alias(c) for c in RAW_VICTIM_COLUMNS])
    return clean_incidents(parsed, carry=ids)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """One row per rejected line: ``file_name``, ``line_no``, ``reason`` and the line as delivered."""
    return judged.where(~F.col("is_header") & ~F.col("accepted")).select(
        "file_name", "line_no", "reason", "line"
    )


def file_manifest(judged: DataFrame) -> DataFrame:
    """Per file: delivery time, lines read, accepted, rejected and whether the header is right."""
    return judged.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("accepted")).cast("long").alias("accepted"),
        F.count_if(~F.col("is_header") & ~F.col("accepted")).cast("long").alias("rejected"),
        F.coalesce(F.max(F.when(F.col("is_header"), header_ok(F.col("text")))), F.lit(False)).alias(
            "header_ok"
        ),
    )


__all__ = [
    "accepted_rows",
    "file_manifest",
    "judge_lines",
    "rejected_lines",
]
