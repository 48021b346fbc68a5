"""Older CSV exports, held line by line, whose files name their columns in an order of their own.

Line 1 of each file is its header.  Columns are found by name, whatever their
order, case, quotes, surrounding spaces or a byte-order mark; further ones are
ignored.  A file is unusable if it has no header or if a needed column is missing
or named twice.  Other lines are rejected as ``header`` (unusable file),
``empty``, ``field_count`` (not as many fields as the header) or ``bad_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.functions.text import is_integer_text
from beatwise.operators.cleaning import KEPT_COLUMNS, clean_incidents
from beatwise.sources.feed import BYTE_ORDER_MARK, field_count, line_text, rejected_lines

KEY = KEPT_COLUMNS.index("incident_key")


def _with_fields(lines: DataFrame, width: int) -> DataFrame:
    """Add ``fields``, the first ``width`` CSV fields of ``text``, null where the line is shorter or the field empty.

    Each line is parsed once: as the element of an exploded array, the result isn't worked out again
    by the filters and columns that read it.
    """
    names = [f"f{i}" for i in range(width)]
    parsed = F.from_csv("text", F.lit(", ".join(f"{n} STRING" for n in names)), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    fields = F.transform(F.array(parsed), lambda line: F.array(*[line[n] for n in names]))
    return lines.select("*", F.explode(fields).alias("fields"))


def file_columns(lines: DataFrame) -> tuple[DataFrame, int]:
    """Where each file has the needed columns, one row per file with a header, and the greatest number of columns.

    ``places`` follows the order of the clean table; ``missing_columns`` and
    ``repeated_columns`` say why a file can't be used.
    """
    headers = lines.where("line_no = 1").select("file_name", F.regexp_replace(line_text(F.col("line")), f"^{BYTE_ORDER_MARK}", "").alias("text"))
    headers = headers.withColumn("columns", field_count(F.col("text")))
    width = headers.agg(F.max("columns")).first()[0] or 1
    names = F.transform("fields", lambda x: F.lower(F.regexp_replace(x, r'^[\s"]+|[\s"]+$', "")))
    needed = F.array(*[F.lit(c) for c in KEPT_COLUMNS])
    found = _with_fields(headers, width).withColumn("names", names)
    return found.select(
        "file_name",
        "columns",
        F.transform(needed, lambda c: F.array_position("names", c).cast("int") - 1).alias("places"),
        F.filter(needed, lambda c: ~F.coalesce(F.array_contains("names", c), F.lit(False))).alias("missing_columns"),
        F.filter(needed, lambda c: F.size(F.filter("names", lambda x: x == c)) > 1).alias("repeated_columns"),
    ), width


def judge_lines(lines: DataFrame) -> DataFrame:
    """Add the file's columns, the line's ``fields`` in clean-table order, ``is_header``, ``reason`` and ``accepted``."""
    columns, width = file_columns(lines)
    text = line_text(F.col("line"))
    judged = lines.withColumns({"text": text, "is_header": F.col("line_no") == 1}).join(columns, "file_name", "left")
    usable = F.coalesce((F.size("missing_columns") == 0) & (F.size("repeated_columns") == 0), F.lit(False))
    judged = _with_fields(judged.withColumn("usable", usable), width)
    judged = judged.withColumn("fields", F.when(F.col("usable"), F.transform("places", lambda i: F.get("fields", i))))
    reason = (
        F.when(F.col("is_header"), F.lit(None).cast("string"))
        .when(~F.col("usable"), F.lit("header"))
        .when(F.col("text").rlike(r"^\s*$"), F.lit("empty"))
        .when(field_count(F.col("text")) != F.col("columns"), F.lit("field_count"))
        .when(~is_integer_text(F.get("fields", F.lit(KEY))), F.lit("bad_key"))
    )
    return judged.withColumn("reason", reason).withColumn("accepted", ~F.col("is_header") & F.col("reason").isNull())


def accepted_rows(judged: DataFrame) -> DataFrame:
    """Accepted lines cleaned like the main table: ``file_name``, ``line_no`` and the 27 clean columns."""
    ids = ["file_name", "line_no"]
    fields = [F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(KEPT_COLUMNS)]
    return clean_incidents(judged.where("accepted").select(*ids, *fields), carry=ids)


def file_manifest(judged: DataFrame) -> DataFrame:
    """Per file: lines read, accepted and rejected, and whether and why its header can't be used."""
    return judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("accepted").cast("long").alias("accepted"),
        F.count_if(~F.col("is_header") & ~F.col("accepted")).cast("long").alias("rejected"),
        F.bool_and("usable").alias("header_ok"),
        F.max("missing_columns").alias("missing_columns"),
        F.max("repeated_columns").alias("repeated_columns"),
    )


__all__ = ["accepted_rows", "file_manifest", "judge_lines", "rejected_lines"]
