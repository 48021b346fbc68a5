"""Text and value cleaning expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens read as missing in text columns, after trimming.
NULL_TOKENS = ["", "NA"]

# Text spellings of a logical value that are accepted, as in R's as.logical.
TRUE_TOKENS = ["T", "TRUE", "true", "True"]
FALSE_TOKENS = ["F", "FALSE", "false", "False"]


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Sequence[str]) -> str:
    """Comma-separated SQL string literals."""
    return ", ".join(sql_literal(v) for v in values)


# SQL-text builders.  Each takes SQL expression text and returns SQL text,
# so a whole cleaning projection is built in a few calls to the JVM; the
# Column functions below wrap them for single columns.


def clean_text_sql(expr: str) -> str:
    """SQL: trim spaces; empty text and ``NA`` become NULL."""
    t = f"trim(CAST({expr} AS STRING))"
    return f"CASE WHEN {t} NOT IN ({sql_list(NULL_TOKENS)}) THEN {t} END"


def clean_category_sql(expr: str) -> str:
    """SQL: :func:`clean_text_sql`, then lower case."""
    return f"lower({clean_text_sql(expr)})"


def clean_typed_sql(expr: str, data_type: str, source_type: str) -> str:
    """SQL: a numeric column that may arrive as text or typed; bad text and NaN become NULL."""
    if source_type == "string":
        v = f"try_cast({clean_text_sql(expr)} AS {data_type})"
    else:
        v = f"CAST({expr} AS {data_type})"
    if data_type in ("double", "float"):
        return f"CASE WHEN NOT isnan({v}) THEN {v} END"
    return v


def parse_flag_sql(
    expr: str,
    true_tokens: Sequence[str] = TRUE_TOKENS,
    false_tokens: Sequence[str] = FALSE_TOKENS,
) -> str:
    """SQL: listed true tokens give true, false tokens false, anything else NULL."""
    t = f"trim(CAST({expr} AS STRING))"
    return (
        f"CASE WHEN {t} IN ({sql_list(true_tokens)}) THEN true "
        f"WHEN {t} IN ({sql_list(false_tokens)}) THEN false END"
    )


def clean_text(c: str) -> Column:
    """Trim spaces; empty text and ``NA`` become NULL."""
    return F.expr(clean_text_sql(quote_name(c)))


def clean_category(c: str) -> Column:
    """:func:`clean_text`, then lower case.  Placeholders such as ``(null)`` stay values."""
    return F.expr(clean_category_sql(quote_name(c)))


def clean_number(c: Column | str, data_type: str) -> Column:
    """Text or number to ``data_type``; unparseable text becomes NULL, NaN becomes NULL."""
    if isinstance(c, str):
        return F.expr(clean_typed_sql(quote_name(c), data_type, "string"))
    v = _as_column(c)
    if data_type in ("double", "float"):
        return F.when(~F.isnan(v), v)
    return v


def clean_typed(c: str, data_type: str, source_type: str) -> Column:
    """Clean a numeric column that may arrive as text or already typed."""
    return F.expr(clean_typed_sql(quote_name(c), data_type, source_type))


def parse_flag(
    c: str,
    true_tokens: Sequence[str] = TRUE_TOKENS,
    false_tokens: Sequence[str] = FALSE_TOKENS,
) -> Column:
    """Logical from text: listed true tokens give true, false tokens false, anything else NULL."""
    return F.expr(parse_flag_sql(quote_name(c), true_tokens, false_tokens))


def is_integer_text(c: Column | str) -> Column:
    """True when the trimmed text is an optionally signed run of digits that fits 64 bits."""
    text = F.trim(_as_column(c))
    return F.coalesce(text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("bigint").isNotNull(), F.lit(False))
