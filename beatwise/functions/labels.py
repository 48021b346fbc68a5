"""Display labels and numeric comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comparisons against interpolated cuts round both sides to this many decimals,
# so 5.8000000000000025 and 5.8 compare equal.
COMPARE_DECIMALS = 9


def rounded(c: Column) -> Column:
    """Round to :data:`COMPARE_DECIMALS` for threshold comparisons."""
    return F.round(c.cast("double"), COMPARE_DECIMALS)


def percent_label(c: Column) -> Column:
    """Whole-number percent text, halves to even: ``92%`` or ``-50%``."""
    return F.concat(F.bround(c, 0).cast("long").cast("string"), F.lit("%"))


def short_decimal_label(c: Column, digits: int = 1) -> Column:
    """Rounded (halves to even) number as its shortest text: ``3``, ``2.4``, ``0.8``."""
    text = F.bround(c, digits).cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(trimmed, r"\.$", "")
