"""Date, time and calendar expressions.

Dates arrive as month/day/year text.  Times become integer seconds since
midnight because Spark has no enabled time-of-day type.  Calendar names are
English, as the weekend rule assumes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatwise.functions.text import clean_text_sql, quote_name, sql_literal

# Month/day/year with 1-2 digit month and day, "/" or "-" between, 4-digit year.
MDY_PATTERN = r"^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})$"
# Hour:minute:second, 1-2 digits each, hour at most 23, minute and second at most 59.
HMS_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])$"


def parse_mdy_sql(expr: str) -> str:
    """SQL: month/day/year text to a date; any other shape or an impossible date gives NULL."""
    t = clean_text_sql(expr)
    iso = f"regexp_replace({t}, {sql_literal(MDY_PATTERN)}, '$3-$1-$2')"
    return f"CASE WHEN {t} RLIKE {sql_literal(MDY_PATTERN)} THEN try_to_date({iso}, 'yyyy-M-d') END"


def parse_hms_sql(expr: str) -> str:
    """SQL: hour:minute:second text to seconds since midnight; out-of-range or other text gives NULL.

    The pattern itself bounds each part, so one match decides validity and
    the parts are read with the literal ``split_part``.
    """
    t = clean_text_sql(expr)
    h, m, s = (f"CAST(split_part({t}, ':', {i}) AS INT)" for i in (1, 2, 3))
    return f"CASE WHEN {t} RLIKE {sql_literal(HMS_PATTERN)} THEN {h} * 3600 + {m} * 60 + {s} END"


def calendar_sql(d: str, seconds: str) -> dict[str, str]:
    """SQL of the seven derived calendar columns from a date and seconds since midnight."""
    return {
        "year": f"year({d})",
        "month": f"date_format({d}, 'MMMM')",
        "month_number": f"month({d})",
        "week": f"weekofyear({d})",
        "day_of_week": f"date_format({d}, 'EEEE')",
        "hour": f"CAST(floor({seconds} / 3600) AS INT)",
        "weekend": f"coalesce(weekday({d}) >= 5, false)",
    }


def parse_mdy(c: str) -> Column:
    """Month/day/year text to a date; any other shape or an impossible date gives NULL."""
    return F.expr(parse_mdy_sql(quote_name(c)))


def parse_hms(c: str) -> Column:
    """Hour:minute:second text to seconds since midnight; out-of-range or other text gives NULL."""
    return F.expr(parse_hms_sql(quote_name(c)))


def month_name(d: Column) -> Column:
    """Full English month name."""
    return F.date_format(d, "MMMM")


def weekday_name(d: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(d, "EEEE")


def weekday_number(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(d) + 1


def hour_of_day(seconds: Column) -> Column:
    """Hour 0-23 from seconds since midnight."""
    return F.floor(seconds / 3600).cast("int")


def weekend_flag(d: Column) -> Column:
    """True on Saturday or Sunday, false otherwise, also when the date is missing."""
    return F.coalesce(F.weekday(d) >= 5, F.lit(False))


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month").cast("date")


def utc_date(moment: Column) -> Column:
    """The date of a timestamp in UTC, whatever time zone the session has."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def utc_month(moment: Column) -> Column:
    """First day of the month of a timestamp in UTC."""
    return month_start(utc_date(moment))


def calendar_columns(d: str = "occur_date", seconds: str = "occur_time") -> dict[str, Column]:
    """The seven derived calendar columns of a clean incident row, from date and time column names."""
    return {k: F.expr(v) for k, v in calendar_sql(quote_name(d), quote_name(seconds)).items()}


def month_sequence(first: Column, last: Column) -> Column:
    """Array of month-start dates from ``first`` to ``last``, both included."""
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
