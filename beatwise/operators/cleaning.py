"""Turn raw victim rows into the typed clean incident table.

Cleaning is a single projection: no shuffle, no row is dropped or
deduplicated.  It accepts raw input either typed (Parquet) or as text (CSV
scans, feed lines) and yields the same 27-column schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.functions.dates import calendar_sql, parse_hms_sql, parse_mdy_sql
from beatwise.functions.text import (
    clean_category_sql,
    clean_text_sql,
    clean_typed_sql,
    parse_flag_sql,
    quote_name,
)

# Categorical text columns that are lower-cased after trimming.
CATEGORY_COLUMNS = [
    "boro",
    "loc_of_occur_desc",
    "loc_classfctn_desc",
    "location_desc",
    "perp_age_group",
    "perp_sex",
    "perp_race",
    "vic_age_group",
    "vic_sex",
    "vic_race",
]

# The declared schema of the clean incident table: 20 kept columns, then 7 derived.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("incident_key", T.LongType()),
        T.StructField("occur_date", T.DateType()),
        T.StructField("occur_time", T.IntegerType()),
        T.StructField("boro", T.StringType()),
        T.StructField("loc_of_occur_desc", T.StringType()),
        T.StructField("precinct", T.IntegerType()),
        T.StructField("jurisdiction_code", T.IntegerType()),
        T.StructField("loc_classfctn_desc", T.StringType()),
        T.StructField("location_desc", T.StringType()),
        T.StructField("statistical_murder_flag", T.BooleanType()),
        T.StructField("perp_age_group", T.StringType()),
        T.StructField("perp_sex", T.StringType()),
        T.StructField("perp_race", T.StringType()),
        T.StructField("vic_age_group", T.StringType()),
        T.StructField("vic_sex", T.StringType()),
        T.StructField("vic_race", T.StringType()),
        T.StructField("x_coord_cd", T.DoubleType()),
        T.StructField("y_coord_cd", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("month_number", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("weekend", T.BooleanType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
KEPT_COLUMNS = CLEAN_COLUMNS[:20]
CALENDAR_COLUMNS = CLEAN_COLUMNS[20:]

_NUMERIC = {
    "incident_key": "bigint",
    "precinct": "int",
    "jurisdiction_code": "int",
    "x_coord_cd": "double",
    "y_coord_cd": "double",
    "latitude": "double",
    "longitude": "double",
}


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


def _kept_sql(name: str, source_type: str) -> str:
    col = quote_name(name)
    if name == "occur_date":
        return col if source_type == "date" else parse_mdy_sql(col)
    if name == "occur_time":
        return col if source_type in ("int", "integer") else parse_hms_sql(col)
    if name == "statistical_murder_flag":
        return col if source_type == "boolean" else parse_flag_sql(col)
    if name in _NUMERIC:
        return clean_typed_sql(col, _NUMERIC[name], source_type)
    if name in CATEGORY_COLUMNS:
        return clean_category_sql(col)
    return clean_text_sql(col)


def clean_incidents(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Raw victim rows (typed or text) to the 27-column clean table, one row per input row.

    Names are lower-cased and the 20 kept columns selected in order; text is
    trimmed with empty text and ``NA`` read as missing; ten categories are
    lower-cased; dates are month/day/year; times become seconds since
    midnight; the murder flag accepts R's logical spellings; NaN coordinates
    become NULL.  Calendar columns derive from the clean date and time.
    Columns named in ``carry`` (lower case) are passed through first.

    The projection is written as SQL expression text, so building it costs a
    few calls to the JVM however many columns it cleans.  Calendar columns
    are a second projection over the parsed date, which Catalyst keeps
    separate (the date is used five times), so each row's date is parsed once.
    """
    df = lowercase_names(raw)
    carry = list(carry)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in KEPT_COLUMNS if c not in types]
    if missing:
        raise ValueError(f"raw table lacks columns {missing}")
    carried = [quote_name(c) for c in carry]
    kept = df.select(
        *[F.col(c) for c in carried],
        *[
            F.expr(
                f"CAST({_kept_sql(c, types[c])} AS {CLEAN_SCHEMA[c].dataType.simpleString()}) AS {quote_name(c)}"
            )
            for c in KEPT_COLUMNS
        ],
    )
    calendar = calendar_sql(quote_name("occur_date"), quote_name("occur_time"))
    return kept.select(
        *[F.col(c) for c in carried],
        *[F.col(quote_name(c)) for c in KEPT_COLUMNS],
        *[
            F.expr(f"CAST({calendar[c]} AS {CLEAN_SCHEMA[c].dataType.simpleString()}) AS {quote_name(c)}")
            for c in CALENDAR_COLUMNS
        ],
    )


def check_clean_schema(df: DataFrame) -> None:
    """Raise unless ``df`` has exactly the declared clean columns and types, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in CLEAN_SCHEMA.fields]
    if got != want:
        raise ValueError(f"clean table schema mismatch:\n got  {got}\n want {want}")


def counted_rows(clean: DataFrame, *required: str) -> DataFrame:
    """Rows that count toward activity: non-null precinct and date, plus any ``required`` columns.

    Copies are kept: every victim row counts once.
    """
    cond = F.col("precinct").isNotNull() & F.col("occur_date").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return clean.where(cond)
