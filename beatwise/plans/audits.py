"""Cleaning and data-quality jobs over the victim table.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.operators import quality
from beatwise.operators.cleaning import CLEAN_COLUMNS, KEPT_COLUMNS, check_clean_schema
from beatwise.plans.inputs import clean_victims, raw_victims, registry, with_clean
from beatwise.sources.store import job_folder, write_snapshot
from beatwise.sources.tables import table_profile as profile_columns

# Sort order of the clean table: date, time, key, then every other stored column.
# Calendar columns follow from date and time, so they never decide.
CLEAN_ORDER = ["occur_date", "occur_time", "incident_key"] + [
    c for c in KEPT_COLUMNS if c not in ("occur_date", "occur_time", "incident_key")
]

# Columns whose distinct values are counted together: few combinations, or all set by the first.
COUNTED_TOGETHER = [
    ["occur_date", "year", "month", "month_number", "week", "day_of_week", "weekend"],
    ["occur_time", "hour"],
    ["boro", "precinct", "jurisdiction_code", "loc_of_occur_desc", "statistical_murder_flag"],
    ["perp_age_group", "perp_sex", "perp_race"],
    ["vic_age_group", "vic_sex", "vic_race"],
]
COUNTED_ALONE = [[c] for c in CLEAN_COLUMNS if not any(c in group for group in COUNTED_TOGETHER)]


def write_clean_table(raw: DataFrame, table_root: str, version: int = 1) -> DataFrame:
    """Clean ``raw``, write it as a committed snapshot at ``table_root`` and verify it.

    The written table must have the declared 27-column schema and exactly as
    many rows as the input; otherwise a ``ValueError`` is raised.
    """
    from beatwise.operators.cleaning import clean_incidents as clean_rows

    clean = clean_rows(raw)
    check_clean_schema(clean)
    written = write_snapshot(clean, table_root, version)
    check_clean_schema(written.select(*CLEAN_COLUMNS))
    raw_rows, clean_rows_n = raw.count(), written.count()
    if raw_rows != clean_rows_n:
        raise ValueError(f"clean table has {clean_rows_n} rows, input has {raw_rows}")
    return written.select(*CLEAN_COLUMNS)


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw victim rows to the typed 27-column clean table, written and verified.

    Every input row is kept, copies included.
    """
    return write_clean_table(raw_victims(spark, data_dir), job_folder(spark, "clean_incidents"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, positions, simple types and dimensions of the raw victim table."""
    return profile_columns(raw_victims(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value count of every clean column, long form."""
    return quality.null_profile(clean_victims(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every clean column, with and without NULL as a value."""
    return quality.distinct_counts(clean_victims(spark, data_dir), COUNTED_TOGETHER + COUNTED_ALONE)


def repeated_incident_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident keys on more than one victim row, with their row counts."""
    clean = clean_victims(spark, data_dir)
    return (
        clean.groupBy("incident_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


DUPLICATE_OUTPUT = [
    "incident_key",
    "occur_date",
    "occur_time",
    "boro",
    "precinct",
    "location_desc",
    "statistical_murder_flag",
    "vic_age_group",
    "vic_sex",
    "vic_race",
    "latitude",
    "longitude",
    "copies",
]


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of clean rows that are equal in all columns, with the group size."""
    return quality.duplicate_rows(clean_victims(spark, data_dir), KEPT_COLUMNS).select(*DUPLICATE_OUTPUT)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies in the clean table: rows minus distinct rows."""
    surplus = quality.surplus_copies(clean_victims(spark, data_dir), KEPT_COLUMNS)
    return spark.range(1).select(surplus.alias("surplus_rows"))


def occur_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max (floored to whole days) and missing count of incident dates.

    Dates are day numbers; the exact percentile map holds one entry per
    distinct day, a few thousand at most.
    """
    clean = clean_victims(spark, data_dir)
    day = F.unix_date("occur_date")
    q = F.percentile(day, [0.25, 0.5, 0.75])

    def as_date(c):
        return F.date_from_unix_date(F.floor(c).cast("int"))

    return clean.agg(
        F.min("occur_date").alias("min"),
        q.alias("q"),
        F.avg(day).alias("mean"),
        F.max("occur_date").alias("max"),
        F.count_if(F.col("occur_date").isNull()).cast("long").alias("missing"),
    ).select(
        "min",
        as_date(F.col("q")[0]).alias("q1"),
        as_date(F.col("q")[1]).alias("median"),
        as_date(F.col("mean")).alias("mean"),
        as_date(F.col("q")[2]).alias("q3"),
        "max",
        "missing",
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation summary of the clean table: counts, ranges and missing values.

    Plain counts and ranges need no shuffle of rows.  Distinct keys, the few
    pairs of precinct and borough, and copies are each counted from a grouping
    of just the columns concerned.
    """
    clean = clean_victims(spark, data_dir)

    def missing(c):
        return F.count_if(F.col(c).isNull()).cast("long").alias(f"missing_{c.removeprefix('occur_')}")

    places = clean.select("precinct", "boro").distinct()
    columns = ["occur_date", "occur_time", "boro", "precinct", "latitude", "longitude"]
    plain = clean.agg(
        F.count(F.lit(1)).alias("records"),
        F.min("occur_date").alias("first_date"),
        F.max("occur_date").alias("last_date"),
        F.count_if("statistical_murder_flag").cast("long").alias("fatal_records"),
        *[missing(c) for c in columns],
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).cast("long").alias("missing_either_coordinate"),
        *[f(c).alias(f"{name}_{c}") for c in ("latitude", "longitude") for name, f in (("min", F.min), ("max", F.max))],
    )
    return plain.select(
        "records",
        clean.agg(F.count_distinct("incident_key")).scalar().alias("distinct_incident_keys"),
        "first_date",
        "last_date",
        "fatal_records",
        *[f"missing_{c.removeprefix('occur_')}" for c in columns],
        "missing_either_coordinate",
        quality.surplus_copies(clean, KEPT_COLUMNS).alias("surplus_duplicates"),
        places.agg(F.count_distinct("precinct")).scalar().alias("distinct_precincts"),
        places.agg(F.count_distinct("boro")).scalar().alias("distinct_boroughs"),
        "min_latitude",
        "max_latitude",
        "min_longitude",
        "max_longitude",
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six clean rows in date, time and key order (NULLs last)."""
    top = quality.first_rows(clean_victims(spark, data_dir), CLEAN_ORDER, 6)
    return top.select(
        "position",
        "incident_key",
        "occur_date",
        "occur_time",
        "boro",
        "precinct",
        "statistical_murder_flag",
        "vic_age_group",
        "vic_sex",
        "vic_race",
    )


def sorted_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole clean table in date, time and key order with each row's position."""
    output = ["incident_key", "occur_date", "occur_time", "boro", "precinct", "statistical_murder_flag", "year", "hour"]
    return quality.with_global_position(clean_victims(spark, data_dir), CLEAN_ORDER, output)


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that disagree with the precinct registry, counted per precinct, borough and issue.

    Issues: ``unknown_precinct`` (not in the registry), ``boro_mismatch``
    (borough differs from the registry's) and ``out_of_service`` (date before
    opening or after closing).  A row may raise several.
    """
    clean = clean_victims(spark, data_dir).where(F.col("precinct").isNotNull())
    reg = registry(spark, data_dir).select(
        F.col("precinct"),
        F.lower(F.col("boro")).alias("registry_boro"),
        "opened_on",
        "closed_on",
        F.lit(True).alias("known"),
    )
    rows = clean.select("precinct", "boro", "occur_date").join(reg, "precinct", "left")
    known = F.col("known").isNotNull()
    issues = F.array(
        F.when(~known, F.lit("unknown_precinct")),
        F.when(known & F.col("boro").isNotNull() & (F.col("boro") != F.col("registry_boro")), F.lit("boro_mismatch")),
        F.when(
            known
            & F.col("occur_date").isNotNull()
            & (
                (F.col("occur_date") < F.col("opened_on"))
                | (F.col("closed_on").isNotNull() & (F.col("occur_date") > F.col("closed_on")))
            ),
            F.lit("out_of_service"),
        ),
    )
    return (
        rows.select("precinct", "boro", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
        .groupBy("precinct", "boro", "issue")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def precinct_boro_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precincts recorded under two or more boroughs, with rows and share per borough."""
    clean = clean_victims(spark, data_dir).where(
        F.col("precinct").isNotNull() & F.col("boro").isNotNull()
    )
    pairs = clean.groupBy("precinct", "boro").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("precinct")
    return (
        pairs.withColumns(
            {"_boros": F.count(F.lit(1)).over(w), "_total": F.sum("n").over(w)}
        )
        .where(F.col("_boros") >= 2)
        .select("precinct", "boro", "n", (F.col("n") / F.col("_total")).alias("share"))
    )


def incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per incident: victims, fatal victims, date span and distinct precincts and boroughs."""
    clean = clean_victims(spark, data_dir)
    return clean.groupBy("incident_key").agg(
        F.count(F.lit(1)).alias("victims"),
        F.count_if(F.col("statistical_murder_flag")).cast("long").alias("fatal_victims"),
        F.min("occur_date").alias("first_date"),
        F.max("occur_date").alias("last_date"),
        # Sets of precincts and boroughs are small; distinct counts would copy every row for each of them.
        F.size(F.collect_set("precinct")).cast("long").alias("precincts"),
        F.size(F.collect_set("boro")).cast("long").alias("boroughs"),
    )


def victims_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of victim rows per incident key."""
    per_key = clean_victims(spark, data_dir).groupBy("incident_key").agg(
        F.count(F.lit(1)).alias("victims")
    )
    return per_key.groupBy("victims").agg(F.count(F.lit(1)).alias("incidents")).withColumn(
        "rows", F.col("victims") * F.col("incidents")
    )


# Reference SQL (DuckDB) stating what each job returns, used by the tests.
MISSING_PER_COLUMN_SQL = with_clean(
    ", m AS (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in CLEAN_COLUMNS)
    + " FROM clean_incidents)\n"
    + "SELECT column_name, missing FROM (UNPIVOT m ON COLUMNS(*) INTO NAME column_name VALUE missing)"
)
DISTINCT_PER_COLUMN_SQL = with_clean(
    ", d AS (SELECT "
    + ", ".join(
        f"{{'distinct_values': count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END), "
        f"'distinct_non_null': count(DISTINCT {c})}} AS {c}"
        for c in CLEAN_COLUMNS
    )
    + " FROM clean_incidents)\n"
    + "SELECT column_name, v.distinct_values AS distinct_values, v.distinct_non_null AS distinct_non_null "
    + "FROM (UNPIVOT d ON COLUMNS(*) INTO NAME column_name VALUE v)"
)
REPEATED_KEYS_SQL = with_clean(
    "SELECT incident_key, count(*) AS n FROM clean_incidents GROUP BY incident_key HAVING count(*) > 1"
)
COPIED_ROWS_SQL = with_clean(
    ", g AS (SELECT *, count(*) OVER (PARTITION BY "
    + ", ".join(CLEAN_COLUMNS)
    + ") AS copies FROM clean_incidents)\n"
    + "SELECT "
    + ", ".join(DUPLICATE_OUTPUT)
    + " FROM g WHERE copies > 1"
)
SURPLUS_COPIES_SQL = with_clean(
    "SELECT (SELECT count(*) FROM clean_incidents)"
    " - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_incidents)) AS surplus_rows"
)
DATE_SUMMARY_SQL = with_clean(
    """
    , days AS (SELECT occur_date, occur_date - DATE '1970-01-01' AS day FROM clean_incidents)
    SELECT min(occur_date) AS min,
           DATE '1970-01-01' + CAST(floor(quantile_cont(day, 0.25)) AS INT) AS q1,
           DATE '1970-01-01' + CAST(floor(quantile_cont(day, 0.5)) AS INT) AS median,
           DATE '1970-01-01' + CAST(floor(avg(day)) AS INT) AS mean,
           DATE '1970-01-01' + CAST(floor(quantile_cont(day, 0.75)) AS INT) AS q3,
           max(occur_date) AS max,
           count(*) FILTER (WHERE occur_date IS NULL) AS missing
    FROM days
    """
)
QUALITY_SUMMARY_SQL = with_clean(
    """
    SELECT count(*) AS records, count(DISTINCT incident_key) AS distinct_incident_keys,
           min(occur_date) AS first_date, max(occur_date) AS last_date,
           count(*) FILTER (WHERE statistical_murder_flag) AS fatal_records,
           count(*) FILTER (WHERE occur_date IS NULL) AS missing_date,
           count(*) FILTER (WHERE occur_time IS NULL) AS missing_time,
           count(*) FILTER (WHERE boro IS NULL) AS missing_boro,
           count(*) FILTER (WHERE precinct IS NULL) AS missing_precinct,
           count(*) FILTER (WHERE latitude IS NULL) AS missing_latitude,
           count(*) FILTER (WHERE longitude IS NULL) AS missing_longitude,
           count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_either_coordinate,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_incidents)) AS surplus_duplicates,
           count(DISTINCT precinct) AS distinct_precincts, count(DISTINCT boro) AS distinct_boroughs,
           min(latitude) AS min_latitude, max(latitude) AS max_latitude,
           min(longitude) AS min_longitude, max(longitude) AS max_longitude
    FROM clean_incidents
    """
)
_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in CLEAN_ORDER)
FIRST_ROWS_SQL = with_clean(
    f", r AS (SELECT *, row_number() OVER (ORDER BY {_ORDER_SQL}) AS position FROM clean_incidents)\n"
    "SELECT CAST(position AS INT) AS position, incident_key, occur_date, occur_time, boro, precinct,"
    " statistical_murder_flag, vic_age_group, vic_sex, vic_race FROM r WHERE position <= 6"
)
SORTED_ROWS_SQL = with_clean(
    f", r AS (SELECT *, row_number() OVER (ORDER BY {_ORDER_SQL}) AS position FROM clean_incidents)\n"
    "SELECT position, incident_key, occur_date, occur_time, boro, precinct,"
    " statistical_murder_flag, year, hour FROM r"
)
REGISTRY_ISSUES_SQL = with_clean(
    """
    , rows AS (
      SELECT c.precinct, c.boro, c.occur_date, r.precinct IS NOT NULL AS known,
             lower(r.boro) AS registry_boro, r.opened_on, r.closed_on
      FROM clean_incidents c LEFT JOIN precinct_registry r ON r.precinct = c.precinct
      WHERE c.precinct IS NOT NULL
    ),
    issues AS (
      SELECT precinct, boro, 'unknown_precinct' AS issue FROM rows WHERE NOT known
      UNION ALL
      SELECT precinct, boro, 'boro_mismatch' FROM rows
        WHERE known AND boro IS NOT NULL AND boro <> registry_boro
      UNION ALL
      SELECT precinct, boro, 'out_of_service' FROM rows
        WHERE known AND occur_date IS NOT NULL
          AND (occur_date < opened_on OR (closed_on IS NOT NULL AND occur_date > closed_on))
    )
    SELECT precinct, boro, issue, count(*) AS n FROM issues GROUP BY precinct, boro, issue
    """
)
MIXED_BOROUGH_PRECINCTS_SQL = with_clean(
    """
    , pairs AS (
      SELECT precinct, boro, count(*) AS n FROM clean_incidents
      WHERE precinct IS NOT NULL AND boro IS NOT NULL GROUP BY precinct, boro
    ),
    mixed AS (SELECT precinct, sum(n) AS total FROM pairs GROUP BY precinct HAVING count(*) >= 2)
    SELECT p.precinct, p.boro, p.n, p.n / m.total AS share FROM pairs p JOIN mixed m USING (precinct)
    """
)
INCIDENT_SUMMARY_SQL = with_clean(
    """
    SELECT incident_key, count(*) AS victims, count(*) FILTER (WHERE statistical_murder_flag) AS fatal_victims,
           min(occur_date) AS first_date, max(occur_date) AS last_date,
           count(DISTINCT precinct) AS precincts, count(DISTINCT boro) AS boroughs
    FROM clean_incidents GROUP BY incident_key
    """
)
VICTIM_COUNT_DISTRIBUTION_SQL = with_clean(
    """
    , k AS (SELECT incident_key, count(*) AS victims FROM clean_incidents GROUP BY incident_key)
    SELECT victims, count(*) AS incidents, victims * count(*) AS rows FROM k GROUP BY victims
    """
)
