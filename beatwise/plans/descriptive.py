"""Descriptive jobs: frequencies, sparse counts, profiles and shares.

All are aggregates over the clean victim table (copies count: a victim row
is one shooting victim).  Shares over a whole group are computed with a
window over the already-aggregated rows, never over event rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import weekday_name
from beatwise.operators.panel import monthly_counts, yearly_counts
from beatwise.plans.inputs import clean_victims, counted_victims, with_clean
from beatwise.sources.store import materialize


def _frequency(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def borough_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim rows per borough, missing as its own group."""
    return _frequency(clean_victims(spark, data_dir), "boro")


def year_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim rows per calendar year, missing date as its own group."""
    return _frequency(clean_victims(spark, data_dir), "year")


def precinct_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim rows per precinct, missing as its own group."""
    return _frequency(clean_victims(spark, data_dir), "precinct")


def precinct_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse victim counts per precinct and month (observed combinations only)."""
    counts = monthly_counts(counted_victims(spark, data_dir), ["precinct"])
    return counts.select(
        "precinct",
        F.year("month_date").alias("year"),
        F.month("month_date").alias("month_number"),
        "month_date",
        "shootings",
    )


def precinct_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse victim counts per precinct and year (observed combinations only)."""
    return yearly_counts(counted_victims(spark, data_dir), ["precinct"])


def suspect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents (distinct keys) and rows per suspect age group and sex."""
    clean = clean_victims(spark, data_dir)
    return clean.groupBy("perp_age_group", "perp_sex").agg(
        F.count_distinct("incident_key").alias("incidents"),
        F.count(F.lit(1)).alias("rows"),
    )


def victim_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims, fatal victims and share of all rows per victim age group and sex."""
    clean = clean_victims(spark, data_dir)
    groups = clean.groupBy("vic_age_group", "vic_sex").agg(
        F.count(F.lit(1)).alias("victims"),
        F.count_if(F.col("statistical_murder_flag")).cast("long").alias("fatal"),
    )
    total = F.sum("victims").over(Window.partitionBy())
    return groups.withColumn("share", F.col("victims") / total)


def location_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fatal rows and share per place type, among rows that name a place."""
    rows = clean_victims(spark, data_dir).where(F.col("location_desc").isNotNull())
    groups = rows.groupBy("location_desc").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("statistical_murder_flag")).cast("long").alias("fatal"),
    )
    groups = materialize(groups)
    total = groups.agg(F.sum("n")).scalar()
    return groups.select("location_desc", "n", "fatal", (F.col("n") / total).alias("share"))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim counts for all 7 x 24 weekday-hour cells, zero when empty."""
    rows = clean_victims(spark, data_dir).where(
        F.col("occur_date").isNotNull() & F.col("occur_time").isNotNull()
    )
    counts = rows.groupBy(
        (F.weekday("occur_date") + 1).alias("weekday_number"), F.col("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    # The 168 cells: a fixed grid, generated in one row, merged by union-then-sum.
    cells = spark.range(1).select(
        F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday_number")
    ).select("weekday_number", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = (
        cells.select("weekday_number", "hour", F.lit(0).cast("long").alias("n"))
        .unionByName(counts)
        .groupBy("weekday_number", "hour")
        .agg(F.sum("n").alias("n"))
    )
    # 2024-01-01 is a Monday: weekday k is that date plus k - 1 days.
    monday = F.make_date(F.lit(2024), F.lit(1), F.lit(1))
    return filled.select(
        weekday_name(F.date_add(monday, F.col("weekday_number") - 1)).alias("day_of_week"),
        F.col("weekday_number").cast("int"),
        F.col("hour").cast("int"),
        F.col("n").cast("long"),
    )


def fatality_share_by_precinct_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims, fatal victims, unknown flags and fatal share per precinct and year."""
    rows = counted_victims(spark, data_dir)
    return rows.groupBy("precinct", "year").agg(
        F.count(F.lit(1)).alias("victims"),
        F.count_if(F.col("statistical_murder_flag")).cast("long").alias("fatal"),
        F.count_if(F.col("statistical_murder_flag").isNull()).cast("long").alias("unknown_flag"),
    ).withColumn("fatal_share", F.col("fatal") / F.col("victims"))


def seasonal_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, average per year and share of victims for each calendar month 1-12.

    Rows are counted once per (year, month); that small table is checkpointed
    and the month totals, the year span and the grand total all read it.
    """
    rows = clean_victims(spark, data_dir).where(F.col("occur_date").isNotNull())
    per_year_month = materialize(
        rows.groupBy("year", "month_number").agg(F.count(F.lit(1)).alias("total"))
    )
    counts = per_year_month.groupBy("month_number").agg(F.sum("total").alias("total"))
    months = spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_number"))
    filled = (
        months.select("month_number", F.lit(0).cast("long").alias("total"))
        .unionByName(counts)
        .groupBy("month_number")
        .agg(F.sum("total").alias("total"))
    )
    span = per_year_month.agg(
        F.struct(
            (F.max("year") - F.min("year") + 1).alias("years"), F.sum("total").alias("rows")
        )
    ).scalar()
    return filled.select(
        F.col("month_number").cast("int"),
        F.date_format(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1)), "MMMM").alias("month"),
        F.col("total").cast("long"),
        (F.col("total") / span["years"]).alias("average_per_year"),
        (F.col("total") / span["rows"]).alias("share"),
    )


def precinct_share_of_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each precinct's share of the year's counted victims."""
    counts = yearly_counts(counted_victims(spark, data_dir), ["precinct"])
    w = Window.partitionBy("year")
    return counts.withColumn("city_total", F.sum("shootings").over(w).cast("long")).withColumn(
        "share", F.col("shootings") / F.col("city_total")
    )


def multi_victim_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims, incidents, multi-victim incidents and the largest incident per precinct and year."""
    per_incident = counted_victims(spark, data_dir).groupBy("precinct", "year", "incident_key").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_incident.groupBy("precinct", "year").agg(
        F.sum("rows").cast("long").alias("victims"),
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("rows") >= 2).cast("long").alias("multi_victim_incidents"),
        F.max("rows").cast("long").alias("max_victims"),
    )


def precinct_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, located rows, mean and range of coordinates per precinct."""
    rows = clean_victims(spark, data_dir).where(F.col("precinct").isNotNull())
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    lat = F.when(located, F.col("latitude"))
    lon = F.when(located, F.col("longitude"))
    return rows.groupBy("precinct").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(located).cast("long").alias("located"),
        F.avg(lat).alias("mean_latitude"),
        F.avg(lon).alias("mean_longitude"),
        F.min(lat).alias("min_latitude"),
        F.max(lat).alias("max_latitude"),
        F.min(lon).alias("min_longitude"),
        F.max(lon).alias("max_longitude"),
    )


def yearly_top_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten precincts with most victims in each year, ties by lower precinct."""
    counts = yearly_counts(counted_victims(spark, data_dir), ["precinct"])
    w = Window.partitionBy("year").orderBy(F.desc("shootings"), F.asc("precinct"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 10)
        .select("year", "rank", "precinct", "shootings")
    )


def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct incidents per year and overall, from HyperLogLog++ sketches.

    ``rollup`` computes the per-year rows and the grand total in one
    aggregate; ``grouping`` tells the total apart from the year-missing group.
    Relative standard deviation 1% keeps estimates well inside 5%.
    """
    clean = clean_victims(spark, data_dir)
    return clean.rollup("year").agg(
        F.approx_count_distinct("incident_key", 0.01).alias("distinct_incidents"),
        F.grouping("year").alias("_total"),
    ).select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.lit("year")).alias("scope"),
        F.col("year").cast("int"),
        F.col("distinct_incidents").cast("long"),
    )


# Reference SQL (DuckDB) stating what each job returns, used by the tests.
VICTIMS_PER_BOROUGH_SQL = with_clean("SELECT boro, count(*) AS n FROM clean_incidents GROUP BY boro")
VICTIMS_PER_YEAR_SQL = with_clean("SELECT year, count(*) AS n FROM clean_incidents GROUP BY year")
VICTIMS_PER_PRECINCT_SQL = with_clean("SELECT precinct, count(*) AS n FROM clean_incidents GROUP BY precinct")
PRECINCT_MONTH_COUNTS_SQL = with_clean(
    """
    SELECT precinct, year, month_number, make_date(year, month_number, 1) AS month_date,
           count(*) AS shootings
    FROM counted GROUP BY precinct, year, month_number
    """
)
PRECINCT_YEAR_COUNTS_SQL = with_clean(
    "SELECT precinct, year, count(*) AS shootings FROM counted GROUP BY precinct, year"
)
SUSPECT_GROUPS_SQL = with_clean(
    """
    SELECT perp_age_group, perp_sex, count(DISTINCT incident_key) AS incidents, count(*) AS rows
    FROM clean_incidents GROUP BY perp_age_group, perp_sex
    """
)
VICTIM_GROUPS_SQL = with_clean(
    """
    SELECT vic_age_group, vic_sex, count(*) AS victims,
           count(*) FILTER (WHERE statistical_murder_flag) AS fatal,
           count(*) / (SELECT count(*) FROM clean_incidents) AS share
    FROM clean_incidents GROUP BY vic_age_group, vic_sex
    """
)
PLACE_TYPES_SQL = with_clean(
    """
    SELECT location_desc, count(*) AS n, count(*) FILTER (WHERE statistical_murder_flag) AS fatal,
           count(*) / (SELECT count(*) FROM clean_incidents WHERE location_desc IS NOT NULL) AS share
    FROM clean_incidents WHERE location_desc IS NOT NULL GROUP BY location_desc
    """
)
WEEKDAY_HOUR_GRID_SQL = with_clean(
    """
    , cells AS (SELECT w.range AS weekday_number, h.range AS hour FROM range(1, 8) w, range(0, 24) h),
    observed AS (
      SELECT isodow(occur_date) AS weekday_number, hour, count(*) AS n
      FROM clean_incidents WHERE occur_date IS NOT NULL AND occur_time IS NOT NULL GROUP BY ALL
    )
    SELECT dayname(DATE '2024-01-01' + CAST(c.weekday_number - 1 AS INT)) AS day_of_week,
           CAST(c.weekday_number AS INT) AS weekday_number, CAST(c.hour AS INT) AS hour,
           coalesce(o.n, 0) AS n
    FROM cells c LEFT JOIN observed o ON o.weekday_number = c.weekday_number AND o.hour = c.hour
    """
)
PRECINCT_YEAR_FATALITY_SQL = with_clean(
    """
    SELECT precinct, year, count(*) AS victims,
           count(*) FILTER (WHERE statistical_murder_flag) AS fatal,
           count(*) FILTER (WHERE statistical_murder_flag IS NULL) AS unknown_flag,
           count(*) FILTER (WHERE statistical_murder_flag) / count(*) AS fatal_share
    FROM counted GROUP BY precinct, year
    """
)
MONTH_SEASONALITY_SQL = with_clean(
    """
    , dated AS (SELECT * FROM clean_incidents WHERE occur_date IS NOT NULL),
    months AS (SELECT range AS month_number FROM range(1, 13)),
    totals AS (SELECT month_number, count(*) AS total FROM dated GROUP BY month_number)
    SELECT CAST(m.month_number AS INT) AS month_number,
           monthname(make_date(2000, CAST(m.month_number AS INT), 1)) AS month,
           coalesce(t.total, 0) AS total,
           coalesce(t.total, 0) / (SELECT max(year) - min(year) + 1 FROM dated) AS average_per_year,
           coalesce(t.total, 0) / (SELECT count(*) FROM dated) AS share
    FROM months m LEFT JOIN totals t ON t.month_number = m.month_number
    """
)
PRECINCT_YEAR_SHARE_SQL = with_clean(
    """
    , c AS (SELECT precinct, year, count(*) AS shootings FROM counted GROUP BY precinct, year)
    SELECT precinct, year, shootings, sum(shootings) OVER (PARTITION BY year) AS city_total,
           shootings / sum(shootings) OVER (PARTITION BY year) AS share
    FROM c
    """
)
PRECINCT_YEAR_INCIDENTS_SQL = with_clean(
    """
    , per_incident AS (
      SELECT precinct, year, incident_key, count(*) AS r FROM counted GROUP BY precinct, year, incident_key
    )
    SELECT precinct, year, sum(r) AS victims, count(*) AS incidents,
           count(*) FILTER (WHERE r >= 2) AS multi_victim_incidents, max(r) AS max_victims
    FROM per_incident GROUP BY precinct, year
    """
)
PRECINCT_LOCATIONS_SQL = with_clean(
    """
    SELECT precinct, count(*) AS rows,
           count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
           avg(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS mean_latitude,
           avg(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS mean_longitude,
           min(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS min_latitude,
           max(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS max_latitude,
           min(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS min_longitude,
           max(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS max_longitude
    FROM clean_incidents WHERE precinct IS NOT NULL GROUP BY precinct
    """
)
TOP_PRECINCTS_PER_YEAR_SQL = with_clean(
    """
    , c AS (SELECT precinct, year, count(*) AS shootings FROM counted GROUP BY precinct, year),
    r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY shootings DESC, precinct) AS rank FROM c)
    SELECT year, CAST(rank AS INT) AS rank, precinct, shootings FROM r WHERE rank <= 10
    """
)
