"""Revision jobs: merge corrections into the clean table, audit and time them.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.operators import revisions as rev
from beatwise.operators.cleaning import counted_rows
from beatwise.functions.dates import month_start
from beatwise.operators.quantiles import bracketed_percentiles
from beatwise.operators.risk import average_changes
from beatwise.plans.incident_table import current_incidents, update_incident_table
from beatwise.plans.inputs import clean_victims, raw_victims, revisions, with_clean
from beatwise.sources.store import materialize, run_folder

# Revisions arriving more than this many hours after recording are late (30 days).
LATE_AFTER_HOURS = 720.0
DELAY_PERCENTILES = [50.0, 90.0, 99.0, 99.9]

APPLIED_OUTPUT = [
    "incident_key",
    "occur_date",
    "occur_time",
    "boro",
    "precinct",
    "location_desc",
    "statistical_murder_flag",
    "year",
    "month_number",
    "week",
    "day_of_week",
    "hour",
    "weekend",
]


def apply_incident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table with delivered revisions merged: revised fields updated, deleted incidents removed.

    The table is stored in parts by incident, so that merging later revisions
    with :func:`beatwise.plans.incident_table.update_incident_table` rewrites
    only the parts they change.
    """
    root = run_folder(spark, "incident_table")
    tables = update_incident_table(spark, root, raw_victims(spark, data_dir), revision_rows=revisions(spark, data_dir))
    return current_incidents(tables).select(*APPLIED_OUTPUT)


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim counts per precinct and month before and after revisions, where they differ.

    The clean table is read once: each row carries its original precinct and
    month through the revision merge and contributes a "before" and an
    "after" entry, and both sides are counted in one aggregate.
    """
    clean = clean_victims(spark, data_dir).withColumns(
        {"_before_precinct": F.col("precinct"), "_before_month": month_start(F.col("occur_date"))}
    )
    merged = rev.revised_rows(clean, revisions(spark, data_dir))
    before_counted = F.col("_before_precinct").isNotNull() & F.col("_before_month").isNotNull()
    after_counted = ~F.col("deleted") & F.col("precinct").isNotNull() & F.col("occur_date").isNotNull()
    sides = merged.select(
        F.explode(
            F.array(
                F.when(
                    before_counted,
                    F.struct(
                        F.col("_before_precinct").alias("precinct"),
                        F.col("_before_month").alias("month_date"),
                        F.lit(1).cast("long").alias("before"),
                        F.lit(0).cast("long").alias("after"),
                    ),
                ),
                F.when(
                    after_counted,
                    F.struct(
                        F.col("precinct"),
                        month_start(F.col("occur_date")).alias("month_date"),
                        F.lit(0).cast("long").alias("before"),
                        F.lit(1).cast("long").alias("after"),
                    ),
                ),
            )
        ).alias("side")
    ).where(F.col("side").isNotNull()).select("side.*")
    both = sides.groupBy("precinct", "month_date").agg(
        F.sum("before").cast("long").alias("before"), F.sum("after").cast("long").alias("after")
    )
    return both.where(F.col("before") != F.col("after")).withColumn(
        "difference", F.col("after") - F.col("before")
    )


def count_revision_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's victim count changed as revisions arrived, to reproduce past reports and judge recent months."""
    return rev.count_timeline(clean_victims(spark, data_dir), revisions(spark, data_dir))


def revision_adjusted_hotspots(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Hotspot ranks before and after revisions, for precincts among the first ``k`` of either ranking.

    A precinct that doesn't qualify on one side has no rank there.  Ranks are
    taken over one row per precinct.
    """
    clean = clean_victims(spark, data_dir)

    def ranking(rows: DataFrame, side: str) -> DataFrame:
        order = Window.orderBy(F.desc("percent_change"), "precinct")
        return average_changes(counted_rows(rows)).select(
            "precinct",
            F.row_number().over(order).cast("int").alias(f"{side}_rank"),
            F.col("percent_change").alias(f"{side}_percent_change"),
        )

    revised = rev.apply_revisions(clean, revisions(spark, data_dir))
    both = ranking(clean, "raw").join(ranking(revised, "revised"), "precinct", "full")
    return both.where((F.col("raw_rank") <= k) | (F.col("revised_rank") <= k)).withColumn(
        "rank_change", F.col("raw_rank") - F.col("revised_rank")
    )


def _victim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_victims(spark, data_dir).select(F.col("INCIDENT_KEY").cast("bigint").alias("incident_key"))


def incident_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per revised incident: revision counts, recorded span, deletion and whether it is known."""
    return rev.revision_history(revisions(spark, data_dir), _victim_keys(spark, data_dir))


def orphan_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions the merge cannot apply: unknown incident or unusable change type."""
    return rev.orphan_revisions(revisions(spark, data_dir), _victim_keys(spark, data_dir))


def late_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival month: revisions, exact median and maximum delay in hours, and late arrivals.

    The median is exact but computed without gathering a month into one
    task (see :func:`beatwise.operators.quantiles.bracketed_percentiles`).
    Its passes and the monthly aggregate read one checkpointed two-column
    projection of the distinct revisions rather than the revision table.
    """
    rows = materialize(
        rev.distinct_revisions(revisions(spark, data_dir)).select(
            F.trunc(F.to_date("received_at"), "month").alias("month_date"),
            rev.delay_hours().alias("delay_hours"),
        )
    )
    per_month = rows.groupBy("month_date").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.max("delay_hours").alias("max_delay_hours"),
        F.count_if(F.col("delay_hours") > LATE_AFTER_HOURS).cast("long").alias("late_revisions"),
    )
    medians = bracketed_percentiles(rows, "delay_hours", [0.5], ["month_date"]).select(
        "month_date", F.col("value").alias("median_delay_hours")
    )
    return per_month.join(medians, "month_date", "left").select(
        "month_date", "revisions", "median_delay_hours", "max_delay_hours", "late_revisions"
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 50/90/99/99.9th percentiles of revision delay in hours."""
    rows = rev.distinct_revisions(revisions(spark, data_dir)).select(
        rev.delay_hours().alias("delay_hours")
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(p) for p in DELAY_PERCENTILES]).alias("percentile"),
        F.percentile_approx("delay_hours", [p / 100 for p in DELAY_PERCENTILES], 100_000).alias("value"),
    )
    return rows.agg(pairs.alias("pairs")).select(F.inline("pairs")).select(
        F.col("percentile").cast("double"), F.col("value").cast("double")
    )


# Reference SQL (DuckDB) stating what each job returns, used by the tests.
_REVISION_CTES = """
    , rev AS (SELECT DISTINCT * FROM incident_revisions),
    typed AS (SELECT *, upper(trim(change_type)) AS ct,
                     coalesce(upper(trim(change_type)) IN ('UPDATE', 'RESTATE', 'DELETE'), FALSE) AS valid
              FROM rev),
    victim_keys AS (SELECT DISTINCT CAST(INCIDENT_KEY AS BIGINT) AS incident_key FROM incident_victims)
"""
REVISION_HISTORY_SQL = with_clean(
    _REVISION_CTES
    + """
    SELECT t.incident_key, count(*) AS revisions, count(*) FILTER (WHERE valid) AS valid_revisions,
           min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
           coalesce(bool_or(valid AND ct = 'DELETE'), FALSE) AS deleted,
           bool_or(k.incident_key IS NOT NULL) AS known
    FROM typed t LEFT JOIN victim_keys k USING (incident_key)
    GROUP BY t.incident_key
    """
)
UNAPPLIABLE_REVISIONS_SQL = with_clean(
    _REVISION_CTES
    + """
    SELECT revision_id, incident_key, change_type, 'unknown_incident' AS reason, received_at
    FROM typed WHERE incident_key NOT IN (SELECT incident_key FROM victim_keys)
    UNION ALL
    SELECT revision_id, incident_key, change_type, 'bad_change_type', received_at FROM typed WHERE NOT valid
    """
)
ARRIVAL_DELAYS_SQL = with_clean(
    _REVISION_CTES
    + """
    , d AS (SELECT CAST(date_trunc('month', received_at) AS DATE) AS month_date,
                   (epoch_us(received_at) - epoch_us(recorded_at)) / 3.6e9 AS delay_hours FROM typed)
    SELECT month_date, count(*) AS revisions, quantile_cont(delay_hours, 0.5) AS median_delay_hours,
           max(delay_hours) AS max_delay_hours, count(*) FILTER (WHERE delay_hours > 720) AS late_revisions
    FROM d GROUP BY month_date
    """
)
_APPLIED_CTES = (
    _REVISION_CTES
    + """
    , changes AS (SELECT * FROM typed WHERE valid AND ct IN ('UPDATE', 'RESTATE')),
    effects AS (
      SELECT incident_key,
        count(new_precinct) > 0 AS set_precinct,
        first(new_precinct ORDER BY recorded_at DESC, revision_id DESC) FILTER (WHERE new_precinct IS NOT NULL) AS v_precinct,
        count(new_boro) > 0 AS set_boro,
        first(new_boro ORDER BY recorded_at DESC, revision_id DESC) FILTER (WHERE new_boro IS NOT NULL) AS v_boro,
        count(new_occur_date) > 0 AS set_date,
        first(new_occur_date ORDER BY recorded_at DESC, revision_id DESC) FILTER (WHERE new_occur_date IS NOT NULL) AS v_date,
        count(new_occur_time) > 0 AS set_time,
        first(new_occur_time ORDER BY recorded_at DESC, revision_id DESC) FILTER (WHERE new_occur_time IS NOT NULL) AS v_time,
        count(new_murder_flag) > 0 AS set_flag,
        first(new_murder_flag ORDER BY recorded_at DESC, revision_id DESC) FILTER (WHERE new_murder_flag IS NOT NULL) AS v_flag,
        count(new_location_desc) > 0 AS set_place,
        first(new_location_desc ORDER BY recorded_at DESC, revision_id DESC) FILTER (WHERE new_location_desc IS NOT NULL) AS v_place
      FROM changes GROUP BY incident_key
    ),
    deleted AS (SELECT DISTINCT incident_key FROM typed WHERE valid AND ct = 'DELETE'),
    merged AS (
      SELECT c.incident_key,
        CASE WHEN e.set_date THEN
          CASE WHEN regexp_full_match(trim(e.v_date), '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}')
            THEN CAST(try_strptime(replace(trim(e.v_date), '-', '/'), '%m/%d/%Y') AS DATE) END
          ELSE c.occur_date END AS occur_date,
        CASE WHEN e.set_time THEN
          CASE WHEN regexp_full_match(trim(e.v_time), '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                AND CAST(split_part(trim(e.v_time), ':', 1) AS INT) <= 23
                AND CAST(split_part(trim(e.v_time), ':', 2) AS INT) <= 59
                AND CAST(split_part(trim(e.v_time), ':', 3) AS INT) <= 59
            THEN CAST(split_part(trim(e.v_time), ':', 1) AS INT) * 3600
               + CAST(split_part(trim(e.v_time), ':', 2) AS INT) * 60
               + CAST(split_part(trim(e.v_time), ':', 3) AS INT) END
          ELSE c.occur_time END AS occur_time,
        CASE WHEN e.set_boro THEN lower(CASE WHEN trim(e.v_boro) IN ('', 'NA') THEN NULL ELSE trim(e.v_boro) END)
          ELSE c.boro END AS boro,
        CASE WHEN e.set_precinct THEN CAST(e.v_precinct AS INT) ELSE c.precinct END AS precinct,
        CASE WHEN e.set_place THEN lower(CASE WHEN trim(e.v_place) IN ('', 'NA') THEN NULL ELSE trim(e.v_place) END)
          ELSE c.location_desc END AS location_desc,
        CASE WHEN e.set_flag THEN
          CASE WHEN trim(e.v_flag) IN ('T', 'TRUE', 'true', 'True') THEN TRUE
               WHEN trim(e.v_flag) IN ('F', 'FALSE', 'false', 'False') THEN FALSE END
          ELSE c.statistical_murder_flag END AS statistical_murder_flag
      FROM clean_incidents c LEFT JOIN effects e USING (incident_key)
      WHERE c.incident_key NOT IN (SELECT incident_key FROM deleted)
    ),
    applied AS (
      SELECT *, CAST(year(occur_date) AS INT) AS year, CAST(month(occur_date) AS INT) AS month_number,
             CAST(weekofyear(occur_date) AS INT) AS week, dayname(occur_date) AS day_of_week,
             CAST(floor(occur_time / 3600) AS INT) AS hour, coalesce(isodow(occur_date) >= 6, FALSE) AS weekend
      FROM merged
    )
"""
)
APPLIED_REVISIONS_SQL = with_clean(
    _APPLIED_CTES
    + """
    SELECT incident_key, occur_date, occur_time, boro, precinct, location_desc, statistical_murder_flag,
           year, month_number, week, day_of_week, hour, weekend FROM applied
    """
)
COUNT_CHANGES_SQL = with_clean(
    _APPLIED_CTES
    + """
    , b AS (SELECT precinct, CAST(date_trunc('month', occur_date) AS DATE) AS month_date, count(*) AS n
            FROM counted GROUP BY ALL),
    a AS (SELECT precinct, CAST(date_trunc('month', occur_date) AS DATE) AS month_date, count(*) AS n
          FROM applied WHERE precinct IS NOT NULL AND occur_date IS NOT NULL GROUP BY ALL)
    SELECT coalesce(a.precinct, b.precinct) AS precinct, coalesce(a.month_date, b.month_date) AS month_date,
           coalesce(b.n, 0) AS before, coalesce(a.n, 0) AS after, coalesce(a.n, 0) - coalesce(b.n, 0) AS difference
    FROM a FULL OUTER JOIN b ON a.precinct = b.precinct AND a.month_date = b.month_date
    WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
    """
)
_AVERAGES = """(
      SELECT precinct, avg(n) FILTER (WHERE year BETWEEN 2019 AND 2021) AS h,
             avg(n) FILTER (WHERE year BETWEEN 2022 AND 2024) AS r
      FROM (SELECT precinct, year, count(*) AS n FROM {rows}
            WHERE precinct IS NOT NULL AND occur_date IS NOT NULL GROUP BY ALL)
      GROUP BY precinct
    )"""
_RANKING = """(
      SELECT precinct, (r - h) * 100 / h AS pc, row_number() OVER (ORDER BY (r - h) * 100 / h DESC, precinct) AS k
      FROM {averages} WHERE h >= 10 AND r IS NOT NULL
    )"""
HOTSPOT_RANK_CHANGES_SQL = with_clean(
    _APPLIED_CTES
    + f"""
    , a AS {_RANKING.format(averages=_AVERAGES.format(rows="clean_incidents"))},
    b AS {_RANKING.format(averages=_AVERAGES.format(rows="applied"))}
    SELECT precinct, a.k AS raw_rank, a.pc AS raw_percent_change, b.k AS revised_rank,
           b.pc AS revised_percent_change, a.k - b.k AS rank_change
    FROM a FULL JOIN b USING (precinct) WHERE a.k <= 15 OR b.k <= 15
    """
)
# The whole table merged anew for the begin and end of every month in which revisions arrived.
COUNT_TIMELINE_SQL = with_clean(
    _REVISION_CTES
    + """
    , months AS (SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS m FROM rev),
    moments AS (SELECT m AS t FROM months UNION SELECT CAST(m + INTERVAL 1 MONTH AS DATE) FROM months),
    state AS (
      SELECT t, incident_key, bool_or(ct = 'DELETE') AS deleted,
             count(new_occur_date) FILTER (WHERE ct <> 'DELETE') > 0 AS moved,
             first(trim(new_occur_date) ORDER BY recorded_at DESC, revision_id DESC)
               FILTER (WHERE ct <> 'DELETE' AND new_occur_date IS NOT NULL) AS v
      FROM typed JOIN moments ON received_at < t WHERE valid GROUP BY ALL
    ),
    dated AS (
      SELECT t, CASE WHEN moved IS NULL OR NOT moved THEN occur_date
                     WHEN regexp_full_match(v, '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}')
                       THEN CAST(try_strptime(replace(v, '-', '/'), '%m/%d/%Y') AS DATE) END AS d
      FROM (SELECT * FROM clean_incidents, moments) LEFT JOIN state USING (t, incident_key)
      WHERE deleted IS NULL OR NOT deleted
    ),
    counts AS (SELECT t, CAST(date_trunc('month', d) AS DATE) AS month_date, count(*) AS n FROM dated WHERE d IS NOT NULL GROUP BY ALL),
    pairs AS (SELECT DISTINCT month_date, m FROM counts, months)
    SELECT p.month_date, p.m AS received_month, coalesce(b.n, 0) AS before, coalesce(a.n, 0) AS after
    FROM pairs p LEFT JOIN counts b ON b.month_date = p.month_date AND b.t = p.m
    LEFT JOIN counts a ON a.month_date = p.month_date AND a.t = p.m + INTERVAL 1 MONTH
    WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)
    """
)
