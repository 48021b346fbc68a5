"""Shared inputs of the jobs: the clean victim table and its counted rows.

Cleaning is one projection over the scan, so every job recomputes it lazily
and Catalyst prunes it to the columns that job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwise.operators.cleaning import clean_incidents as clean_rows
from beatwise.operators.cleaning import counted_rows
from beatwise.sources.tables import REGISTRY, REVISIONS, VICTIMS, read_table


def raw_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw victim table as delivered."""
    return read_table(spark, data_dir, VICTIMS)


def clean_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-column clean victim table (lazy)."""
    return clean_rows(raw_victims(spark, data_dir))


def counted_victims(spark: SparkSession, data_dir: str, *required: str) -> DataFrame:
    """Clean rows with a precinct and a date (and any ``required`` columns), copies kept."""
    return counted_rows(clean_victims(spark, data_dir), *required)


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revision table as delivered."""
    return read_table(spark, data_dir, REVISIONS)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The precinct registry."""
    return read_table(spark, data_dir, REGISTRY)


# DuckDB SQL restating the clean victim table independently of the Spark code:
# a common table expression named ``clean_incidents`` over the raw view
# ``incident_victims``.  Reference SQL of the jobs builds on it.
CLEAN_INCIDENTS_CTE = """
raw_text AS (
  SELECT *,
    CASE WHEN trim(OCCUR_DATE) IN ('', 'NA') THEN NULL ELSE trim(OCCUR_DATE) END AS d_text,
    CASE WHEN trim(OCCUR_TIME) IN ('', 'NA') THEN NULL ELSE trim(OCCUR_TIME) END AS t_text
  FROM incident_victims
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_text, '[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}')
      THEN CAST(try_strptime(replace(d_text, '-', '/'), '%m/%d/%Y') AS DATE) END AS d,
    CASE WHEN regexp_full_match(t_text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         AND CAST(split_part(t_text, ':', 1) AS INT) <= 23
         AND CAST(split_part(t_text, ':', 2) AS INT) <= 59
         AND CAST(split_part(t_text, ':', 3) AS INT) <= 59
      THEN CAST(split_part(t_text, ':', 1) AS INT) * 3600
         + CAST(split_part(t_text, ':', 2) AS INT) * 60
         + CAST(split_part(t_text, ':', 3) AS INT) END AS t
  FROM raw_text
),
clean_incidents AS (
  SELECT
    CAST(INCIDENT_KEY AS BIGINT) AS incident_key,
    d AS occur_date,
    t AS occur_time,
    lower(CASE WHEN trim(BORO) IN ('', 'NA') THEN NULL ELSE trim(BORO) END) AS boro,
    lower(CASE WHEN trim(LOC_OF_OCCUR_DESC) IN ('', 'NA') THEN NULL ELSE trim(LOC_OF_OCCUR_DESC) END) AS loc_of_occur_desc,
    CAST(PRECINCT AS INT) AS precinct,
    CAST(JURISDICTION_CODE AS INT) AS jurisdiction_code,
    lower(CASE WHEN trim(LOC_CLASSFCTN_DESC) IN ('', 'NA') THEN NULL ELSE trim(LOC_CLASSFCTN_DESC) END) AS loc_classfctn_desc,
    lower(CASE WHEN trim(LOCATION_DESC) IN ('', 'NA') THEN NULL ELSE trim(LOCATION_DESC) END) AS location_desc,
    CASE WHEN trim(STATISTICAL_MURDER_FLAG) IN ('T', 'TRUE', 'true', 'True') THEN TRUE
         WHEN trim(STATISTICAL_MURDER_FLAG) IN ('F', 'FALSE', 'false', 'False') THEN FALSE END
      AS statistical_murder_flag,
    lower(CASE WHEN trim(PERP_AGE_GROUP) IN ('', 'NA') THEN NULL ELSE trim(PERP_AGE_GROUP) END) AS perp_age_group,
    lower(CASE WHEN trim(PERP_SEX) IN ('', 'NA') THEN NULL ELSE trim(PERP_SEX) END) AS perp_sex,
    lower(CASE WHEN trim(PERP_RACE) IN ('', 'NA') THEN NULL ELSE trim(PERP_RACE) END) AS perp_race,
    lower(CASE WHEN trim(VIC_AGE_GROUP) IN ('', 'NA') THEN NULL ELSE trim(VIC_AGE_GROUP) END) AS vic_age_group,
    lower(CASE WHEN trim(VIC_SEX) IN ('', 'NA') THEN NULL ELSE trim(VIC_SEX) END) AS vic_sex,
    lower(CASE WHEN trim(VIC_RACE) IN ('', 'NA') THEN NULL ELSE trim(VIC_RACE) END) AS vic_race,
    CASE WHEN isnan(X_COORD_CD) THEN NULL ELSE X_COORD_CD END AS x_coord_cd,
    CASE WHEN isnan(Y_COORD_CD) THEN NULL ELSE Y_COORD_CD END AS y_coord_cd,
    CASE WHEN isnan(Latitude) THEN NULL ELSE Latitude END AS latitude,
    CASE WHEN isnan(Longitude) THEN NULL ELSE Longitude END AS longitude,
    CAST(year(d) AS INT) AS year,
    monthname(d) AS month,
    CAST(month(d) AS INT) AS month_number,
    CAST(weekofyear(d) AS INT) AS week,
    dayname(d) AS day_of_week,
    CAST(floor(t / 3600) AS INT) AS hour,
    coalesce(isodow(d) >= 6, FALSE) AS weekend
  FROM parsed
),
counted AS (
  SELECT * FROM clean_incidents WHERE precinct IS NOT NULL AND occur_date IS NOT NULL
)
"""


def with_clean(select_sql: str) -> str:
    """Reference SQL: ``select_sql`` over the ``clean_incidents`` and ``counted`` CTEs.

    ``select_sql`` may start with ``, name AS (...)`` to add its own CTEs.
    """
    body = select_sql.strip()
    joiner = "" if body.startswith(",") else "\n"
    return "WITH " + CLEAN_INCIDENTS_CTE.strip() + joiner + body
