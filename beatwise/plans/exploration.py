"""Exploration jobs: hotspots, risk tiers, month-to-month change and trends.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
Defaults follow the analysis this library rebuilds: baseline years
2019-2021 against 2022-2024, a minimum baseline of 10 per year, the top 15
hotspots and top 25 risk precincts, risk year 2024, quartile cuts, and the
80th percentile as the meaningful-increase threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.labels import rounded
from beatwise.operators import risk
from beatwise.operators.level_shifts import level_shifts
from beatwise.operators.nearby import hotspot_cells, near_repeats
from beatwise.operators.panel import (
    add_calendar_keys,
    complete_mean,
    complete_sd,
    monthly_counts,
    observed_month_panel,
    series_window,
    whole_year_panel,
    with_change,
    with_trailing_total,
    yearly_counts,
    zero_fill,
)
from beatwise.operators.quantiles import approx_percentile_table, percentile_table
from beatwise.plans.inputs import clean_victims, counted_victims, registry, with_clean
from beatwise.sources.store import materialize
from beatwise.sources.tables import POPULATION, read_table

BASELINE_YEARS = (2019, 2021)
RECENT_YEARS = (2022, 2024)
MIN_BASELINE = 10.0
HOTSPOT_COUNT = 15
RISK_YEAR = 2024
TOP_RISK_COUNT = 25
INCREASE_QUANTILE = 0.8
# Percentiles reported for the month-to-month change distribution.
CHANGE_PERCENTILES = [50, 75, 80, 90, 95, 99]


def period_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average yearly victim count per precinct over 2019-2021, skipping years without rows."""
    avgs = risk.period_averages(
        counted_victims(spark, data_dir), "precinct", {"average_per_year": BASELINE_YEARS}
    )
    return avgs.where(F.col("years_average_per_year") > 0).select(
        "precinct",
        F.col("years_average_per_year").alias("years_with_records"),
        "average_per_year",
    )


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 precincts by percent change in average yearly count, 2019-2021 to 2022-2024."""
    return risk.emerging_hotspots(
        counted_victims(spark, data_dir),
        "precinct",
        BASELINE_YEARS,
        RECENT_YEARS,
        MIN_BASELINE,
        HOTSPOT_COUNT,
    )


def risk_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 monthly statistics and quartile risk tier of every precinct active that year."""
    return risk.risk_classification(counted_victims(spark, data_dir), RISK_YEAR)


def risk_quartile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three quartile cuts of 2024 average monthly counts."""
    stats = risk.risk_statistics(counted_victims(spark, data_dir), RISK_YEAR)
    q = F.percentile(F.col("avg_monthly_shootings"), [0.25, 0.5, 0.75])
    return stats.agg(q.alias("q")).select(
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3")
    )


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and percent of precincts in each 2024 risk tier."""
    tiers = risk_classification(spark, data_dir)
    counts = tiers.groupBy("risk_level").agg(F.count(F.lit(1)).alias("precincts"))
    total = tiers.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "risk_level",
        risk.tier_order(F.col("risk_level")).alias("level_order"),
        "precincts",
        (F.col("precincts") * 100.0 / total).alias("percent"),
    )


def top_risk_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 precincts with the highest 2024 average monthly count, tiers set against all precincts."""
    tiers = risk_classification(spark, data_dir)
    top = risk.top_by(tiers, "avg_monthly_shootings", "precinct", TOP_RISK_COUNT)
    return top.select(
        "precinct",
        "avg_monthly_shootings",
        "total_shootings",
        "risk_level",
        "rank",
        risk.decimal_label(F.col("avg_monthly_shootings")).alias("label"),
    )


def borough_risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precincts of each registry borough in each 2024 risk tier, with the share within the borough."""
    tiers = risk_classification(spark, data_dir)
    reg = registry(spark, data_dir).select("precinct", F.lower("boro").alias("boro"))
    mixed = tiers.join(reg, "precinct", "left")
    counts = mixed.groupBy("boro", "risk_level").agg(F.count(F.lit(1)).alias("precincts"))
    w = Window.partitionBy("boro")
    return counts.withColumn("share", F.col("precincts") / F.sum("precincts").over(w))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precinct moves between risk tiers from each year to the next, tiers computed afresh each year."""
    tiers = risk.yearly_risk_tiers(counted_victims(spark, data_dir)).select(
        "precinct", "year", "risk_level"
    )
    before = tiers.select(
        "precinct", (F.col("year") + 1).alias("year"), F.col("risk_level").alias("from_level")
    )
    after = tiers.select("precinct", "year", F.col("risk_level").alias("to_level"))
    return (
        before.join(after, ["precinct", "year"])
        .groupBy("year", "from_level", "to_level")
        .agg(F.count(F.lit(1)).alias("precincts"))
        .select(F.col("year").cast("int"), "from_level", "to_level", "precincts")
    )


def change_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled precinct x month panel over whole years with month-to-month change."""
    counts = monthly_counts(counted_victims(spark, data_dir), ["precinct"])
    panel = add_calendar_keys(whole_year_panel(counts, ["precinct"]))
    return with_change(panel, ["precinct"]).select(
        "precinct",
        F.col("year").cast("int"),
        F.col("month_number").cast("int"),
        "month_date",
        F.col("shootings").cast("long"),
        F.col("monthly_change").cast("long"),
    )


def monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled precinct x month panel over whole calendar years with month-to-month change."""
    return change_panel(spark, data_dir)


def precinct_month_anomalies(spark: SparkSession, data_dir: str, k: float = 2.0) -> DataFrame:
    """Precinct-months whose count exceeds the mean of the 3 months before by ``k`` of their standard deviations.

    Where those months are equal, any higher count is an anomaly and
    ``excess_sds`` is NULL.
    """
    w = series_window(["precinct"])
    count, mean, sd = F.col("shootings"), F.col("trailing_mean"), F.col("trailing_sd")
    return (
        change_panel(spark, data_dir)
        .select(
            "precinct",
            "month_date",
            "shootings",
            complete_mean(count, w, 3).alias("trailing_mean"),
            complete_sd(count, w, 3).alias("trailing_sd"),
        )
        .where(rounded(count) > rounded(mean + k * sd))
        .withColumn("excess_sds", (count - mean) / F.nullif(sd, F.lit(0.0)))
    )


def per_capita_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims per 100,000 residents of every precinct and year, with quartile tiers of each year's rates.

    Precincts without known residents have no rate and no tier.
    """
    counts = yearly_counts(counted_victims(spark, data_dir), ["precinct"], "victims")
    people = read_table(spark, data_dir, POPULATION).select("precinct", "year", "residents").distinct()
    rate = F.when(F.col("residents") > 0, 100_000.0 * F.col("victims") / F.col("residents"))
    rated = counts.join(people, ["precinct", "year"], "left").withColumn("victims_per_100k", rate)
    cuts = F.percentile(F.col("victims_per_100k"), [0.25, 0.5, 0.75]).over(Window.partitionBy("year"))
    tier = risk.tier_of(F.col("victims_per_100k"), *[F.col("_cuts")[i] for i in range(3)])
    return rated.withColumn("_cuts", cuts).select(
        "precinct",
        "year",
        "victims",
        "residents",
        "victims_per_100k",
        F.when(F.col("victims_per_100k").isNotNull(), tier).alias("risk_level"),
    )


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents within 1,000 feet and two weeks after another one, across precinct borders."""
    return near_repeats(clean_victims(spark, data_dir))


def victim_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squares of 1,000 feet where victims of 2022-2024 concentrate beyond chance, regardless of precinct borders."""
    return hotspot_cells(clean_victims(spark, data_dir), 2022, 2024)


def precinct_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each precinct's monthly victim count moved to a lasting new level."""
    return level_shifts(change_panel(spark, data_dir), "precinct")


def shared_change_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change panel checkpointed, for jobs that read it several times."""
    return materialize(change_panel(spark, data_dir))


def change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 50/75/80/90/95/99th percentiles of month-to-month change (zeros and falls included)."""
    return percentile_table(
        change_panel(spark, data_dir),
        "monthly_change",
        [p / 100 for p in CHANGE_PERCENTILES],
        CHANGE_PERCENTILES,
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based percentiles of month-to-month change for panels too large for exact maps."""
    return approx_percentile_table(
        change_panel(spark, data_dir),
        "monthly_change",
        [p / 100 for p in CHANGE_PERCENTILES],
        CHANGE_PERCENTILES,
    )


def change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of month-to-month change, unit bins centred on whole numbers, closed on the right."""
    changes = shared_change_panel(spark, data_dir).where(F.col("monthly_change").isNotNull())
    binned = changes.select(F.ceil(F.col("monthly_change") - 0.5).cast("long").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    lo = counts.agg(F.min("bin")).scalar()
    hi = counts.agg(F.max("bin")).scalar()
    bins = counts.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("bin"))
    filled = zero_fill(bins, counts, ["bin"], "n")
    return filled.select(
        "bin",
        (F.col("bin") - 0.5).alias("xmin"),
        (F.col("bin") + 0.5).alias("xmax"),
        F.col("n").cast("long"),
    )


def monthly_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of month-to-month change."""
    panel = change_panel(spark, data_dir)
    c = F.col("monthly_change")
    return panel.agg(
        F.min(c).cast("double").alias("min"),
        F.percentile(c, [0.25, 0.5, 0.75]).alias("q"),
        F.avg(c).alias("mean"),
        F.max(c).cast("double").alias("max"),
        F.count_if(c.isNull()).cast("long").alias("missing"),
    ).select(
        "min",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        "mean",
        F.col("q")[2].alias("q3"),
        "max",
        "missing",
    )


def exploration_threshold(panel: DataFrame) -> DataFrame:
    """One row: the 80th percentile of non-null change over the whole change panel, and how many values."""
    rows = panel.where(F.col("monthly_change").isNotNull())
    return rows.agg(
        F.percentile(F.col("monthly_change"), INCREASE_QUANTILE).alias("threshold"),
        F.count(F.lit(1)).alias("rows"),
    )


def increase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of precinct-months whose change reaches the 80th percentile of all changes."""
    rows = shared_change_panel(spark, data_dir).where(F.col("monthly_change").isNotNull())
    threshold = rows.agg(F.percentile(F.col("monthly_change"), INCREASE_QUANTILE)).scalar()
    flagged = rows.select(
        (rounded(F.col("monthly_change")) >= rounded(threshold)).alias("meaningful_increase")
    )
    counts = flagged.groupBy("meaningful_increase").agg(F.count(F.lit(1)).alias("precinct_months"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "meaningful_increase",
        "precinct_months",
        (F.col("precinct_months") * 100.0 / total).alias("percent"),
        F.when(F.col("meaningful_increase"), F.lit("Meaningful increase"))
        .otherwise(F.lit("No meaningful increase"))
        .alias("classification"),
    )


def rolling_12_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-month totals and averages per precinct on the whole-year panel."""
    panel = change_panel(spark, data_dir).select("precinct", "month_date", "shootings")
    rolled = with_trailing_total(panel, ["precinct"], 12)
    return rolled.withColumn(
        "trailing_12_average", F.col("trailing_12_total") / F.col("months_in_window")
    )


def borough_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled monthly counts per borough with trailing 12-month totals."""
    rows = clean_victims(spark, data_dir).where(
        F.col("boro").isNotNull() & F.col("occur_date").isNotNull()
    )
    counts = monthly_counts(rows, ["boro"])
    panel = observed_month_panel(counts, ["boro"])
    return with_trailing_total(panel, ["boro"], 12).select(
        "boro", "month_date", F.col("shootings").cast("long"), "trailing_12_total", "months_in_window"
    )


def precinct_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled yearly counts per precinct with change and percent change from the previous year."""
    counts = materialize(yearly_counts(counted_victims(spark, data_dir), ["precinct"]))
    bounds = counts.agg(F.struct(F.min("year").alias("lo"), F.max("year").alias("hi"))).scalar()
    grid = counts.select("precinct").distinct().select(
        "precinct", F.explode(F.sequence(bounds["lo"], bounds["hi"])).alias("year")
    )
    panel = zero_fill(grid, counts, ["precinct", "year"])
    w = Window.partitionBy("precinct").orderBy("year")
    prev = F.lag("shootings", 1).over(w)
    return panel.select(
        "precinct",
        F.col("year").cast("int"),
        F.col("shootings").cast("long"),
        prev.cast("long").alias("previous_year_shootings"),
        (F.col("shootings") - prev).cast("long").alias("change"),
        F.when(prev != 0, (F.col("shootings") - prev) * 100.0 / prev).alias("percent_change"),
    )


# Reference SQL (DuckDB) stating what each job returns, used by the tests.
BASELINE_AVERAGE_SQL = with_clean(
    """
    , yearly AS (
      SELECT precinct, year, count(*) AS n FROM counted WHERE year BETWEEN 2019 AND 2021 GROUP BY precinct, year
    )
    SELECT precinct, CAST(count(*) AS INT) AS years_with_records, avg(n) AS average_per_year
    FROM yearly GROUP BY precinct
    """
)
HOTSPOT_RANKING_SQL = with_clean(
    """
    , yearly AS (SELECT precinct, year, count(*) AS n FROM counted GROUP BY precinct, year),
    base AS (SELECT precinct, avg(n) AS historical_avg FROM yearly WHERE year BETWEEN 2019 AND 2021 GROUP BY precinct),
    recent AS (SELECT precinct, avg(n) AS recent_avg FROM yearly WHERE year BETWEEN 2022 AND 2024 GROUP BY precinct),
    cand AS (
      SELECT precinct, historical_avg, recent_avg, recent_avg - historical_avg AS shooting_change,
             (recent_avg - historical_avg) * 100 / historical_avg AS percent_change
      FROM base JOIN recent USING (precinct) WHERE historical_avg >= 10
    ),
    ranked AS (SELECT *, row_number() OVER (ORDER BY percent_change DESC, precinct) AS rank FROM cand)
    SELECT precinct, historical_avg, recent_avg, shooting_change, percent_change, CAST(rank AS INT) AS rank,
           CAST(CAST(round_even(percent_change, 0) AS BIGINT) AS VARCHAR) || '%' AS label
    FROM ranked WHERE rank <= 15
    """
)
_RISK_CTES = """
    , active AS (SELECT DISTINCT precinct FROM counted WHERE year = 2024),
    months AS (SELECT range AS m FROM range(1, 13)),
    monthly AS (SELECT precinct, month_number AS m, count(*) AS n FROM counted WHERE year = 2024 GROUP BY ALL),
    grid AS (
      SELECT a.precinct, coalesce(x.n, 0) AS n
      FROM active a CROSS JOIN months mo LEFT JOIN monthly x ON x.precinct = a.precinct AND x.m = mo.m
    ),
    stats AS (
      SELECT precinct, sum(n) / 12.0 AS avg_monthly_shootings, sum(n) AS total_shootings,
             max(n) AS max_monthly_shootings, stddev_samp(n) AS monthly_variability
      FROM grid GROUP BY precinct
    ),
    cuts AS (
      SELECT quantile_cont(avg_monthly_shootings, 0.25) AS q1, quantile_cont(avg_monthly_shootings, 0.5) AS q2,
             quantile_cont(avg_monthly_shootings, 0.75) AS q3 FROM stats
    ),
    tiers AS (
      SELECT s.*, CASE WHEN round(avg_monthly_shootings, 9) >= round(q3, 9) THEN 'Very High'
                       WHEN round(avg_monthly_shootings, 9) >= round(q2, 9) THEN 'High'
                       WHEN round(avg_monthly_shootings, 9) >= round(q1, 9) THEN 'Moderate'
                       ELSE 'Low' END AS risk_level
      FROM stats s, cuts
    )
"""
RISK_TIERS_SQL = with_clean(_RISK_CTES + "SELECT * FROM tiers")
RISK_CUTS_SQL = with_clean(_RISK_CTES + "SELECT q1, q2, q3 FROM cuts")
TIER_SHARES_SQL = with_clean(
    _RISK_CTES
    + """
    SELECT risk_level,
           CAST(CASE risk_level WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 ELSE 4 END AS INT)
             AS level_order,
           count(*) AS precincts, count(*) * 100.0 / (SELECT count(*) FROM tiers) AS percent
    FROM tiers GROUP BY risk_level
    """
)
TOP_RISK_SQL = with_clean(
    _RISK_CTES
    + """
    , r AS (SELECT *, row_number() OVER (ORDER BY avg_monthly_shootings DESC, precinct) AS rank FROM tiers)
    SELECT precinct, avg_monthly_shootings, total_shootings, risk_level, CAST(rank AS INT) AS rank,
           regexp_replace(CAST(round_even(avg_monthly_shootings, 1) AS VARCHAR), '\\.0$', '') AS label
    FROM r WHERE rank <= 25
    """
)
BOROUGH_TIER_MIX_SQL = with_clean(
    _RISK_CTES
    + """
    , mixed AS (
      SELECT lower(p.boro) AS boro, t.risk_level FROM tiers t LEFT JOIN precinct_registry p USING (precinct)
    ),
    c AS (SELECT boro, risk_level, count(*) AS precincts FROM mixed GROUP BY ALL)
    SELECT boro, risk_level, precincts, precincts / sum(precincts) OVER (PARTITION BY boro) AS share FROM c
    """
)
TIER_MOVES_SQL = with_clean(
    """
    , active AS (SELECT DISTINCT precinct, year FROM counted),
    months AS (SELECT range AS m FROM range(1, 13)),
    monthly AS (SELECT precinct, year, month_number AS m, count(*) AS n FROM counted GROUP BY ALL),
    grid AS (
      SELECT a.precinct, a.year, coalesce(x.n, 0) AS n
      FROM active a CROSS JOIN months mo
      LEFT JOIN monthly x ON x.precinct = a.precinct AND x.year = a.year AND x.m = mo.m
    ),
    stats AS (SELECT precinct, year, sum(n) / 12.0 AS a FROM grid GROUP BY precinct, year),
    cuts AS (
      SELECT year, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS q2, quantile_cont(a, 0.75) AS q3
      FROM stats GROUP BY year
    ),
    tiers AS (
      SELECT s.precinct, s.year,
             CASE WHEN round(a, 9) >= round(q3, 9) THEN 'Very High' WHEN round(a, 9) >= round(q2, 9) THEN 'High'
                  WHEN round(a, 9) >= round(q1, 9) THEN 'Moderate' ELSE 'Low' END AS risk_level
      FROM stats s JOIN cuts USING (year)
    )
    SELECT CAST(t.year AS INT) AS year, f.risk_level AS from_level, t.risk_level AS to_level, count(*) AS precincts
    FROM tiers t JOIN tiers f ON f.precinct = t.precinct AND f.year = t.year - 1
    GROUP BY ALL
    """
)
_CHANGE_CTES = """
    , precincts AS (SELECT DISTINCT precinct FROM counted),
    span AS (SELECT min(year) AS y0, max(year) AS y1 FROM counted),
    months AS (
      SELECT CAST(unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 1), INTERVAL 1 MONTH)) AS DATE)
        AS month_date FROM span
    ),
    monthly AS (SELECT precinct, make_date(year, month_number, 1) AS month_date, count(*) AS n FROM counted GROUP BY ALL),
    panel AS (
      SELECT p.precinct, CAST(year(m.month_date) AS INT) AS year, CAST(month(m.month_date) AS INT) AS month_number,
             m.month_date, coalesce(x.n, 0) AS shootings
      FROM precincts p CROSS JOIN months m
      LEFT JOIN monthly x ON x.precinct = p.precinct AND x.month_date = m.month_date
    ),
    changes AS (
      SELECT *, shootings - lag(shootings) OVER (PARTITION BY precinct ORDER BY month_date) AS monthly_change
      FROM panel
    )
"""
CHANGE_PANEL_SQL = with_clean(_CHANGE_CTES + "SELECT * FROM changes")
CHANGE_PERCENTILES_SQL = with_clean(
    _CHANGE_CTES
    + """
    , q AS (SELECT quantile_cont(monthly_change, [0.5, 0.75, 0.8, 0.9, 0.95, 0.99]) AS v FROM changes)
    SELECT CAST(unnest([50, 75, 80, 90, 95, 99]) AS INT) AS percentile, unnest(v) AS value FROM q
    """
)
CHANGE_BINS_SQL = with_clean(
    _CHANGE_CTES
    + """
    , binned AS (SELECT CAST(ceil(monthly_change - 0.5) AS BIGINT) AS bin FROM changes WHERE monthly_change IS NOT NULL),
    bins AS (SELECT range AS bin FROM range((SELECT min(bin) FROM binned), (SELECT max(bin) FROM binned) + 1)),
    c AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
    SELECT b.bin, b.bin - 0.5 AS xmin, b.bin + 0.5 AS xmax, coalesce(c.n, 0) AS n
    FROM bins b LEFT JOIN c USING (bin)
    """
)
CHANGE_SUMMARY_SQL = with_clean(
    _CHANGE_CTES
    + """
    SELECT CAST(min(monthly_change) AS DOUBLE) AS min, quantile_cont(monthly_change, 0.25) AS q1,
           quantile_cont(monthly_change, 0.5) AS median, avg(monthly_change) AS mean,
           quantile_cont(monthly_change, 0.75) AS q3, CAST(max(monthly_change) AS DOUBLE) AS max,
           count(*) FILTER (WHERE monthly_change IS NULL) AS missing
    FROM changes
    """
)
INCREASE_SHARES_SQL = with_clean(
    _CHANGE_CTES
    + """
    , rows AS (SELECT monthly_change FROM changes WHERE monthly_change IS NOT NULL),
    flagged AS (
      SELECT round(monthly_change, 9) >= round((SELECT quantile_cont(monthly_change, 0.8) FROM rows), 9)
        AS meaningful_increase FROM rows
    )
    SELECT meaningful_increase, count(*) AS precinct_months,
           count(*) * 100.0 / (SELECT count(*) FROM rows) AS percent,
           CASE WHEN meaningful_increase THEN 'Meaningful increase' ELSE 'No meaningful increase' END
             AS classification
    FROM flagged GROUP BY meaningful_increase
    """
)
TRAILING_YEAR_SQL = with_clean(
    _CHANGE_CTES
    + """
    , w AS (
      SELECT precinct, month_date, shootings,
             sum(shootings) OVER (PARTITION BY precinct ORDER BY month_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
               AS trailing_12_total,
             CAST(count(*) OVER (PARTITION BY precinct ORDER BY month_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
               AS INT) AS months_in_window
      FROM changes
    )
    SELECT *, trailing_12_total / months_in_window AS trailing_12_average FROM w
    """
)
BOROUGH_TRAILING_YEAR_SQL = with_clean(
    """
    , rows AS (SELECT boro, date_trunc('month', occur_date) AS month_date FROM clean_incidents
               WHERE boro IS NOT NULL AND occur_date IS NOT NULL),
    months AS (
      SELECT CAST(unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH)) AS DATE) AS month_date
      FROM rows
    ),
    boros AS (SELECT DISTINCT boro FROM rows),
    c AS (SELECT boro, month_date, count(*) AS n FROM rows GROUP BY ALL),
    panel AS (
      SELECT b.boro, m.month_date, coalesce(c.n, 0) AS shootings
      FROM boros b CROSS JOIN months m LEFT JOIN c ON c.boro = b.boro AND c.month_date = m.month_date
    )
    SELECT boro, month_date, shootings,
           sum(shootings) OVER (PARTITION BY boro ORDER BY month_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
             AS trailing_12_total,
           CAST(count(*) OVER (PARTITION BY boro ORDER BY month_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
             AS INT) AS months_in_window
    FROM panel
    """
)
YEAR_OVER_YEAR_SQL = with_clean(
    """
    , precincts AS (SELECT DISTINCT precinct FROM counted),
    years AS (SELECT range AS year FROM range((SELECT min(year) FROM counted), (SELECT max(year) FROM counted) + 1)),
    c AS (SELECT precinct, year, count(*) AS n FROM counted GROUP BY ALL),
    panel AS (
      SELECT p.precinct, CAST(y.year AS INT) AS year, coalesce(c.n, 0) AS shootings
      FROM precincts p CROSS JOIN years y LEFT JOIN c ON c.precinct = p.precinct AND c.year = y.year
    ),
    l AS (SELECT *, lag(shootings) OVER (PARTITION BY precinct ORDER BY year) AS previous_year_shootings FROM panel)
    SELECT precinct, year, shootings, previous_year_shootings, shootings - previous_year_shootings AS change,
           CASE WHEN previous_year_shootings <> 0
                THEN (shootings - previous_year_shootings) * 100.0 / previous_year_shootings END AS percent_change
    FROM l
    """
)
MONTH_ANOMALIES_SQL = with_clean(
    _CHANGE_CTES
    + """
    , t AS (
      SELECT precinct, month_date, shootings, avg(shootings) OVER w AS trailing_mean,
             stddev_samp(shootings) OVER w AS trailing_sd, count(*) OVER w AS months
      FROM panel WINDOW w AS (PARTITION BY precinct ORDER BY month_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    )
    SELECT precinct, month_date, shootings, trailing_mean, trailing_sd,
           CASE WHEN trailing_sd > 0 THEN (shootings - trailing_mean) / trailing_sd END AS excess_sds
    FROM t WHERE months = 3 AND shootings > round(trailing_mean + 2 * trailing_sd, 9)
    """
)
RATES_PER_RESIDENT_SQL = with_clean(
    """
    , c AS (SELECT precinct, year, count(*) AS victims FROM counted GROUP BY ALL),
    r AS (
      SELECT precinct, year, victims, residents,
             CASE WHEN residents > 0 THEN 100000.0 * victims / residents END AS rate
      FROM c LEFT JOIN (SELECT DISTINCT * FROM precinct_population) USING (precinct, year)
    ),
    q AS (SELECT year, quantile_cont(rate, [0.25, 0.5, 0.75]) AS q FROM r GROUP BY year)
    SELECT precinct, year, victims, residents, rate AS victims_per_100k,
           CASE WHEN rate IS NULL THEN NULL WHEN round(rate, 9) >= round(q[3], 9) THEN 'Very High'
                WHEN round(rate, 9) >= round(q[2], 9) THEN 'High' WHEN round(rate, 9) >= round(q[1], 9) THEN 'Moderate'
                ELSE 'Low' END AS risk_level
    FROM r JOIN q USING (year)
    """
)
NEAR_REPEATS_SQL = with_clean(
    """
    , p AS (
      SELECT DISTINCT incident_key, occur_date AS d, x_coord_cd AS x, y_coord_cd AS y FROM clean_incidents
      WHERE occur_date IS NOT NULL AND x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL
    )
    SELECT a.incident_key, CAST(min(a.d - b.d) AS INT) AS days_since_previous
    FROM p a JOIN p b ON a.incident_key <> b.incident_key AND a.d - b.d BETWEEN 1 AND 14
      AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1000 ** 2
    GROUP BY a.incident_key
    """
)
CROWDED_CELLS_SQL = with_clean(
    """
    , c AS (
      SELECT CAST(floor(x_coord_cd / 1000) AS BIGINT) AS x, CAST(floor(y_coord_cd / 1000) AS BIGINT) AS y,
             count(*) FILTER (WHERE year BETWEEN 2022 AND 2024) AS v
      FROM clean_incidents WHERE occur_date IS NOT NULL AND isfinite(x_coord_cd) AND isfinite(y_coord_cd) GROUP BY ALL
    ),
    t AS (SELECT count(*) AS n, avg(v) AS m, stddev_pop(v) AS s FROM c),
    a AS (
      SELECT c.x, c.y, c.v, sum(o.v) AS near, count(*) AS w FROM c JOIN c o ON abs(c.x - o.x) <= 1 AND abs(c.y - o.y) <= 1
      GROUP BY ALL
    ),
    z AS (SELECT x, y, v, near, (near - w * m) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1.0, 0)), 0) AS z FROM a, t)
    SELECT x AS cell_x, y AS cell_y, v AS victims, near AS nearby_victims, z AS z_score FROM z WHERE round(z, 6) >= 2.576
    """
)
