"""Small hand-checked cases for the rules that are easy to get wrong.

All inputs here are made up for the tests; expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from beatwise.operators import evaluation, panel, quality, risk
from beatwise.operators.cleaning import CLEAN_SCHEMA, clean_incidents
from beatwise.sources.tables import RAW_VICTIM_COLUMNS, RAW_VICTIM_TEXT_SCHEMA


def raw_row(**values):
    row = {c: None for c in RAW_VICTIM_COLUMNS}
    row.update({"INCIDENT_KEY": "1", "OCCUR_DATE": "01/01/2021", "OCCUR_TIME": "12:00:00"})
    row.update(values)
    return tuple(row[c] for c in RAW_VICTIM_COLUMNS)


def clean_one(spark, **values):
    df = spark.createDataFrame([raw_row(**values)], RAW_VICTIM_TEXT_SCHEMA)
    return clean_incidents(df).collect()[0]


@pytest.mark.parametrize(
    "text,year,month,week,day,weekend",
    [
        ("01/01/2021", 2021, "January", 53, "Friday", False),
        ("12/30/2024", 2024, "December", 1, "Monday", False),
        ("1/7/2024", 2024, "January", 1, "Sunday", True),
        ("01-05-2024", 2024, "January", 1, "Friday", False),
    ],
)
def test_dates_and_calendar(spark, text, year, month, week, day, weekend):
    r = clean_one(spark, OCCUR_DATE=text)
    assert (r.year, r.month, r.week, r.day_of_week, r.weekend) == (year, month, week, day, weekend)


@pytest.mark.parametrize("text", ["02/30/2024", "", "NA", None, "2024-01-05", "1/5/24"])
def test_unusable_dates_become_null_and_rows_stay(spark, text):
    r = clean_one(spark, OCCUR_DATE=text)
    assert r.occur_date is None and r.year is None and r.month is None
    assert r.weekend is False


@pytest.mark.parametrize(
    "text,seconds,hour",
    [("00:00:00", 0, 0), ("23:59:59", 86399, 23), ("7:05:09", 25509, 7), ("junk", None, None),
     ("12:30", None, None), ("24:00:00", None, None), ("UNKNOWN", None, None)],
)
def test_times(spark, text, seconds, hour):
    r = clean_one(spark, OCCUR_TIME=text)
    assert (r.occur_time, r.hour) == (seconds, hour)


@pytest.mark.parametrize(
    "text,flag",
    [("true", True), ("T", True), ("TRUE", True), ("True", True), ("F", False), ("False", False),
     ("Y", None), ("N", None), ("", None), ("tRuE", None)],
)
def test_flags(spark, text, flag):
    assert clean_one(spark, STATISTICAL_MURDER_FLAG=text).statistical_murder_flag is flag


def test_categories_trim_and_lowercase_but_keep_placeholders(spark):
    r = clean_one(spark, BORO="  North Shore ", PERP_AGE_GROUP="(null)", VIC_RACE="UNKNOWN", LOCATION_DESC="NA")
    assert (r.boro, r.perp_age_group, r.vic_race, r.location_desc) == ("north shore", "(null)", "unknown", None)


def test_numbers_and_nan(spark):
    r = clean_one(spark, PRECINCT=" 52 ", Latitude="NaN", Longitude="-72.5", X_COORD_CD="abc")
    assert (r.precinct, r.latitude, r.longitude, r.x_coord_cd) == (52, None, -72.5, None)


def test_clean_schema_is_declared(spark):
    df = spark.createDataFrame([raw_row()], RAW_VICTIM_TEXT_SCHEMA)
    out = clean_incidents(df).schema
    assert [(f.name, f.dataType) for f in out] == [(f.name, f.dataType) for f in CLEAN_SCHEMA]


def test_copies_with_null_counted_both_ways(spark):
    rows = [raw_row(BORO=None)] * 3 + [raw_row(BORO="harbor")]
    clean = clean_incidents(spark.createDataFrame(rows, RAW_VICTIM_TEXT_SCHEMA))
    assert quality.duplicate_rows(clean).count() == 3
    surplus = spark.range(1).select(quality.surplus_copies(clean).alias("s")).collect()[0].s
    assert surplus == 2


def counted_frame(spark, per_precinct_year):
    """Victim rows: ``{precinct: {year: n}}`` expanded into one row per victim."""
    rows = []
    for precinct, years in per_precinct_year.items():
        for year, n in years.items():
            rows += [(precinct, dt.date(year, 6, 1), year)] * n
    return spark.createDataFrame(rows, "precinct int, occur_date date, year int")


def test_hotspots_skip_empty_years_and_keep_falls(spark):
    counted = counted_frame(
        spark,
        {
            1: {2019: 10, 2020: 10, 2021: 10, 2022: 15, 2023: 15, 2024: 15},
            2: {2019: 12, 2022: 18},
            3: {2019: 9, 2020: 9, 2021: 9, 2022: 90},
            4: {2019: 20, 2020: 20, 2021: 20},
            5: {2019: 20, 2020: 20, 2021: 20, 2022: 10, 2023: 10, 2024: 10},
            6: {2024: 30},
        },
    )
    out = risk.emerging_hotspots(counted).orderBy("rank").collect()
    assert [r.precinct for r in out] == [1, 2, 5]
    assert [r.label for r in out] == ["50%", "50%", "-50%"]
    assert out[1].historical_avg == 12.0


def test_three_grids(spark):
    counts = spark.createDataFrame(
        [(1, "north", dt.date(2023, 11, 1), 1), (2, "south", dt.date(2024, 2, 1), 1)],
        "precinct int, boro string, month_date date, shootings long",
    )
    one_year = panel.single_year_panel(counts.drop("boro"), ["precinct"], 2024)
    whole = panel.whole_year_panel(counts.drop("boro"), ["precinct"])
    observed = panel.observed_month_panel(counts, ["precinct", "boro"])
    assert (one_year.count(), whole.count(), observed.count()) == (12, 48, 8)
    assert whole.agg(F.sum("shootings")).collect()[0][0] == 2


def test_quartile_tiers(spark):
    stats = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "precinct int, avg_monthly_shootings double")
    cuts = risk.quartile_cuts(stats)
    got = stats.select(
        "avg_monthly_shootings",
        risk.tier_of(F.col("avg_monthly_shootings"), cuts[0], cuts[1], cuts[2]).alias("t"),
        cuts.alias("c"),
    ).orderBy("avg_monthly_shootings").collect()
    assert [r.t for r in got] == ["Low", "Moderate", "High", "Very High"]
    assert [round(x, 9) for x in got[0].c] == [1.75, 2.5, 4.75]

    equal = spark.createDataFrame([(i, 5.0) for i in range(4)], "precinct int, avg_monthly_shootings double")
    cuts = risk.quartile_cuts(equal)
    tiers = equal.select(risk.tier_of(F.col("avg_monthly_shootings"), cuts[0], cuts[1], cuts[2]).alias("t"))
    assert {r.t for r in tiers.collect()} == {"Very High"}


def test_risk_statistics_zero_fill_twelve_months(spark):
    rows = [(7, dt.date(2024, 3, 5), 2024)] * 6 + [(7, dt.date(2024, 9, 5), 2024)] * 6
    counted = spark.createDataFrame(rows, "precinct int, occur_date date, year int")
    r = risk.risk_statistics(counted, 2024).collect()[0]
    assert (r.avg_monthly_shootings, r.total_shootings, r.max_monthly_shootings) == (1.0, 12, 6)
    assert math.isclose(r.monthly_variability, 2.335497, abs_tol=1e-6)


def test_threshold_ties_inclusive_and_strict(spark):
    from beatwise.operators.model import label_increase, training_threshold

    df = spark.createDataFrame([(v,) for v in [-2, 0, 0, 1, 1, 3]], "monthly_change long")
    t = training_threshold(df)
    inclusive = label_increase(df, t).where("meaningful_increase = 'yes'").count()
    strict = label_increase(df, t, strict=True).where("meaningful_increase = 'yes'").count()
    assert (inclusive, strict) == (3, 1)


def test_windows_need_complete_frames(spark):
    counts = [2, 0, 4, 1, 0, 5, 3, 8]
    df = spark.createDataFrame(
        [(1, dt.date(2020, m + 1, 1), c) for m, c in enumerate(counts)],
        "precinct int, month_date date, shootings long",
    )
    feats = panel.lag_features(df, ["precinct"]).orderBy("month_date").collect()
    assert [r.previous_month_shootings for r in feats] == [None, 2, 0, 4, 1, 0, 5, 3]
    assert [r.previous_month_change for r in feats] == [None, None, -2, 4, -3, -1, 5, -2]
    assert [r.monthly_change for r in feats] == [None, -2, 4, -3, -1, 5, -2, 5]
    r3 = [None if r.rolling_3_month_average is None else round(r.rolling_3_month_average, 6) for r in feats]
    assert r3 == [None, None, None, 2.0, 1.666667, 1.666667, 2.0, 2.666667]
    r6 = [None if r.rolling_6_month_average is None else round(r.rolling_6_month_average, 6) for r in feats]
    assert r6 == [None] * 6 + [2.0, 2.166667]
    sd = [None if r.rolling_3_month_sd is None else round(r.rolling_3_month_sd, 6) for r in feats]
    assert sd == [None, None, None, 2.0, 2.081666, 2.081666, 2.645751, 2.516611]
    kept = panel.drop_warmup(panel.lag_features(df, ["precinct"])).orderBy("month_date").collect()
    assert [r.month_date.month for r in kept] == [7, 8]


SCORES = [(0.9, "yes"), (0.8, "no"), (0.8, "yes"), (0.6, "yes"), (0.5, "yes"), (0.4, "no"), (0.3, "yes"), (0.1, "no")]


def scored_frame(spark):
    return spark.createDataFrame(
        [(s, t, "yes" if s >= 0.5 else "no") for s, t in SCORES], "score double, truth string, estimate string"
    )


def test_metrics_on_fixed_scores(spark):
    table = {r.metric: r.estimate for r in evaluation.metric_table(scored_frame(spark), "truth", "estimate", "score", with_counts=True).collect()}
    assert (table["true_positive"], table["false_positive"], table["false_negative"], table["true_negative"]) == (4, 1, 1, 2)
    assert math.isclose(table["accuracy"], 0.75)
    for k in ("precision", "recall", "f_meas"):
        assert math.isclose(table[k], 0.8)
    assert math.isclose(table["roc_auc"], 0.7)


def test_exact_roc_points(spark):
    roc = sorted(
        (r.threshold, round(r.specificity, 6), round(r.sensitivity, 6))
        for r in evaluation.roc_curve(scored_frame(spark), "truth", "score").collect()
    )
    third = round(1 / 3, 6)
    assert roc == [
        (-math.inf, 0.0, 1.0),
        (0.1, 0.0, 1.0),
        (0.3, third, 1.0),
        (0.4, third, 0.8),
        (0.5, round(2 / 3, 6), 0.8),
        (0.6, round(2 / 3, 6), 0.6),
        (0.8, round(2 / 3, 6), 0.4),
        (0.9, 1.0, 0.2),
        (math.inf, 1.0, 0.0),
    ]


def test_binned_auc_close_to_exact(spark):
    got = evaluation.binned_roc_auc(scored_frame(spark), "truth", "score").collect()[0]
    assert abs(got.roc_auc - 0.7) <= 0.005 and (got.positives, got.negatives) == (5, 3)


def test_zero_denominators_give_null(spark):
    df = spark.createDataFrame([(0.2, "no", "no")], "score double, truth string, estimate string")
    table = {r.metric: r.estimate for r in evaluation.metric_table(df, "truth", "estimate", "score").collect()}
    assert table["precision"] is None and table["recall"] is None and table["roc_auc"] is None


def tied_scores(spark, n=600, seed=7):
    """Made-up scores with many ties (20 distinct values) and random truth."""
    import random

    rng = random.Random(seed)
    rows = [(rng.randrange(20) / 20.0, rng.choice(["yes", "no", "no"])) for _ in range(n)]
    return rows, spark.createDataFrame(rows, "score double, truth string").repartition(5)


def test_exact_auc_matches_pairwise_count(spark):
    rows, df = tied_scores(spark)
    pos = [s for s, t in rows if t == "yes"]
    neg = [s for s, t in rows if t == "no"]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    got = df.select(evaluation.roc_auc_value(df, "truth", "score").alias("auc")).first().auc
    assert math.isclose(got, wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_roc_points_match_brute_force(spark):
    rows, df = tied_scores(spark, seed=11)
    n_pos = sum(t == "yes" for _, t in rows)
    n_neg = len(rows) - n_pos
    want = set()
    for t in sorted({s for s, _ in rows}):
        tp = sum(1 for s, y in rows if s >= t and y == "yes")
        fp = sum(1 for s, y in rows if s >= t and y == "no")
        want.add((t, round((n_neg - fp) / n_neg, 9), round(tp / n_pos, 9)))
    got = {
        (r.threshold, round(r.specificity, 9), round(r.sensitivity, 9))
        for r in evaluation.roc_curve(df, "truth", "score").collect()
        if not math.isinf(r.threshold)
    }
    assert got == want


@pytest.mark.parametrize("descending,inclusive", [(False, False), (False, True), (True, True), (True, False)])
def test_running_sums_match_cumulative_sums(spark, descending, inclusive):
    values = [(k, (k * 37) % 11) for k in range(200)]
    df = spark.createDataFrame(values, "k int, v long")
    got = {r.k: r.total for r in quality.running_sums(df, "k", {"total": "v"}, descending, inclusive, partitions=6).collect()}
    ordered = sorted(values, reverse=descending)
    want, acc = {}, 0
    for k, v in ordered:
        want[k] = acc + v if inclusive else acc
        acc += v
    assert got == want
