"""Each job against reference SQL run in DuckDB over the same raw tables.

The SQL restates what each job returns without sharing its code, so a
wrong window frame, null rule or grid shows up as a row difference.  Runs on
the small scale and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from beatwise.plans import audits, descriptive, exploration, feed, modeling, revisions
from frames import assert_rows_match

CASES = [
    (descriptive.borough_frequency, descriptive.VICTIMS_PER_BOROUGH_SQL),
    (descriptive.year_frequency, descriptive.VICTIMS_PER_YEAR_SQL),
    (descriptive.precinct_frequency, descriptive.VICTIMS_PER_PRECINCT_SQL),
    (descriptive.precinct_monthly_counts, descriptive.PRECINCT_MONTH_COUNTS_SQL),
    (descriptive.precinct_yearly_counts, descriptive.PRECINCT_YEAR_COUNTS_SQL),
    (descriptive.suspect_profile, descriptive.SUSPECT_GROUPS_SQL),
    (descriptive.victim_demographics, descriptive.VICTIM_GROUPS_SQL),
    (descriptive.location_type_breakdown, descriptive.PLACE_TYPES_SQL),
    (descriptive.hour_weekday_profile, descriptive.WEEKDAY_HOUR_GRID_SQL),
    (descriptive.fatality_share_by_precinct_year, descriptive.PRECINCT_YEAR_FATALITY_SQL),
    (descriptive.seasonal_month_profile, descriptive.MONTH_SEASONALITY_SQL),
    (descriptive.precinct_share_of_city, descriptive.PRECINCT_YEAR_SHARE_SQL),
    (descriptive.multi_victim_incidents, descriptive.PRECINCT_YEAR_INCIDENTS_SQL),
    (descriptive.precinct_centroids, descriptive.PRECINCT_LOCATIONS_SQL),
    (descriptive.yearly_top_precincts, descriptive.TOP_PRECINCTS_PER_YEAR_SQL),
    (audits.null_profile, audits.MISSING_PER_COLUMN_SQL),
    (audits.distinct_counts, audits.DISTINCT_PER_COLUMN_SQL),
    (audits.repeated_incident_keys, audits.REPEATED_KEYS_SQL),
    (audits.duplicate_rows, audits.COPIED_ROWS_SQL),
    (audits.duplicate_count, audits.SURPLUS_COPIES_SQL),
    (audits.occur_date_summary, audits.DATE_SUMMARY_SQL),
    (audits.data_quality_report, audits.QUALITY_SUMMARY_SQL),
    (audits.preview_rows, audits.FIRST_ROWS_SQL),
    (audits.sorted_incidents, audits.SORTED_ROWS_SQL),
    (audits.registry_conflicts, audits.REGISTRY_ISSUES_SQL),
    (audits.precinct_boro_pairs, audits.MIXED_BOROUGH_PRECINCTS_SQL),
    (audits.incident_rollup, audits.INCIDENT_SUMMARY_SQL),
    (audits.victims_per_incident, audits.VICTIM_COUNT_DISTRIBUTION_SQL),
    (exploration.period_average, exploration.BASELINE_AVERAGE_SQL),
    (exploration.emerging_hotspots, exploration.HOTSPOT_RANKING_SQL),
    (exploration.risk_classification, exploration.RISK_TIERS_SQL),
    (exploration.risk_quartile_cuts, exploration.RISK_CUTS_SQL),
    (exploration.risk_tier_distribution, exploration.TIER_SHARES_SQL),
    (exploration.top_risk_precincts, exploration.TOP_RISK_SQL),
    (exploration.borough_risk_mix, exploration.BOROUGH_TIER_MIX_SQL),
    (exploration.tier_transitions, exploration.TIER_MOVES_SQL),
    (exploration.monthly_changes, exploration.CHANGE_PANEL_SQL),
    (exploration.change_quantiles, exploration.CHANGE_PERCENTILES_SQL),
    (exploration.change_histogram, exploration.CHANGE_BINS_SQL),
    (exploration.monthly_change_summary, exploration.CHANGE_SUMMARY_SQL),
    (exploration.increase_summary, exploration.INCREASE_SHARES_SQL),
    (exploration.rolling_12_month_counts, exploration.TRAILING_YEAR_SQL),
    (exploration.borough_monthly_trend, exploration.BOROUGH_TRAILING_YEAR_SQL),
    (exploration.precinct_year_over_year, exploration.YEAR_OVER_YEAR_SQL),
    (modeling.feature_panel, modeling.FEATURE_PANEL_SQL),
    (modeling.model_training_set, modeling.TRAINING_ROWS_SQL),
    (modeling.model_training_set_strict, modeling.TRAINING_ROWS_STRICT_SQL),
    (modeling.model_test_set, modeling.TEST_ROWS_SQL),
    (modeling.outcome_class_distribution, modeling.LABEL_SHARES_SQL),
    (modeling.heuristic_score_evaluation, modeling.TREND_SCORE_METRICS_SQL),
    (modeling.heuristic_score_roc, modeling.TREND_SCORE_ROC_SQL),
    (revisions.incident_revision_history, revisions.REVISION_HISTORY_SQL),
    (revisions.orphan_revisions, revisions.UNAPPLIABLE_REVISIONS_SQL),
    (revisions.late_revision_report, revisions.ARRIVAL_DELAYS_SQL),
    (revisions.apply_incident_revisions, revisions.APPLIED_REVISIONS_SQL),
    (revisions.revision_impact, revisions.COUNT_CHANGES_SQL),
    (feed.feed_quarantine, feed.REJECTED_LINES_SQL),
    (feed.feed_file_manifest, feed.FILE_MANIFEST_SQL),
    (feed.feed_ingest_latency, feed.COMMIT_DELAYS_SQL),
    (revisions.count_revision_timeline, revisions.COUNT_TIMELINE_SQL),
    (exploration.victim_hotspot_cells, exploration.CROWDED_CELLS_SQL),
    (feed.estimate_undelivered_victims, feed.EXPECTED_VICTIMS_SQL),
    (revisions.revision_adjusted_hotspots, revisions.HOTSPOT_RANK_CHANGES_SQL),
    (exploration.precinct_month_anomalies, exploration.MONTH_ANOMALIES_SQL),
    (exploration.per_capita_risk, exploration.RATES_PER_RESIDENT_SQL),
    (exploration.near_repeat_incidents, exploration.NEAR_REPEATS_SQL),
]

SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    table_dir = os.path.join(data_root, scale)
    assert_rows_match(job(spark, table_dir), table_dir, sql)
