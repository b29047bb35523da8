"""Every query with reference SQL equals it on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest
from helpers import assert_same

from vectorwatch.plans import coverage, features_sql, ingest_sql, jobs, reports_sql, training_sql

CASES = {
    "weekly_mean_temperature": features_sql.WEEKLY_MEAN_TEMPERATURE_SQL,
    "temperature_anomaly_feature": features_sql.TEMPERATURE_ANOMALY_FEATURE_SQL,
    "nino34_feature": features_sql.NINO34_FEATURE_SQL,
    "daily_rain_total": features_sql.DAILY_RAIN_TOTAL_SQL,
    "weekly_dry_days": features_sql.WEEKLY_DRY_DAYS_SQL,
    "dry_day_feature": features_sql.DRY_DAY_FEATURE_SQL,
    "station_temperature_anomaly": features_sql.STATION_TEMPERATURE_ANOMALY_SQL,
    "station_dry_day_feature": features_sql.STATION_DRY_DAY_FEATURE_SQL,
    "feature_window_sweep": features_sql.FEATURE_WINDOW_SWEEP_SQL,
    "case_line_list_load": training_sql.CASE_LINE_LIST_LOAD_SQL,
    "serotype_weekly_build": training_sql.SEROTYPE_WEEKLY_BUILD_SQL,
    "tied_leading_strains": training_sql.TIED_LEADING_STRAINS_SQL,
    "dominant_strain": training_sql.DOMINANT_STRAIN_SQL,
    "days_since_switch_feature": training_sql.DAYS_SINCE_SWITCH_FEATURE_SQL,
    "weekly_case_target": training_sql.WEEKLY_CASE_TARGET_SQL,
    "national_training_set": training_sql.NATIONAL_TRAINING_SET_SQL,
    "long_experiment_training_set": training_sql.LONG_EXPERIMENT_TRAINING_SET_SQL,
    "training_set_csv_export": training_sql.TRAINING_SET_CSV_EXPORT_SQL,
    "label_masking": training_sql.LABEL_MASKING_SQL,
    "population_lookup": training_sql.POPULATION_LOOKUP_SQL,
    "sector_weekly_cases": training_sql.SECTOR_WEEKLY_CASES_SQL,
    "sector_training_set": training_sql.SECTOR_TRAINING_SET_SQL,
    "daily_rainfall_mean": reports_sql.DAILY_RAINFALL_MEAN_SQL,
    "daily_temperature_mean": reports_sql.DAILY_TEMPERATURE_MEAN_SQL,
    "daily_rainfall_chart": reports_sql.DAILY_RAINFALL_CHART_SQL,
    "weekly_temperature_chart": reports_sql.WEEKLY_TEMPERATURE_CHART_SQL,
    "ssta_chart": reports_sql.SSTA_CHART_SQL,
    "monthly_releases": reports_sql.MONTHLY_RELEASES_SQL,
    "release_pivot_chart": reports_sql.RELEASE_PIVOT_CHART_SQL,
    "chart_time_series": reports_sql.CHART_TIME_SERIES_SQL,
    "daily_case_counts": reports_sql.DAILY_CASE_COUNTS_SQL,
    "cluster_case_counts": reports_sql.CLUSTER_CASE_COUNTS_SQL,
    "case_residence_profile": reports_sql.CASE_RESIDENCE_PROFILE_SQL,
    "column_profile": reports_sql.COLUMN_PROFILE_SQL,
    "release_site_case_counts": reports_sql.RELEASE_SITE_CASE_COUNTS_SQL,
    "sector_release_exposure": reports_sql.SECTOR_RELEASE_EXPOSURE_SQL,
    "current_training_set_refresh": ingest_sql.CURRENT_TRAINING_SET_REFRESH_SQL,
    "release_site_load": reports_sql.RELEASE_SITE_LOAD_SQL,
    "release_rollup_keep_unreleased": reports_sql.RELEASE_ROLLUP_KEEP_UNRELEASED_SQL,
    "site_record_normalize": reports_sql.SITE_RECORD_NORMALIZE_SQL,
    "sst_index_refresh": reports_sql.SST_INDEX_REFRESH_SQL,
    "rain_batch_parse": ingest_sql.RAIN_BATCH_PARSE_SQL,
    "temp_batch_parse": ingest_sql.TEMP_BATCH_PARSE_SQL,
    "filename_date_repair": ingest_sql.FILENAME_DATE_REPAIR_SQL,
    "null_date_audit": ingest_sql.NULL_DATE_AUDIT_SQL,
    "first_row_per_station_day": ingest_sql.FIRST_ROW_PER_STATION_DAY_SQL,
    "repeated_key_audit": ingest_sql.REPEATED_KEY_AUDIT_SQL,
    "identical_row_removal": ingest_sql.IDENTICAL_ROW_REMOVAL_SQL,
    "rainfall_keyed_upsert": ingest_sql.RAINFALL_KEYED_UPSERT_SQL,
    "rainfall_consolidation": ingest_sql.RAINFALL_CONSOLIDATION_SQL,
    "temperature_consolidation": ingest_sql.TEMPERATURE_CONSOLIDATION_SQL,
    "stored_key_validation": ingest_sql.STORED_KEY_VALIDATION_SQL,
    "station_coverage": ingest_sql.STATION_COVERAGE_SQL,
    "station_weekly_coverage_gaps": coverage.STATION_WEEKLY_COVERAGE_GAPS_SQL,
}

# Jobs that must refuse the odd tables: a postal code in two site groups, and
# landed rows without a station.
FAILS_ON_ODD = dict.fromkeys(
    ["release_site_load", "monthly_releases", "release_pivot_chart", "sector_weekly_cases", "sector_training_set",
     "release_site_case_counts", "rainfall_consolidation", "temperature_consolidation"], ValueError)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    if name in FAILS_ON_ODD:
        with pytest.raises(FAILS_ON_ODD[name]):
            getattr(jobs, name)(spark, odd)
        return
    assert_same(getattr(jobs, name)(spark, odd), odd, CASES[name])
