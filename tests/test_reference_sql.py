"""Every job with a stated result matches its DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from tabflow.plans import archives as a
from tabflow.plans import campaign as c
from tabflow.plans import exports as e
from tabflow.plans import groupings as g
from tabflow.plans import listing_checks as k
from tabflow.plans import listing_titles as t
from tabflow.plans import listings as l
from tabflow.plans import passengers as p
from tabflow.plans import splits as s
from tests.compare import assert_same

CASES = [
    (c.campaign_income_missing_rows, c.CAMPAIGN_INCOME_MISSING_ROWS_SQL),
    (c.campaign_income_present_count, c.CAMPAIGN_INCOME_PRESENT_COUNT_SQL),
    (c.campaign_numeric_columns, c.CAMPAIGN_NUMERIC_COLUMNS_SQL),
    (c.campaign_clean_table, c.CAMPAIGN_CLEAN_TABLE_SQL),
    (c.campaign_keyed_split, c.CAMPAIGN_KEYED_SPLIT_SQL),
    (c.campaign_describe, c.CAMPAIGN_DESCRIBE_SQL),
    (c.campaign_iqr_fences, c.CAMPAIGN_IQR_FENCES_SQL),
    (c.campaign_sequential_trim, c.CAMPAIGN_SEQUENTIAL_TRIM_SQL),
    (c.education_response_after_trim, c.EDUCATION_RESPONSE_AFTER_TRIM_SQL),
    (c.trim_order_comparison, c.TRIM_ORDER_COMPARISON_SQL),
    (c.category_index, c.CATEGORY_INDEX_SQL),
    (c.campaign_boxplot_stats, c.CAMPAIGN_BOXPLOT_STATS_SQL),
    (l.listing_typed_columns, l.LISTING_TYPED_COLUMNS_SQL),
    (l.listing_column_means, l.LISTING_COLUMN_MEANS_SQL),
    (l.listing_mean_impute, l.LISTING_MEAN_IMPUTE_SQL),
    (l.listing_sequential_trim, l.LISTING_SEQUENTIAL_TRIM_SQL),
    (l.listing_null_counts, l.LISTING_NULL_COUNTS_SQL),
    (l.listing_category_counts, l.LISTING_CATEGORY_COUNTS_SQL),
    (l.listing_joint_mode, l.LISTING_JOINT_MODE_SQL),
    (l.listing_joint_mode_complete, l.LISTING_JOINT_MODE_COMPLETE_SQL),
    (l.listing_joint_mode_fill, l.LISTING_JOINT_MODE_FILL_SQL),
    (l.listing_price_range_rows, l.LISTING_PRICE_RANGE_ROWS_SQL),
    (l.listing_price_percentiles, l.LISTING_PRICE_PERCENTILES_SQL),
    (l.price_rmse_group_baseline, l.PRICE_RMSE_GROUP_BASELINE_SQL),
    (l.listing_cast_failures, l.LISTING_CAST_FAILURES_SQL),
    (p.passenger_constant_fill, p.PASSENGER_CONSTANT_FILL_SQL),
    (p.passenger_preview, p.PASSENGER_PREVIEW_SQL),
    (p.passenger_selected_columns, p.PASSENGER_SELECTED_COLUMNS_SQL),
    (p.passenger_renamed_columns, p.PASSENGER_RENAMED_COLUMNS_SQL),
    (p.passenger_null_counts, p.PASSENGER_NULL_COUNTS_SQL),
    (p.passenger_complete_rows, p.PASSENGER_COMPLETE_ROWS_SQL),
    (p.passenger_fare_percentile, p.PASSENGER_FARE_PERCENTILE_SQL),
    (p.passenger_fare_cap, p.PASSENGER_FARE_CAP_SQL),
    (p.passenger_clean_table, p.PASSENGER_CLEAN_TABLE_SQL),
    (p.confusion_counts, p.CONFUSION_COUNTS_SQL),
    (p.per_class_metrics, p.PER_CLASS_METRICS_SQL),
    (p.classification_metrics_fixed_score, p.CLASSIFICATION_METRICS_FIXED_SCORE_SQL),
    (s.split_sizes, s.SPLIT_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


MORE = [
    (l.listing_clean_table, l.LISTING_CLEAN_TABLE_SQL),
    (p.passenger_boxplot_stats, p.PASSENGER_BOXPLOT_STATS_SQL),
    (p.passenger_column_catalog, p.PASSENGER_COLUMN_CATALOG_SQL),
    (p.passenger_fill_report, p.PASSENGER_FILL_REPORT_SQL),
    (c.campaign_outlier_rows, c.CAMPAIGN_OUTLIER_ROWS_SQL),
    (c.campaign_profile_report, c.CAMPAIGN_PROFILE_REPORT_SQL),
    (e.export_malformed_records, e.EXPORT_MALFORMED_RECORDS_SQL),
    (e.export_file_validation, e.EXPORT_FILE_VALIDATION_SQL),
    (l.listing_host_concentration, l.LISTING_HOST_CONCENTRATION_SQL),
    (c.campaign_enrolment_months, c.CAMPAIGN_ENROLMENT_MONTHS_SQL),
    (l.listing_review_recency, l.LISTING_REVIEW_RECENCY_SQL),
    (a.delimited_archive_check, a.DELIMITED_ARCHIVE_CHECK_SQL),
    (k.listing_area_price_check, k.LISTING_AREA_PRICE_CHECK_SQL),
    (k.listing_review_rate_check, k.LISTING_REVIEW_RATE_CHECK_SQL),
    (g.passenger_survival_breakdown, g.PASSENGER_SURVIVAL_BREAKDOWN_SQL),
    (g.category_spelling_map, g.CATEGORY_SPELLING_MAP_SQL),
    (t.listing_title_price_words, t.LISTING_TITLE_PRICE_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[f.__name__ for f, _ in MORE])
def test_more_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
