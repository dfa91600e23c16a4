"""Every job with reference SQL must return the same rows as DuckDB does.

Run on the smallest scale and on the odd tables, which carry nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from studiobook.plans import (
    auditing,
    changes,
    loading,
    nightly,
    people,
    planning,
    recommending,
    renewing,
    reporting,
    summaries,
)
from tests.compare import assert_same

CASES = [
    (loading.clean_sheet_rows, loading.CLEAN_SHEET_ROWS_SQL),
    (loading.coerce_sheet_types, loading.COERCE_SHEET_TYPES_SQL),
    (loading.validate_sheet_rows, loading.VALIDATE_SHEET_ROWS_SQL),
    (loading.dedupe_sheet_rows, loading.DEDUPE_SHEET_ROWS_SQL),
    (loading.etl_batch_counts, loading.ETL_BATCH_COUNTS_SQL),
    (loading.explode_sheet_addons, loading.EXPLODE_SHEET_ADDONS_SQL),
    (loading.build_customer_dimension, loading.BUILD_CUSTOMER_DIMENSION_SQL),
    (loading.resolve_sheet_keys, loading.RESOLVE_SHEET_KEYS_SQL),
    (loading.reconcile_sheet_with_bookings, loading.RECONCILE_SHEET_WITH_BOOKINGS_SQL),
    (loading.etl_load_bookings, loading.ETL_LOAD_BOOKINGS_SQL),
    (changes.apply_booking_changes, changes.APPLY_BOOKING_CHANGES_SQL),
    (changes.bookings_as_of, changes.BOOKINGS_AS_OF_SQL),
    (changes.refresh_popularity_incremental, changes.REFRESH_POPULARITY_INCREMENTAL_SQL),
    (summaries.month_package_popularity, summaries.MONTH_PACKAGE_POPULARITY_SQL),
    (summaries.top_packages_by_month, summaries.TOP_PACKAGES_BY_MONTH_SQL),
    (summaries.booking_addon_details, summaries.BOOKING_ADDON_DETAILS_SQL),
    (summaries.month_addon_popularity, summaries.MONTH_ADDON_POPULARITY_SQL),
    (summaries.month_package_addon_cooccurrence,
     summaries.MONTH_PACKAGE_ADDON_COOCCURRENCE_SQL),
    (summaries.user_monthly_summary, summaries.USER_MONTHLY_SUMMARY_SQL),
    (summaries.export_merged_bookings, summaries.EXPORT_MERGED_BOOKINGS_SQL),
    (summaries.customer_current_package, summaries.CUSTOMER_CURRENT_PACKAGE_SQL),
    (summaries.build_popularity_artifacts, summaries.MONTH_PACKAGE_POPULARITY_SQL),
    (recommending.build_rating_data, recommending.BUILD_RATING_DATA_SQL),
    (recommending.split_rating_train_test, recommending.SPLIT_RATING_TRAIN_TEST_SQL),
    (recommending.augment_negative_ratings, recommending.AUGMENT_NEGATIVE_RATINGS_SQL),
    (recommending.fit_rating_biases, recommending.FIT_RATING_BIASES_SQL),
    (recommending.rating_metrics_baseline, recommending.RATING_METRICS_BASELINE_SQL),
    (recommending.ranking_metrics_popular, recommending.RANKING_METRICS_POPULAR_SQL),
    (recommending.recommender_diagnostics, recommending.RECOMMENDER_DIAGNOSTICS_SQL),
    (recommending.recommend_popular, recommending.RECOMMEND_POPULAR_SQL),
    (recommending.recommend_addons, recommending.RECOMMEND_ADDONS_SQL),
    (renewing.prepare_renewal_data, renewing.PREPARE_RENEWAL_DATA_SQL),
    (renewing.split_renewal_customers, renewing.SPLIT_RENEWAL_CUSTOMERS_SQL),
    (renewing.classification_metrics_recency, renewing.CLASSIFICATION_METRICS_RECENCY_SQL),
    (renewing.roc_auc_recency, renewing.ROC_AUC_RECENCY_SQL),
    (reporting.search_customers, reporting.SEARCH_CUSTOMERS_SQL),
    (reporting.customer_history, reporting.CUSTOMER_HISTORY_SQL),
    (reporting.package_catalog_stats, reporting.PACKAGE_CATALOG_STATS_SQL),
    (reporting.dashboard_summary, reporting.DASHBOARD_SUMMARY_SQL),
    (reporting.booking_status_breakdown, reporting.BOOKING_STATUS_BREAKDOWN_SQL),
    (reporting.customer_spend_summary, reporting.CUSTOMER_SPEND_SUMMARY_SQL),
    (reporting.cohort_retention, reporting.COHORT_RETENTION_SQL),
    (reporting.merge_duplicate_customers, reporting.MERGE_DUPLICATE_CUSTOMERS_SQL),
    (reporting.link_customer_identities, reporting.LINK_CUSTOMER_IDENTITIES_SQL),
    (reporting.booking_lead_time_by_channel, reporting.BOOKING_LEAD_TIME_BY_CHANNEL_SQL),
    (reporting.no_show_rate_by_package, reporting.NO_SHOW_RATE_BY_PACKAGE_SQL),
    (reporting.addon_revenue_share, reporting.ADDON_REVENUE_SHARE_SQL),
    (reporting.repeat_package_rate, reporting.REPEAT_PACKAGE_RATE_SQL),
    (loading.branch_monthly_revenue, loading.BRANCH_MONTHLY_REVENUE_SQL),
    (loading.update_customer_table, loading.UPDATE_CUSTOMER_TABLE_SQL),
    (loading.recover_rejected_rows, loading.RECOVER_REJECTED_ROWS_SQL),
    (changes.build_booking_history, changes.BUILD_BOOKING_HISTORY_SQL),
    (nightly.nightly_refresh, nightly.NIGHTLY_REFRESH_SQL),
    (nightly.trace_booking_values, nightly.TRACE_BOOKING_VALUES_SQL),
    (people.consolidate_customers, people.CONSOLIDATE_CUSTOMERS_SQL),
    (auditing.audit_booking_data, auditing.AUDIT_BOOKING_DATA_SQL),
    (planning.studio_occupancy, planning.STUDIO_OCCUPANCY_SQL),
    (summaries.frequent_addon_bundles, summaries.FREQUENT_ADDON_BUNDLES_SQL),
    (recommending.similar_packages, recommending.SIMILAR_PACKAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), root, sql)
