"""Tests that every query expressible in SQL returns the same schema and rows in Spark and DuckDB."""

import pytest

from plaintlake.queries import (
    indexing,
    indexing_sql,
    load_health,
    load_health_sql,
    loading,
    loading_sql,
    promotion,
    promotion_sql,
    reporting,
    reporting_sql,
    searching,
    searching_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_rows, run_sql

REFERENCE_SQL = {
    loading.normalize_timestamps: loading_sql.NORMALIZED_TIMESTAMPS,
    loading.validate_staged_complaints: loading_sql.VALIDATED_STAGING,
    loading.export_complaints_json: loading_sql.EXPORTED_STAGING,
    loading.create_layers: loading_sql.STORED_COLUMNS,
    load_health.layer_row_counts: load_health_sql.LAYER_ROW_COUNTS,
    load_health.reconcile_load_audit: load_health_sql.RECONCILED_LOADS,
    load_health.clean_up_failed_loads: load_health_sql.CLEANED_LOADS,
    load_health.reject_reason_counts: load_health_sql.REJECT_REASONS,
    load_health.replay_rejects: load_health_sql.REPLAYED_REJECTS,
    load_health.payload_field_drift: load_health_sql.FIELD_DRIFT,
    load_health.late_arrival_report: load_health_sql.LATE_ARRIVALS,
    load_health.redelivery_field_changes: load_health_sql.REDELIVERY_CHANGES,
    promotion.latest_load_rows: promotion_sql.LATEST_LOAD_ROWS,
    promotion.split_and_key_bronze: promotion_sql.KEYED_ROWS,
    promotion.check_loads_before_promotion: promotion_sql.CHECKED_LOADS,
    promotion.promote_latest_load: promotion_sql.SILVER_AFTER_LATEST_LOAD,
    promotion.promote_load_backlog: promotion_sql.SILVER_AFTER_BACKLOG,
    promotion.promotion_change_feed: promotion_sql.CHANGE_FEED,
    promotion.complaint_version_history: promotion_sql.VERSION_HISTORY,
    promotion.link_refiled_complaints: promotion_sql.LINKED_CASES,
    reporting.publish_gold_layer: reporting_sql.VIEW_SIZES,
    reporting.silver_feedback: reporting_sql.SILVER_FEEDBACK,
    reporting.retrieval_source: reporting_sql.RETRIEVAL_SOURCE,
    reporting.feedback_daily_counts: reporting_sql.DAILY_COUNTS,
    reporting.rating_distribution: reporting_sql.RATING_DISTRIBUTION,
    reporting.daily_product_counts: reporting_sql.DAILY_PRODUCT_COUNTS,
    reporting.recent_product_counts: reporting_sql.RECENT_PRODUCT_COUNTS,
    reporting.refresh_gold_after_load: reporting_sql.REFRESHED_COUNTS,
    reporting.company_response_scorecard: reporting_sql.COMPANY_SCORECARD,
    reporting.product_issue_rollup: reporting_sql.PRODUCT_ISSUE_ROLLUP,
    reporting.top_issues_per_company: reporting_sql.TOP_ISSUES,
    reporting.product_volume_spikes: reporting_sql.VOLUME_SPIKES,
    indexing.chunk_narratives: indexing_sql.NARRATIVE_CHUNKS,
    indexing.check_vector_coverage: indexing_sql.VECTOR_INDEX_COVERAGE,
    searching.similarity_search: searching_sql.NEAREST_CHUNKS,
    searching.filtered_similarity_search: searching_sql.NEAREST_FILTERED_CHUNKS,
    searching.search_best_complaints: searching_sql.BEST_COMPLAINTS,
    searching.retrieve_context_passages: searching_sql.CONTEXT_PASSAGES,
    searching.search_match_trends: searching_sql.MATCH_TRENDS,
    streams.stream_promote_to_silver: streams_sql.STREAMED_SILVER,
    streams.stream_daily_product_counts: streams_sql.STAGED_DAILY_COUNTS,
    streams.stream_complaint_status: streams_sql.COMPLAINT_STATUS,
    streams.stream_reject_rates: streams_sql.REJECT_RATES,
    streams.stream_saved_search_alerts: streams_sql.SAVED_SEARCH_ALERTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize(
    "query",
    [reporting.feedback_daily_counts, reporting.rating_distribution],
    ids=lambda query: query.__name__,
)
def test_report_row_order_matches_reference_sql(spark, data_dir, query):
    for actual, expected in zip(
        query(spark, data_dir).toArrow().to_pylist(),
        run_sql(data_dir, REFERENCE_SQL[query]).to_pylist(),
    ):
        assert_same_rows([actual], [expected])
