"""Each catalogue query against its reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from shelfwise.plans import analytics, audit, backfill, costing, ingest, jobs, loads, staging
from shelfwise.plans.reference_sql import ORACLE_SQL
from shelfwise.streaming import landing, rejects
from tests.compare import compare

QUERIES = {
    "validate_structure": ingest.valid_records,
    "structure_quarantine": ingest.structure_rejects,
    "normalize_ids": ingest.sales_ids,
    "normalize_dates": ingest.order_dates,
    "cancel_flag": ingest.order_cancel_flags,
    "operation_type": ingest.sales_operation_types,
    "filter_bounds": ingest.sales_within_bounds,
    "bounds_quarantine": ingest.bounds_rejects,
    "clean_orders": ingest.cleaned_orders,
    "clean_sales": ingest.cleaned_sales,
    "clean_stocks": ingest.cleaned_stocks,
    "dedup_latest": costing.latest_sales,
    "cost_reference": costing.clean_cost_reference,
    "cost_quarantine": costing.cost_sheet_rejects,
    "cost_intervals": costing.cost_validity_intervals,
    "cost_date_conflicts": costing.ambiguous_cost_dates,
    "asof_cost_join": costing.sales_with_cost,
    "order_preprocess": jobs.staged_orders,
    "sale_preprocess": jobs.staged_sales,
    "stock_preprocess": jobs.staged_stocks,
    "cost_coverage": costing.staged_cost_coverage,
    "sales_cost_coverage_by_type": costing.sales_cost_by_type,
    "uncosted_products": costing.products_without_cost,
    "reject_counts": ingest.feed_reject_counts,
    "stream_reject_counts": rejects.streamed_reject_counts,
    "incremental_extract": ingest.changed_sales,
    "paged_extract": ingest.sales_pages,
    "raw_append": jobs.landed_records,
    "stream_restart_exactly_once": landing.restarted_landing_counts,
    "reprocess_from_raw": jobs.rebuilt_from_raw,
    "preprocess_restart": jobs.resumed_run,
    "preprocess_run": jobs.full_preprocessing_run,
    "late_records": ingest.late_arrivals,
    "field_inventory": ingest.payload_field_inventory,
    "completeness": audit.completeness,
    "uniqueness": audit.uniqueness,
    "range_violations": audit.range_violations,
    "invalid_dates": audit.invalid_dates,
    "future_dates": audit.future_dates,
    "sales_date_span": audit.sales_date_span,
    "staging_scan": staging.scan_all_loads,
    "staging_current_view": staging.current_sales,
    "cross_load_duplicates": staging.load_duplicates,
    "staging_append": staging.appended_sales,
    "staging_upsert": staging.upserted_sales,
    "schema_conformance": audit.schema_conformance,
    "missing_for_analytics": audit.missing_for_analytics,
    "logical_validity": audit.logical_validity,
    "analytics_readiness": audit.analytics_readiness,
    "quality_audit": audit.staging_audit,
    "quality_report": audit.batch_quality_report,
    "incremental_run": jobs.cursor_run,
    "parse_records": ingest.sales_as_columns,
    "staging_canonical_ids": staging.staged_product_ids,
    "restate_costs": staging.restated_costs,
    "current_stock_snapshot_by_day": analytics.daily_stock,
    "order_outcomes": analytics.order_outcomes,
    "never_staged": ingest.never_staged,
    "stage_full_records": jobs.sales_with_all_fields,
    "backfill_by_fetch": backfill.staging_history,
    "preprocess_and_audit": audit.audited_weekly_runs,
    "runs_with_arrivals": jobs.runs_between_arrivals,
    "apply_cost_corrections": staging.corrected_costs,
    "staging_compaction": loads.compacted_staging,
    "quality_history": loads.quality_history,
    "order_history": analytics.order_history,
    "stock_cover": analytics.stock_cover,
    "schema_drift": ingest.payload_field_changes,
    "load_overlap": loads.load_overlap,
    "staging_bucketed_state": loads.bucketed_current_state,
    "cost_margin_alerts": analytics.cost_margin_alerts,
}


def test_every_statement_has_a_query():
    assert set(ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, name):
    compare(QUERIES[name](spark, sf001), ORACLE_SQL[name], sf001)
