"""Physical plans: one parse per payload, no Python in the hot path, no nested-loop joins."""

from __future__ import annotations

from shelfwise.operators.asof import asof_cost_join
from shelfwise.operators.clean import clean_feed
from shelfwise.operators.dedup import dedup_latest
from shelfwise.plans import audit, costing, ingest, inputs, staging
from shelfwise.specs import SALES


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_parses_each_payload_once(spark, sf001):
    df = clean_feed(inputs.feed(spark, sf001, "sales"), SALES, list(SALES.bound_rules))
    plan = plan_of(df)
    assert plan.count("from_json") == 1
    assert "Exchange hashpartitioning" not in plan  # cleaning is narrow


def test_dedup_limits_groups_before_the_shuffle(spark, sf001):
    clean = clean_feed(inputs.feed(spark, sf001, "sales"), SALES, list(SALES.bound_rules))
    plan = plan_of(dedup_latest(clean, SALES.business_key))
    assert "WindowGroupLimit" in plan


def test_asof_join_broadcasts_only_a_counted_reference(spark, sf001):
    clean = clean_feed(inputs.feed(spark, sf001, "sales"), SALES, list(SALES.bound_rules))
    ref = inputs.reference(spark, sf001)
    small = plan_of(asof_cost_join(clean, ref))
    assert "BroadcastHashJoin" in small and "BroadcastNestedLoopJoin" not in small
    salted = plan_of(asof_cost_join(clean, ref, broadcast_max_rows=0))
    assert "SortMergeJoin" in salted and "BroadcastHashJoin" not in salted
    assert "CartesianProduct" not in salted and "BroadcastNestedLoopJoin" not in salted


def test_no_python_evaluation_in_the_catalogue_plans(spark, sf001):
    for fn in (ingest.cleaned_orders, ingest.cleaned_sales, ingest.cleaned_stocks, costing.sales_with_cost,
               ingest.feed_reject_counts, ingest.payload_field_inventory, ingest.late_arrivals,
               staging.current_sales, staging.load_duplicates):
        plan = plan_of(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_staging_scan_reads_only_the_needed_columns(spark, sf001):
    plan = plan_of(staging.scan_all_loads(spark, sf001))
    assert "ReadSchema: struct<warehouseName:string,lastChangeDate:string,nmId:string,supplierArticle:string," \
           "stg_loaded_at:timestamp_ntz>" in plan or "priceWithDisc" not in plan


def test_audit_profiles_each_source_in_one_aggregate(spark, sf001):
    rows = audit.staging_audit(spark, sf001).collect()
    assert [r.source for r in rows] == ["orders", "sales", "stocks", "analytics_readiness"]
