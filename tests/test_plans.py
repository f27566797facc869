"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import re

import pytest

from ledgerline.plans import jobs


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["category_performance", "rfm_scores", "basket_pairs", "pareto", "correlation_matrix", "clean_customers", "box_stats_by_group"])
def test_no_python_and_no_cartesian_product(spark, small_root, name):
    plan = executed_plan(getattr(jobs, name)(spark, small_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_sales_scan_reads_only_needed_columns(spark, small_root):
    df = jobs.category_performance(spark, small_root)
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", df._jdf.queryExecution().toString())
    sales = [cols for cols in scans if "order_date" in cols and "quantity" in cols]
    assert sales, scans
    for cols in sales:
        assert "feed" not in cols and "stock_date" not in cols


def test_lookups_are_broadcast(spark, small_root):
    plan = executed_plan(jobs.category_performance(spark, small_root))
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan


def test_customer_tiles_avoid_a_global_window(spark, small_root):
    plan = executed_plan(jobs.customer_quartiles(spark, small_root))
    assert "ntile" not in plan
    # Offsets (one row per range partition) are broadcast back onto the ranked rows.
    assert "_part" in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["revenue_by_gender", "average_order_value", "buyer_frequency"])
def test_lines_are_rolled_up_before_the_customer_shuffle(spark, small_root, name):
    plan = executed_plan(getattr(jobs, name)(spark, small_root))
    # The shuffle on the customer key carries partial aggregates, never the raw lines.
    rolled = re.search(
        r"Exchange hashpartitioning\(customer_key#\d+L?[^)]*\).*\n[\s:|]*\+- HashAggregate\(keys=\[customer_key#\d+L?[^\]]*\], functions=\[(partial_|\])",
        plan,
    )
    assert rolled, plan


def test_duplicate_audit_deals_rows_out_before_it_groups_them(spark, small_root):
    plan = executed_plan(jobs.duplicate_audit(spark, small_root))
    assert re.search(r"Exchange hashpartitioning\([^\n]*REPARTITION_BY_COL[^\n]*\n[\s:|]*\+- FileScan", plan), plan
