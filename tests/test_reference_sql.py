"""Every report against its independently written DuckDB statement."""

from __future__ import annotations

import pytest

from compare import diff_frames, duck_connection
from ledgerline.plans import jobs
from ledgerline.plans.reference_sql import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module")
def small_duck(small_root):
    return duck_connection(small_root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small_root, small_duck, name):
    result = getattr(jobs, name)(spark, small_root).toPandas()
    expected = small_duck.execute(REFERENCE_SQL[name]).fetchdf()
    assert diff_frames(result, expected) == []


@pytest.mark.parametrize("name", ["sales_enriched", "master_table", "clean_customers", "rfm_scores", "pareto", "abc_summary", "basket_pairs", "days_to_repeat", "box_stats_by_group", "null_report", "cohort_repeat_revenue", "order_size_distribution", "net_sales", "revenue_bridge", "sales_reconciliation", "rfm_history"])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name):
    """The copy with nulls, repeated rows and repeated customer keys."""
    result = getattr(jobs, name)(spark, odd_root).toPandas()
    expected = duck_connection(odd_root).execute(REFERENCE_SQL[name]).fetchdf()
    assert diff_frames(result, expected) == []
