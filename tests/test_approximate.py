"""Approximate reports stay within their stated distance of the exact figures."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs


def test_monthly_buyers(spark, medium_root):
    exact = jobs.sales_enriched(spark, medium_root).groupBy("year", "month").agg(F.count_distinct("customer_key").alias("customers"), F.count_distinct("order_number").alias("orders"))
    exact = {(r.year, r.month): (r.customers, r.orders) for r in exact.collect()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.approx_monthly_buyers(spark, medium_root).collect()}
    assert found.keys() == exact.keys()
    for month, figures in exact.items():
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(found[month], figures)), (month, found[month], figures)


def test_line_revenue_quartiles(spark, medium_root):
    lines = jobs.master_table(spark, medium_root).where("category_name is not null and revenue is not null").select("category_name", "revenue").toPandas()
    found = {r.category_name: r for r in jobs.approx_line_revenue_quantiles(spark, medium_root).collect()}
    assert found.keys() == set(lines.category_name)
    for category, values in lines.groupby("category_name").revenue:
        r, values = found[category], np.sort(values.to_numpy())
        spread = 1.5 * (r.q3 - r.q1)
        assert r["rows"] == len(values) and (r.lower_bound, r.upper_bound) == pytest.approx((r.q1 - spread, r.q3 + spread))
        for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            below, upto = np.searchsorted(values, value, "left") / len(values), np.searchsorted(values, value, "right") / len(values)
            assert below - 0.01 <= share <= upto + 0.01, (category, share)
