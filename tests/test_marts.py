"""Dashboard tables against answers worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs, marts
from ledgerline.plans.star import lines_with_lookups, star_from_raw
from ledgerline.sources import load_raw


def test_cube_tells_a_missing_band_from_a_subtotal(spark):
    rows = [(1, "a", 2021, "France", "Bikes", None, 1, 10.0, 4.0), (1, "a", 2021, "France", "Caps", None, 2, 5.0, 1.0), (2, "b", 2022, "France", "Bikes", "Mid", 1, 10.0, 4.0)]
    sold = spark.createDataFrame(rows, "customer_key long, order_number string, year int, country string, category_name string, income_band string, quantity long, revenue double, profit double")
    found = {tuple(r)[:5]: tuple(r)[5:] for r in marts.sales_cube(sold).collect()}
    assert len({key[0] for key in found}) == 16
    assert found["all", None, None, None, None] == (25.0, 9.0, 4, 2, 2)
    assert found["income_band", None, None, None, None] == (15.0, 5.0, 3, 1, 1)
    assert found["country,category_name", None, "France", "Bikes", None] == (20.0, 8.0, 2, 2, 2)
    assert marts.sales_cube(sold.limit(0)).count() == 0


def test_cube_matches_all_subsets_line_by_line(spark):
    """Made-up sales of few orders and customers over many cells, one customer with half of them."""
    rows = [(0 if i % 2 else i % 7, f"o{i % 23}", 2020 + i % 3, "FG"[i % 2], ["Bikes", "Caps", None][i % 5 % 3], [None, "Mid"][i % 4 // 2], i % 3, float(i), 1.0) for i in range(300)]
    columns = ["customer_key", "order_number", *marts.CUBE_DIMENSIONS, "quantity", "revenue", "profit"]
    sold = spark.createDataFrame(rows, "customer_key long, order_number string, year int, country string, category_name string, income_band string, quantity long, revenue double, profit double")
    expected = {}
    for size in range(5):
        for level in combinations(marts.CUBE_DIMENSIONS, size):
            for r in (dict(zip(columns, row)) for row in rows):
                cell = expected.setdefault((",".join(level) or "all", *[r[d] if d in level else None for d in marts.CUBE_DIMENSIONS]), [0, 0, 0, set(), set()])
                for i, c in enumerate(("revenue", "profit", "quantity")):
                    cell[i] += r[c]
                cell[3].add(r["order_number"])
                cell[4].add(r["customer_key"])
    found = {tuple(r)[:5]: tuple(r)[5:] for r in marts.sales_cube(sold.repartition(3)).collect()}
    assert found == {key: (*sums, len(orders), len(customers)) for key, (*sums, orders, customers) in expected.items()}


def test_each_cube_level_adds_up(spark, odd_root):
    levels = jobs.sales_cube(spark, odd_root).groupBy("level").agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units")).collect()
    total = jobs.kpi_summary(spark, odd_root).first()
    assert len(levels) == 16
    assert all(r.units == total.total_units_sold and r.revenue == pytest.approx(total.total_revenue) for r in levels)


def test_customer_table_holds_all_customers_and_all_revenue(spark, odd_root):
    mart = jobs.customer_mart(spark, odd_root)
    total, star = jobs.kpi_summary(spark, odd_root).first(), jobs.clean_customers(spark, odd_root)
    found = mart.agg(F.count("*").alias("rows"), F.count_distinct("customer_key").alias("keys"), F.sum("revenue").alias("revenue"), F.count_if(F.col("orders") > 0).alias("buyers"), F.count("rfm_segment").alias("segments"), F.count("top_category").alias("tops")).first()
    assert found.rows == found["keys"] == star.count()
    assert found.revenue == pytest.approx(total.total_revenue)
    assert found.buyers == found.segments == found.tops == total.total_customers


def test_favourite_category_is_the_first_by_name_on_a_tie(spark):
    day = dt.date(2021, 1, 1)
    rows = [(1, "A", "x", day, "Caps", 1, 5.0, 1.0), (1, "A", "y", day, "Bikes", 1, 5.0, 1.0), (1, "A", "y", day, "Socks", 1, 4.0, 1.0)]
    sold = spark.createDataFrame(rows, "customer_key long, customer_name string, order_number string, order_date date, category_name string, quantity long, revenue double, profit double")
    known = spark.createDataFrame([(1, "A", None, None, None), (2, "B", None, None, None)], "customer_key long, full_name string, age_band string, income_band string, occupation string")
    found = {r.customer_key: r for r in marts.customer_mart(sold, known).collect()}
    assert (found[1].top_category, found[1].orders, found[1].revenue) == ("Bikes", 2, 14.0)
    assert tuple(found[2])[5:] == (0, 0, 0.0, 0.0, None, None, None, None)


def test_customer_table_tells_buyers_by_their_keys_alone(spark, small_root):
    star = star_from_raw(load_raw(spark, small_root))
    lines = lines_with_lookups(star)
    names = marts.customer_mart(lines, star.customers).orderBy("customer_key").collect()
    keys = marts.customer_mart(lines, star.customers.where("false"), star.known_customers)
    assert not keys.count()
    assert marts.customer_mart(lines, star.customers, star.known_customers).orderBy("customer_key").collect() == names


def test_cube_reads_the_sales_twice(spark, small_root):
    plan = jobs.sales_cube(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("order_lines.parquet") == 2


def test_basket_rules_match_all_subsets(spark):
    baskets = [set("abc"), set("abc"), set("abd"), set("a"), set("bcd"), set("abcd"), set("é")]
    holding = Counter(frozenset(c) for b in baskets for k in range(1, len(b) + 1) for c in combinations(b, k))
    expected = {
        (tuple(sorted(s - {c})), c): (n, n / 7, n / holding[s - {c}], n / holding[s - {c}] / (holding[frozenset(c)] / 7))
        for s, n in holding.items() if n >= 2 and len(s) > 1 for c in s if n / holding[s - {c}] >= 0.6
    }
    found = marts.basket_rules(spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>"), min_confidence=0.6).collect()
    assert {(tuple(r.antecedent), r.consequent): pytest.approx(tuple(r)[2:]) for r in found} == expected
    assert len(found) == len(expected)
    assert marts.basket_rules(spark.createDataFrame([], "items array<string>")).count() == 0


def test_unexplained_returns_count_sales_of_the_same_day(spark):
    day = lambda n: dt.date(2021, 1, n)
    sales = spark.createDataFrame([(1, 1, day(2), 2), (1, 1, day(5), 1), (1, 2, day(1), 9)], "product_key long, territory_key long, order_date date, quantity int")
    returns = spark.createDataFrame([(1, 1, day(1), 1), (1, 1, day(2), 1), (1, 1, day(4), 1), (1, 1, day(4), 1), (7, 1, day(3), 1), (8, 1, day(3), 0)], "product_key long, territory_key long, return_date date, return_quantity int")
    assert {tuple(r) for r in marts.unexplained_returns(sales, returns).collect()} == {(1, 1, day(1), 1, 1, 0, 1), (1, 1, day(4), 2, 4, 2, 2), (7, 1, day(3), 1, 1, 0, 1)}
