"""What jobs write and read back: nothing lost, one lasting copy, two inputs apart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.ordering import with_row_ids
from ledgerline.plans import jobs, reports
from ledgerline.plans.cleaning import clean_customers, clean_sales, repeated_customers
from ledgerline.session import work_dir
from ledgerline.sources import read_table


def test_kept_repeated_and_rejected_customers_add_up(spark, odd_root):
    shoppers = read_table(spark, odd_root, "shoppers")
    sales, _ = clean_sales(read_table(spark, odd_root, "order_lines"))
    kept, rejected = clean_customers(shoppers, sales)
    repeated = repeated_customers(shoppers)
    assert repeated.count() > 0
    assert kept.count() + rejected.count() + repeated.count() == shoppers.count()


def test_the_more_complete_of_two_rows_stays(spark, small_root):
    shoppers = read_table(spark, small_root, "shoppers").limit(1).withColumn("customer_key", F.lit("7"))
    both = shoppers.withColumn("prefix", F.lit(None).cast("string")).unionAll(shoppers.withColumn("prefix", F.lit("MS.")))
    sales, _ = clean_sales(read_table(spark, small_root, "order_lines"))
    assert [r.prefix for r in clean_customers(both, sales)[0].collect()] == ["MS."]
    assert [r.prefix for r in repeated_customers(both).collect()] == [None]


def test_reloaded_exports_are_unchanged(spark, odd_root):
    found = {r.table_name: r for r in jobs.reload_cleaned_exports(spark, odd_root).collect()}
    assert len(found) == 6 and all(r.changed_rows == 0 for r in found.values())
    assert found["cleaned_territory"].row_count == read_table(spark, odd_root, "sales_areas").count()


def test_row_ids_are_unique_and_repeatable(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 1, 5), ("a", 1, 2), ("a", None, 1), (None, 1, 1)], "name string, line int, n int")
    found = with_row_ids(rows, ["name", "line"], "id")
    assert sorted((r.id, r.n) for r in found.collect()) == [("-1-1", 1), ("a--1", 1), ("a-1-1", 2), ("a-1-2", 5), ("a-1-3", 5)]
    assert sorted(found.collect(), key=str) == sorted(with_row_ids(rows.repartition(3), ["name", "line"], "id").collect(), key=str)


def test_written_tables_last_and_inputs_stay_apart(spark, small_root, odd_root):
    first = jobs.clean_products(spark, small_root)
    expected = sorted(map(tuple, first.select("product_key", "product_name").collect()))
    jobs.clean_products(spark, odd_root).count()
    assert sorted(map(tuple, first.select("product_key", "product_name").collect())) == expected
    assert work_dir(spark.newSession(), "tables", small_root) == work_dir(spark, "tables", small_root + "/")


@pytest.mark.parametrize("name", ["clean_products", "clean_sales", "build_star", "export_cleaned_tables", "split_invalid_customer_keys"])
def test_a_result_outlasts_a_rerun(spark, small_root, name):
    first = getattr(jobs, name)(spark, small_root)
    again = getattr(jobs, name)(spark, small_root)
    assert first.count() == again.count() > 0


def test_plan_attainment_covers_plans_and_sales(spark):
    sold = spark.createDataFrame([(dt.date(2021, 1, 5), 1, 1, 30.0), (dt.date(2021, 1, 9), 1, 1, 20.0), (dt.date(2021, 1, 9), 2, 1, 5.0)], "order_date date, territory_key long, category_key long, revenue double")
    plan = spark.createDataFrame([(dt.date(2021, 1, 1), 1, 1, 60.0), (dt.date(2021, 1, 31), 1, 1, 40.0), (dt.date(2021, 2, 1), 9, 1, None)], "target_month date, territory_key long, category_key long, target_revenue double")
    areas = spark.createDataFrame([(1, "North"), (2, "South")], "territory_key long, area_name string")
    cats = spark.createDataFrame([(1, "Bikes")], "category_key long, category_name string")
    found = {tuple(r) for r in reports.plan_attainment(sold, plan, areas, cats).collect()}
    assert found == {
        ("2021-01", 1, 1, "North", "Bikes", 50.0, 100.0, -50.0, 50.0),
        ("2021-01", 2, 1, "South", "Bikes", 5.0, None, None, None),
        ("2021-02", 9, 1, None, "Bikes", 0.0, None, None, None),
    }


def test_planned_revenue_adds_up_to_all_revenue(spark, small_root):
    planned = jobs.plan_attainment(spark, small_root).agg(F.sum("actual_revenue")).first()[0]
    assert planned == pytest.approx(jobs.kpi_summary(spark, small_root).first().total_revenue)


@pytest.mark.parametrize("name", ["top_regions", "seasonality_line", "price_vs_quantity"])
def test_reports_without_customers_do_not_read_them(spark, small_root, name):
    plan = getattr(jobs, name)(spark, small_root)._jdf.queryExecution().toString()
    assert "shoppers.parquet" not in plan.partition("== Physical Plan ==")[2]
