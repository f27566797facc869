"""Runnable jobs: each takes a session and the folder holding the raw exports.

A job reads the raw tables under ``root``, cleans them into the star on the way and
returns its report as a DataFrame.  Jobs that write tables put them in their lasting folder
(:func:`ledgerline.session.work_dir`) and return what they wrote, read back from storage.  A rerun
writes a new version; results of earlier runs stay readable.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import parse_date
from ledgerline.operators import (
    approx_quartiles,
    box_stats as box_stats_op,
    correlation_matrix as correlation_op,
    describe,
    duplicate_audit as duplicate_op,
    histogram,
    iqr_outliers as iqr_op,
    missing_fill_counts,
    null_report as null_op,
    orphan_audit,
    pearson,
    table_profile as profile_op,
)
from ledgerline.operators.ordering import with_row_ids
from ledgerline.operators.quality import changed_rows, row_hashes
from ledgerline.plans import accounts, forecast, loyalty, marts, reports
from ledgerline.plans.cleaning import (
    CUSTOMER_FILL_VALUES,
    calendar_dim as calendar_dim_op,
    clean_products as clean_products_op,
    key_validity,
    product_columns,
    product_hierarchy as hierarchy_op,
    split_invalid_keys,
)
from ledgerline.plans.customers import customer_totals, first_orders, first_purchases
from ledgerline.plans.star import (
    Star,
    customer_sales,
    known_customer_sales,
    line_measures,
    lines_with_lookups,
    master_by_customer,
    master_lines,
    per_known_customer,
    returns_with_lookups,
    star_from_raw,
    with_double_money,
)
from ledgerline.plans.star import master_table as master_op
from ledgerline.plans.star import returns_enriched as returns_op
from ledgerline.plans.star import sales_enriched as sales_op
from ledgerline.session import materialize, work_dir
from ledgerline.sources import csv_ready, export_tables, load_raw, write_table
from ledgerline.sources.files import CSV_TEXT, read_exact_csv, write_exact_csv
from ledgerline.sources.versions import new_version

RAW_PROFILED = ["order_lines", "shoppers", "catalog", "product_subcats", "product_cats", "sales_areas", "calendar_days", "product_returns"]
CORRELATED = ["quantity", "product_price", "product_cost", "product_margin", "annual_income", "age", "revenue", "profit"]


def _star(spark: SparkSession, root: str) -> Star:
    return star_from_raw(load_raw(spark, root))


def _e(spark: SparkSession, root: str) -> DataFrame:
    return sales_op(_star(spark, root))


def _sold(spark: SparkSession, root: str, *keys: str) -> DataFrame:
    return known_customer_sales(_star(spark, root), *keys)


def _by_customer(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """E rolled up per customer (and ``extra`` columns) before the customer join.

    Used by every report whose figures are sums and distinct counts over E: the result is
    the same as over the lines, and only partial rows are shuffled to the customer join.
    """
    return customer_sales(_star(spark, root), ("customer_key", *extra))


def _master(spark: SparkSession, root: str) -> DataFrame:
    return master_op(_star(spark, root))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- star and cleaning


def sales_enriched(spark: SparkSession, root: str) -> DataFrame:
    return with_double_money(_e(spark, root))


def returns_enriched(spark: SparkSession, root: str) -> DataFrame:
    return with_double_money(returns_op(_star(spark, root)))


def master_table(spark: SparkSession, root: str) -> DataFrame:
    m = _master(spark, root)
    return with_double_money(m.drop("occupation", "product_margin"))


def _written(spark: SparkSession, root: str, name: str, beside: dict[str, DataFrame] | None = None, **table: DataFrame) -> DataFrame:
    """Write one ``table``, and others ``beside`` it, as a new version; the table as it was written."""
    (own, df), = table.items()
    with new_version(spark, f"{work_dir(spark, 'tables', root)}/{name}") as folder:
        for other, rows in {own: df, **(beside or {})}.items():
            write_table(rows, f"{folder}/{other}")
    return spark.read.schema(df.schema).parquet(f"{folder}/{own}")


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned sales and, beside them, the quarantine."""
    star = _star(spark, root)
    return _written(spark, root, "clean_sales", {"quarantine": star.sales_quarantine}, sales=star.sales)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write the customer dimension and, beside it, rejected and repeated rows."""
    star = _star(spark, root)
    return _written(spark, root, "clean_customers", {"rejected": star.customer_rejects, "repeated": star.customer_repeats}, customers=star.customers)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, root, "clean_products", products=_star(spark, root).products)


def product_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw(spark, root)
    return hierarchy_op(raw.catalog, raw.product_subcats, raw.product_cats).select(
        "product_key", "product_name", "subcategory_key", "subcategory_name", "category_key", "category_name"
    )


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).products.select("product_key", "product_margin", "product_margin_pct")


def calendar_dim(spark: SparkSession, root: str) -> DataFrame:
    return calendar_dim_op(load_raw(spark, root).calendar_days)


def split_invalid_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and rejected customer rows as two tables; returns the verdict on each row."""
    shoppers = load_raw(spark, root).shoppers
    valid, rejected = split_invalid_keys(shoppers, "customer_key")
    verdicts = key_validity(shoppers, "customer_key")
    return _written(spark, root, "customer_keys", {"valid": valid, "rejected": rejected}, verdicts=verdicts)


def parse_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw(spark, root)
    texts = _union(
        [
            raw.order_lines.select(F.col("order_date").alias("date_text")),
            raw.order_lines.select(F.col("stock_date").alias("date_text")),
            raw.shoppers.select(F.col("birth_date").alias("date_text")),
            raw.product_returns.select(F.col("return_date").alias("date_text")),
        ]
    )
    return texts.where(F.col("date_text").isNotNull()).distinct().select("date_text", parse_date("date_text").alias("parsed"))


def fill_missing_customer_fields(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = split_invalid_keys(load_raw(spark, root).shoppers, "customer_key")
    return missing_fill_counts(valid, CUSTOMER_FILL_VALUES)


def build_star(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole cleaned star; facts get stable surrogate ids and are stored by year.

    An id names the row's key and its place among rows with the same key, so a rerun assigns
    the same ids (repeated rows are interchangeable) and no fact is sorted as a whole.
    Rejected rows are written beside the tables.  Returns ``(table_name, rows, path)`` per
    written table.
    """
    star = _star(spark, root)
    sales = with_row_ids(star.sales, ["order_number", "line_item", "product_key"], "sales_id")
    returns = with_row_ids(star.returns, ["return_date", "territory_key", "product_key"], "return_id")
    tables = {
        "dim_customer": (star.customers, ()),
        "dim_product": (star.products, ()),
        "dim_territory": (star.territories, ()),
        "dim_calendar": (calendar_dim_op(star.calendar), ()),
        "fact_sales": (sales, ("year",)),
        "fact_returns": (returns.withColumn("year", F.year("return_date")), ("year",)),
        "rejected_sales": (star.sales_quarantine, ()),
        "rejected_customers": (star.customer_rejects, ()),
        "repeated_customers": (star.customer_repeats, ()),
        "rejected_returns": (star.return_rejects, ()),
    }
    with new_version(spark, work_dir(spark, "star", root)) as folder:
        for name, (df, parts) in tables.items():
            write_table(df, f"{folder}/{name}", partition_by=parts)
    return _union([_row_count(spark.read.parquet(f"{folder}/{name}"), name, f"{folder}/{name}") for name in tables])


def _row_count(table: DataFrame, name: str, path: str) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows", F.lit(path).alias("path"))


def export_cleaned_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the six cleaned tables as header CSV folders, all in one new version."""
    star = _star(spark, root)
    tables = {
        "sales": star.sales,
        "customers": star.customers,
        "products": star.products,
        "territories": star.territories,
        "calendar": calendar_dim_op(star.calendar),
        "returns": star.returns,
    }
    with new_version(spark, work_dir(spark, "export", root)) as folder:
        written = export_tables({k: csv_ready(v) for k, v in tables.items()}, folder, fmt="csv")
    return _union([_row_count(spark.read.options(**CSV_TEXT).option("multiLine", True).csv(path), name, path) for name, path in written])


def reload_cleaned_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export the cleaned tables and the master table as CSV, read them back and compare.

    Returns one row per table with its rows and NULLs as read back and the number of rows
    that differ from what was exported, which is 0 unless a value was lost or changed.
    """
    star = _star(spark, root)
    tables = {
        "cleaned_sales": star.sales,
        "cleaned_customers": star.customers,
        "cleaned_products": star.products,
        "cleaned_territory": load_raw(spark, root).sales_areas,
        "cleaned_returns": star.returns,
        "master_sales_data": master_table(spark, root),
    }
    hashed = {}
    with new_version(spark, work_dir(spark, "analysis_export", root)) as folder:
        for name, table in tables.items():
            table = materialize(table)
            write_exact_csv(table, f"{folder}/{name}")
            hashed[name] = row_hashes(table), row_hashes(read_exact_csv(spark, f"{folder}/{name}", table.schema))
    return _union([changed_rows(*both).select(F.lit(name).alias("table_name"), "*") for name, both in hashed.items()])


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register ``enriched_sales``, ``enriched_returns`` and ``monthly_sales`` temp views.

    Repeatable (views are replaced).  Returns one row per view with its row count, read
    through SQL on the views themselves.
    """
    star = _star(spark, root)
    e = sales_op(star)
    with_double_money(e).createOrReplaceTempView("enriched_sales")
    with_double_money(returns_op(star)).createOrReplaceTempView("enriched_returns")
    reports.monthly_sales(e).createOrReplaceTempView("monthly_sales")
    return spark.sql(
        "select 'enriched_sales' as view_name, count(*) as rows from enriched_sales "
        "union all select 'enriched_returns', count(*) from enriched_returns "
        "union all select 'monthly_sales', count(*) from monthly_sales"
    )


# ---------------------------------------------------------------- audits


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw(spark, root)
    return profile_op({name: raw.table(name) for name in RAW_PROFILED})


def null_report(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw(spark, root)
    star = star_from_raw(raw)
    before = null_op({n: raw.table(n) for n in ["order_lines", "shoppers", "catalog", "product_returns"]}, "raw")
    after = null_op({"clean_sales": star.sales, "clean_customers": star.customers, "clean_products": star.products}, "clean")
    return before.unionByName(after).orderBy("stage", "table_name", F.col("null_count").desc(), "column_name")


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    lines = load_raw(spark, root).order_lines
    checks = {
        "full_row": lines.columns,
        "line_key": ["order_number", "product_key", "line_item"],
        "order_number": ["order_number"],
    }
    return duplicate_op(lines, checks)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    qty = iqr_op(star.sales, "quantity").select(F.lit("quantity").alias("column_name"), "*")
    income = iqr_op(star.customers, "annual_income").select(F.lit("annual_income").alias("column_name"), "*")
    return qty.unionByName(income)


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    checks = [
        ("sales.customer_key to clean_customers", star.sales, "customer_key", star.customers, "customer_key"),
        ("sales.product_key to catalog", star.sales, "product_key", star.catalog, "product_key"),
        ("sales.territory_key to sales_areas", star.sales, "territory_key", star.territories, "territory_key"),
        ("sales.order_date to calendar_days", star.sales, "order_date", star.calendar, "cal_date"),
        ("returns.product_key to catalog", star.returns, "product_key", star.catalog, "product_key"),
        ("returns.territory_key to sales_areas", star.returns, "territory_key", star.territories, "territory_key"),
        ("catalog.subcategory_key to product_subcats", star.catalog, "subcategory_key", star.subcategories, "subcategory_key"),
        ("product_subcats.category_key to product_cats", star.subcategories, "category_key", star.categories, "category_key"),
    ]
    return _union([orphan_audit(*c) for c in checks])


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    return reports.dataset_summary(master_lines(star), star.customers, star.catalog, star.territories, star.returns)


# ---------------------------------------------------------------- statistics


def describe_margin(spark: SparkSession, root: str) -> DataFrame:
    return describe(_star(spark, root).products, "product_margin_pct")


def value_histograms(spark: SparkSession, root: str) -> DataFrame:
    customers = _star(spark, root).customers
    income = histogram(customers, "annual_income", 30).select(F.lit("annual_income").alias("column_name"), "*")
    age = histogram(customers, "age", 25).select(F.lit("age").alias("column_name"), "*")
    return income.unionByName(age)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    parts = [
        ("annual_income", star.customers, "annual_income"),
        ("quantity", star.sales, "quantity"),
        ("product_margin_pct", star.products, "product_margin_pct"),
    ]
    return _union([box_stats_op(df, col).select(F.lit(name).alias("column_name"), "*") for name, df, col in parts])


def box_stats_by_group(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    master = master_lines(star).where(F.col("category_name").isNotNull())
    rev = box_stats_op(master, "revenue", ["category_name"]).select(F.lit("revenue_by_category").alias("kind"), F.col("category_name").alias("group_name"), "*").drop("category_name")
    cust = star.customers.where(F.col("income_band").isNotNull())
    age = box_stats_op(cust, "age", ["income_band"]).select(F.lit("age_by_income_band").alias("kind"), F.col("income_band").alias("group_name"), "*").drop("income_band")
    return rev.unionByName(age)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return correlation_op(_master(spark, root), CORRELATED)


def customer_income_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime revenue per buying customer with income, over the master table's lines.

    The master table's lookups are left joins on unique keys, so they neither drop nor
    repeat a line; revenue needs only the product price.  The lines are therefore priced
    against the broadcast catalog and summed per customer before the one shuffle on the
    customer key that meets the customer dimension.
    """
    star = _star(spark, root)
    priced = star.sales.join(star.catalog.select("product_key", "product_price", "product_cost"), "product_key", "left").transform(line_measures)
    return reports.customer_income_revenue(priced, star.customers)


def income_revenue_correlation(spark: SparkSession, root: str) -> DataFrame:
    per = customer_income_revenue(spark, root).where(F.col("annual_income").isNotNull())
    return per.agg(F.round(pearson("annual_income", "total_revenue"), 3).alias("corr"), F.count(F.lit(1)).alias("n"))


def approx_line_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    lines = master_lines(_star(spark, root)).where(F.col("category_name").isNotNull() & F.col("revenue").isNotNull())
    q = approx_quartiles(lines, "revenue", ["category_name"])
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower_bound": F.col("q1") - 1.5 * iqr, "upper_bound": F.col("q3") + 1.5 * iqr}).orderBy("category_name")


# ---------------------------------------------------------------- reports over E, R, master


def monthly_sales(spark, root):
    return reports.monthly_sales(_sold(spark, root, "year", "month", "month_name", "order_number"))


def kpi_summary(spark, root):
    return reports.kpi_summary(_sold(spark, root, "order_number"))


def yearly_trend(spark, root):
    return reports.yearly_trend(_sold(spark, root, "year", "order_number"))


def monthly_trend(spark, root):
    return reports.monthly_trend(_sold(spark, root, "year", "month", "month_name"))


def weekday_weekend(spark, root):
    star = _star(spark, root)
    return reports.weekday_weekend(known_customer_sales(star, "order_date", "order_number"), calendar_dim_op(star.calendar))


def seasonality_monthly(spark, root):
    return reports.seasonality_monthly(_sold(spark, root, "year", "month", "month_name"))


def seasonality_line(spark, root):
    return reports.seasonality_line(master_lines(_star(spark, root)))


def category_performance(spark, root):
    return reports.category_performance(_sold(spark, root, "category_name"))


def revenue_by_gender(spark, root):
    return reports.revenue_by_gender(_by_customer(spark, root))


def revenue_by_income_band(spark, root):
    return reports.revenue_by_income_band(_by_customer(spark, root))


def revenue_by_age_band(spark, root):
    return reports.revenue_by_age_band(_by_customer(spark, root))


def ordered_band_totals(spark, root):
    return reports.ordered_band_totals(master_by_customer(_star(spark, root)))


def revenue_by_occupation_education(spark, root):
    return reports.revenue_by_occupation_education(_by_customer(spark, root))


def revenue_by_occupation(spark, root):
    return reports.revenue_by_occupation(master_by_customer(_star(spark, root)))


def buyer_frequency(spark, root):
    return reports.buyer_frequency(per_known_customer(_star(spark, root), customer_totals))


def average_order_value(spark, root):
    return reports.average_order_value(_by_customer(spark, root, "order_number"))


def top_customers(spark, root):
    return reports.top_customers(_by_customer(spark, root, "order_number"))


def revenue_by_country(spark, root):
    return reports.revenue_by_country(_sold(spark, root, "country"))


def revenue_by_region(spark, root):
    return reports.revenue_by_region(_sold(spark, root, "country", "region"))


def territory_share(spark, root):
    return reports.territory_share(_sold(spark, root, "region"))


def top_category_per_continent(spark, root):
    return reports.top_category_per_continent(_sold(spark, root, "continent", "category_name"))


def top_regions(spark, root):
    return reports.top_regions(master_lines(_star(spark, root)))


def return_rate(spark, root):
    star = _star(spark, root)
    return reports.return_rate(star.sales, star.returns)


def return_rate_by_category(spark, root):
    star = _star(spark, root)
    return reports.return_rate_by_category(known_customer_sales(star, "category_name"), returns_op(star))


def return_rate_by_product(spark, root):
    star = _star(spark, root)
    return reports.return_rate_by_product(known_customer_sales(star, "product_key"), returns_op(star), star.catalog)


def returns_vs_sales_monthly(spark, root):
    star = _star(spark, root)
    return reports.returns_vs_sales_monthly(known_customer_sales(star, "year", "month"), star.returns, star.calendar)


def monthly_returns(spark, root):
    return reports.monthly_returns(_star(spark, root).returns)


def top_returned_products(spark, root):
    return reports.top_returned_products(returns_op(_star(spark, root)))


def customer_quartiles(spark, root):
    return reports.customer_quartiles(_by_customer(spark, root))


def rfm_metrics(spark, root):
    return reports.rfm_metrics(per_known_customer(_star(spark, root), customer_totals, "customer_name"))


def rfm_scores(spark, root):
    return reports.rfm_scores(per_known_customer(_star(spark, root), customer_totals, "customer_name"))


def rfm_segments(spark, root):
    return reports.rfm_segments(per_known_customer(_star(spark, root), customer_totals, "customer_name"))


def days_to_repeat(spark, root):
    return reports.days_to_repeat(per_known_customer(_star(spark, root), first_purchases))


def top_subcategories(spark, root):
    return reports.top_subcategories(_sold(spark, root, "subcategory_name", "category_name"))


def top_products(spark, root):
    return reports.top_products(_sold(spark, root, "product_name"))


def bottom_products(spark, root):
    return reports.bottom_products(_sold(spark, root, "product_name"))


def top_product_per_category(spark, root):
    return reports.top_product_per_category(_sold(spark, root, "category_name", "product_name"))


def top_products_per_year(spark, root):
    return reports.top_products_per_year(_sold(spark, root, "year", "product_name"))


def plan_attainment(spark, root):
    star = _star(spark, root)
    sold = known_customer_sales(star, "order_date", "territory_key", "category_key")
    return reports.plan_attainment(sold, star.revenue_targets, star.territories, star.categories)


def margin_ranking(spark, root):
    return reports.margin_ranking(load_raw(spark, root).catalog)


def sales_by_date_range(spark, root, start_date="2021-01-01", end_date="2021-12-31"):
    return reports.sales_by_date_range(
        known_customer_sales(_star(spark, root), "order_date", "category_name", "order_number", where=F.col("order_date").between(F.lit(str(start_date)).cast("date"), F.lit(str(end_date)).cast("date"))),
        start_date,
        end_date,
    )


def price_vs_quantity(spark, root):
    return reports.price_vs_quantity(master_lines(_star(spark, root)))


def basket_pairs(spark, root):
    return reports.basket_pairs(_sold(spark, root, "order_number", "product_name"))


def adjusted_profit(spark, root):
    star = _star(spark, root)
    return reports.adjusted_profit(known_customer_sales(star, "category_name"), star.price_scenarios)


def key_insights(spark, root):
    star = _star(spark, root)
    return reports.key_insights(known_customer_sales(star, "category_name", "country", "product_name"), star.sales, star.returns)


def return_rate_by_territory(spark, root):
    star = _star(spark, root)
    return reports.return_rate_by_territory(known_customer_sales(star, "country", "region"), returns_op(star))


def order_size_distribution(spark, root):
    return reports.order_size_distribution(_sold(spark, root, "order_number"))


def cohort_repeat_revenue(spark, root):
    return reports.cohort_repeat_revenue(per_known_customer(_star(spark, root), first_orders))


def approx_monthly_buyers(spark, root):
    return reports.approx_monthly_buyers(_sold(spark, root, "year", "month", "order_number"))


def yoy_growth(spark, root):
    return reports.yoy_growth(_sold(spark, root, "year"))


def mom_growth(spark, root):
    return reports.mom_growth(_sold(spark, root, "year", "month", "month_name"))


def cumulative_revenue(spark, root):
    return reports.cumulative_revenue(_sold(spark, root, "year", "month", "month_name"))


def rolling_revenue(spark, root):
    return reports.rolling_revenue(_sold(spark, root, "order_date"))


def ytd_revenue(spark, root):
    return reports.ytd_revenue(_sold(spark, root, "year", "month"))


def target_attainment(spark, root):
    return reports.target_attainment(_sold(spark, root, "year", "month"))


def pareto(spark, root):
    return reports.pareto(_sold(spark, root, "product_name"))


def pareto_share(spark, root):
    return reports.pareto_share(_sold(spark, root, "product_name"))


def abc_classes(spark, root):
    return reports.abc_classes(_sold(spark, root, "product_name"))


def abc_summary(spark, root):
    return reports.abc_summary(_sold(spark, root, "product_name"))


def revenue_forecast(spark, root, months=6):
    return forecast.revenue_forecast(_sold(spark, root, "order_date", "category_name"), months)


def net_sales(spark, root):
    star = _star(spark, root)
    calendar = star.calendar.select(F.col("cal_date").alias("return_date"))
    returned = returns_with_lookups(star).join(calendar, "return_date", "left_semi")
    return accounts.net_sales(known_customer_sales(star, "order_date", "territory_key", "category_key"), returned, star.territories, star.categories)


def revenue_bridge(spark, root):
    return accounts.revenue_bridge(_sold(spark, root, "order_date", "category_name"))


def sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Write the lines that no report shows, and account for all lines of the feed."""
    raw = load_raw(spark, root)
    outcomes = materialize(accounts.line_outcomes(raw.order_lines, star_from_raw(raw)))
    _written(spark, root, "unreported_sales", lines=accounts.unreported_lines(outcomes))
    return accounts.sales_reconciliation(outcomes)


def rfm_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every customer's segment at the end of each quarter."""
    return _written(spark, root, "rfm_history", history=loyalty.rfm_history(per_known_customer(_star(spark, root), loyalty.quarterly_activity)))


def repeat_purchase_scores(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Write how likely each customer is to order again and, beside it, the quality of the guess."""
    bought = per_known_customer(_star(spark, root), loyalty.purchases)
    scores, quality = loyalty.repeat_purchase_scores(bought, as_of)
    return _written(spark, root, "repeat_purchase_scores", {"quality": quality}, scores=scores)


def product_recommendations(spark, root, k=10):
    star = _star(spark, root)
    bought = known_customer_sales(star, "product_key").select("customer_key", "product_key")
    return loyalty.product_recommendations(bought, product_columns(star.catalog).select("product_key", "product_name"), k)


# ---------------------------------------------------------------- tables for dashboards


def sales_cube(spark, root):
    star, dimensions = _star(spark, root), ("year", "country", "category_name")
    ordered = per_known_customer(star, lambda lines: lines.select("customer_key", "order_number", *dimensions), "income_band")
    return marts.sales_cube(customer_sales(star, ("customer_key", *dimensions)), ordered)


def customer_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write one row per customer, buyers or not."""
    star = _star(spark, root)
    return _written(spark, root, "customer_mart", customers=marts.customer_mart(lines_with_lookups(star), star.customers, star.known_customers))


def basket_rules(spark: SparkSession, root: str, min_support: float = 0.0001, min_confidence: float = 0.05) -> DataFrame:
    baskets = _sold(spark, root, "order_number", "product_name").groupBy("order_number").agg(F.collect_set("product_name").alias("items"))
    return marts.basket_rules(baskets, min_support, min_confidence)


def unexplained_returns(spark, root):
    star = _star(spark, root)
    return marts.unexplained_returns(star.sales, star.returns)


# ---------------------------------------------------------------- streaming


def feed_source(root: str) -> str:
    """The stored sales feed as a file-stream source path.

    File streams read folders or globs, not a single file; the one-character class turns
    the stored file's path into a glob that matches exactly that file.
    """
    path = f"{root.rstrip('/')}/order_lines.parquet"
    return f"{path[:-1]}[{path[-1]}]"


def streaming_sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into the cleaned sales table (and quarantine); returns the table.

    A rerun resumes from the checkpoint, so rows already ingested are not appended again.
    """
    from ledgerline.streaming import read_feed_stream, read_ingested, start_sales_ingest

    base = work_dir(spark, "streaming/sales_ingest", root)
    query = start_sales_ingest(read_feed_stream(spark, feed_source(root)), f"{base}/clean_sales", f"{base}/quarantine", f"{base}/checkpoint")
    query.awaitTermination()
    return read_ingested(spark, f"{base}/clean_sales")


def streaming_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Maintain monthly revenue, units and lines while the feed streams; returns the table."""
    from ledgerline.streaming import monthly_revenue_stream, read_feed_stream, start_monthly_revenue

    base = work_dir(spark, "streaming/monthly_revenue", root)
    aggregated = monthly_revenue_stream(read_feed_stream(spark, feed_source(root)), load_raw(spark, root).catalog)
    query = start_monthly_revenue(aggregated, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table")
