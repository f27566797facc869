"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from ledgerline.functions import age_band, digits_key, income_band, parse_date, strip_text, title_case
from ledgerline.operators import box_stats, correlation_matrix, histogram, iqr_outliers, tiles
from ledgerline.plans import reports
from ledgerline.plans.cleaning import clean_customer_rows, clean_sales, split_invalid_keys
from ledgerline.plans.star import Star, master_table, sales_enriched
from ledgerline.sources.tables import RAW_SCHEMAS

E_SCHEMA = (
    "order_date date, order_number string, quantity int, product_key bigint, product_name string, category_name string, "
    "customer_key bigint, customer_name string, country string, year int, month int, month_name string, "
    "revenue decimal(29,4), profit decimal(29,4), cogs decimal(29,4)"
)


def make_e(spark, rows):
    """E-shaped rows from (date, order, product, customer, revenue) tuples."""
    full = []
    for d, order, product, customer, revenue in rows:
        day = dt.date.fromisoformat(d)
        rev = Decimal(str(revenue))
        full.append((day, order, 1, hash(product) % 1000, product, "Cat", customer, f"C{customer}", "X", day.year, day.month, day.strftime("%b"), rev, rev / 2, rev / 2))
    return spark.createDataFrame(full, E_SCHEMA)


def test_title_case_and_strip(spark):
    df = spark.createDataFrame([(" O'NEIL\t",), ("ANNE-MARIE",), ("a1b",), ("josé",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case(strip_text("s"))).collect()]
    assert got == ["O'Neil", "Anne-Marie", "A1B", "José", None]


def test_full_name_null_when_a_part_is_null(spark):
    # Made-up customer rows for the test.
    rows = [("1", "MR.", "sam", None, "2000-06-30", "M", "M", 50000.0, 0, "NA", None, "Y", 1)]
    schema = StructType(RAW_SCHEMAS["shoppers"].fields + [StructField("key_value", LongType())])
    out = clean_customer_rows(spark.createDataFrame(rows, schema), F.lit("2022-06-30").cast("date")).collect()[0]
    assert out.full_name is None and out.first_name == "Sam"
    assert out.age == 21
    assert (out.education_level, out.occupation, out.home_owner) == ("Unknown", "Unknown", "Y")


def test_junk_keys_are_rejected(spark):
    keys = [" 1 ", "12.0", "30---", None, "footer", "NaN", "12d", "007", "99999999999999999999999"]
    df = spark.createDataFrame([(k,) for k in keys], "customer_key string")
    valid, rejected = split_invalid_keys(df, "customer_key")
    assert sorted(r.key_value for r in valid.collect()) == [1, 7]
    assert rejected.count() == len(keys) - 2
    assert df.select(digits_key("customer_key").alias("k")).where("k is not null").count() == 2


def test_dates_accept_two_layouts_only(spark):
    texts = ["2021-02-28", "02/28/2021", "2021-02-30", "00/00/0000", "2021-1-05", "28.02.2021", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert got == [dt.date(2021, 2, 28), dt.date(2021, 2, 28), None, None, None, None, None]


def test_bands(spark):
    ages = spark.createDataFrame([(24,), (25,), (64,), (65,), (None,)], "a int").select(age_band("a")).collect()
    assert [r[0] for r in ages] == ["Under 25", "25-34", "55-64", "65+", None]
    inc = spark.createDataFrame([(39999.0,), (40000.0,), (80000.0,), (120000.0,), (120001.0,), (None,)], "i double")
    got = [r[0] for r in inc.select(income_band("i")).collect()]
    assert got == ["Low (<40K)", "Mid (40K-80K)", "Mid (40K-80K)", "High (80K-120K)", "Premium (>120K)", None]


def test_sales_quarantine_keeps_every_row(spark):
    rows = [
        ("SO1", 1, "2021-01-05", "2020-12-01", 1, 1, 1, 2, "sales_2021.csv"),
        ("SO1", 1, "2021-01-05", "2020-12-01", 1, 1, 1, 2, "sales_2021.csv"),  # exact repeat, kept
        ("SO2", 1, "00/00/0000", "2020-12-01", 1, 1, 1, 1, "sales_2021.csv"),
        ("SO3", 1, "01/09/2021", "bad", 1, 1, 1, None, "sales_2021.csv"),
        ("SO4", 1, "01/09/2021", "bad", 1, 1, 1, 3, "no year here"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["order_lines"])
    clean, quarantine = clean_sales(raw)
    assert clean.count() == 3 and quarantine.count() == 2
    last = clean.where("order_number = 'SO4'").collect()[0]
    assert last.stock_date is None and last.source_year is None and last.is_weekend is True


def _tiny_star(spark, sales_rows):
    sales = spark.createDataFrame(sales_rows, RAW_SCHEMAS["order_lines"])
    clean, quarantine = clean_sales(sales)
    customers = spark.createDataFrame(
        [(1, "Ann Lee", "F", "M", 50000.0, "Mid (40K-80K)", 30, "25-34", "Clerical", "Bachelors")],
        "customer_key bigint, full_name string, gender string, marital_status string, annual_income double, "
        "income_band string, age int, age_band string, occupation string, education_level string",
    )
    catalog = spark.createDataFrame([(10, 1, "SKU", "Alpha", "A", "Red", 4.0, 10.0)], RAW_SCHEMAS["catalog"])
    subcats = spark.createDataFrame([(1, "Sub", 1)], RAW_SCHEMAS["product_subcats"])
    cats = spark.createDataFrame([(1, "Cat")], RAW_SCHEMAS["product_cats"])
    areas = spark.createDataFrame([(1, "North", "Land", "Cont")], RAW_SCHEMAS["sales_areas"])
    cal = spark.createDataFrame([(dt.date(2021, 1, 1) + dt.timedelta(days=i),) for i in range(31)], RAW_SCHEMAS["calendar_days"])
    empty_returns = spark.createDataFrame([], "return_date date, territory_key bigint, product_key bigint, return_quantity int")
    return Star(clean, quarantine, customers, customers.limit(0), catalog, subcats, cats, areas, cal, empty_returns, empty_returns)


def test_orphan_lines_drop_from_e_but_stay_in_master(spark):
    rows = [
        ("SO1", 1, "2021-01-05", "2020-12-01", 10, 1, 1, 2, "sales_2021.csv"),
        ("SO1", 2, "2021-01-05", "2020-12-01", 99, 1, 1, 1, "sales_2021.csv"),  # unknown product
        ("SO2", 1, "2021-01-06", "2020-12-01", 10, 1, 1, 3, "sales_2021.csv"),
    ]
    star = _tiny_star(spark, rows)
    assert sales_enriched(star).count() == 2
    master = master_table(star)
    assert master.count() == 3
    assert master.where("product_key = 99").collect()[0].revenue is None
    assert [float(r.revenue) for r in sales_enriched(star).orderBy("order_number").collect()] == [20.0, 30.0]


def test_growth_skips_gaps_and_restarts_each_year(spark):
    e = make_e(spark, [("2020-12-10", "o1", "A", 1, 100), ("2021-01-10", "o2", "A", 1, 150), ("2021-03-10", "o3", "A", 1, 300)])
    got = [r.mom_growth_pct for r in reports.mom_growth(e).collect()]
    assert got == [None, None, 100.0]


def test_seasonality_two_definitions(spark):
    e = make_e(spark, [("2020-01-05", "o1", "A", 1, 10), ("2020-01-06", "o2", "A", 1, 20), ("2021-01-07", "o3", "A", 1, 60)])
    assert reports.seasonality_monthly(e).collect()[0].avg_monthly_revenue == 45.0
    master = e.select("month", "revenue")
    assert reports.seasonality_line(master).collect()[0].avg_line_revenue == 30.0


@pytest.fixture()
def pareto_e(spark):
    return make_e(spark, [("2021-01-05", "o1", "A", 1, 50), ("2021-01-05", "o2", "B", 1, 20), ("2021-01-05", "o3", "C", 1, 20), ("2021-01-05", "o4", "D", 1, 10)])


def test_pareto_range_ties_share_a_value(pareto_e):
    got = {r.product_name: r.cumulative_revenue_pct for r in reports.pareto(pareto_e).collect()}
    assert got == {"A": 50.0, "B": 90.0, "C": 90.0, "D": 100.0}
    classes = {r.product_name: r.abc_class for r in reports.abc_classes(pareto_e).collect()}
    assert classes == {"A": "A", "B": "B", "C": "B", "D": "C"}


def test_pareto_rows_accumulate_one_by_one(pareto_e):
    share = reports.pareto_share(pareto_e).collect()[0]
    assert (share.products_within, share.product_count, share.share_pct) == (2, 4, 50.0)
    summary = {r.abc_class: r.product_count for r in reports.abc_summary(pareto_e).collect()}
    assert summary == {"A": 2, "B": 1, "C": 1}


def test_tiles_split_like_ntile(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "k int")
    got = [r.tile for r in tiles(df, [F.col("k").asc()], 5).orderBy("k").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_tiles_with_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 4)], "k int")
    assert [r.tile for r in tiles(df, [F.col("k").asc()], 5).orderBy("k").collect()] == [1, 2, 3]


def test_return_rate_aggregates_each_fact_first(spark):
    e = make_e(spark, [("2021-01-05", "o1", "A", 1, 2), ("2021-01-06", "o2", "A", 1, 3), ("2021-01-07", "o3", "A", 1, 5)])
    e = e.withColumn("quantity", F.col("revenue").cast("int"))
    r = spark.createDataFrame([("Cat", 1), ("Cat", 1)], "category_name string, return_quantity int")
    out = reports.return_rate_by_category(e, r).collect()[0]
    assert (out.units_returned, out.units_sold, out.return_rate_pct) == (2, 10, 20.0)


def test_basket_pairs_count_lines(spark):
    e = make_e(spark, [("2021-01-01", "o1", "A", 1, 1), ("2021-01-01", "o1", "A", 1, 1), ("2021-01-01", "o1", "B", 1, 1), ("2021-01-02", "o2", "A", 1, 1), ("2021-01-02", "o2", "C", 1, 1)])
    assert [tuple(r) for r in reports.basket_pairs(e).collect()] == [("A", "B", 2)]


def test_quartiles_box_and_outliers(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 10.0]], "v double")
    q = iqr_outliers(df, "v").collect()[0]
    assert (q.q1, q.q3) == (1.75, 5.5)
    box = box_stats(spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0, None]], "v double"), "v").collect()[0]
    assert (box.q1, box.median, box.q3, box.whisker_low, box.whisker_high, box.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_histogram_closes_last_bin_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "v double")
    assert [r["count"] for r in histogram(df, "v", 5).orderBy("bin").collect()] == [2, 2, 2, 2, 3]
    gaps = spark.createDataFrame([(0.0,), (10.0,)], "v double")
    assert [r["count"] for r in histogram(gaps, "v", 5).orderBy("bin").collect()] == [1, 0, 0, 0, 1]
    same = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r["count"]) for r in same] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, None, 2.0), (3.0, 5.0, 2.0), (7.0, 6.0, 2.0)], "x double, y double, c double")
    got = {(r.column_a, r.column_b): r.corr for r in correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert len(got) == 9
    assert got[("x", "y")] == pytest.approx(0.866025, abs=1e-6) and got[("y", "x")] == got[("x", "y")]
    assert got[("x", "c")] is None and got[("c", "c")] is None
    assert got[("x", "x")] == 1.0


def test_empty_input(spark):
    e = make_e(spark, []).limit(0)
    assert reports.category_performance(e).count() == 0
    kpi = reports.kpi_summary(e).collect()[0]
    assert kpi.total_revenue is None and kpi.total_orders == 0 and kpi.profit_margin_pct is None


def test_top_products_rank_leaves_gaps(spark):
    e = make_e(spark, [("2021-01-01", "o1", n, 1, v) for n, v in [("A", 5), ("B", 5), ("C", 3), ("D", 1)]])
    got = [(r.product_name, r.revenue_rank) for r in reports.top_products(e, n=3).collect()]
    assert got == [("A", 1), ("B", 1), ("C", 3)]


def test_rolling_window_counts_calendar_days(spark):
    e = make_e(spark, [("2021-01-01", "o1", "A", 1, 1), ("2021-03-31", "o2", "A", 1, 2), ("2021-04-01", "o3", "A", 1, 4)])
    got = [r.rolling_revenue for r in reports.rolling_revenue(e).collect()]
    # 2021-03-31 is day 90 counting 2021-01-01 as day 1; 2021-04-01 no longer sees it.
    assert got == [1.0, 3.0, 6.0]


def test_target_uses_previous_calendar_month(spark):
    e = make_e(spark, [("2020-12-05", "o1", "A", 1, 100), ("2021-01-05", "o2", "A", 1, 110), ("2021-03-05", "o3", "A", 1, 50)])
    got = [(r.year, r.month, r.target, r.attained_pct) for r in reports.target_attainment(e).collect()]
    assert got[0][2] is None and got[1][2] == pytest.approx(110.0) and got[1][3] == 100.0
    assert got[2][2] is None


def test_money_sums_do_not_depend_on_partitioning(spark):
    e = make_e(spark, [("2021-01-01", f"o{i}", "A", i, "0.1") for i in range(200)])
    one = reports.category_performance(e.coalesce(1)).collect()[0].total_revenue
    many = reports.category_performance(e.repartition(7)).collect()[0].total_revenue
    assert one == many == 20.0
    assert isinstance(e.schema["revenue"].dataType, DecimalType)


def test_order_sizes_count_orders_by_lines_and_units(spark):
    e = make_e(
        spark,
        [
            ("2021-01-05", "SO1", "a", 1, 10),
            ("2021-01-05", "SO1", "b", 1, 5),
            ("2021-01-06", "SO2", "a", 2, 4),
            ("2021-01-07", "SO3", "c", 3, 1),
            ("2021-01-07", "SO3", "c", 3, 1),
        ],
    ).withColumn("quantity", F.when(F.col("order_number") == "SO3", 2).otherwise(1))
    got = [tuple(r) for r in reports.order_size_distribution(e).collect()]
    assert got == [(1, 1, 1, 33.33, 4.0), (2, 2, 1, 33.33, 15.0), (2, 4, 1, 33.33, 2.0)]


def test_return_rate_by_territory_keeps_territories_without_returns(spark):
    e = make_e(spark, [("2021-01-05", "SO1", "a", 1, 10), ("2021-01-05", "SO2", "a", 1, 10)]).withColumn("region", F.lit("North"))
    e = e.unionByName(make_e(spark, [("2021-01-06", "SO3", "a", 2, 4)]).withColumn("region", F.lit("South")))
    r = spark.createDataFrame([("X", "North", 1)], "country string, region string, return_quantity int")
    got = {r.region: (r.units_returned, r.units_sold, r.return_rate_pct) for r in reports.return_rate_by_territory(e, r).collect()}
    assert got == {"North": (1, 2, 50.0), "South": (0, 1, 0.0)}
