"""Reports over one small shop, with every answer worked out by hand.

The shop's customers, products and orders are made up for the test:

    order  day              customer  region  lines                    revenue
    A1     Sat 2020-12-05   Ann       North   1 bike                   100
    A2     Mon 2021-01-04   Ann       North   2 helmets, 2 gloves      20 + 10
    A3     Sat 2021-01-09   Bob       South   4 gloves                 20
    A4     Mon 2021-03-01   Cat       East    2 bikes                  200

A bike earns 50, a helmet 4 and a glove 1.  One glove and one bike came back.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ledgerline.plans import jobs
from ledgerline.sources.tables import RAW_SCHEMAS

TABLES = {
    "order_lines": [
        ("A1", 1, "2020-12-05", "2020-01-01", 3, 1, 1, 1, "sales_2020.csv"),
        ("A2", 1, "2021-01-04", "2020-01-01", 1, 1, 1, 2, "sales_2021.csv"),
        ("A2", 2, "01/04/2021", "2020-01-01", 2, 1, 1, 2, "sales_2021.csv"),
        ("A3", 1, "2021-01-09", "2020-01-01", 2, 2, 2, 4, "sales_2021.csv"),
        ("A4", 1, "2021-03-01", "2020-01-01", 3, 3, 3, 2, "sales_2021.csv"),
    ],
    "shoppers": [
        ("1", "MS.", "ANN", "LEE", "1990-01-01", "M", "F", 50_000.0, 0, "Bachelors", "Clerical", "Y"),
        ("2", "MR.", "BOB", "RAY", "1960-01-01", "S", "M", 30_000.0, 0, "High School", "Manual", "N"),
        ("3", None, "CAT", "FOX", "2000-01-01", "S", "F", 130_000.0, 1, "Bachelors", "Clerical", "Y"),
    ],
    "catalog": [(1, 1, "H", "Helmet", "H", "Red", 6.0, 10.0), (2, 2, "G", "Glove", "G", None, 4.0, 5.0), (3, 3, "B", "Bike", "B", "Blue", 50.0, 100.0)],
    "product_subcats": [(1, "Heads", 1), (2, "Hands", 1), (3, "Road", 2)],
    "product_cats": [(1, "Gear"), (2, "Bikes")],
    "sales_areas": [(1, "North", "Land", "West"), (2, "South", "Land", "West"), (3, "East", "Isle", "Orient")],
    "calendar_days": [(dt.date(2020, 12, 1) + dt.timedelta(days=n),) for n in range(121)],
    "product_returns": [("2021-01-20", 2, 2, 1), ("2021-03-05", 3, 3, 1)],
    "price_scenarios": [("as is", 0.0), ("dearer", 0.1)],
    "revenue_targets": [],
}


@pytest.fixture(scope="module")
def shop(spark) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


ANSWERS = {
    "revenue_by_gender": [("F", 330, 2, 165), ("M", 20, 1, 20)],
    "revenue_by_income_band": [("Low (<40K)", 20, 1), ("Mid (40K-80K)", 130, 1), ("Premium (>120K)", 200, 1)],
    "revenue_by_age_band": [("25-34", 130, 1), ("55-64", 20, 1), ("Under 25", 200, 1)],
    "revenue_by_occupation": [("Clerical", 330), ("Manual", 20)],
    "revenue_by_occupation_education": [("Clerical", "Bachelors", 330), ("Manual", "High School", 20)],
    "top_customers": [(1, "Cat Fox", 200, 1), (2, "Ann Lee", 130, 2), (3, "Bob Ray", 20, 1)],
    "customer_income_revenue": [(1, 130, 50_000), (2, 20, 30_000), (3, 200, 130_000)],
    "average_order_value": [("M", 65), ("S", 110)],
    "buyer_frequency": [("One-Time Buyer", 2), ("Repeat Buyer", 1)],
    "revenue_by_country": [("Isle", 200, 100), ("Land", 150, 64)],
    "revenue_by_region": [("Isle", "East", 200), ("Land", "North", 130), ("Land", "South", 20)],
    "territory_share": [("East", 200, 57.14), ("North", 130, 37.14), ("South", 20, 5.71)],
    "top_category_per_continent": [("Orient", "Bikes", 200), ("West", "Bikes", 100)],
    "top_regions": [(1, "Isle", "East", 200), (2, "Land", "North", 130), (3, "Land", "South", 20)],
    "return_rate": [(2, 11, 18.18)],
    "return_rate_by_product": [(1, "Helmet", 0, 2, 0), (2, "Glove", 1, 6, 16.67), (3, "Bike", 1, 3, 33.33)],
    "monthly_returns": [("2021-01", 1), ("2021-03", 1)],
    "returns_vs_sales_monthly": [(2021, 1, "Jan", 1, 8), (2021, 3, "Mar", 1, 2)],
    "top_returned_products": [(1, "Bike", 1, 100), (2, "Glove", 1, 5)],
    "kpi_summary": [(350, 164, 4, 11, 3, 100 * 164 / 350)],
    "yearly_trend": [(2020, 100, 50, 1), (2021, 250, 114, 3)],
    "monthly_trend": [(2020, 12, "Dec", 100), (2021, 1, "Jan", 50), (2021, 3, "Mar", 200)],
    "monthly_sales": [(2020, 12, "Dec", 100, 50, 1, 1), (2021, 1, "Jan", 50, 14, 2, 8), (2021, 3, "Mar", 200, 100, 1, 2)],
    "weekday_weekend": [(0, "Weekend", 120, 2), (1, "Weekday", 230, 2)],
    "yoy_growth": [(2020, 100, None, None, None, 50, None), (2021, 250, 100, 150, 150, 114, 128)],
    "cumulative_revenue": [(2020, 12, "Dec", 100, 100), (2021, 1, "Jan", 50, 150), (2021, 3, "Mar", 200, 350)],
    "ytd_revenue": [(2020, 12, 100, 100), (2021, 1, 50, 50), (2021, 3, 200, 250)],
    "sales_by_date_range": [("Bikes", 200, 100, 1), ("Gear", 50, 14, 2)],
    "adjusted_profit": [("as is", 0, "Bikes", 300, 150), ("as is", 0, "Gear", 50, 14), ("dearer", 0.1, "Bikes", 330, 180), ("dearer", 0.1, "Gear", 55, 19)],
    "bottom_products": [(1, "Helmet", 20, 2), (2, "Glove", 30, 6), (3, "Bike", 300, 3)],
    "top_subcategories": [(1, "Road", "Bikes", 300), (2, "Hands", "Gear", 30), (3, "Heads", "Gear", 20)],
    "top_product_per_category": [("Bikes", "Bike", 300), ("Gear", "Glove", 30)],
    "top_products_per_year": [(2020, 1, "Bike", 100), (2021, 1, "Bike", 200), (2021, 2, "Glove", 30), (2021, 3, "Helmet", 20)],
    "price_vs_quantity": [("Bike", 100, 3), ("Glove", 5, 6), ("Helmet", 10, 2)],
    "margin_ranking": [(1, "Helmet", 10, 6, 40), (2, "Glove", 5, 4, 20), (3, "Bike", 100, 50, 50)],
    "income_revenue_correlation": [(0.896, 3)],
    "null_report": [("clean", "clean_customers", "prefix", 1, 33.33), ("raw", "catalog", "product_color", 1, 33.33), ("raw", "shoppers", "prefix", 1, 33.33)],
    "key_insights": [(350, 164, 46.9, "Bikes", 300, "Isle", 200, "Bike", 300, 18.18, 0)],
}


@pytest.mark.parametrize("name", sorted(ANSWERS))
def test_report_has_the_answers_worked_out_by_hand(spark, shop, name):
    in_order = lambda rows: sorted(rows, key=lambda row: [(isinstance(v, str), v) for v in row if v is not None])
    found, expected = in_order(tuple(r) for r in getattr(jobs, name)(spark, shop).collect()), in_order(ANSWERS[name])
    assert len(found) == len(expected)
    for row, answer in zip(found, expected):
        assert row == tuple(pytest.approx(v) if isinstance(v, (int, float)) else v for v in answer)


def test_band_totals_name_empty_bands(spark, shop):
    found = {r.label: r.total_revenue for r in jobs.ordered_band_totals(spark, shop).collect()}
    sold = {"Low (<40K)": 20, "Mid (40K-80K)": 130, "Premium (>120K)": 200, "Under 25": 200, "25-34": 130, "55-64": 20}
    assert found == sold | dict.fromkeys(["High (80K-120K)", "35-44", "45-54", "65+"])


def test_summary_of_the_shop(spark, shop):
    found = dict(tuple(r) for r in jobs.dataset_summary(spark, shop).collect())
    counts = {"records": "5", "customers": "3", "products": "3", "orders": "4", "units": "11", "returned_units": "2", "territories": "3", "countries": "2"}
    assert found == counts | {
        "first_date": "2020-12-05", "last_date": "2021-03-01", "revenue": "350.00", "profit": "164.00", "margin_pct": "46.86", "return_rate_pct": "18.18"
    }


KEYS_ONLY = [
    "adjusted_profit", "basket_pairs", "bottom_products", "buyer_frequency", "category_performance", "cohort_repeat_revenue", "cumulative_revenue", "days_to_repeat",
    "kpi_summary", "monthly_sales", "net_sales", "plan_attainment", "register_views", "target_attainment", "territory_share",
]


@pytest.mark.parametrize("name", [*KEYS_ONLY, "sales_enriched", "master_table"])
def test_customers_are_shuffled_and_never_gathered_for_a_broadcast(spark, shop, name):
    plan = getattr(jobs, name)(spark, shop)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [customer_key" in plan
    assert "BroadcastHashJoin [customer_key" not in plan


@pytest.mark.parametrize("name", ["sales_enriched", "master_table"])
def test_lines_meet_their_customer_before_they_grow_wide(spark, shop, name):
    plan = getattr(jobs, name)(spark, shop)._jdf.queryExecution().executedPlan().toString()
    # A plan prints the last join first.
    assert plan.index("BroadcastHashJoin [product_key") < plan.index("ShuffledHashJoin [customer_key")
