"""Forecasts of made-up sales with a known course, and of the stored sales."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import forecast, jobs


def daily_sales(spark, first: str, days: int, revenue: str, category: str = "Bikes"):
    day = F.date_add(F.lit(first).cast("date"), F.col("id").cast("int"))
    return spark.range(days).select(day.alias("order_date"), F.lit(category).alias("category_name")).withColumn("revenue", F.expr(revenue).cast("decimal(18,4)"))


def test_a_steady_business_stays_as_it_is(spark):
    sold = daily_sales(spark, "2020-01-10", 731, "100").unionAll(daily_sales(spark, "2021-12-01", 30, "7", "New"))
    found = [tuple(r)[:3] for r in forecast.revenue_forecast(sold).collect()]
    days = {"2022-02": 28, "2022-03": 31, "2022-04": 30, "2022-05": 31, "2022-06": 30, "2022-07": 31}
    assert found[:6] == [("Bikes", month, pytest.approx(100 * n)) for month, n in days.items()]
    assert [r[1] for r in found[6:]] == list(days) and found[6][0] == "New"


def test_growth_and_seasons_go_on(spark):
    """Revenue a day grows by one each month; Decembers sell half as much again."""
    rows = "(50 + 12 * (year(order_date) - 2018) + month(order_date)) * if(month(order_date) = 12, 1.5, 1)"
    found = {r.month: r for r in forecast.revenue_forecast(daily_sales(spark, "2018-01-01", 365 * 3 + 1 + 181, rows)).collect()}
    assert list(found) == ["2021-07", "2021-08", "2021-09", "2021-10", "2021-11", "2021-12"]
    assert found["2021-07"].forecast_revenue == pytest.approx(31 * 93, rel=0.03)
    assert 1.1 < found["2021-12"].forecast_revenue / found["2021-10"].forecast_revenue < 1.5
    assert found["2021-07"].forecast_error_pct < 5 < found["2021-07"].last_year_error_pct


def test_months_without_sales_count(spark):
    sold = daily_sales(spark, "2021-01-01", 150, "10").where("month(order_date) <> 3")
    history = {r.month: (r.days, r.revenue) for r in forecast.monthly_history(sold).collect()}
    assert history[dt.date(2021, 3, 1)] == (31, 0.0) and history[dt.date(2021, 5, 1)] == (30, 300.0)
    assert forecast.revenue_forecast(sold.limit(0)).count() == 0


def test_beats_repeating_last_year(spark, large_root):
    found = jobs.revenue_forecast(spark, large_root).collect()
    assert len(found) == 6 * len({r.category_name for r in found}) > 0
    assert all(r.forecast_revenue > 0 and r.forecast_error_pct < r.last_year_error_pct / 2 for r in found), found
