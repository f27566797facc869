"""Forecast monthly revenue per category from its trend and its seasons, and say how far off it was.

Months are compared by revenue per day, so their lengths and a month cut short by the end of the
data don't matter.  A straight line through the history gives the trend.  A season is how far the
same months of earlier years lay above or below that line; with few years behind it, it's pulled
towards the line.  The same model, without the latest months, is tested on these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

#: So many months on the trend line weigh against those that a season was seen.
PULL = 3.0


def monthly_history(sold: DataFrame) -> DataFrame:
    """Revenue of every month and category since its first sale, months without sales included.

    Returns category_name, month (its first day), t (months since the earliest), days and revenue.
    """
    daily = materialize(sold.groupBy("category_name", "order_date").agg(F.sum("revenue").alias("revenue")))
    first, last = daily.agg(F.min("order_date"), F.max("order_date")).first()
    if first is None:
        return daily.sparkSession.createDataFrame([], "category_name string, month date, t int, days int, revenue double")
    month = F.trunc("order_date", "month")
    monthly = daily.groupBy("category_name", month.alias("month")).agg(F.sum("revenue").cast("double").alias("revenue"))
    start = F.trunc(F.lit(first), "month")
    since = monthly.groupBy("category_name").agg(F.min("month").alias("month")).select(
        "category_name", F.explode(F.sequence("month", F.trunc(F.lit(last), "month"), F.expr("interval 1 month"))).alias("month")
    )
    days = F.datediff(F.least(F.last_day("month"), F.lit(last)), F.greatest("month", F.lit(first))) + 1
    return since.join(monthly, ["category_name", "month"], "left").select(
        "category_name", "month", F.months_between("month", start).cast("int").alias("t"), days.alias("days"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


def _line(t: Column) -> Column:
    return F.greatest(F.coalesce(F.col("slope") * t + F.col("intercept"), F.col("level")), F.lit(0.0))


def _trend(rows: DataFrame) -> DataFrame:
    value = F.col("per_day") / F.col("factor")
    return rows.groupBy("category_name").agg(F.regr_slope(value, "t").alias("slope"), F.regr_intercept(value, "t").alias("intercept"), F.avg(value).alias("level"))


def _seasons(rows: DataFrame, trend: DataFrame) -> DataFrame:
    apart = F.try_divide(F.col("per_day"), _line(F.col("t")))
    factor = (F.coalesce(F.sum(apart), F.lit(0.0)) + PULL) / (F.count(apart) + PULL)
    return rows.join(trend, "category_name").groupBy("category_name", "season").agg(factor.alias("factor"))


def predict(history: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (category_name, month, t, days) with the ``forecast`` that ``history`` leads to.

    Seasons bend the line, so it's drawn again without them, and the seasons are taken from that.
    """
    rows = history.select("category_name", "t", F.month("month").alias("season"), (F.col("revenue") / F.col("days")).alias("per_day"))
    seasons = _seasons(rows, _trend(rows.withColumn("factor", F.lit(1.0))))
    trend = _trend(rows.join(seasons, ["category_name", "season"]))
    seasons = _seasons(rows, trend)
    found = wanted.withColumn("season", F.month("month")).join(trend, "category_name").join(seasons, ["category_name", "season"], "left")
    return found.select(*wanted.columns, (_line(F.col("t")) * F.coalesce("factor", F.lit(1.0)) * F.col("days")).alias("forecast"))


def held_out_errors(history: DataFrame, months: int) -> DataFrame:
    """Percent by which forecasts of the latest ``months`` were off, beside that of repeating last year."""
    last = history.select(F.max("t")).scalar()
    known, latest = history.where(F.col("t") <= last - months), history.where(F.col("t") > last - months)
    before = history.select("category_name", (F.col("t") + 12).alias("t"), F.col("revenue").alias("last_year"))
    tested = predict(known, latest).join(before, ["category_name", "t"], "left")
    off = lambda guess: (F.try_divide(F.sum(F.abs(F.col("revenue") - F.col(guess))), F.sum(F.when(F.col(guess).isNotNull(), F.col("revenue")))) * 100).alias(f"{guess}_error_pct")
    return tested.groupBy("category_name").agg(off("forecast"), off("last_year"))


def revenue_forecast(sold: DataFrame, months: int = 6) -> DataFrame:
    """Revenue of each category in the next ``months`` months, with the model's error on as many held out.

    ``sold`` has order_date, category_name and revenue.  Errors are NULL for a category without
    sales before the held-out months, or, for last year's revenue, without sales a year earlier.
    """
    history = materialize(monthly_history(sold))
    ends = history.groupBy("category_name").agg(F.max(F.struct("t", "month")).alias("end"))
    ahead = ends.select("category_name", "end", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("n"))
    month = F.add_months("end.month", F.col("n"))
    ahead = ahead.select("category_name", month.alias("month"), (F.col("end.t") + F.col("n")).alias("t"), F.day(F.last_day(month)).alias("days"))
    found = predict(history, ahead).join(held_out_errors(history, months), "category_name", "left")
    return found.select("category_name", F.date_format("month", "yyyy-MM").alias("month"), F.col("forecast").alias("forecast_revenue"), "forecast_error_pct", "last_year_error_pct").orderBy("category_name", "month")
