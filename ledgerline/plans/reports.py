"""Business reports over the star.

Inputs are named as in the rest of the package: ``e`` is :func:`sales_enriched`, ``r`` is
:func:`returns_enriched`, ``master`` is :func:`master_table`.  Money is summed exactly and
cast to double only in the result.  "Orders" always means distinct ``order_number`` and
"customers" distinct ``customer_key``; neither adds up across groups.

Ordering: every ranking ends with a unique tie-breaker, so results never depend on how
Spark happened to split the work.  Small period and group results are sorted for reading;
customer-level results are left unsorted, as a global sort of them would only add a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import AGE_BAND_LABELS, INCOME_BAND_LABELS, age_band, pct
from ledgerline.operators.ordering import running_share, tiles
from ledgerline.session import materialize


def msum(c: str, alias: str) -> Column:
    """Exact sum of a money column, published as double."""
    return F.sum(c).cast("double").alias(alias)


def units(c: str, alias: str) -> Column:
    return F.sum(c).cast("bigint").alias(alias)


def orders(alias: str = "total_orders") -> Column:
    return F.count_distinct("order_number").alias(alias)


def customers(alias: str = "customer_count") -> Column:
    return F.count_distinct("customer_key").alias(alias)


def lines_of(e: DataFrame) -> Column:
    """Number of order lines: counted, or summed where ``e`` is rolled up already."""
    return F.sum("lines") if "lines" in e.columns else F.count(F.lit(1))


def _one_row(spark, **columns: Column) -> DataFrame:
    """A one-row frame of scalar expressions (typically scalar subqueries)."""
    return spark.range(1).select(*[c.alias(name) for name, c in columns.items()])


# ---------------------------------------------------------------------------- periods


def monthly_sales(e: DataFrame) -> DataFrame:
    return (
        e.groupBy("year", "month", "month_name")
        .agg(msum("revenue", "total_revenue"), msum("profit", "total_profit"), orders(), units("quantity", "total_units"))
        .orderBy("year", "month")
    )


def kpi_summary(e: DataFrame) -> DataFrame:
    """One row of headline figures; the margin divides the profit rounded to cents."""
    row = e.agg(
        F.sum("revenue").alias("_rev"),
        F.sum("profit").alias("_profit"),
        orders(),
        units("quantity", "total_units_sold"),
        customers("total_customers"),
    )
    return row.select(
        F.col("_rev").cast("double").alias("total_revenue"),
        F.col("_profit").cast("double").alias("total_profit"),
        "total_orders",
        "total_units_sold",
        "total_customers",
        pct(F.round(F.col("_profit"), 2), F.col("_rev"), None).alias("profit_margin_pct"),
    )


def yearly_trend(e: DataFrame) -> DataFrame:
    return e.groupBy("year").agg(msum("revenue", "total_revenue"), msum("profit", "total_profit"), orders()).orderBy("year")


def monthly_trend(e: DataFrame) -> DataFrame:
    return e.groupBy("year", "month", "month_name").agg(msum("revenue", "total_revenue")).orderBy("year", "month")


def weekday_weekend(e: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekdays against weekends, the flag taken from the date dimension."""
    flags = calendar.select(F.col("cal_date").alias("order_date"), "weekday_flag")
    return (
        e.join(flags, "order_date")
        .groupBy("weekday_flag")
        .agg(msum("revenue", "total_revenue"), orders())
        .select(
            "weekday_flag",
            F.when(F.col("weekday_flag") == 1, "Weekday").otherwise("Weekend").alias("day_type"),
            "total_revenue",
            "total_orders",
        )
        .orderBy(F.col("weekday_flag").desc())
    )


def seasonality_monthly(e: DataFrame) -> DataFrame:
    """Mean of each calendar month's yearly totals; a year without the month is not a zero."""
    per_month = e.groupBy("year", "month", "month_name").agg(F.sum("revenue").alias("_total"))
    return (
        per_month.groupBy("month", "month_name")
        .agg(F.avg(F.col("_total").cast("double")).alias("avg_monthly_revenue"))
        .orderBy("month")
    )


def seasonality_line(master: DataFrame) -> DataFrame:
    """Mean revenue per order line by month of the year, all years together."""
    return (
        master.where(F.col("revenue").isNotNull())
        .groupBy("month")
        .agg(F.avg(F.col("revenue").cast("double")).alias("avg_line_revenue"))
        .orderBy("month")
    )


def _period_lag(df: DataFrame, value: str, order: list[str], partition: list[str] | None = None) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.lag(value).over(w)


def yoy_growth(e: DataFrame) -> DataFrame:
    """Year-over-year change against the previous year present (gaps are skipped)."""
    yearly = e.groupBy("year").agg(msum("revenue", "total_revenue"), msum("profit", "total_profit"))
    return (
        yearly.withColumn("prior_year_revenue", _period_lag(yearly, "total_revenue", ["year"]))
        .withColumn("_prior_profit", _period_lag(yearly, "total_profit", ["year"]))
        .select(
            "year",
            "total_revenue",
            "prior_year_revenue",
            (F.col("total_revenue") - F.col("prior_year_revenue")).alias("yoy_change"),
            pct(F.col("total_revenue") - F.col("prior_year_revenue"), "prior_year_revenue").alias("yoy_growth_pct"),
            "total_profit",
            pct(F.col("total_profit") - F.col("_prior_profit"), "_prior_profit").alias("profit_growth_pct"),
        )
        .orderBy("year")
    )


def mom_growth(e: DataFrame) -> DataFrame:
    """Month-over-month growth against the previous month present, restarting each year."""
    monthly = e.groupBy("year", "month", "month_name").agg(msum("revenue", "total_revenue"))
    return (
        monthly.withColumn("prior_month_revenue", _period_lag(monthly, "total_revenue", ["month"], ["year"]))
        .withColumn("mom_growth_pct", pct(F.col("total_revenue") - F.col("prior_month_revenue"), "prior_month_revenue"))
        .select("year", "month", "month_name", "total_revenue", "prior_month_revenue", "mom_growth_pct")
        .orderBy("year", "month")
    )


def cumulative_revenue(e: DataFrame) -> DataFrame:
    """Monthly revenue and its running total over all months (exact, then cast)."""
    monthly = e.groupBy("year", "month", "month_name").agg(F.sum("revenue").alias("_rev"))
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year", "month", "month_name",
        F.col("_rev").cast("double").alias("monthly_revenue"),
        F.sum("_rev").over(w).cast("double").alias("cumulative_revenue"),
    ).orderBy("year", "month")


def ytd_revenue(e: DataFrame) -> DataFrame:
    monthly = e.groupBy("year", "month").agg(F.sum("revenue").alias("_rev"))
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year", "month",
        F.col("_rev").cast("double").alias("monthly_revenue"),
        F.sum("_rev").over(w).cast("double").alias("ytd_revenue"),
    ).orderBy("year", "month")


def rolling_revenue(e: DataFrame, days: int = 90) -> DataFrame:
    """Daily revenue and its sum over the trailing ``days`` calendar days, today included."""
    daily = e.groupBy("order_date").agg(F.sum("revenue").alias("_rev"))
    w = Window.orderBy(F.unix_date("order_date")).rangeBetween(1 - days, 0)
    return daily.select(
        "order_date",
        F.col("_rev").cast("double").alias("daily_revenue"),
        F.sum("_rev").over(w).cast("double").alias("rolling_revenue"),
    ).orderBy("order_date")


def target_attainment(e: DataFrame, uplift: float = 0.10) -> DataFrame:
    """Monthly revenue against last calendar month's revenue times ``1 + uplift``."""
    monthly = e.groupBy("year", "month").agg(msum("revenue", "monthly_revenue"))
    first_of = F.make_date("year", "month", F.lit(1))
    prior = monthly.select(
        F.year(F.add_months(first_of, 1)).alias("year"),
        F.month(F.add_months(first_of, 1)).alias("month"),
        (F.col("monthly_revenue") * (1 + uplift)).alias("target"),
    )
    return (
        monthly.join(prior, ["year", "month"], "left")
        .select(
            "year", "month", "monthly_revenue", "target",
            (F.col("monthly_revenue") - F.col("target")).alias("gap"),
            pct("monthly_revenue", "target").alias("attained_pct"),
        )
        .orderBy("year", "month")
    )


def plan_attainment(e: DataFrame, targets: DataFrame, territories: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue against the caller's targets per month, territory and category.

    Every combination with a plan row or a sale appears.  Plan rows of one combination add up;
    without any planned amount the target, gap and attainment are NULL.
    """
    keys = ["month", "territory_key", "category_key"]
    sold = e.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "territory_key", "category_key").agg(F.sum("revenue").alias("_rev"))
    planned = targets.groupBy(F.date_format("target_month", "yyyy-MM").alias("month"), "territory_key", "category_key").agg(F.sum("target_revenue").alias("target_revenue"))
    actual = F.coalesce(F.col("_rev").cast("double"), F.lit(0.0))
    return (
        sold.join(planned, keys, "full")
        .join(territories.select("territory_key", F.col("area_name").alias("region")), "territory_key", "left")
        .join(categories.select("category_key", "category_name"), "category_key", "left")
        .select(
            *keys, "region", "category_name", actual.alias("actual_revenue"), "target_revenue",
            (actual - F.col("target_revenue")).alias("gap"), F.try_divide(actual * 100, F.col("target_revenue")).alias("attained_pct"),
        )
    )


def sales_by_date_range(e: DataFrame, start_date: dt.date | str = "2021-01-01", end_date: dt.date | str = "2021-12-31") -> DataFrame:
    """Category revenue, profit and orders with ``start_date <= order_date <= end_date``."""
    start, end = F.lit(str(start_date)).cast("date"), F.lit(str(end_date)).cast("date")
    return (
        e.where(F.col("order_date").between(start, end))
        .groupBy("category_name")
        .agg(msum("revenue", "total_revenue"), msum("profit", "total_profit"), orders())
        .orderBy(F.col("total_revenue").desc(), "category_name")
    )


# ------------------------------------------------------------------ products and places


def category_performance(e: DataFrame) -> DataFrame:
    return (
        e.groupBy("category_name")
        .agg(msum("revenue", "total_revenue"), msum("profit", "total_profit"), units("quantity", "units_sold"))
        .orderBy(F.col("total_revenue").desc(), "category_name")
    )


def adjusted_profit(e: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Revenue and profit per category under each list-price change, units and cost fixed.

    Lines are first reduced to one row per category; each of the few categories then meets
    every scenario.
    """
    per_cat = e.groupBy("category_name").agg(F.sum("revenue").alias("_rev"), F.sum("cogs").alias("_cogs"))
    sc = scenarios.select("scenario", "price_change")
    adjusted_revenue = F.col("_rev").cast("double") * (1 + F.col("price_change"))
    return (
        per_cat.crossJoin(sc)
        .select(
            "scenario", "price_change", "category_name",
            adjusted_revenue.alias("adjusted_revenue"),
            (adjusted_revenue - F.col("_cogs").cast("double")).alias("adjusted_profit"),
        )
        .orderBy("scenario", "category_name")
    )


def revenue_by_country(e: DataFrame) -> DataFrame:
    return e.groupBy("country").agg(msum("revenue", "total_revenue"), msum("profit", "total_profit")).orderBy(F.col("total_revenue").desc(), "country")


def revenue_by_region(e: DataFrame) -> DataFrame:
    return e.groupBy("country", "region").agg(msum("revenue", "total_revenue")).orderBy("country", F.col("total_revenue").desc(), "region")


def territory_share(e: DataFrame) -> DataFrame:
    """Each region's revenue and percent of the total (regions are few: one window)."""
    by_region = e.groupBy("region").agg(F.sum("revenue").alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy())
    return by_region.select(
        "region", F.col("_rev").cast("double").alias("total_revenue"), pct("_rev", total).alias("contribution_pct")
    ).orderBy(F.col("total_revenue").desc(), "region")


def _best_per_group(df: DataFrame, group: str, order: list[Column], n: int = 1, rank_col: str | None = None) -> DataFrame:
    """The top ``n`` rows per group (Spark plans this as a per-group limit)."""
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.withColumnRenamed("_rn", rank_col) if rank_col else ranked.drop("_rn")


def top_category_per_continent(e: DataFrame) -> DataFrame:
    per = e.groupBy("continent", "category_name").agg(F.sum("revenue").alias("_rev"))
    best = _best_per_group(per, "continent", [F.col("_rev").desc(), F.col("category_name").asc()])
    return best.select("continent", "category_name", F.col("_rev").cast("double").alias("total_revenue")).orderBy("continent")


def top_product_per_category(e: DataFrame) -> DataFrame:
    per = e.groupBy("category_name", "product_name").agg(F.sum("revenue").alias("_rev"))
    best = _best_per_group(per, "category_name", [F.col("_rev").desc(), F.col("product_name").asc()])
    return best.select("category_name", "product_name", F.col("_rev").cast("double").alias("total_revenue")).orderBy(F.col("total_revenue").desc(), "category_name")


def top_products_per_year(e: DataFrame, n: int = 5) -> DataFrame:
    per = e.groupBy("year", "product_name").agg(F.sum("revenue").alias("_rev"))
    best = _best_per_group(per, "year", [F.col("_rev").desc(), F.col("product_name").asc()], n, "rank_in_year")
    return best.select("year", F.col("rank_in_year").cast("int"), "product_name", F.col("_rev").cast("double").alias("total_revenue")).orderBy("year", "rank_in_year")


def _top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank_pos") -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k), numbered 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_subcategories(e: DataFrame, n: int = 15) -> DataFrame:
    per = e.groupBy("subcategory_name", "category_name").agg(F.sum("revenue").alias("_rev"))
    top = _top_n(per, [F.col("_rev").desc(), F.col("subcategory_name").asc(), F.col("category_name").asc()], n)
    return top.select("rank_pos", "subcategory_name", "category_name", F.col("_rev").cast("double").alias("total_revenue")).orderBy("rank_pos")


def top_products(e: DataFrame, n: int = 10) -> DataFrame:
    """Top names by revenue; the rank counts strictly higher revenues, so ties share it."""
    per = e.groupBy("product_name").agg(F.sum("revenue").alias("_rev"), units("quantity", "units_sold"))
    order = [F.col("_rev").desc(), F.col("product_name").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        "product_name",
        F.rank().over(Window.orderBy(F.col("_rev").desc())).cast("int").alias("revenue_rank"),
        F.col("_rev").cast("double").alias("total_revenue"),
        "units_sold",
    ).orderBy("revenue_rank", "product_name")


def bottom_products(e: DataFrame, n: int = 10) -> DataFrame:
    per = e.groupBy("product_name").agg(F.sum("revenue").alias("_rev"), units("quantity", "units_sold"))
    top = _top_n(per, [F.col("_rev").asc(), F.col("product_name").asc()], n)
    return top.select("rank_pos", "product_name", F.col("_rev").cast("double").alias("total_revenue"), "units_sold").orderBy("rank_pos")


def top_regions(master: DataFrame, n: int = 10) -> DataFrame:
    per = master.where(F.col("region").isNotNull() & F.col("revenue").isNotNull()).groupBy("country", "region").agg(F.sum("revenue").alias("_rev"))
    top = _top_n(per, [F.col("_rev").desc(), F.col("country").asc(), F.col("region").asc()], n)
    return top.select("rank_pos", "country", "region", F.col("_rev").cast("double").alias("total_revenue")).orderBy("rank_pos")


def margin_ranking(products: DataFrame) -> DataFrame:
    """Every catalog product, sold or not, by margin percent."""
    margin = F.round(F.try_divide(F.col("product_price") - F.col("product_cost"), F.col("product_price")) * 100, 2)
    return products.select("product_key", "product_name", "product_price", "product_cost", margin.alias("margin_pct")).orderBy(
        F.col("margin_pct").desc_nulls_last(), "product_key"
    )


def price_vs_quantity(master: DataFrame) -> DataFrame:
    """Per product name: mean list price over its lines (not unit-weighted) and units."""
    return master.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.avg("product_price").alias("avg_price"), units("quantity", "total_quantity")
    ).orderBy("product_name")


# ------------------------------------------------------------------ customers


def revenue_by_gender(e: DataFrame) -> DataFrame:
    return (
        e.groupBy("gender")
        .agg(F.sum("revenue").alias("_rev"), customers())
        .select(
            "gender",
            F.col("_rev").cast("double").alias("total_revenue"),
            "customer_count",
            F.round(F.try_divide(F.col("_rev").cast("double"), F.col("customer_count").cast("double")), 2).alias("revenue_per_customer"),
        )
        .orderBy(F.col("total_revenue").desc(), "gender")
    )


def revenue_by_income_band(e: DataFrame) -> DataFrame:
    return e.groupBy("income_band").agg(msum("revenue", "total_revenue"), customers()).orderBy(F.col("total_revenue").desc(), "income_band")


def revenue_by_age_band(e: DataFrame) -> DataFrame:
    return (
        e.withColumn("age_band", age_band("age"))
        .groupBy("age_band")
        .agg(msum("revenue", "total_revenue"), customers())
        .orderBy(F.col("total_revenue").desc(), "age_band")
    )


def ordered_band_totals(master: DataFrame) -> DataFrame:
    """Revenue per income band and per age band in label order; empty bands show NULL."""
    labels = [("income", i + 1, label) for i, label in enumerate(INCOME_BAND_LABELS)] + [("age", i + 1, label) for i, label in enumerate(AGE_BAND_LABELS)]
    spark = master.sparkSession
    label_df = spark.createDataFrame(labels, "band_kind string, position int, label string")
    both = master.where(F.col("revenue").isNotNull()).groupBy("income_band", "age_band").agg(F.sum("revenue").alias("_rev"))
    bands = F.array(*[F.struct(F.lit(kind).alias("band_kind"), F.col(c).alias("label")) for kind, c in (("income", "income_band"), ("age", "age_band"))])
    totals = both.select("_rev", F.inline(bands)).where(F.col("label").isNotNull()).groupBy("band_kind", "label").agg(F.sum("_rev").alias("_rev"))
    return (
        label_df.join(totals, ["band_kind", "label"], "left")
        .select("band_kind", "position", "label", F.col("_rev").cast("double").alias("total_revenue"))
        .orderBy(F.col("band_kind").desc(), "position")
    )


def revenue_by_occupation_education(e: DataFrame) -> DataFrame:
    return e.groupBy("occupation", "education_level").agg(msum("revenue", "total_revenue")).orderBy(F.col("total_revenue").desc(), "occupation", "education_level")


def revenue_by_occupation(master: DataFrame) -> DataFrame:
    return (
        master.where(F.col("occupation").isNotNull() & F.col("revenue").isNotNull())
        .groupBy("occupation")
        .agg(msum("revenue", "total_revenue"))
        .orderBy(F.col("total_revenue").desc(), "occupation")
    )


def buyer_frequency(totals: DataFrame) -> DataFrame:
    """How many customers ordered once and how many again, from one row per customer."""
    kind = F.when(F.col("orders") == 1, "One-Time Buyer").otherwise("Repeat Buyer")
    return totals.groupBy(kind.alias("customer_type")).agg(F.count(F.lit(1)).alias("customer_count")).orderBy("customer_type")


def average_order_value(e: DataFrame, by: str = "marital_status") -> DataFrame:
    return (
        e.groupBy(by)
        .agg(F.sum("revenue").alias("_rev"), orders("_orders"))
        .select(by, F.try_divide(F.col("_rev").cast("double"), F.col("_orders").cast("double")).alias("avg_order_value"))
        .orderBy(by)
    )


def customer_income_revenue(lines: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Lifetime revenue per customer key found in priced sales lines, with the customer's income.

    ``lines`` needs ``customer_key`` and ``revenue`` (NULL for an unpriced line); the sum
    per customer is taken before the customer dimension is joined.
    """
    per = lines.where(F.col("revenue").isNotNull()).groupBy("customer_key").agg(msum("revenue", "total_revenue"))
    return per.join(customers_dim.select("customer_key", "annual_income"), "customer_key", "left")


def top_customers(e: DataFrame, n: int = 10) -> DataFrame:
    """Top customer names by lifetime revenue; namesakes merge (grouped by name)."""
    per = e.groupBy("customer_name").agg(F.sum("revenue").alias("_rev"), orders("order_count"))
    top = _top_n(per, [F.col("_rev").desc(), F.col("customer_name").asc_nulls_last()], n)
    return top.select("rank_pos", "customer_name", F.col("_rev").cast("double").alias("lifetime_revenue"), "order_count").orderBy("rank_pos")


def customer_lifetime(e: DataFrame) -> DataFrame:
    return e.groupBy("customer_key", "customer_name").agg(F.sum("revenue").alias("_rev"))


def customer_quartiles(e: DataFrame, n: int = 4) -> DataFrame:
    """Equal-count revenue tiers, tier 1 the top, ties broken by customer key."""
    per = customer_lifetime(e)
    tiled = tiles(per, [F.col("_rev").desc(), F.col("customer_key").asc()], n, "revenue_quartile")
    return tiled.select("customer_key", "customer_name", F.col("_rev").cast("double").alias("lifetime_revenue"), "revenue_quartile")


def rfm_base(totals: DataFrame) -> DataFrame:
    """Recency, frequency and exact monetary value from one named row per customer.

    ``totals`` is :func:`ledgerline.plans.customers.customer_totals` with ``customer_name``.  It is
    written to the checkpoint folder once, so the latest order overall (for recency) and the
    scores read it instead of running the joins again.
    """
    base = materialize(totals.select("customer_key", "customer_name", "last_order_date", F.col("orders").alias("frequency"), F.col("revenue").alias("_monetary")))
    latest = base.select(F.max("last_order_date")).scalar()
    return base.withColumn("recency", F.datediff(latest, F.col("last_order_date")))


def rfm_metrics(totals: DataFrame) -> DataFrame:
    return rfm_base(totals).select("customer_key", "customer_name", "recency", "frequency", F.col("_monetary").cast("double").alias("monetary"))


def rfm_scores(totals: DataFrame, best: str = "high") -> DataFrame:
    """Quintile scores, 5 the best by default (``best="low"`` keeps raw tiles, 1 the best).

    Tiles run over recency ascending and frequency and monetary descending, ties by key.
    """
    base = rfm_base(totals)
    key = F.col("customer_key").asc()
    t = tiles(base, [F.col("recency").asc(), key], 5, "_rt")
    t = tiles(t, [F.col("frequency").desc(), key], 5, "_ft")
    t = tiles(t, [F.col("_monetary").desc(), key], 5, "_mt")
    score = (lambda c: (6 - F.col(c)).cast("int")) if best == "high" else (lambda c: F.col(c).cast("int"))
    return t.select(
        "customer_key", "customer_name", "recency", "frequency",
        F.col("_monetary").cast("double").alias("monetary"),
        score("_rt").alias("r_score"), score("_ft").alias("f_score"), score("_mt").alias("m_score"),
    ).withColumn("rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r <= 2) & (f <= 2), "Lost")
        .otherwise("Potential Loyalist")
    )


def rfm_segments(totals: DataFrame, best: str = "high") -> DataFrame:
    scores = rfm_scores(totals, best)
    return scores.select(
        "customer_key", "customer_name", "r_score", "f_score", "m_score",
        rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("rfm_segment"),
    )


def days_to_repeat(purchases: DataFrame) -> DataFrame:
    """Days between the first and second purchase, from one row per customer."""
    dates = ["first_purchase_date", "second_purchase_date"]
    return purchases.select("customer_key", *dates, F.datediff(*reversed(dates)).alias("days_to_repeat"))


# ------------------------------------------------------------------ Pareto and ABC


def product_revenue(e: DataFrame) -> DataFrame:
    return e.groupBy("product_name").agg(F.sum("revenue").alias("_rev"))


def product_running(e: DataFrame) -> DataFrame:
    """Products by revenue descending, name ascending, with both running sums.

    Columns: ``_rev``, ``_pos`` (1-based), ``_cum_rows`` (row by row), ``_cum_range``
    (equal revenues share one value), ``_total`` and ``_n``.
    """
    order = [F.col("_rev").desc(), F.col("product_name").asc()]
    return running_share(product_revenue(e), "_rev", order, "_pos", "_cum_rows", "_cum_range", "_total", "_n")


def pareto(e: DataFrame) -> DataFrame:
    """Products by revenue with cumulative share (equal revenues share one value)."""
    ranked = product_running(e)
    return ranked.select(
        "product_name",
        F.col("_rev").cast("double").alias("total_revenue"),
        pct("_cum_range", "_total").alias("cumulative_revenue_pct"),
        pct("_pos", "_n").alias("product_rank_pct"),
    )


def abc_class(cum: Column, total: Column, a: float, b: float) -> Column:
    """'A' while the unrounded cumulative share is at most ``a`` percent, 'B' to ``b``, else 'C'.

    Compared exactly (``cum * 100 <= a * total``) so a share landing on a threshold is
    classed the same on every engine.
    """
    return F.when(cum * 100 <= total * F.lit(a), "A").when(cum * 100 <= total * F.lit(b), "B").otherwise("C")


def abc_classes(e: DataFrame, a: float = 70, b: float = 90) -> DataFrame:
    ranked = product_running(e)
    return ranked.select(
        "product_name",
        F.col("_rev").cast("double").alias("total_revenue"),
        abc_class(F.col("_cum_range"), F.col("_total"), a, b).alias("abc_class"),
    )


def pareto_share_of(ranked: DataFrame, threshold: float = 80) -> DataFrame:
    within = F.count_if(F.col("_cum_rows") * 100 <= F.col("_total") * F.lit(threshold))
    return ranked.agg(within.alias("products_within"), F.count(F.lit(1)).alias("product_count")).select(
        F.col("products_within").cast("bigint"),
        F.col("product_count").cast("bigint"),
        pct("products_within", "product_count").alias("share_pct"),
    )


def pareto_share(e: DataFrame, threshold: float = 80) -> DataFrame:
    """Share of sold products whose row-by-row cumulative share stays within ``threshold``."""
    return pareto_share_of(product_running(e), threshold)


def abc_summary(e: DataFrame, a: float = 70, b: float = 90) -> DataFrame:
    ranked = product_running(e)
    classed = ranked.withColumn("abc_class", abc_class(F.col("_cum_rows"), F.col("_total"), a, b))
    return (
        classed.groupBy("abc_class")
        .agg(F.count(F.lit(1)).alias("product_count"), F.sum("_rev").alias("_rev"), F.max("_total").alias("_total"))
        .select("abc_class", "product_count", F.col("_rev").cast("double").alias("total_revenue"), pct("_rev", "_total", 1).alias("revenue_pct"))
        .orderBy("abc_class")
    )


# ------------------------------------------------------------------ returns


def return_rate(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Units returned over units sold, from the two unjoined facts."""
    returned = returns.select(F.sum("return_quantity").cast("bigint")).scalar()
    sold = sales.select(F.sum("quantity").cast("bigint")).scalar()
    row = _one_row(sales.sparkSession, total_units_returned=returned, total_units_sold=sold)
    return row.withColumn("return_rate_pct", pct("total_units_returned", "total_units_sold"))


def monthly_returns(returns: DataFrame) -> DataFrame:
    return returns.groupBy(F.date_format("return_date", "yyyy-MM").alias("year_month")).agg(units("return_quantity", "units_returned")).orderBy("year_month")


def _rate_by(e: DataFrame, r: DataFrame, keys: list[str]) -> DataFrame:
    """Units sold and returned per key, each fact aggregated before the join."""
    sold = e.groupBy(*keys).agg(units("quantity", "units_sold"))
    returned = r.groupBy(*keys).agg(units("return_quantity", "units_returned"))
    return sold.join(returned, keys, "left").select(
        *keys,
        F.coalesce("units_returned", F.lit(0)).cast("bigint").alias("units_returned"),
        "units_sold",
        pct(F.coalesce("units_returned", F.lit(0)), "units_sold").alias("return_rate_pct"),
    )


def return_rate_by_category(e: DataFrame, r: DataFrame) -> DataFrame:
    return _rate_by(e, r, ["category_name"]).orderBy(F.col("return_rate_pct").desc_nulls_last(), "category_name")


def return_rate_by_product(e: DataFrame, r: DataFrame, catalog: DataFrame) -> DataFrame:
    rates = _rate_by(e, r, ["product_key"])
    return rates.join(catalog.select("product_key", "product_name"), "product_key", "left").select(
        "product_key", "product_name", "units_returned", "units_sold", "return_rate_pct"
    )


def return_rate_by_territory(e: DataFrame, r: DataFrame) -> DataFrame:
    """Units returned over units sold per sales territory (country and region).

    Sales and returns both carry the territory of the line, so each fact is reduced to
    one row per territory before the two meet; territories with sales but no returns
    show 0 returned.
    """
    return _rate_by(e, r, ["country", "region"]).orderBy(F.col("return_rate_pct").desc_nulls_last(), "country", "region")


def returns_vs_sales_monthly(e: DataFrame, returns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month with returns: units returned and units sold (NULL without sales)."""
    days = calendar.select(F.col("cal_date").alias("return_date"))
    ret = returns.join(days, "return_date").groupBy(F.year("return_date").alias("year"), F.month("return_date").alias("month")).agg(
        units("return_quantity", "units_returned"), F.date_format(F.min("return_date"), "MMM").alias("month_name")
    )
    sold = e.groupBy("year", "month").agg(units("quantity", "units_sold"))
    return ret.join(sold, ["year", "month"], "left").select("year", "month", "month_name", "units_returned", "units_sold").orderBy("year", "month")


def top_returned_products(r: DataFrame, n: int = 10) -> DataFrame:
    per = r.groupBy("product_name").agg(units("return_quantity", "total_returned"), F.sum("returned_value").alias("_value"))
    top = _top_n(per, [F.col("total_returned").desc(), F.col("_value").desc(), F.col("product_name").asc()], n)
    return top.select("rank_pos", "product_name", "total_returned", F.col("_value").cast("double").alias("returned_value")).orderBy("rank_pos")


def order_size_distribution(e: DataFrame) -> DataFrame:
    """Orders by size: how many orders have each count of lines and total of units.

    Lines are reduced to one row per order first (partially aggregated in every task, so
    even a huge order leaves one row per task before the shuffle); the second grouping
    runs over orders.  The grouped table is written to the checkpoint folder once, and
    the share of all orders divides by its order total taken as a scalar subquery over
    that copy, so the sales are evaluated once and no task holds the whole table.
    """
    per_order = e.groupBy("order_number").agg(
        lines_of(e).alias("_lines"), F.sum("quantity").alias("_units"), F.sum("revenue").alias("_rev")
    )
    sizes = per_order.groupBy(
        F.col("_lines").cast("int").alias("lines_per_order"), F.col("_units").cast("bigint").alias("units_per_order")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("_rev").alias("_rev"))
    sizes = materialize(sizes)
    all_orders = sizes.select(F.sum("orders")).scalar()
    return sizes.select(
        "lines_per_order",
        "units_per_order",
        "orders",
        pct("orders", all_orders).alias("share_of_orders_pct"),
        F.col("_rev").cast("double").alias("revenue"),
    ).orderBy("lines_per_order", "units_per_order")


def cohort_repeat_revenue(firsts: DataFrame) -> DataFrame:
    """Customers by the month of their first order: who came back, and what they spent later.

    ``firsts`` has one row per customer (:func:`ledgerline.plans.customers.first_orders`).  A repeat
    customer placed more than one order.  ``first_order_revenue`` is the revenue of the first
    orders and ``later_revenue`` that of every other order of the cohort.
    """
    cohorts = firsts.groupBy(F.date_format("first_order_date", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        F.sum("first_revenue").alias("_first_rev"),
        F.sum(F.col("revenue") - F.col("first_revenue")).alias("_later_rev"),
    )
    return cohorts.select(
        "cohort_month",
        "customers",
        "repeat_customers",
        pct("repeat_customers", "customers").alias("repeat_rate_pct"),
        F.col("_first_rev").cast("double").alias("first_order_revenue"),
        F.col("_later_rev").cast("double").alias("later_revenue"),
    ).orderBy("cohort_month")


# ------------------------------------------------------------------ baskets


def basket_pairs(e: DataFrame, min_count: int = 2) -> DataFrame:
    """Pairs of product names in one order and how often they were paired.

    Lines are first reduced to ``(order, name, lines)``, so an order contributes at most
    (distinct names)^2 pairs however many lines it has; a name on two lines counts twice
    per partner.  The pair counts are combined map-side right after the self-join.
    """
    per = e.groupBy("order_number", "product_name").agg(lines_of(e).alias("_n"))
    a = per.select("order_number", F.col("product_name").alias("product_a"), F.col("_n").alias("_na"))
    b = per.select("order_number", F.col("product_name").alias("product_b"), F.col("_n").alias("_nb"))
    pairs = a.join(b, "order_number").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.sum(F.col("_na") * F.col("_nb")).cast("bigint").alias("times_paired"))
        .where(F.col("times_paired") >= min_count)
        .orderBy(F.col("times_paired").desc(), "product_a", "product_b")
    )


# ------------------------------------------------------------------ headline rows


def key_insights(e: DataFrame, sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Totals, margin, best category, country and product, return rate and Pareto share.

    The lines are rolled up once to (category, country, product) - a table bounded by the
    dimensions, not by the sales - and written to the checkpoint folder; every headline
    figure then reads that small table.
    """

    spark = e.sparkSession
    rollup = materialize(
        e.groupBy("category_name", "country", "product_name").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("_profit"))
    )

    def best(col: str):
        top = rollup.groupBy(col).agg(F.sum("revenue").alias("_rev")).orderBy(F.col("_rev").desc(), F.col(col).asc()).limit(1)
        return top.select(col).scalar(), top.select(F.col("_rev").cast("double")).scalar()

    cat, cat_rev = best("category_name")
    country, country_rev = best("country")
    product, product_rev = best("product_name")
    rev = rollup.select(F.sum("revenue").cast("double")).scalar()
    profit = rollup.select(F.sum("_profit").cast("double")).scalar()
    return _one_row(
        spark,
        total_revenue=rev,
        total_profit=profit,
        margin_pct=pct(profit, rev, 1),
        top_category=cat,
        top_category_revenue=cat_rev,
        top_country=country,
        top_country_revenue=country_rev,
        top_product=product,
        top_product_revenue=product_rev,
        return_rate_pct=return_rate(sales, returns).select("return_rate_pct").scalar(),
        pareto_share_pct=pareto_share(rollup).select("share_pct").scalar(),
    )


def _money_text(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(38,2)").cast("string")


def dataset_summary(master: DataFrame, customers_dim: DataFrame, catalog: DataFrame, territories: DataFrame, returns: DataFrame) -> DataFrame:
    """Thirteen headline metrics of the cleaned data as ``(metric, value)`` text rows."""
    spark = master.sparkSession
    m = master.agg(
        F.count(F.lit(1)).alias("records"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    returned = returns.select(F.sum("return_quantity")).scalar()
    values = m.select(
        F.col("records").cast("string").alias("records"),
        F.date_format("first_date", "yyyy-MM-dd").alias("first_date"),
        F.date_format("last_date", "yyyy-MM-dd").alias("last_date"),
        customers_dim.select(F.count(F.lit(1)).cast("string")).scalar().alias("customers"),
        catalog.select(F.count(F.lit(1)).cast("string")).scalar().alias("products"),
        F.col("orders").cast("string").alias("orders"),
        F.col("units").cast("string").alias("units"),
        _money_text(F.col("revenue")).alias("revenue"),
        _money_text(F.col("profit")).alias("profit"),
        _money_text(pct("profit", "revenue", None)).alias("margin_pct"),
        returned.cast("string").alias("returned_units"),
        _money_text(pct(returned, "units", None)).alias("return_rate_pct"),
        territories.select(F.count(F.lit(1)).cast("string")).scalar().alias("territories"),
        territories.select(F.count_distinct("country").cast("string")).scalar().alias("countries"),
    )
    names = values.columns
    return values.select(F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])))


# ------------------------------------------------------------------ approximate, at scale


def approx_monthly_buyers(e: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and orders per month."""
    return e.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
        F.approx_count_distinct("order_number", rsd).alias("approx_orders"),
    ).orderBy("year", "month")
