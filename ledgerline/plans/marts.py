"""Tables that dashboards and mailings read: the sales cube, the customer table, basket rules.

``sold`` is E rolled up per customer and the columns that a function names, as
:func:`ledgerline.plans.star.customer_sales` gives it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.customers import customer_totals
from ledgerline.plans.reports import msum, rfm_segments
from ledgerline.session import materialize

CUBE_DIMENSIONS = ["year", "country", "category_name", "income_band"]


def sales_cube(sold: DataFrame, ordered: DataFrame | None = None) -> DataFrame:
    """Revenue, profit, units, orders and customers for every subset of ``CUBE_DIMENSIONS``.

    ``level`` names the dimensions of a row, so a customer without income band is told from a
    subtotal over all bands.  ``ordered`` has the dimensions and ``order_number`` of the same lines; without
    it, ``sold`` has ``order_number``.

    Sums are taken for the finest cells first.  Orders and customers don't add up over cells, so each
    is reduced to the set of cells that it touches, and equal sets are counted together.  Only cells
    and distinct sets are then repeated for the levels, never the sales.
    """
    cell, measures = F.struct(*CUBE_DIMENSIONS), ["revenue", "profit", "quantity"]
    cells = sold.groupBy("customer_key", cell.alias("cell")).agg(*[F.sum(c).alias(c) for c in measures])
    # A customer has at most one row per cell here.  It counts once in the set of its cells, its sums in each.
    customers = cells.groupBy("customer_key").agg(F.sort_array(F.collect_list(F.struct("cell", *measures))).alias("parts"))
    nothing = [F.when(F.lit(False), F.col("parts")[0][c]).alias(c) for c in measures]
    whole = F.struct(F.col("parts.cell").alias("cells"), *nothing, F.when(F.col("customer_key").isNotNull(), 1).alias("customers"))
    each = F.transform("parts", lambda p: F.struct(F.array(p["cell"]).alias("cells"), *[p[c].alias(c) for c in measures], F.when(F.lit(False), 1).alias("customers")))
    sums = customers.select(F.inline(F.concat(F.array(whole), each))).groupBy("cells").agg(*[F.sum(c).alias(c) for c in (*measures, "customers")])

    ordered = (sold if ordered is None else ordered).where(F.col("order_number").isNotNull())
    orders = ordered.groupBy("order_number").agg(F.sort_array(F.collect_set(cell)).alias("cells")).groupBy("cells").agg(F.count(F.lit(1)).alias("orders"))
    found = _at_all_levels(sums, *measures, "customers").unionByName(_at_all_levels(orders, "orders"), allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    return found.groupBy("level", *CUBE_DIMENSIONS).agg(
        msum("revenue", "revenue"), msum("profit", "profit"), total("quantity").alias("units"), total("orders").alias("orders"), total("customers").alias("customers"),
    )


def _at_all_levels(rows: DataFrame, *measures: str) -> DataFrame:
    """Sums of ``measures`` for each level and cell; a row of ``rows`` counts once in each cell that its ``cells`` lead to."""
    levels = [c for size in range(len(CUBE_DIMENSIONS) + 1) for c in combinations(CUBE_DIMENSIONS, size)]
    coarser = lambda level: F.transform("cells", lambda c: F.struct(F.lit(",".join(level) or "all").alias("level"), *[(c[d] if d in level else F.when(F.lit(False), c[d])).alias(d) for d in CUBE_DIMENSIONS]))
    cells = F.flatten(F.array(*[F.array_distinct(coarser(level)) for level in levels]))
    return rows.select(*measures, F.inline(cells)).groupBy("level", *CUBE_DIMENSIONS).agg(*[F.sum(m).alias(m) for m in measures])


def customer_mart(lines: DataFrame, customers_dim: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """All that is known of each customer, buyers or not.

    ``lines`` are sales lines with ``category_name`` and measures; those of unknown customers are
    left out.  The favourite category is the one with most revenue, the first by name on a tie.
    ``known`` has the keys of all customers, so that their other columns are made only once, for the result.
    """
    known = (customers_dim if known is None else known).select("customer_key")
    totals = materialize(customer_totals(lines).join(known, "customer_key", "left_semi").withColumn("customer_name", F.lit("")))
    per_category = lines.groupBy("customer_key", "category_name").agg(F.sum("revenue").alias("_revenue"))
    best = F.min(F.struct((-F.col("_revenue")).alias("_less"), "category_name"))["category_name"]
    favourite = per_category.groupBy("customer_key").agg(best.alias("top_category"))
    segments = rfm_segments(totals).select("customer_key", "rfm_segment")

    found = customers_dim.select("customer_key", "full_name", "age_band", "income_band", "occupation")
    money = [F.col(c).cast("double").alias(c) for c in ("revenue", "profit")]
    totals = totals.select("customer_key", "orders", F.col("quantity").alias("units"), *money, "first_order_date", "last_order_date")
    for part in (totals, favourite, segments):
        found = found.join(part, "customer_key", "left")
    return found.fillna(0, ["orders", "units", "revenue", "profit"])


def basket_rules(baskets: DataFrame, min_support: float = 0.0001, min_confidence: float = 0.05, least: int = 2) -> DataFrame:
    """Which products lead to which further one, from ``baskets`` (``items``, distinct names).

    A rule needs ``least`` baskets and both minimums.  Frequent sets come from parallel
    FP-growth, which gives every set that is frequent enough, whatever its size.
    """
    baskets = materialize(baskets.select("items"))
    n = baskets.count()
    if not n:
        return baskets.sparkSession.createDataFrame([], "antecedent array<string>, consequent string, baskets long, support double, confidence double, lift double")
    # Half a basket less, so that rounding never loses a set; the exact test follows.
    support = max(max(min_support * n, least) - 0.5, 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.withColumn("baskets", F.round(F.col("support") * n).cast("bigint"))
    return rules.where((F.col("baskets") >= least) & (F.col("support") >= min_support)).select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"), "baskets", "support", "confidence", "lift"
    )


def unexplained_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Days on which more units of a product had come back to a territory than were sold there.

    Both facts are summed per product, territory and day first, so the running totals read one
    row a day however many lines a product has.
    """
    keys = ["product_key", "territory_key"]
    sold = sales.select(*keys, F.col("order_date").alias("return_date"), F.col("quantity").alias("sold"), F.lit(0).alias("returned"), F.lit(0).alias("rows"))
    back = returns.select(*keys, "return_date", F.lit(0).alias("sold"), F.col("return_quantity").alias("returned"), F.lit(1).alias("rows"))
    days = sold.unionByName(back).groupBy(*keys, "return_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sold", "returned", "rows")])
    so_far = Window.partitionBy(*keys).orderBy("return_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.withColumns({"sold_to_date": F.sum("sold").over(so_far), "returned_to_date": F.sum("returned").over(so_far)})
    return totals.where("rows > 0 and returned_to_date > sold_to_date").select(
        *keys, "return_date", F.col("returned").alias("returned_units"), "returned_to_date", "sold_to_date",
        (F.col("returned_to_date") - F.col("sold_to_date")).alias("excess_units"),
    )
