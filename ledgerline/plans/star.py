"""The cleaned star and its two wide views.

``Star`` bundles the cleaned facts and dimensions.  Two wide tables sit on top of it:

* ``sales_enriched`` (called E in the reports): inner joins to every dimension, so a line
  missing its customer, product hierarchy, territory or calendar day is left out; the base
  of the SQL-style reports.
* ``master_table``: left joins, every cleaned sale kept; the base of the exploratory
  analyses.

Join strategy.  The lookups (catalog, subcategories, categories, territories, calendar)
are joined to the fact one by one, each straight from its scan, so Spark's own size check
(``spark.sql.autoBroadcastJoinThreshold``) sees the file-sized estimate and broadcasts them;
beyond that threshold the same plan falls back to a sort-merge join.  Only the customer
dimension grows with the data; it is always joined with a shuffle on the customer key, which
adaptive execution may split when one customer is very hot.  Money stays an exact decimal
until a report casts its sums to double.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.plans.cleaning import (
    calendar_dim,
    clean_customers,
    clean_products,
    clean_returns,
    clean_sales,
    customer_keys,
    date_features,
    product_columns,
    repeated_customers,
)
from ledgerline.sources.tables import RawTables

E_COLUMNS = [
    "order_date", "order_number", "line_item", "quantity", "product_key", "product_name",
    "model_name", "product_color", "product_cost", "product_price", "product_margin",
    "subcategory_name", "category_name", "customer_key", "customer_name", "gender",
    "marital_status", "annual_income", "income_band", "age", "occupation", "education_level",
    "region", "country", "continent", "year", "quarter", "month", "month_name", "revenue",
    "cogs", "profit",
]

MASTER_COLUMNS = [
    "order_number", "line_item", "order_date", "year", "month", "year_month", "is_weekend",
    "quantity", "product_key", "product_name", "category_name", "product_price",
    "product_cost", "customer_key", "full_name", "gender", "annual_income", "age", "age_band",
    "income_band", "territory_key", "region", "country", "continent", "revenue", "cogs",
    "profit",
]

R_COLUMNS = [
    "return_date", "return_quantity", "product_key", "product_name", "subcategory_name",
    "category_name", "region", "country", "returned_value",
]

MONEY_COLUMNS = ("revenue", "cogs", "profit", "returned_value")


@dataclass
class Star:
    """Cleaned facts and dimensions, plus the side outputs of the cleaning jobs."""

    sales: DataFrame
    sales_quarantine: DataFrame
    customers: DataFrame
    customer_rejects: DataFrame
    catalog: DataFrame
    subcategories: DataFrame
    categories: DataFrame
    territories: DataFrame
    calendar: DataFrame
    returns: DataFrame
    return_rejects: DataFrame
    price_scenarios: DataFrame | None = None
    revenue_targets: DataFrame | None = None
    customer_repeats: DataFrame | None = None
    customer_keys: DataFrame | None = None

    @property
    def known_customers(self) -> DataFrame:
        """The keys of all customers, for reports that use nothing else of them; a key may repeat."""
        return self.customers.select("customer_key") if self.customer_keys is None else self.customer_keys

    @property
    def products(self) -> DataFrame:
        """The product dimension with its flattened hierarchy."""
        return clean_products(self.catalog, self.subcategories, self.categories)


def star_from_raw(raw: RawTables) -> Star:
    """Clean every raw export into the star (lazily: nothing runs until an action).

    Customers grow with the sales, so joins to them always shuffle.  Left to itself, Spark takes a few
    columns of millions of customers for small, by the size of their files, and gathers them in the
    driver to broadcast them.
    """
    sales, quarantine = clean_sales(raw.order_lines)
    customers, customer_rejects = clean_customers(raw.shoppers, sales)
    returns, return_rejects = clean_returns(raw.product_returns)
    return Star(
        sales=sales,
        sales_quarantine=quarantine,
        customers=customers.hint("shuffle_hash"),
        customer_rejects=customer_rejects,
        customer_repeats=repeated_customers(raw.shoppers),
        customer_keys=customer_keys(raw.shoppers).hint("shuffle_hash"),
        catalog=raw.catalog,
        subcategories=raw.product_subcats,
        categories=raw.product_cats,
        territories=raw.sales_areas,
        calendar=raw.calendar_days,
        returns=returns,
        return_rejects=return_rejects,
        price_scenarios=raw.price_scenarios,
        revenue_targets=raw.revenue_targets,
    )


def line_measures(df: DataFrame) -> DataFrame:
    """Revenue, cost of goods and profit per line, exact, at the product's list price."""
    qty = F.col("quantity")
    price, cost = money("product_price"), money("product_cost")
    return df.withColumns({"revenue": qty * price, "cogs": qty * cost, "profit": qty * (price - cost)})


def _territory(star: Star) -> DataFrame:
    return star.territories.select("territory_key", F.col("area_name").alias("region"), "country", "continent")


CUSTOMER_ATTRIBUTES = [
    "customer_name", "gender", "marital_status", "annual_income", "income_band", "age", "occupation", "education_level",
]


def _customer_attributes(star: Star) -> DataFrame:
    return star.customers.select(
        "customer_key", F.col("full_name").alias("customer_name"), *CUSTOMER_ATTRIBUTES[1:]
    )


LINE_COLUMNS = ["order_date", "order_number", "line_item", "quantity", "product_key", "customer_key", "territory_key"]


def lines_with_lookups(star: Star) -> DataFrame:
    """Cleaned lines inner-joined to product hierarchy, territory and calendar, with measures.

    Every lookup here is bounded by the catalog and calendar, so each join is a broadcast
    behind Spark's size check and the lines are not shuffled.  The customer join, the only
    one that grows with the data, is left to the caller.
    """
    return _with_lookups(star, star.sales.select(*LINE_COLUMNS))


def _with_lookups(star: Star, sales: DataFrame) -> DataFrame:
    catalog = product_columns(star.catalog).select(
        "product_key", "subcategory_key", "product_name", "model_name", "product_color",
        "product_cost", "product_price", "product_margin",
    )
    calendar = calendar_dim(star.calendar).withColumnRenamed("cal_date", "order_date").drop("weekday_flag")
    return (
        sales.join(catalog, "product_key")
        .join(star.subcategories.select("subcategory_key", "subcategory_name", "category_key"), "subcategory_key")
        .join(star.categories.select("category_key", "category_name"), "category_key")
        .join(_territory(star), "territory_key")
        .join(calendar, "order_date")
        .transform(line_measures)
    )


def sales_enriched(star: Star) -> DataFrame:
    """E: every cleaned line that finds all its dimensions, with exact line measures.

    Lines meet their customer first, while they are narrow: the shuffle carries keys, not names and prices.
    """
    sales = star.sales.select(*LINE_COLUMNS).join(_customer_attributes(star), "customer_key")
    return _with_lookups(star, sales).select(*E_COLUMNS)


def customer_sales(star: Star, grain: tuple[str, ...] = ("customer_key",)) -> DataFrame:
    """E rolled up to ``grain`` (which starts with the customer key) before the customer join.

    Holds the same lines as E - the same inner joins, the customer join last - with
    quantity, revenue, cogs and profit summed per ``grain`` and the customer's attributes
    added.  Sums and distinct counts over it equal those over E, but the lines are reduced
    in every task before the shuffle on the customer key, so the shuffle carries one row
    per customer (or per customer and order) and a customer holding a large share of the
    lines costs one partial row per task instead of one hot join partition.
    """
    return _rolled(lines_with_lookups(star), grain).join(_customer_attributes(star), "customer_key")


def per_known_customer(star: Star, summarise: Callable[..., DataFrame], *attributes: str) -> DataFrame:
    """``summarise(lines)`` of the lines of E, one row per customer, with ``attributes`` of the customer.

    Only these rows meet the customer dimension, however many lines a customer has.
    """
    per_customer = summarise(lines_with_lookups(star))
    if not attributes:
        return per_customer.join(star.known_customers, "customer_key", "left_semi")
    return per_customer.join(_customer_attributes(star).select("customer_key", *attributes), "customer_key")


def _rolled(lines: DataFrame, grain: tuple[str, ...]) -> DataFrame:
    return lines.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"),
        F.sum("cogs").alias("cogs"), F.sum("profit").alias("profit"),
    )


def known_customer_sales(star: Star, *keys: str, where: Column | None = None) -> DataFrame:
    """E rolled up to ``keys``, for reports that use no customer attribute.

    E holds only lines of customers in the dimension, so lines are summed per customer and
    ``keys`` in every task before the customer key is checked.  ``where`` picks lines first.
    """
    lines = lines_with_lookups(star)
    lines = lines if where is None else lines.where(where)
    return _rolled(lines, ("customer_key", *keys)).join(star.known_customers, "customer_key", "left_semi")


def master_lines(star: Star) -> DataFrame:
    """The master table without customer attributes: no customer is joined."""
    return _with_known_lookups(star, star.sales)


def _with_known_lookups(star: Star, sales: DataFrame) -> DataFrame:
    catalog = product_columns(star.catalog).select(
        "product_key", "subcategory_key", "product_name", "product_price", "product_cost", "product_margin",
    )
    return (
        sales.join(catalog, "product_key", "left")
        .join(star.subcategories.select("subcategory_key", "category_key"), "subcategory_key", "left")
        .join(star.categories.select("category_key", "category_name"), "category_key", "left")
        .join(_territory(star), "territory_key", "left")
        .transform(line_measures)
    )


def master_by_customer(star: Star) -> DataFrame:
    """Revenue of all cleaned sales, summed per customer before the customer is joined."""
    lines = master_lines(star).where(F.col("revenue").isNotNull())
    rolled = lines.groupBy("customer_key").agg(F.sum("revenue").alias("revenue"))
    return rolled.join(star.customers.select("customer_key", "occupation", "income_band", "age_band"), "customer_key", "left")


def master_table(star: Star) -> DataFrame:
    """Every cleaned sale, left-joined to product, customer and territory, with measures.

    Besides the published columns it carries ``occupation`` and ``product_margin`` for the
    analyses that need them.  As in :func:`sales_enriched`, lines are narrow when they meet their customer.
    """
    customers = star.customers.select(
        "customer_key", "full_name", "gender", "annual_income", "age", "age_band", "income_band", "occupation",
    )
    sales = star.sales.select(*LINE_COLUMNS).join(customers, "customer_key", "left").transform(lambda df: date_features(df, "order_date"))
    return _with_known_lookups(star, sales).select(*MASTER_COLUMNS, "occupation", "product_margin")


def returns_with_lookups(star: Star) -> DataFrame:
    """Cleaned returns that find product, subcategory, category and territory, valued at list price."""
    catalog = star.catalog.select("product_key", "subcategory_key", "product_name", "product_price", "product_cost")
    return (
        star.returns.join(catalog, "product_key")
        .join(star.subcategories.select("subcategory_key", "subcategory_name", "category_key"), "subcategory_key")
        .join(star.categories.select("category_key", "category_name"), "category_key")
        .join(_territory(star).drop("continent"), "territory_key")
        .withColumn("returned_value", F.col("return_quantity") * money("product_price"))
    )


def returns_enriched(star: Star) -> DataFrame:
    """R: the returns with their published columns."""
    return returns_with_lookups(star).select(*R_COLUMNS)


def with_double_money(df: DataFrame) -> DataFrame:
    """Cast the exact money columns of a wide table to double for publishing."""
    return df.withColumns({c: F.col(c).cast("double") for c in MONEY_COLUMNS if c in df.columns})
