"""Cleaning jobs: raw exports to validated, typed tables.

Each job returns the cleaned rows and, where rows can be unusable, a side output of the
rejected rows with a reason, so nothing is silently lost:
``cleaned + rejected = input`` holds for every job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    age_band,
    digits_key,
    income_band,
    parse_date,
    strip_text,
    title_case,
)

# Defaults for missing demographic fields: flags get 'U', free-text fields 'Unknown'.
# The prefix is never filled.
CUSTOMER_FILL_VALUES = {
    "gender": "U",
    "marital_status": "U",
    "home_owner": "U",
    "education_level": "Unknown",
    "occupation": "Unknown",
}

# A field counts as missing when it is NULL or holds this text.
MISSING_TEXT = "NA"

SALES_COLUMNS = [
    "order_number", "line_item", "order_date", "stock_date", "product_key", "customer_key",
    "territory_key", "quantity", "source_year", "year", "month", "month_name", "year_month",
    "is_weekend",
]

CUSTOMER_COLUMNS = [
    "customer_key", "prefix", "first_name", "last_name", "full_name", "birth_date",
    "marital_status", "gender", "annual_income", "total_children", "education_level",
    "occupation", "home_owner", "age", "age_band", "income_band",
]

PRODUCT_COLUMNS = [
    "product_key", "subcategory_key", "product_sku", "product_name", "model_name",
    "product_color", "product_cost", "product_price", "product_margin", "product_margin_pct",
    "subcategory_name", "category_key", "category_name",
]


def is_missing(c: Column) -> Column:
    return c.isNull() | (c == MISSING_TEXT)


def fill_missing(df: DataFrame, defaults: dict[str, str] = CUSTOMER_FILL_VALUES) -> DataFrame:
    """Replace NULL or 'NA' in each listed column by its default."""
    return df.withColumns({name: F.when(is_missing(F.col(name)), F.lit(value)).otherwise(F.col(name)) for name, value in defaults.items()})


def date_features(df: DataFrame, date_col: str) -> DataFrame:
    """Year, month, English three-letter month name, ``yyyy-MM`` and a weekend flag."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "month_name": F.date_format(d, "MMM"),
            "year_month": F.date_format(d, "yyyy-MM"),
            # weekday(): Monday = 0 ... Sunday = 6
            "is_weekend": F.weekday(d) >= 5,
        }
    )


def split_invalid_keys(df: DataFrame, key: str, value_col: str = "key_value") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: rows whose trimmed key text is all ASCII digits, and the rest.

    Valid rows gain ``value_col`` with the integer key.  The two sets are complementary
    filters on the same expression, so together they hold every input row exactly once.
    """
    tagged = df.withColumn(value_col, digits_key(key))
    return tagged.filter(F.col(value_col).isNotNull()), tagged.filter(F.col(value_col).isNull()).drop(value_col)


def key_validity(df: DataFrame, key: str) -> DataFrame:
    """One row per input row: raw key text, whether it is valid and its integer value."""
    value = digits_key(key)
    return df.select(F.col(key).alias("raw_key"), value.isNotNull().alias("is_valid"), value.alias("key_value"))


def clean_sales(order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and type the sales feed.

    A line is usable when its order date is a real day in one of the two export layouts and
    its quantity is present.  Usable lines get typed dates and date features; the rest go to
    quarantine with a reason.  Repeated lines are kept: the feed has no line identity that
    would tell a true repeat from two equal sales.
    """
    parsed = order_lines.withColumn("_order_date", parse_date("order_date"))
    usable = F.col("_order_date").isNotNull() & F.col("quantity").isNotNull()

    clean = (
        parsed.filter(usable)
        .withColumn("order_date", F.col("_order_date"))
        .withColumn("stock_date", parse_date("stock_date"))
        .withColumn("source_year", F.regexp_extract("feed", r"(\d{4})", 1).try_cast("int"))
        .transform(lambda df: date_features(df, "order_date"))
        .select(*SALES_COLUMNS)
    )
    quarantine = (
        parsed.filter(~usable)
        .withColumn(
            "reject_reason",
            F.when(F.col("_order_date").isNull(), F.lit("unparseable order_date")).otherwise(F.lit("missing quantity")),
        )
        .drop("_order_date")
    )
    return clean, quarantine


def snapshot_date(clean_sales_df: DataFrame) -> Column:
    """The latest order date of the cleaned sales, as a scalar subquery."""
    return clean_sales_df.select(F.max("order_date")).scalar()


def clean_customer_rows(valid: DataFrame, as_of: Column) -> DataFrame:
    """Names, defaults, birth date, age and bands for rows with a valid key."""
    first = title_case(strip_text("first_name"))
    last = title_case(strip_text("last_name"))
    birth = parse_date("birth_date")
    # Whole years from birth to the snapshot; the integer cast truncates toward zero.
    age = (F.datediff(as_of, birth) / F.lit(365.25)).cast("int")
    return (
        valid.withColumns({"customer_key": F.col("key_value"), "first_name": first, "last_name": last, "birth_date": birth})
        .withColumn("full_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
        .transform(fill_missing)
        .withColumn("age", age)
        .withColumn("age_band", age_band("age"))
        .withColumn("income_band", income_band("annual_income"))
        .select(*CUSTOMER_COLUMNS)
    )


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key: exact repeats collapse, conflicting rows keep the smallest.

    Rows compare column by column in table order with NULLs last, so a complete row comes before
    one with gaps, and reruns and retried tasks agree.  Grouping on the key's decimal text rather than on the
    key itself leaves a later join on the key free to shuffle both sides, which lets
    adaptive execution split the partition of a very hot customer in that join.
    """
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in [key, *others]])
    picked = df.groupBy(F.col(key).cast("string").alias("_key_text")).agg(F.min(row).alias("_row"))
    return picked.select(*[F.col("_row")[c]["value"].alias(c) for c in df.columns])


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """The rows that :func:`one_row_per_key` sets aside, exact repeats included."""
    order = [F.col(c).asc_nulls_last() for c in df.columns if c != key]
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_place", place).where("_place > 1").drop("_place")


def repeated_customers(shoppers: DataFrame) -> DataFrame:
    """Raw rows of valid customer keys that the dimension does not take.

    With the customer dimension and the rejected rows they add up to the input.
    """
    valid, _ = split_invalid_keys(shoppers, "customer_key")
    return repeated_rows(valid.select("key_value", *shoppers.columns), "key_value").drop("key_value")


def customer_keys(shoppers: DataFrame) -> DataFrame:
    """The valid customer keys, one row for each row that has one."""
    valid, _ = split_invalid_keys(shoppers, "customer_key")
    return valid.select(F.col("key_value").alias("customer_key"))


def clean_customers(shoppers: DataFrame, clean_sales_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customer dimension ``(customers, rejected)``.

    Rejected rows are those whose key is not a number (export footers, blanks, corrupt
    keys).  Age is measured at the latest valid order date.  The dimension holds one row
    per customer key.
    """
    valid, rejected = split_invalid_keys(shoppers, "customer_key")
    # Deduplicate the raw rows first: the cleaning below then runs once per customer, and
    # a report that uses no customer attribute lets Spark prune that work entirely.
    picked = one_row_per_key(valid.select("key_value", *shoppers.columns), "key_value")
    return clean_customer_rows(picked, snapshot_date(clean_sales_df)), rejected


def product_columns(catalog: DataFrame) -> DataFrame:
    """Catalog rows with the colour default and unit margins (no hierarchy)."""
    margin = F.col("product_price") - F.col("product_cost")
    return catalog.withColumns(
        {
            "product_color": F.when(is_missing(F.col("product_color")), F.lit("Unknown")).otherwise(F.col("product_color")),
            "product_margin": margin,
            "product_margin_pct": F.round(F.try_divide(margin, F.col("product_price")) * 100, 2),
        }
    )


def product_hierarchy(catalog: DataFrame, subcats: DataFrame, cats: DataFrame) -> DataFrame:
    """Flatten product, subcategory and category; products without a parent are kept."""
    return catalog.join(subcats, "subcategory_key", "left").join(cats, "category_key", "left")


def clean_products(catalog: DataFrame, subcats: DataFrame, cats: DataFrame) -> DataFrame:
    """Product dimension: cleaned catalog with margins and its flattened hierarchy."""
    return product_hierarchy(product_columns(catalog), subcats, cats).select(*PRODUCT_COLUMNS)


def clean_returns(product_returns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns with a typed date ``(clean, rejected)``; repeated rows are kept."""
    parsed = product_returns.withColumn("_return_date", parse_date("return_date"))
    clean = parsed.filter(F.col("_return_date").isNotNull()).withColumn("return_date", F.col("_return_date")).drop("_return_date")
    rejected = parsed.filter(F.col("_return_date").isNull()).drop("_return_date")
    return clean.select("return_date", "territory_key", "product_key", "return_quantity"), rejected


def calendar_dim(calendar_days: DataFrame) -> DataFrame:
    """Date dimension: year, quarter, month, month name and weekday flag (1 = Mon-Fri)."""
    d = F.col("cal_date")
    return calendar_days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.when(F.weekday(d) < 5, 1).otherwise(0).alias("weekday_flag"),
    )
