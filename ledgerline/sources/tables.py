"""Raw exports as stored: fixed schemas and a lazy bundle of the ten tables.

Every raw table is read with an explicit schema, so a drifting export fails loudly instead
of silently changing types, and dirty text columns (keys and dates) stay text until the
cleaning jobs validate them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "order_lines": _schema(
        ("order_number", StringType()),
        ("line_item", IntegerType()),
        ("order_date", StringType()),
        ("stock_date", StringType()),
        ("product_key", LongType()),
        ("customer_key", LongType()),
        ("territory_key", LongType()),
        ("quantity", IntegerType()),
        ("feed", StringType()),
    ),
    "shoppers": _schema(
        ("customer_key", StringType()),
        ("prefix", StringType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("birth_date", StringType()),
        ("marital_status", StringType()),
        ("gender", StringType()),
        ("annual_income", DoubleType()),
        ("total_children", IntegerType()),
        ("education_level", StringType()),
        ("occupation", StringType()),
        ("home_owner", StringType()),
    ),
    "catalog": _schema(
        ("product_key", LongType()),
        ("subcategory_key", LongType()),
        ("product_sku", StringType()),
        ("product_name", StringType()),
        ("model_name", StringType()),
        ("product_color", StringType()),
        ("product_cost", DoubleType()),
        ("product_price", DoubleType()),
    ),
    "product_subcats": _schema(
        ("subcategory_key", LongType()),
        ("subcategory_name", StringType()),
        ("category_key", LongType()),
    ),
    "product_cats": _schema(
        ("category_key", LongType()),
        ("category_name", StringType()),
    ),
    "sales_areas": _schema(
        ("territory_key", LongType()),
        ("area_name", StringType()),
        ("country", StringType()),
        ("continent", StringType()),
    ),
    "calendar_days": _schema(("cal_date", DateType())),
    "product_returns": _schema(
        ("return_date", StringType()),
        ("territory_key", LongType()),
        ("product_key", LongType()),
        ("return_quantity", IntegerType()),
    ),
    "price_scenarios": _schema(
        ("scenario", StringType()),
        ("price_change", DoubleType()),
    ),
    "revenue_targets": _schema(
        ("target_id", LongType()),
        ("target_month", DateType()),
        ("territory_key", LongType()),
        ("category_key", LongType()),
        ("target_revenue", DoubleType()),
    ),
}

RAW_TABLE_NAMES = list(RAW_SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class RawTables:
    """The raw exports under one folder, read on first use."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables(spark, root)
