"""Load the raw CSV exports: yearly sales files and one file for each other table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.files import read_csv, stack_by_name, union_tagged, write_table
from ledgerline.sources.tables import RAW_SCHEMAS

#: Exports that aren't in UTF-8.
ENCODINGS = {"shoppers": "ISO-8859-1", "catalog": "ISO-8859-1"}
SALES = "order_lines"


def read_sales_files(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """The sales exports in ``files`` (name to path) as one table, each row with its ``source_year``.

    The year is the four-digit number in the file's name; columns are matched by name.
    """
    schema = StructType([f for f in RAW_SCHEMAS[SALES].fields if f.name != "feed"])
    stacked = union_tagged({name: read_csv(spark, path, schema) for name, path in files.items()}, "feed")
    return stacked.withColumn("source_year", F.regexp_extract("feed", r"(\d{4})", 1).try_cast("int")).drop("feed")


def column_report(table: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Rows, missing values and distinct values of each column, for each value of ``by`` if given."""
    columns = [c for c in table.columns if c != by]
    sums = [F.struct(F.count(c).alias("n"), F.count_distinct(c).alias("distinct")).alias(c) for c in columns]
    found = table.groupBy(*[by] if by else []).agg(F.count(F.lit(1)).alias("_rows"), *sums)
    each = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), (F.col("_rows") - F.col(c)["n"]).alias("missing_count"), F.col(c)["distinct"].alias("distinct_count")) for c in columns]
    year = F.col(by) if by else F.lit(None).cast("int")
    return found.select(F.lit(name).alias("table_name"), year.alias("source_year"), F.inline(F.array(*each)))


def load_exports(spark: SparkSession, sales_files: Mapping[str, str], files: Mapping[str, str], out: str) -> DataFrame:
    """Load all exports into typed tables under ``out``, replacing earlier ones, and report what was loaded."""
    tables = {name: read_csv(spark, path, RAW_SCHEMAS[name], ENCODINGS.get(name, "UTF-8")) for name, path in files.items()}
    if sales_files:
        tables[SALES] = read_sales_files(spark, sales_files)
    reports = []
    for name, table in tables.items():
        write_table(table, f"{out}/{name}")
        loaded = spark.read.schema(table.schema).parquet(f"{out}/{name}")
        reports.append(column_report(loaded, name, "source_year" if name == SALES else None))
    return stack_by_name(reports)
