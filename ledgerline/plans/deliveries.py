"""Load sales files one delivery at a time; a file delivered again replaces only its own rows.

Each delivery goes to a folder of its own.  It counts from the moment that it is entered in the log, one
row written last, so a stop never leaves half a delivery in the table.  Files of replaced deliveries
stay on disk until someone clears them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.cleaning import clean_sales

LOG = "number int, feed string, load string"


def load_delivery(lines: DataFrame, feed: str, number: int, folder: str) -> DataFrame:
    """Clean ``lines``, delivery ``number`` of the file ``feed``, into the tables under ``folder``.

    Returns one row: rows_loaded and rows_quarantined of this delivery, then table_rows and
    table_units of the whole cleaned table.
    """
    spark, load = lines.sparkSession, f"load-{uuid.uuid4().hex}"
    clean, quarantine = clean_sales(lines)
    clean.write.parquet(f"{folder}/sales/load={load}")
    quarantine.write.parquet(f"{folder}/quarantine/load={load}")
    spark.createDataFrame([(number, feed, load)], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    own = lambda name: spark.read.parquet(f"{folder}/{name}/load={load}").agg(F.count(F.lit(1)).alias(f"rows_{name}"))
    table = delivered(spark, folder).agg(F.count(F.lit(1)).alias("table_rows"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("table_units"))
    return spark.createDataFrame(
        [(own("sales").first()[0], own("quarantine").first()[0], *table.first())], "rows_loaded long, rows_quarantined long, table_rows long, table_units long"
    )


def delivered(spark: SparkSession, folder: str, table: str = "sales") -> DataFrame:
    """The cleaned sales (or ``quarantine``) under ``folder``: the last delivery of each file."""
    last = spark.read.schema(LOG).parquet(f"{folder}/log").groupBy("feed").agg(F.max(F.struct("number", "load")).alias("last"))
    return spark.read.parquet(f"{folder}/{table}").join(last.select("last.load"), "load", "left_semi").drop("load")
