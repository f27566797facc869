"""Incremental ingestion of the sales feed and a live monthly revenue table.

Both jobs read the raw feed as a file stream with the fixed raw schema and apply the same
row rules as the batch cleaning job, so the streamed result equals the batch result for the
same input, however the input is split into files and micro-batches.

Delivery guarantees come from Structured Streaming's checkpoint: the source offsets of a
micro-batch are logged before it runs, a restarted query replays an unfinished batch with
the same id and the same rows, and every write below is idempotent per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import money
from ledgerline.plans.cleaning import clean_sales
from ledgerline.sources.tables import RAW_SCHEMAS

BATCH_COLUMN = "ingest_batch"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed under ``path`` (a folder or a glob) as a stream of raw rows."""
    reader = spark.readStream.schema(RAW_SCHEMAS["order_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _write_batch(clean_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        clean, quarantine = clean_sales(batch)
        # One folder per batch id, overwritten on replay: a batch is written exactly once.
        clean.write.mode("overwrite").parquet(f"{clean_path}/{BATCH_COLUMN}={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH_COLUMN}={batch_id}")

    return write


def start_sales_ingest(
    feed: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append cleaned lines to ``clean_path`` and rejected lines to ``quarantine_path``."""
    writer = feed.writeStream.foreachBatch(_write_batch(clean_path, quarantine_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """All batches written by :func:`start_sales_ingest`, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def monthly_revenue_stream(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Running revenue, units and line count per ``year_month`` of the cleaned stream.

    No watermark is set: lines dated long after others still update their month, and the
    state holds one row per month, so it stays small without one.
    """
    clean, _ = clean_sales(feed)
    prices = catalog.select("product_key", money("product_price").alias("_price"))
    return (
        clean.join(prices, "product_key")
        .groupBy("year_month")
        .agg(
            F.sum(F.col("quantity") * F.col("_price")).alias("_revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select("year_month", F.col("_revenue").cast("double").alias("revenue"), "units", "lines")
    )


def start_monthly_revenue(aggregated: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table_path`` equal to the latest complete monthly table (replaced per batch)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
