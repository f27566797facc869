"""Streaming ingest: restarts neither lose nor repeat rows, and equal the batch job."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import diff_frames
from ledgerline.plans.cleaning import clean_sales
from ledgerline.sources import read_table
from ledgerline.streaming import monthly_revenue_stream, read_feed_stream, read_ingested, start_monthly_revenue, start_sales_ingest


def _split_feed(spark, root, folder, parts):
    """Write the stored feed as ``parts`` files, in an order unrelated to the dates."""
    lines = read_table(spark, root, "order_lines").withColumn("_part", F.abs(F.xxhash64("order_number", "line_item", "product_key")) % parts)
    for i in range(parts):
        lines.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:02d}")
    return lines.drop("_part")


def test_ingest_survives_restart(spark, small_root, scratch):
    staged = f"{scratch}/staged"
    lines = _split_feed(spark, small_root, staged, 4)
    source = f"{scratch}/source"
    # First run sees two files; the rest arrive while the job is stopped.
    for i in range(2):
        spark.read.parquet(f"{staged}/part-{i:02d}").write.mode("append").parquet(source)
    feed = lambda: read_feed_stream(spark, source, max_files_per_trigger=1)
    paths = (f"{scratch}/clean", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    start_sales_ingest(feed(), *paths).awaitTermination()
    first = read_ingested(spark, paths[0]).count()
    for i in range(2, 4):
        spark.read.parquet(f"{staged}/part-{i:02d}").write.mode("append").parquet(source)
    start_sales_ingest(feed(), *paths).awaitTermination()
    # A third run with nothing new changes nothing.
    start_sales_ingest(feed(), *paths).awaitTermination()

    expected, quarantine = clean_sales(lines)
    got = read_ingested(spark, paths[0])
    assert 0 < first < got.count()
    assert diff_frames(got.toPandas(), expected.select(*got.columns).toPandas()) == []
    assert read_ingested(spark, paths[1]).count() == quarantine.count()


def test_monthly_revenue_stream_equals_batch(spark, small_root, scratch):
    _split_feed(spark, small_root, f"{scratch}/source", 3)
    catalog = read_table(spark, small_root, "catalog")
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    agg = monthly_revenue_stream(read_feed_stream(spark, f"{scratch}/source/*", max_files_per_trigger=1), catalog)
    start_monthly_revenue(agg, table, checkpoint).awaitTermination()
    streamed = spark.read.parquet(table)
    batch = monthly_revenue_stream(read_table(spark, small_root, "order_lines"), catalog)
    assert diff_frames(streamed.toPandas(), batch.select(*streamed.columns).toPandas()) == []
