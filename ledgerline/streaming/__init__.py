"""Structured Streaming jobs over the sales feed."""

from ledgerline.streaming.ingest import (
    BATCH_COLUMN,
    monthly_revenue_stream,
    read_feed_stream,
    read_ingested,
    start_monthly_revenue,
    start_sales_ingest,
)

__all__ = [
    "BATCH_COLUMN",
    "monthly_revenue_stream",
    "read_feed_stream",
    "read_ingested",
    "start_monthly_revenue",
    "start_sales_ingest",
]
