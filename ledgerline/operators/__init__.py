"""Reusable relational building blocks."""

from ledgerline.operators.ordering import global_positions, running_share, tile_of, tiles
from ledgerline.operators.stats import (
    approx_quartiles,
    box_stats,
    correlation_matrix,
    describe,
    histogram,
    iqr_outliers,
    pearson,
)

__all__ = [
    "approx_quartiles",
    "box_stats",
    "correlation_matrix",
    "describe",
    "global_positions",
    "histogram",
    "iqr_outliers",
    "pearson",
    "running_share",
    "tile_of",
    "tiles",
]
