"""Exact order statistics of any number of rows, by narrowing value ranges.

A quantile lies between two neighbouring ranks.  For each rank a range of values is known to hold
it; every pass counts the rows of the range in bins and goes on with the bin that has the rank.  Only
bin counts are shuffled, so no task holds the values of a group, however many differ.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 8_192


def _bin(value: Column, low: Column, high: Column) -> Column:
    """Bin of ``value`` from 0 to ``BINS - 1``; the two ends never share one, so every pass narrows the range."""
    share = F.nanvl((value / 2 - low / 2) / (high / 2 - low / 2), F.lit(0.5))
    return F.when(value == low, 0).when(value == high, BINS - 1).otherwise(F.least(F.floor(share * BINS), F.lit(BINS - 1)).cast("int"))


def _narrowed(rows: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The bins that hold the ``ranks`` of ``ranges`` (keys, ranges), with their ends and the rows before them."""
    value = F.col("_v")
    inside = F.filter("ranges", lambda r: (value >= r["low"]) & (value <= r["high"]))
    binned = F.transform(inside, lambda r: F.struct(r["low"].alias("low"), r["high"].alias("high"), r["ranks"].alias("ranks"), _bin(value, r["low"], r["high"]).alias("bin")))
    counted = rows.join(F.broadcast(ranges), keys).select(*keys, "_v", F.inline(binned)).groupBy(*keys, "low", "high", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("bin_low"), F.max("_v").alias("bin_high"), F.first("ranks").alias("ranks")
    )
    upto = F.sum("n").over(Window.partitionBy(*keys, "low", "high").orderBy("bin"))
    placed = counted.withColumn("before", upto - F.col("n"))
    return placed.where(F.exists("ranks", lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("n"))))


def exact_quantiles(rows: DataFrame, shares: Sequence[float], by: Sequence[str]) -> DataFrame:
    """``by``, number of rows ``_n`` and the array ``_q`` of exact quantiles of the column ``_v`` per group.

    A share ``p`` stands for position ``(n - 1) p`` among the sorted values, interpolated between
    neighbours.  ``rows`` is read once a pass, three or four times for most data, so store it before.
    Groups are few: the driver holds two ranges for each of them and share.  NULL keys are not among
    them, nor are NULL values and NaN.
    """
    keys, spark = list(by), rows.sparkSession
    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.select(*keys).dtypes)
    rows = rows.where(F.col("_v").isNotNull() & ~F.isnan("_v")).dropna(subset=keys)
    spans = rows.groupBy(*keys).agg(F.count(F.lit(1)), F.min("_v"), F.max("_v")).collect()
    sizes = {tuple(r[: len(keys)]): r[len(keys)] for r in spans}
    # (group, rank) leads to the range that holds it and to its rank among the rows of that range.
    at = {}
    for r in spans:
        for p in shares:
            for rank in (floor((r[-3] - 1) * p), ceil((r[-3] - 1) * p)):
                at[tuple(r[: len(keys)]), rank] = (r[-2], r[-1], rank)
    while any(low < high for low, high, _ in at.values()):
        ranges = defaultdict(lambda: defaultdict(set))
        for (group, _), (low, high, rank) in at.items():
            if low < high:
                ranges[group][low, high].add(rank)
        frame = [(*group, [(*ends, sorted(ranks)) for ends, ranks in own.items()]) for group, own in ranges.items()]
        frame = spark.createDataFrame(frame, f"{fields}, ranges array<struct<low:double,high:double,ranks:array<bigint>>>")
        found = defaultdict(list)
        for r in _narrowed(rows, frame, keys).collect():
            found[tuple(r[: len(keys)]), r["low"], r["high"]].append(r)
        for (group, target), (low, high, rank) in at.items():
            if low < high:
                r = next(r for r in found[group, low, high] if r["before"] <= rank < r["before"] + r["n"])
                at[group, target] = (r["bin_low"], r["bin_high"], rank - r["before"])

    def between(group: tuple, position: float) -> float:
        low, high = at[group, floor(position)][0], at[group, ceil(position)][0]
        return low if low == high else low * (1 - position % 1) + high * (position % 1)

    return spark.createDataFrame([(*group, n, [between(group, (n - 1) * p) for p in shares]) for group, n in sizes.items()], f"{fields}, _n long, _q array<double>")
