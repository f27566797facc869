"""The parallel global ordering against Spark's single-partition windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import global_positions, running_share, tiles


def _data(spark, n=997, seed=7):
    rng = random.Random(seed)
    # Few distinct values, so ties are common; the key breaks them.
    return spark.createDataFrame([(i, rng.randint(0, 30)) for i in range(n)], "k long, v long")


def test_positions_and_running_sums_equal_built_in_windows(spark):
    df = _data(spark)
    order = [F.col("v").desc(), F.col("k").asc()]
    ours = global_positions(df, order, "pos", running_sum="v", running_col="cum", partitions=13)
    w = Window.orderBy(*order)
    ref = df.select("k", F.row_number().over(w).alias("pos"), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    assert sorted(map(tuple, ours.select("k", "pos", "cum").collect())) == sorted(map(tuple, ref.collect()))


def test_tiles_equal_ntile_for_many_sizes(spark):
    for n in [1, 4, 5, 9, 39, 101]:
        df = _data(spark, n=n, seed=n)
        order = [F.col("v").desc(), F.col("k").asc()]
        ours = tiles(df, order, 4, "t", partitions=3).select("k", "t")
        ref = df.select("k", F.ntile(4).over(Window.orderBy(*order)).alias("t"))
        assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, ref.collect())), n


def test_positions_do_not_depend_on_partition_count(spark):
    df = _data(spark)
    order = [F.col("v").asc(), F.col("k").desc()]
    a = global_positions(df, order, "pos", partitions=1).select("k", "pos").collect()
    b = global_positions(df.repartition(11), order, "pos", partitions=29).select("k", "pos").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_range_share_equals_default_window_frame(spark):
    df = _data(spark).withColumn("v", F.col("v").cast("decimal(18,4)"))
    order = [F.col("v").desc(), F.col("k").asc()]
    ours = running_share(df, "v", order, partitions=5).select("k", "cum_rows", "cum_range", "total", "count")
    w = Window.orderBy(F.col("v").desc())
    ref = df.select(
        "k",
        F.sum("v").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)).alias("cum_rows"),
        F.sum("v").over(w).alias("cum_range"),
        F.sum("v").over(Window.partitionBy()).alias("total"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("count"),
    )
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, ref.collect()))
