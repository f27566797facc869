"""Global ordering without a single-partition window.

A window with no ``partitionBy`` (running share, ``ntile``, position) sends every row to
one task.  Over customers or products that does not scale, so the operators here rank in
parallel:

1. range-partition the rows on the full sort order and sort inside each partition;
2. number the rows of each partition with ``monotonically_increasing_id`` (partition id in
   the high bits, row index in the low bits) and cut lineage so the numbering is fixed;
3. count and sum each partition - a table of at most one row per partition - and turn it
   into offsets with a window over that small table;
4. broadcast the offsets (bounded by the partition count) back onto the rows.

The sort order must be total (end it with a unique key) so positions are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    running_sum: str | None = None,
    running_col: str = "running_sum",
    partitions: int | None = None,
    total_col: str | None = None,
    grand_total_col: str | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ``order``; optionally a running sum.

    ``running_sum`` names a numeric column; ``running_col`` then holds its sum over this
    row and every row before it (a ROWS frame).  ``total_col`` adds the row count of the
    whole input and ``grand_total_col`` the sum of ``running_sum`` over it, both taken from
    the per-partition table, so the input is never evaluated a second time.
    """
    numbered = (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    numbered = materialize(numbered)
    numbered = numbered.withColumns(
        {"_part": F.shiftright("_row_id", _INDEX_BITS), "_index": F.col("_row_id").bitwiseAND(F.lit(_INDEX_MASK))}
    )

    aggs = [F.count(F.lit(1)).alias("_part_n")]
    if running_sum:
        aggs.append(F.sum(running_sum).alias("_part_s"))
    per_part = numbered.groupBy("_part").agg(*aggs)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_n_before", F.coalesce(F.sum("_part_n").over(before), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_part_n").over(Window.partitionBy()))
    if running_sum:
        offsets = offsets.withColumn("_s_before", F.sum("_part_s").over(before))
        if grand_total_col:
            offsets = offsets.withColumn(grand_total_col, F.sum("_part_s").over(Window.partitionBy()))
    offsets = offsets.drop("_part_n", "_part_s")

    out = numbered.join(F.broadcast(offsets), "_part").withColumn(position_col, F.col("_n_before") + F.col("_index") + 1)
    if running_sum:
        inside = Window.partitionBy("_part").orderBy("_index").rowsBetween(Window.unboundedPreceding, 0)
        local = F.sum(running_sum).over(inside)
        out = out.withColumn(running_col, F.when(F.col("_s_before").isNull(), local).otherwise(F.col("_s_before") + local))
    return out.drop("_row_id", "_part", "_index", "_n_before", "_s_before")


def with_row_ids(df: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """Add a text id: the values of ``key`` and the row's place among rows that share them.

    Rows are compared within a key only, over all their columns, so equal inputs get equal ids.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]))
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key]
    return df.withColumn(id_col, F.concat_ws("-", *parts, place))


def tile_of(position: Column, total: Column, k: int) -> Column:
    """``NTILE(k)`` from a 1-based position among ``total`` rows.

    With ``q, m = divmod(total, k)`` the first ``m`` tiles hold ``q + 1`` rows and the rest
    ``q``, so tile sizes differ by at most one and larger tiles come first.
    """
    q = F.floor(total / k)
    m = total - q * k
    c = m * (q + 1)
    first = F.floor(F.try_divide(position - 1, q + 1)) + 1
    rest = m + F.floor(F.try_divide(position - 1 - c, q)) + 1
    return F.when(position <= c, first).otherwise(rest).cast("int")


def tiles(df: DataFrame, order: Sequence[Column], k: int, tile_col: str = "tile", partitions: int | None = None) -> DataFrame:
    """Split rows into ``k`` consecutive tiles of near-equal size in ``order``."""
    ranked = global_positions(df, order, position_col="_pos", partitions=partitions, total_col="_total")
    return ranked.withColumn(tile_col, tile_of(F.col("_pos"), F.col("_total"), k)).drop("_pos", "_total")


def tiles_within(df: DataFrame, group: str, order: Sequence[Column], k: int, tile_col: str = "tile", partitions: int | None = None) -> DataFrame:
    """:func:`tiles` for each value of ``group``, of which there are few; a group may hold most rows."""
    ranked = materialize(global_positions(df, [F.col(group).asc(), *order], position_col="_pos", partitions=partitions))
    groups = ranked.groupBy(group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_total"))
    tiled = ranked.join(F.broadcast(groups), group).withColumn(tile_col, tile_of(F.col("_pos") - F.col("_first") + 1, F.col("_total"), k))
    return tiled.drop("_pos", "_first", "_total")


def running_share(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    position_col: str = "position",
    rows_col: str = "cum_rows",
    range_col: str = "cum_range",
    total_col: str = "total",
    count_col: str = "count",
    partitions: int | None = None,
) -> DataFrame:
    """Running sums of ``value`` in ``order`` (descending ``value`` first), two ways.

    ``rows_col`` accumulates row by row (a ROWS frame); ``range_col`` gives every row of
    a tie the sum through the last row sharing its value (SQL's default RANGE frame).
    Both come from one parallel ranking; ties are resolved by grouping the ranked rows on
    the value, which at most gathers equal values, never the whole table.  Also adds the
    grand total and the row count.
    """
    ranked = global_positions(
        df, order, position_col, running_sum=value, running_col=rows_col, partitions=partitions,
        total_col=count_col, grand_total_col=total_col,
    )
    ties = ranked.groupBy(value).agg(F.max(rows_col).alias(range_col))
    return ranked.join(ties, value)
