"""Distribution statistics: quartiles, box plots, histograms, correlation.

Exact quartiles follow the same rule as pandas and NumPy (linear interpolation at position
``(n-1)p``) and come from :mod:`ledgerline.operators.quantiles`, whose memory follows neither
rows nor distinct values.  :func:`approx_quartiles` needs one pass only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.session import materialize

_ALL = "_all"


def _quartiles(df: DataFrame, value: str, by: Sequence[str], k: float) -> tuple[DataFrame, DataFrame, list[str]]:
    """The values stored once, their quartiles with the fences ``k`` IQR beyond the box, and the group keys."""
    keys = list(by) or [_ALL]
    group = [F.col(c) for c in by] or [F.lit(0).alias(_ALL)]
    rows = materialize(df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("_v")))
    found = exact_quantiles(rows, [0.25, 0.5, 0.75], keys)
    found = found.select(*keys, "_n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    spread = k * (F.col("q3") - F.col("q1"))
    return rows, found.withColumns({"lower_bound": F.col("q1") - spread, "upper_bound": F.col("q3") + spread}), keys


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count per group (one row when ``by`` is empty).

    Whiskers are the most extreme values within ``k`` IQR of the box; outliers are the values beyond
    them.  The quartiles (one row per group) are broadcast to the values, so groups must be few.
    """
    rows, found, keys = _quartiles(df, value, by, k)
    v = F.col("_v")
    inside = v.between(F.col("lower_bound"), F.col("upper_bound"))
    edges = rows.join(F.broadcast(found), keys).groupBy(*keys).agg(
        F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"), F.count_if(~inside).alias("outliers"),
    )
    return found.join(edges, keys).select(*by, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def iqr_outliers(df: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """One row: quartiles, fences ``q1 - k·IQR`` and ``q3 + k·IQR``, outlier count and percent.

    Outliers lie strictly outside the fences.  Rows are reported on, never dropped.
    """
    rows, found, keys = _quartiles(df, value, (), k)
    outside = ~F.col("_v").between(F.col("lower_bound"), F.col("upper_bound"))
    outliers = rows.join(F.broadcast(found), keys).groupBy(*keys).agg(F.count_if(outside).alias("outliers"))
    share = F.round(F.try_divide(F.col("outliers").cast("double"), F.col("_n").cast("double")) * 100, 2)
    return found.join(outliers, keys).select("q1", "q3", "lower_bound", "upper_bound", "outliers", share.alias("outlier_pct"))


def describe(df: DataFrame, value: str) -> DataFrame:
    """count, mean, sample std (NULL below two values), min, quartiles and max."""
    v = F.col(value).cast("double")
    qs = F.percentile(v, [0.25, 0.5, 0.75])
    return df.where(v.isNotNull()).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        qs.alias("_q"),
        F.max(v).alias("max"),
    ).select("count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
             F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max")


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width bins over ``[min, max]``; the last bin is closed; empty bins kept.

    When every value is equal the range is widened by 0.5 each way.  Returns
    ``bin, lo, hi, count`` with ``bin`` 1-based.
    """
    v = F.col(value).cast("double")
    # Read three times (range, counts, edges), so written to the checkpoint folder once.
    present = materialize(df.where(v.isNotNull()).select(v.alias("_v")))
    lo_all = present.select(F.min("_v")).scalar()
    hi_all = present.select(F.max("_v")).scalar()
    lo = F.when(lo_all == hi_all, lo_all - 0.5).otherwise(lo_all)
    hi = F.when(lo_all == hi_all, hi_all + 0.5).otherwise(hi_all)
    width = (hi - lo) / bins
    bin_of = F.least(F.floor((F.col("_v") - lo) / (hi - lo) * bins).cast("int") + 1, F.lit(bins))
    counts = present.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = (
        present.limit(1)
        .select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
        .select("bin", (lo + (F.col("bin") - 1) * width).alias("lo"), (lo + F.col("bin") * width).alias("hi"))
    )
    return edges.join(counts, "bin", "left").select("bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both are non-null; NULL if undefined."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = x.cast("double"), y.cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long table ``(column_a, column_b, corr)`` for every ordered pair of ``columns``.

    Each pair counts the rows where both are there; the result is NULL if there are fewer than two
    of them or one side is constant.  Rows are summed up by which columns they lack: within such a
    group, one sum for each column and one for each product of two serve all pairs, and groups add up.
    Values are taken from the column's mean, so that large ones don't drown their differences.
    """
    n = range(len(columns))
    pairs = [(i, j) for i in n for j in n if i <= j]
    rows = materialize(df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]))
    means = rows.agg(*[F.coalesce(F.avg(f"c{i}"), F.lit(0.0)).alias(f"m{i}") for i in n]).first()
    rows = rows.select(*[(F.col(f"c{i}") - F.lit(means[i])).alias(f"c{i}") for i in n])
    lacking = [F.col(f"c{i}").isNull().alias(f"no{i}") for i in n]
    sums = [F.sum(f"c{i}").alias(f"s{i}") for i in n] + [F.sum(F.col(f"c{i}") * F.col(f"c{j}")).alias(f"p{i}_{j}") for i, j in pairs]
    ends = [side(f"c{i}").alias(f"{name}{i}") for i in n for side, name in ((F.min, "low"), (F.max, "high"))]
    groups = rows.groupBy(*lacking).agg(F.count(F.lit(1)).alias("n"), *sums, *ends)

    part = lambda i, j: F.struct(
        F.lit(columns[i]).alias("a"), F.lit(columns[j]).alias("b"), F.col(f"s{i}").alias("sa"), F.col(f"s{j}").alias("sb"), F.col(f"p{i}_{i}").alias("aa"), F.col(f"p{j}_{j}").alias("bb"),
        F.col(f"p{i}_{j}").alias("ab"), *[F.col(f"{end}{k}").alias(f"{end}_{side}") for k, side in ((i, "a"), (j, "b")) for end in ("low", "high")],
    )
    total = groups.select("n", F.inline(F.array(*[part(i, j) for i, j in pairs]))).where("ab is not null").groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "aa", "bb", "ab")], ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias("varies")
    )
    corr = F.expr("(ab - sa * sb / n) / sqrt((aa - sa * sa / n) * (bb - sb * sb / n))")
    corr = F.when(F.col("varies"), F.when(F.col("a") == F.col("b"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))))
    every = df.sparkSession.createDataFrame([(columns[i], columns[j]) for i, j in pairs], "a string, b string")
    half = every.join(total.select("a", "b", corr.alias("corr")), ["a", "b"], "left")
    both = half.unionAll(half.where("a <> b").select("b", "a", "corr"))
    return both.toDF("column_a", "column_b", "corr")


def approx_quartiles(df: DataFrame, value: str, by: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median, q3 per group with ``percentile_approx``.

    Each returned quartile is an actual value whose rank lies within ``n / accuracy`` of
    the exact rank; memory per group is bounded by the accuracy, not by the row count.
    """
    v = F.col(value).cast("double")
    return df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q")
    ).select(*by, "rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
