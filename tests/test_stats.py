"""Exact statistics against NumPy and plain loops."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import box_stats, correlation_matrix
from ledgerline.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def test_quantiles_of_odd_groups(spark):
    random = np.random.default_rng(5)
    groups = {
        "many": random.normal(size=5_000), "tied": np.repeat([1.0, 2.0, 2.0, 9.0], 500), "one": np.array([3.5]), "two": np.array([-1.0, 2.0]), "same": np.full(7, 0.1),
        "far": np.concatenate([random.random(2_000), [1e300, -1e300, 5e-324]]), "close": 1e9 + np.arange(3_000) * 1e-6,
    }
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values] + [("many", None), ("one", math.nan)], "g string, _v double")
    found = {r.g: r for r in exact_quantiles(rows.repartition(4), SHARES, ["g"]).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g]["_n"] == len(values)
        assert found[g]["_q"] == pytest.approx(np.quantile(values, SHARES).tolist(), rel=1e-15, abs=1e-300), g


def test_no_task_holds_the_values_of_a_group(spark):
    """All rows differ; what is shuffled are bins, at most as many as a pass has for its ranks."""
    plan = box_stats(spark.range(50_000).withColumn("v", F.col("id").cast("double")), "v")
    r = plan.first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (12_499.75, 24_999.5, 37_499.25, 0.0, 49_999.0, 0)
    text = plan._jdf.queryExecution().toString()
    assert "percentile" not in text and "collect_set" not in text


def test_infinite_values_are_the_outermost(spark):
    rows = spark.createDataFrame([(v,) for v in [-math.inf, 1.0, 2.0, 3.0, math.inf]], "_v double").withColumn("g", F.lit(1))
    assert exact_quantiles(rows, [0.25, 0.5, 0.75, 1.0], ["g"]).first()["_q"] == [1.0, 2.0, 3.0, math.inf]


def test_correlations_of_rows_with_gaps(spark):
    random = np.random.default_rng(7)
    x = random.normal(size=(2_000, 5))
    x[:, 1] += x[:, 0]
    x[:, 2] = x[:, 2] * 1e-3 + 1e9
    x[:, 3] = 4.2
    x[random.random(x.shape) < 0.2] = np.nan
    names = list("abcde")
    rows = [[None if math.isnan(v) else float(v) for v in r] for r in x] + [[None] * 5]
    found = {(r.column_a, r.column_b): r.corr for r in correlation_matrix(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)), names).collect()}
    assert len(found) == 25
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            expected = None if 3 in (i, j) else pytest.approx(np.corrcoef(x[both, i], x[both, j])[0, 1], abs=1e-6 if 2 in (i, j) else 1e-12)
            assert found[a, b] == expected, (a, b)


def test_correlation_reads_each_row_once(spark):
    plan = correlation_matrix(spark.range(9).selectExpr("id as a", "id * id as b"), ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    below_sums = plan[plan.rindex("HashAggregate") :]
    assert "Generate" not in below_sums
    assert correlation_matrix(spark.range(0).selectExpr("id as a"), ["a"]).first().corr is None
