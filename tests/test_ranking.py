"""Ranked prefix sums and exact quantiles against NumPy, including a value held by a third of all rows."""

import numpy as np
from pyspark.sql import functions as F

from wagecast.operators import ranking as R


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 500, 3000), np.full(1500, 42)])
    rows = [(("a" if i % 3 else "b"), float(v), i) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g string, v double, id long").withColumn("w", F.lit(1))
    out = R.running_totals(df, ["v", "id"], ["w"], ["g"], n_buckets=7).toPandas()
    for g, part in out.groupby("g"):
        part = part.sort_values(["v", "id"])
        assert list(part["_before_w"]) == list(range(len(part)))


def test_next_value_within_group(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [5, 1, 3, 9]] + [("b", 2.0)], "g string, v double").withColumn(
        "w", F.lit(1))
    out = {(r.g, r.v): r._next for r in R.running_totals(df, ["v"], ["w"], ["g"], next_of="v", n_buckets=3).collect()}
    assert out == {("a", 1.0): 3.0, ("a", 3.0): 5.0, ("a", 5.0): 9.0, ("a", 9.0): None, ("b", 2.0): None}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(100, 20, 2001), np.full(999, 80.0)])
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,), (float("nan"),)], "x double")
    counts = R.value_counts_long(df, ["x"])
    got = R.quantiles_wide(counts, [0.1, 0.25, 0.5, 0.9], ["a", "b", "c", "d"]).first()
    want = np.quantile(x, [0.1, 0.25, 0.5, 0.9])
    assert np.allclose([got.a, got.b, got.c, got.d], want, rtol=0, atol=1e-9)


def test_seeded_rank_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(500)], "k string")
    a = {r.k: r._rank for r in R.seeded_rank(df, "k").collect()}
    b = {r.k: r._rank for r in R.seeded_rank(df.repartition(13).orderBy(F.rand(1)), "k").collect()}
    assert a == b and sorted(a.values()) == list(range(500))
