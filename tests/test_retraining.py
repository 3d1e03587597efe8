"""Retraining against a model of earlier loads, and the splits it rests on."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from wagecast.operators.ranking import first_share, seeded_rank


def test_first_share_is_exact(spark, monkeypatch):
    monkeypatch.setattr("wagecast.operators.ranking.SORTED_ROWS", 3)
    rows = spark.range(5003).withColumnRenamed("id", "k")
    for share in (0.2, 0.0, 1.0):
        chosen = {r.k for r in rows.where(first_share(rows, "k", share)).collect()}
        n = math.ceil(share * 5003)
        assert chosen == {r.k for r in seeded_rank(rows, "k").where(F.col("_rank") < n).collect()} and len(chosen) == n
    assert rows.where("false").where(first_share(rows.where("false"), "k", 0.2)).count() == 0
