"""Approximate quantiles and distinct counts against exact brute force."""

import os

import numpy as np
import pandas as pd

from wagecast.plans import exploration as E


def test_approx_deciles_within_rank_error(spark, sf001):
    got = E.approx_salary_quantiles(spark, sf001).orderBy("q").collect()
    x = pd.read_parquet(os.path.join(sf001, "job_postings.parquet"))["salary_usd"].dropna().to_numpy()
    n = len(x)
    values = set(x.tolist())
    prev = None
    for r in got:
        assert r.value in values
        below, at_or_below = np.sum(x < r.value), np.sum(x <= r.value)
        assert below <= r.q * n + 0.001 * n and at_or_below >= r.q * n - 0.001 * n
        assert prev is None or r.value >= prev
        prev = r.value


def test_approx_distinct_within_five_percent(spark, odd):
    got = {r.column_name: r.approx_distinct for r in E.approx_distinct_counts(spark, odd).collect()}
    pdf = pd.read_parquet(os.path.join(odd, "job_postings.parquet"))
    for c, v in got.items():
        exact = pdf[c].dropna().nunique()
        assert (v == 0) if exact == 0 else abs(v - exact) <= 0.05 * exact, (c, v, exact)
