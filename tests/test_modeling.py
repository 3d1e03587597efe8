"""Splits, folds and fitted preprocessing."""

import math
import os

from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wagecast.plans import modeling as MD
from wagecast.plans import preparation as PR

CLEAN = PR.CLEAN_POSTINGS_SQL


def test_split_has_exact_test_share_and_is_stable(spark, odd):
    split = MD.train_test_split(spark, odd)
    rows = {r.job_id: r.split for r in split.collect()}
    n = len(rows)
    assert sum(1 for s in rows.values() if s == "test") == math.ceil(0.2 * n)
    shuffled = MD.split_rows(PR.clean_postings(spark, odd).select("job_id").repartition(5).orderBy(F.rand(3)))
    assert {r.job_id: r.split for r in shuffled.collect()} == rows
    assert n == len(duck(odd, CLEAN))


def test_folds_are_near_equal_and_complete(spark, odd):
    folds = MD.kfold_assign(spark, odd).toPandas()
    sizes = folds.groupby("fold").size()
    train = duck(odd, "SELECT job_id FROM feature_splits WHERE split = 'train'")
    assert set(folds["job_id"]) == set(train["job_id"]) and len(folds) == len(train)
    assert sorted(sizes.index) == [0, 1, 2, 3, 4] and sizes.max() - sizes.min() <= 1


_NUM = ["years_experience", "remote_ratio", "benefits_score", "days_open", "num_skills", "same_country",
        "exp_x_skills", "benefits_x_exp"]


def _features_sql():
    return f"""WITH c AS ({CLEAN}), e AS ({PR.ENGINEER_FEATURES_SQL})
SELECT e.*, c.years_experience AS years_experience, c.remote_ratio AS remote_ratio,
  CASE WHEN NOT isnan(c.benefits_score) THEN c.benefits_score END AS benefits_score
FROM e JOIN c USING (job_id)"""


def test_fit_impute_cap_matches_sql(spark, odd):
    parts = []
    for col in _NUM:
        parts.append(f"""SELECT '{col}' AS column_name, m AS median, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT any_value(m) AS m, quantile_cont(coalesce(CAST({col} AS DOUBLE), m), 0.25) AS q1,
             quantile_cont(coalesce(CAST({col} AS DOUBLE), m), 0.75) AS q3
      FROM f, (SELECT median(CAST({col} AS DOUBLE)) AS m FROM f))""")
    parts.append("SELECT 'experience_encoded', median(CAST(experience_encoded AS DOUBLE)), NULL, NULL, NULL, NULL FROM f")
    sql = f"WITH f AS ({_features_sql()})\n" + "\nUNION ALL ".join(parts)
    assert_same(MD.fit_impute_cap(spark, odd), duck(odd, sql))


def test_fit_category_codes_matches_sql(spark, odd):
    cats = ["job_title", "company_location", "company_size", "employee_residence", "education_required", "industry",
            "salary_currency"]
    parts = [f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS k FROM c WHERE {c} IS NOT NULL GROUP BY {c}""" for c in cats]
    sql = f"""WITH c AS ({CLEAN}), v AS ({' UNION ALL '.join(parts)}),
m AS (SELECT column_name, arg_min(value, [-k::DOUBLE]) AS mode FROM (SELECT column_name, value, k FROM v ORDER BY value) GROUP BY column_name)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code,
  value = mode AS is_mode FROM v JOIN m USING (column_name)"""
    got = MD.fit_category_codes(spark, odd)
    want = duck(odd, sql)
    # Ties in the mode go to the smallest value in code-point order.
    modes = {r.column_name: r.value for r in got.where("is_mode").collect()}
    counts = duck(odd, f"WITH c AS ({CLEAN}), v AS ({' UNION ALL '.join(parts)}) SELECT * FROM v")
    for col, part in counts.groupby("column_name"):
        top = part["k"].max()
        assert modes[col] == min(part[part["k"] == top]["value"], key=lambda s: s.encode("utf-8"))
    assert_same(got.drop("is_mode"), want.drop(columns=["is_mode"]))


def test_fit_standard_scale_is_population_std_of_prepared_values(spark, odd):
    scale = {r.feature: r for r in MD.fit_standard_scale(spark, odd).collect()}
    assert len(scale) == 21
    for r in scale.values():
        assert r.std >= 0 and (r.scale == r.std if r.std > 0 else r.scale == 1.0)
    flags = duck(odd, f"WITH f AS ({_features_sql()}) SELECT avg(emp_full_time) AS m, stddev_pop(emp_full_time) AS s FROM f")
    assert math.isclose(scale["emp_full_time"].mean, flags["m"][0], rel_tol=1e-9)
    assert math.isclose(scale["emp_full_time"].std, flags["s"][0], rel_tol=1e-9)


def test_fitting_reads_stored_rows(spark, odd, monkeypatch, capsys):
    seen, fit = [], MD.PP.fit_preprocessing
    monkeypatch.setattr(MD.PP, "fit_preprocessing", lambda rows: seen.append(rows) or fit(rows))
    MD.fit_standard_scale(spark, odd)
    capsys.readouterr()
    seen[0].explain()
    assert "Exchange" not in capsys.readouterr().out


def test_preprocess_transform_standardises_train_rows(spark, sf001):
    out = MD.preprocess_transform(spark, sf001)
    stats = out.where("split = 'train'").agg(*[F.avg(c).alias(c) for c in ["years_experience", "industry_encoded"]]).first()
    assert abs(stats.years_experience) < 1e-6 and abs(stats.industry_encoded) < 1e-6
    assert out.count() == out.select("job_id").distinct().count()
