"""The training job and the queries that share its model, checked by their laws."""

import math
import os

import pandas as pd

from wagecast.operators.history import best_runs
from wagecast.plans import modeling as MD


def test_train_job_laws(spark, sf001, scratch_dir):
    rows = {r.split: r for r in MD.train_job(spark, sf001, scratch_dir).collect()}
    assert set(rows) == {"cv", "train", "test"}
    for r in rows.values():
        assert all(math.isfinite(v) for v in (r.r2, r.rmse, r.mae, r.mape))
    splits = pd.read_parquet(os.path.join(sf001, "feature_splits.parquet"))
    test_y = splits[splits["split"] == "test"]["salary_usd"]
    assert rows["test"].r2 >= 0.7 and rows["test"].rmse < test_y.std()
    assert rows["cv"].n_rows == rows["train"].n_rows and rows["cv"].r2_std is not None

    folds = MD.cross_validate(spark, sf001).collect()
    assert sum(f.n_rows for f in folds) == rows["train"].n_rows
    r2 = [f.r2 for f in folds]
    mean = sum(r2) / 5
    assert math.isclose(rows["cv"].r2_std, math.sqrt(sum((x - mean) ** 2 for x in r2) / 5), rel_tol=1e-9)

    res = MD.residuals(spark, sf001).toPandas()
    assert len(res) == len(test_y)
    assert math.isclose(math.sqrt((res["residual"] ** 2).mean()), rows["test"].rmse, rel_tol=1e-9)

    imp = MD.feature_importance(spark, sf001).toPandas()
    assert len(imp) == 21 and abs(imp["importance"].sum() - 1) < 1e-9 and (imp["importance"] >= 0).all()
    assert list(imp.sort_values("rank")["importance"]) == sorted(imp["importance"], reverse=True)

    choice = MD.select_model(spark, sf001).first()
    assert choice.chosen == "baseline" and not choice.tuned
    assert os.path.isdir(os.path.join(scratch_dir, "model")) and os.path.isdir(os.path.join(scratch_dir, "runs"))

    # A second run into the same folder joins the history.
    MD.train_job(spark, sf001, scratch_dir)
    runs = spark.read.parquet(os.path.join(scratch_dir, "runs"))
    ranked = best_runs(runs).collect()
    assert len(ranked) == 2 and all(os.path.isdir(r.artifact_uri) for r in ranked)
    recorded = {m.key: m.value for m in runs.first().metrics}
    assert math.isclose(recorded["cv_r2_std"], rows["cv"].r2_std)
