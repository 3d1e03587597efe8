"""Splitting, fitted preprocessing, training, selection and diagnostics.

Each function takes (spark, data_dir). Fitted models are kept per Spark
application and data folder, so queries that share a model (metrics,
importances, residuals, selection) fit it once.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast import spec
from wagecast.operators import cleaning as CL
from wagecast.operators import preprocessing as PP
from wagecast.operators import training as T
from wagecast.operators import validation as V
from wagecast.operators.ranking import first_share
from wagecast.session import freeze, job_dir
from wagecast.sources.tables import read_table, table_path

_MEMO: dict = {}
_LOCK = threading.Lock()


def table_state(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Key of a table as it is now: after a change of its files, models are fitted anew."""
    files = spark.read.parquet(table_path(spark, data_dir, name))
    return (name, data_dir, *files.agg(F.max("_metadata.file_modification_time"), F.count(F.lit(1))).first())


def _memo(spark: SparkSession, key: tuple, build):
    full = (spark.sparkContext.applicationId,) + key
    with _LOCK:
        if full in _MEMO:
            return _MEMO[full]
    value = build()
    with _LOCK:
        _MEMO[full] = value
    return value


# --- splitting -----------------------------------------------------------------------------------

def split_rows(df: DataFrame, key: str = "job_id", test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction x n) rows are 'test', chosen by a seeded hash of the key."""
    return df.withColumn("split", F.when(first_share(df, key, test_fraction, seed), "test").otherwise("train"))


def cleaned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned postings, one per job_id, with their engineered features."""
    return CL.engineer_features(CL.clean_postings(read_table(spark, data_dir, "job_postings")))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(CL.clean_postings(read_table(spark, data_dir, "job_postings")).select("job_id")).select(
        "job_id", "split")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "feature_splits").where(F.col("split") == "train").select("job_id")
    return T.assign_folds(train, "job_id", k=5, seed=42).select("job_id", "fold")


# --- fitted preprocessing --------------------------------------------------------------------------

def _fitting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unscaled features of all cleaned postings, stored, as fitting reads them several times."""
    roles = spec.FeatureSpec()
    return freeze(cleaned_features(spark, data_dir).select(*roles.numeric, *roles.ordinal, *roles.categorical, *roles.flags))


def fit_impute_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.fit_impute_cap(_fitting_rows(spark, data_dir))


def fit_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.fit_category_codes(_fitting_rows(spark, data_dir))


def fit_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    model = PP.fit_preprocessing(_fitting_rows(spark, data_dir))
    return model.scale_table(spark)


def _prepared_splits(spark, data_dir, staged: bool = False):
    """(split rows with engineered features, preprocessing fitted on the train split).

    With ``staged`` only batches that pass every ingestion rule are used, as
    production training uses what ingestion loaded.
    """
    def build():
        postings = read_table(spark, data_dir, "job_postings")
        if staged:
            postings = staged_postings(postings)
        # Stored, as fitting reads them about ten times.
        rows = split_rows(freeze(CL.engineer_features(CL.clean_postings(postings))))
        model = PP.fit_preprocessing(rows.where(F.col("split") == "train"))
        return rows, model
    return _memo(spark, ("prepared", staged, *table_state(spark, data_dir, "job_postings")), build)


def staged_postings(postings: DataFrame) -> DataFrame:
    """Rows of the batches that pass all ingestion checks."""
    from wagecast.plans.ingestion import batch_results
    outcome, _, _ = batch_results(postings)
    loaded = outcome.where(F.col("status") == "loaded").select("batch_id")
    return postings.join(loaded, "batch_id", "left_semi").select(*postings.columns)


def preprocess_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned posting as 21 standardised features plus the unscaled target, with its split."""
    rows, model = _prepared_splits(spark, data_dir)
    return model.transform(rows, keep=["job_id", "split", spec.TARGET])


# --- training --------------------------------------------------------------------------------------

def _split_tables(splits: DataFrame):
    cols = spec.MODEL_FEATURES + [spec.TARGET]
    return (splits.where(F.col("split") == "train").select("job_id", *cols),
            splits.where(F.col("split") == "test").select("job_id", *cols))


def _assembled(train: DataFrame, test: DataFrame, k: int = 5, seed: int = 42):
    train_f = T.assign_folds(train, "job_id", k, seed)
    a_train = T.training_frame(train_f, spec.MODEL_FEATURES, "job_id", keep=["fold"])
    a_test = T.assemble(test, spec.MODEL_FEATURES, keep=["job_id"])
    return a_train, a_test


def baseline_run(spark: SparkSession, splits: DataFrame, key: tuple, params: spec.BoostingParams = spec.BoostingParams()):
    """Cross-validated baseline and its fit on all train rows (kept per application and key)."""
    def build():
        train, test = _split_tables(splits)
        a_train, a_test = _assembled(train, test)
        # The final fit does not depend on the folds, so it runs beside them.
        with ThreadPoolExecutor(max_workers=2) as pool:
            final = pool.submit(T.fit, a_train, params)
            folds = T.cross_validate(a_train, params, 5)
            model = final.result()
        return {"a_train": a_train, "a_test": a_test, "folds": folds, "cv": T.summarize_cv(folds), "model": model,
                "params": params}
    return _memo(spark, ("baseline",) + key, build)


def _feature_splits(spark, data_dir):
    return read_table(spark, data_dir, "feature_splits")


def _baseline(spark, data_dir):
    return baseline_run(spark, _feature_splits(spark, data_dir), table_state(spark, data_dir, "feature_splits"))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _baseline(spark, data_dir)
    return spark.createDataFrame([(f, n, r2, rmse) for f, n, r2, rmse, _, _ in run["folds"]],
                                 "fold int, n_rows bigint, r2 double, rmse double")


def _search(spark, key, a_train, space=spec.SearchSpace()):
    def build():
        # Folds of their own: those of the baseline can't be joined to equal ones.
        folds = T.assign_folds(a_train.select("job_id"), "job_id", space.n_folds)
        parts = a_train.rdd.getNumPartitions()
        return T.tune(freeze(a_train.drop("fold").join(folds, "job_id").repartition(parts, "job_id").sortWithinPartitions("job_id")), space)
    return _memo(spark, ("search",) + key, build)


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _split_tables(_feature_splits(spark, data_dir))
    rows = T.training_frame(train, spec.MODEL_FEATURES, "job_id")
    trials = _search(spark, table_state(spark, data_dir, "feature_splits"), rows)
    return _trials_frame(spark, trials)


def _trials_frame(spark, trials):
    best = min(trials, key=lambda t: (t[2], t[0]))[0] if trials else None
    rows = [(i, int(p.n_trees), float(p.learning_rate), int(p.max_depth), float(p.min_child_weight), float(p.subsample),
             float(p.colsample), float(r), i == best) for i, p, r in trials]
    return spark.createDataFrame(rows, "trial int, n_trees int, learning_rate double, max_depth int, "
                                       "min_child_weight double, subsample double, colsample double, cv_rmse double, best boolean")


def choose(spark: SparkSession, run: dict, key: tuple, rule: spec.AcceptanceRule = spec.AcceptanceRule()) -> dict:
    """Keep the baseline when it meets the rule; otherwise search and take the tuned fit if strictly better."""
    def build():
        cv = run["cv"]
        if T.select(cv, rule):
            return {"tuned": False, "tuned_cv_rmse": None, "chosen": "baseline", "model": run["model"],
                    "params": run["params"]}
        trials = _search(spark, key, run["a_train"])
        best = min(trials, key=lambda t: (t[2], t[0])) if trials else None
        if best is not None and best[2] < cv["cv_rmse"]:
            return {"tuned": True, "tuned_cv_rmse": best[2], "chosen": "tuned", "model": T.fit(run["a_train"], best[1]),
                    "params": best[1]}
        return {"tuned": True, "tuned_cv_rmse": best[2] if best else None, "chosen": "baseline",
                "model": run["model"], "params": run["params"]}
    return _memo(spark, ("choice",) + key, build)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _baseline(spark, data_dir)
    c = choose(spark, run, table_state(spark, data_dir, "feature_splits"))
    return spark.createDataFrame([(run["cv"]["cv_r2"], run["cv"]["cv_rmse"], c["tuned"], c["tuned_cv_rmse"], c["chosen"])],
                                 "baseline_cv_r2 double, baseline_cv_rmse double, tuned boolean, tuned_cv_rmse double, chosen string")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _baseline(spark, data_dir)
    c = choose(spark, run, table_state(spark, data_dir, "feature_splits"))
    return importance_frame(spark, c["model"])


def importance_frame(spark, model) -> DataFrame:
    imp = model.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    pairs = sorted(zip(spec.MODEL_FEATURES, [v / total for v in imp]), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(pairs)],
                                 "feature string, importance double, rank int")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _baseline(spark, data_dir)
    c = choose(spark, run, table_state(spark, data_dir, "feature_splits"))
    scored = c["model"].transform(run["a_test"])
    return scored.select("job_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
                         (F.col("label") - F.col("prediction")).alias("residual"))


def train_on_splits(spark: SparkSession, splits: DataFrame, key: tuple, out_dir: str) -> DataFrame:
    """Gate the splits, cross-validate, choose the model, report per split and save everything.

    Each output has a folder of its own per run under ``out_dir``, so runs share
    one history: ``runs`` lists those that finished.
    """
    train, test = _split_tables(splits)
    gate = V.split_checks(train.drop("job_id"), test.drop("job_id"))
    failed = [r["check_name"] for r in gate.collect() if not r["passed"]]
    if failed:
        raise ValueError(f"split checks failed: {failed}")
    run = baseline_run(spark, splits, key)
    c = choose(spark, run, key)
    model = c["model"]
    scored = model.transform(run["a_train"]).withColumn("split", F.lit("train")).unionByName(
        model.transform(run["a_test"]).withColumn("split", F.lit("test")).withColumn("fold", F.lit(None).cast("int")))
    per = {r["split"]: r for r in T.metrics(scored, ["split"]).collect()}
    cv = run["cv"]
    rows = [("cv", cv["n_rows"], cv["cv_r2"], cv["cv_rmse"], cv["cv_mae"], cv["cv_mape"], cv["cv_r2_std"])]
    rows += [(s, per[s]["n_rows"], per[s]["r2"], per[s]["rmse"], per[s]["mae"], per[s]["mape"], None) for s in ("train", "test")]
    result = spark.createDataFrame(rows, "split string, n_rows bigint, r2 double, rmse double, mae double, mape double, r2_std double")
    run_id = uuid.uuid4().hex
    place = lambda name: os.path.join(out_dir, name, f"run={run_id}")
    model.write().save(place("model"))
    spark.createDataFrame([(json.dumps({"features": spec.MODEL_FEATURES}),)], "v string").coalesce(1).write.text(place("model_features"))
    importance_frame(spark, model).write.option("header", True).csv(place("feature_importance"))
    result.write.parquet(place("metrics"))
    # The record comes last: a run that is listed is complete.
    record_run(spark, os.path.join(out_dir, "runs"), "pay-estimator-train", T.params_dict(c["params"]),
               {f"{s}_{m}": v for s, _, r2, rmse, mae, mape, r2_std in rows
                for m, v in (("r2", r2), ("rmse", rmse), ("mae", mae), ("mape", mape), ("r2_std", r2_std))},
               {"chosen": c["chosen"], "tuned": str(c["tuned"])}, place("model"), run_id)
    return result


def train_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return train_on_splits(spark, _feature_splits(spark, data_dir), table_state(spark, data_dir, "feature_splits"),
                           out_dir or job_dir(spark, "train"))


def record_run(spark: SparkSession, path: str, experiment: str, params: dict, metrics: dict, tags: dict,
               artifact_uri: str, run_id: str | None = None) -> str:
    """Append one finished run (parameters, metrics, tags) to the runs table; returns its id."""
    run_id = run_id or uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (run_id, experiment, f"{experiment}-{now:%Y%m%d%H%M%S}", "FINISHED", now, now,
           [(k, str(v)) for k, v in params.items()],
           [(k, float(v)) for k, v in metrics.items() if v is not None],
           [(k, str(v)) for k, v in tags.items()], artifact_uri)
    schema = ("run_id string, experiment_name string, run_name string, status string, start_time timestamp, "
              "end_time timestamp, params array<struct<key:string,value:string>>, "
              "metrics array<struct<key:string,value:double>>, tags array<struct<key:string,value:string>>, artifact_uri string")
    spark.createDataFrame([row], schema).write.mode("append").parquet(path)
    return run_id
