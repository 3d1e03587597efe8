"""Queries over the monitoring-run history (the drift-runs table).

Every panel filters run_timestamp to a range. The default range ends at the
newest run and starts seven days earlier; the bounds are computed once and
passed as literals so the filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagecast.operators.ranking import exact_quantiles

TIME = "run_timestamp"


def default_range(runs: DataFrame, days: int = 7, start=None, end=None):
    """(start, end) of the panel range; by default the last ``days`` days of recorded runs."""
    if end is None:
        end = runs.agg(F.max(TIME)).first()[0]
    if end is None:
        return None, None
    if start is None:
        start = end - dt.timedelta(days=days)
    return start, end


def in_range(runs: DataFrame, start=None, end=None, days: int = 7) -> DataFrame:
    start, end = default_range(runs, days, start, end)
    if end is None:
        return runs.limit(0)
    return runs.where(F.col(TIME).between(F.lit(start), F.lit(end)))


def _newest(df: DataFrame, k: int) -> DataFrame:
    return df.orderBy(F.desc(TIME), F.desc("id")).limit(k)


def latest_quality(runs: DataFrame, start=None, end=None) -> DataFrame:
    """Newest quality score in range with its colour band."""
    v = F.col("data_quality_score")
    band = (F.when(v.isNull(), F.lit(None)).when(v >= 0.95, "green").when(v >= 0.7, "yellow")
            .when(v >= 0.5, "red").otherwise("darkred"))
    return _newest(in_range(runs, start, end), 1).select(
        "id", F.col(TIME).alias("time"), v.alias("value"), band.alias("band"))


def latest_drift_label(runs: DataFrame, start=None, end=None) -> DataFrame:
    """Newest run's drift share as a whole percent, e.g. '45% Drifted'."""
    pct = F.round(F.col("feature_drift_share") * 100).cast("bigint")
    return _newest(in_range(runs, start, end), 1).select(
        "id", F.concat(pct.cast("string"), F.lit("% Drifted")).alias("key"), F.lit(1).alias("value"))


def series(runs: DataFrame, values: dict, start=None, end=None) -> DataFrame:
    """One row per run in range: id, time and the named value expressions, by time."""
    return in_range(runs, start, end).select(
        "id", F.col(TIME).alias("time"), *[e.alias(n) for n, e in values.items()]).orderBy("time", "id")


def prediction_drift_series(runs: DataFrame, start=None, end=None, flag_at: float = 0.5) -> DataFrame:
    v = F.col("prediction_drift_score")
    return series(runs, {"value": v, "flagged": F.coalesce(v >= flag_at, F.lit(False))}, start, end)


def model_status(runs: DataFrame, start=None, end=None) -> DataFrame:
    """The status panel text, shown when any run falls in range."""
    return in_range(runs, start, end).limit(1).select(F.lit("MODEL ACTIVE &\nSTABLE").alias("val"))


def recent_drifted_counts(runs: DataFrame, start=None, end=None, k: int = 20, flag_at: int = 5) -> DataFrame:
    v = F.col("n_drifted_features")
    return _newest(in_range(runs, start, end), k).select(
        "id", F.col(TIME).alias("time"), v.alias("value"), F.coalesce(v >= flag_at, F.lit(False)).alias("flagged"))


def quality_trend(runs: DataFrame, start=None, end=None) -> DataFrame:
    return series(runs, {"quality": F.col("data_quality_score"),
                         "missing_scaled": F.col("missing_values_count") / F.lit(100.0)}, start, end)


def missing_values_series(runs: DataFrame, start=None, end=None) -> DataFrame:
    return series(runs, {"value": F.col("missing_values_count")}, start, end)


def drift_trend(runs: DataFrame, start=None, end=None) -> DataFrame:
    return series(runs, {"feature_drift_share": F.col("feature_drift_share"),
                         "prediction_drift_score": F.col("prediction_drift_score")}, start, end)


def alert_decision(share, score, missing, share_threshold: float = 0.30, score_threshold: float = 0.15):
    """(alert_triggered, alert_message) Columns from the three alert metrics.

    Reasons in order: feature drift share, prediction drift score, missing
    values; a NULL metric gives no reason.
    """
    r1 = F.when(share > share_threshold, F.concat(
        F.lit("Feature drift share "), F.format_string("%.1f", F.bround(share * 100, 1)),
        F.lit(f"% > threshold {share_threshold * 100:.1f}%")))
    r2 = F.when(score > score_threshold, F.concat(
        F.lit("Prediction drift score "), F.format_string("%.4f", F.bround(score, 4)),
        F.lit(f" > threshold {score_threshold}")))
    r3 = F.when(missing > 0, F.concat(F.lit("Missing values detected: "), missing.cast("bigint").cast("string")))
    reasons = F.concat_ws(" | ", r1, r2, r3)
    triggered = r1.isNotNull() | r2.isNotNull() | r3.isNotNull()
    message = F.when(triggered, F.concat(F.lit("DRIFT ALERT | "), reasons)).otherwise(F.lit("healthy"))
    return triggered, message


def drift_alerts(runs: DataFrame) -> DataFrame:
    """Recompute every recorded run's alert decision and message from its stored metrics."""
    triggered, message = alert_decision(F.col("feature_drift_share"), F.col("prediction_drift_score"),
                                        F.col("missing_values_count"))
    return runs.select("id", triggered.alias("alert_triggered"), message.alias("alert_message"),
                       F.col("alert_triggered").alias("_stored")).select(
        "id", "alert_triggered", "alert_message",
        F.col("_stored").eqNullSafe(F.col("alert_triggered")).alias("stored_alert_matches"))


def newest_ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank (top-k, no full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def prediction_history(audit: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` newest audited predictions, newest first."""
    order = [F.desc("prediction_timestamp"), F.desc("id")]
    return newest_ranked(audit, order, k).select(
        "rank", "id", "prediction_timestamp", "predicted_salary", "model_version", "processing_time_ms",
        (F.col("from_cache") == 1).alias("from_cache"), "input_features").orderBy("rank")


def metric_value(metrics_col: str, key: str):
    """Value of the first entry named ``key`` in an array<struct<key, value>> column."""
    return F.try_element_at(F.filter(F.col(metrics_col), lambda m: m["key"] == F.lit(key)), F.lit(1))["value"]


def best_runs(runs: DataFrame, experiment: str = "pay-estimator-train", metric: str = "test_rmse",
              k: int = 10) -> DataFrame:
    """Up to ``k`` finished runs of ``experiment`` by ascending ``metric``; rank 1 is the model to serve."""
    scored = runs.where((F.col("status") == "FINISHED") & (F.col("experiment_name") == experiment)).select(
        "run_id", "run_name", metric_value("metrics", metric).alias("test_rmse"), "start_time", "artifact_uri")
    scored = scored.where(F.col("test_rmse").isNotNull() & ~F.isnan("test_rmse"))
    order = [F.asc("test_rmse"), F.desc("start_time"), F.asc("run_id")]
    return newest_ranked(scored, order, k).select(
        F.col("rank").cast("int").alias("rank"), "run_id", "run_name", "test_rmse", "start_time", "artifact_uri"
    ).orderBy("rank")


def prediction_statistics(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Per day and model: answers, reused ones, mean prediction, response times, and the model's test error.

    Answers without a model version count as model 'unknown'. NaN counts as
    missing. Response times are exact quantiles, interpolated linearly.
    """
    present = lambda c: F.when(~F.isnan(c), F.col(c))
    rows = audit.select(
        F.to_date("prediction_timestamp").alias("day"),
        F.when(F.col("model_version") != "", F.col("model_version")).otherwise("unknown").alias("model"),
        F.coalesce(F.col("from_cache") == 1, F.lit(False)).alias("cached"),
        present("predicted_salary").alias("salary"), present("processing_time_ms").alias("value"))
    totals = rows.groupBy("day", "model").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.count_if("cached").alias("n_cached"), F.avg("salary").alias("mean_salary"))
    times = rows.where("value is not null").groupBy("day", "model", "cached", "value").agg(F.count(F.lit(1)).alias("_w"))
    quantile = lambda q, cached: F.max(F.when((F.col("q") == q) & (F.col("cached") == cached), F.col("quantile")))
    times = exact_quantiles(times, [0.5, 0.95], ["day", "model", "cached"]).groupBy("day", "model").agg(
        quantile(0.5, True).alias("p50_ms_cached"), quantile(0.95, True).alias("p95_ms_cached"),
        quantile(0.5, False).alias("p50_ms_fresh"), quantile(0.95, False).alias("p95_ms_fresh"))
    errors = (runs.select(F.col("run_id").alias("model"), F.explode("metrics").alias("m"))
              .where("m.key = 'test_rmse' and not isnan(m.value)").groupBy("model").agg(F.min("m.value").alias("test_rmse")))
    return totals.join(times, ["day", "model"], "left").join(errors, "model", "left").select(
        "day", "model", "n_predictions", "n_cached", "mean_salary", "p50_ms_cached", "p95_ms_cached", "p50_ms_fresh",
        "p95_ms_fresh", "test_rmse")
