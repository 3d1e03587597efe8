"""Monitoring dashboard panels, audit history and the run registry.

Each function takes (spark, data_dir) and returns a DataFrame. The SQL
constants state the same results in DuckDB over the same tables and are used
by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagecast.operators import history as H
from wagecast.sources.tables import read_table

_RANGE = """WITH bounds AS (SELECT max(run_timestamp) AS hi, max(run_timestamp) - INTERVAL 7 DAY AS lo FROM drift_runs),
r AS (SELECT d.* FROM drift_runs d, bounds WHERE d.run_timestamp BETWEEN bounds.lo AND bounds.hi)
"""


def _runs(spark, data_dir):
    return read_table(spark, data_dir, "drift_runs")


def latest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_quality(_runs(spark, data_dir))


LATEST_QUALITY_SQL = _RANGE + """SELECT id, run_timestamp AS time, data_quality_score AS value,
  CASE WHEN data_quality_score IS NULL THEN NULL WHEN data_quality_score >= 0.95 THEN 'green'
       WHEN data_quality_score >= 0.7 THEN 'yellow' WHEN data_quality_score >= 0.5 THEN 'red' ELSE 'darkred' END AS band
FROM r ORDER BY run_timestamp DESC, id DESC LIMIT 1"""


def latest_drift_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_drift_label(_runs(spark, data_dir))


LATEST_DRIFT_LABEL_SQL = _RANGE + """SELECT id, CAST(CAST(round(feature_drift_share * 100) AS BIGINT) AS VARCHAR) || '% Drifted' AS key,
  CAST(1 AS INTEGER) AS value FROM r ORDER BY run_timestamp DESC, id DESC LIMIT 1"""


def prediction_drift_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.prediction_drift_series(_runs(spark, data_dir))


PREDICTION_DRIFT_SERIES_SQL = _RANGE + """SELECT id, run_timestamp AS time, prediction_drift_score AS value,
  coalesce(prediction_drift_score >= 0.5, false) AS flagged FROM r ORDER BY time, id"""


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.model_status(_runs(spark, data_dir))


MODEL_STATUS_SQL = _RANGE + """SELECT 'MODEL ACTIVE &' || chr(10) || 'STABLE' AS val FROM r LIMIT 1"""


def recent_drifted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.recent_drifted_counts(_runs(spark, data_dir))


RECENT_DRIFTED_COUNTS_SQL = _RANGE + """SELECT id, run_timestamp AS time, n_drifted_features AS value,
  coalesce(n_drifted_features >= 5, false) AS flagged FROM r ORDER BY run_timestamp DESC, id DESC LIMIT 20"""


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.quality_trend(_runs(spark, data_dir))


QUALITY_TREND_SQL = _RANGE + """SELECT id, run_timestamp AS time, data_quality_score AS quality,
  missing_values_count / 100.0 AS missing_scaled FROM r ORDER BY time, id"""


def missing_values_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.missing_values_series(_runs(spark, data_dir))


MISSING_VALUES_SERIES_SQL = _RANGE + """SELECT id, run_timestamp AS time, missing_values_count AS value FROM r ORDER BY time, id"""


def drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.drift_trend(_runs(spark, data_dir))


DRIFT_TREND_SQL = _RANGE + """SELECT id, run_timestamp AS time, feature_drift_share, prediction_drift_score FROM r ORDER BY time, id"""


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.drift_alerts(_runs(spark, data_dir))


DRIFT_ALERTS_SQL = """WITH x AS (
  SELECT id, alert_triggered AS stored,
    CASE WHEN feature_drift_share > 0.30 THEN 'Feature drift share ' || printf('%.1f', round_even(feature_drift_share * 100, 1)) || '% > threshold 30.0%' END AS r1,
    CASE WHEN prediction_drift_score > 0.15 THEN 'Prediction drift score ' || printf('%.4f', round_even(prediction_drift_score, 4)) || ' > threshold 0.15' END AS r2,
    CASE WHEN missing_values_count > 0 THEN 'Missing values detected: ' || CAST(missing_values_count AS VARCHAR) END AS r3
  FROM drift_runs)
SELECT id, (r1 IS NOT NULL OR r2 IS NOT NULL OR r3 IS NOT NULL) AS alert_triggered,
  CASE WHEN r1 IS NULL AND r2 IS NULL AND r3 IS NULL THEN 'healthy' ELSE 'DRIFT ALERT | ' || concat_ws(' | ', r1, r2, r3) END AS alert_message,
  stored IS NOT DISTINCT FROM (r1 IS NOT NULL OR r2 IS NOT NULL OR r3 IS NOT NULL) AS stored_alert_matches
FROM x"""


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.prediction_history(read_table(spark, data_dir, "prediction_audit"))


PREDICTION_HISTORY_SQL = """SELECT CAST(row_number() OVER (ORDER BY prediction_timestamp DESC, id DESC) AS INTEGER) AS rank,
  id, prediction_timestamp, predicted_salary, model_version, processing_time_ms, from_cache = 1 AS from_cache, input_features
FROM prediction_audit ORDER BY prediction_timestamp DESC, id DESC LIMIT 100"""


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.best_runs(read_table(spark, data_dir, "tracked_runs"))


BEST_RUNS_SQL = """WITH c AS (
  SELECT run_id, run_name, list_filter(metrics, lambda m: m.key = 'test_rmse')[1].value AS test_rmse, start_time, artifact_uri
  FROM tracked_runs WHERE status = 'FINISHED' AND experiment_name = 'pay-estimator-train')
SELECT CAST(row_number() OVER (ORDER BY test_rmse, start_time DESC, run_id) AS INTEGER) AS rank,
  run_id, run_name, test_rmse, start_time, artifact_uri
FROM c WHERE test_rmse IS NOT NULL AND NOT isnan(test_rmse)
ORDER BY test_rmse, start_time DESC, run_id LIMIT 10"""


def prediction_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the service answered per day and model, beside the model's test error."""
    return H.prediction_statistics(read_table(spark, data_dir, "prediction_audit"), read_table(spark, data_dir, "tracked_runs"))


PREDICTION_STATISTICS_SQL = """
WITH a AS (SELECT CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(nullif(model_version, ''), 'unknown') AS model,
  coalesce(from_cache = 1, false) AS cached, CASE WHEN NOT isnan(predicted_salary) THEN predicted_salary END AS salary,
  CASE WHEN NOT isnan(processing_time_ms) THEN processing_time_ms END AS ms FROM prediction_audit),
e AS (SELECT run_id AS model, min(m.value) AS test_rmse FROM (SELECT run_id, unnest(metrics) AS m FROM tracked_runs)
  WHERE m.key = 'test_rmse' AND NOT isnan(m.value) GROUP BY run_id)
SELECT day, model, count(*) AS n_predictions, count(*) FILTER (WHERE cached) AS n_cached, avg(salary) AS mean_salary,
  quantile_cont(ms, 0.5) FILTER (WHERE cached) AS p50_ms_cached, quantile_cont(ms, 0.95) FILTER (WHERE cached) AS p95_ms_cached,
  quantile_cont(ms, 0.5) FILTER (WHERE NOT cached) AS p50_ms_fresh, quantile_cont(ms, 0.95) FILTER (WHERE NOT cached) AS p95_ms_fresh,
  any_value(test_rmse) AS test_rmse
FROM a LEFT JOIN e USING (model) GROUP BY day, model"""
