"""Posting cleaning, feature engineering, request handling and data-quality gates.

Each function takes (spark, data_dir); SQL constants restate results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast import spec
from wagecast.operators import audit as A
from wagecast.operators import cleaning as CL
from wagecast.operators import requests as RQ
from wagecast.operators import validation as V
from wagecast.sources.tables import read_table

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _date_sql(c):
    return f"CASE WHEN regexp_full_match({c}, {_ISO}) THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_postings")


def deduplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.deduplicate(postings(spark, data_dir))


DEDUPLICATE_POSTINGS_SQL = f"""SELECT {', '.join(spec.POSTING_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingested_at, batch_id) AS r FROM job_postings) WHERE r = 1"""

CLEAN_COLUMNS = [c for c in spec.POSTING_COLUMNS if c not in spec.METADATA_COLUMNS]


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.clean_postings(postings(spark, data_dir))


CLEAN_POSTINGS_SQL = f"""SELECT {', '.join(CLEAN_COLUMNS)} FROM ({DEDUPLICATE_POSTINGS_SQL})
WHERE salary_usd IS NOT NULL AND experience_level IS NOT NULL AND employment_type IS NOT NULL"""


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.engineer_features(CL.clean_postings(postings(spark, data_dir))).select("job_id", *CL.ENGINEERED)


_SKILLS_SQL = "coalesce(len(list_filter(string_split(required_skills, ','), lambda x: regexp_matches(x, '[^\\s\\p{Z}\\x{85}\\x{0b}\\x{1c}-\\x{1f}]'))), 0)"
ENGINEER_FEATURES_SQL = f"""WITH c AS ({CLEAN_POSTINGS_SQL}),
f AS (SELECT job_id, CAST(datediff('day', {_date_sql('posting_date')}, {_date_sql('application_deadline')}) AS INTEGER) AS d,
  CAST({_SKILLS_SQL} AS INTEGER) AS num_skills,
  CAST(CASE experience_level WHEN 'EN' THEN 0 WHEN 'entry_level' THEN 0 WHEN 'MI' THEN 1 WHEN 'mid_level' THEN 1
    WHEN 'SE' THEN 2 WHEN 'senior' THEN 2 WHEN 'lead' THEN 3 WHEN 'EX' THEN 4 WHEN 'executive' THEN 4 END AS INTEGER) AS experience_encoded,
  CAST(coalesce(employment_type IN ('FT', 'full_time'), false) AS INTEGER) AS emp_full_time,
  CAST(coalesce(employment_type IN ('PT', 'part_time'), false) AS INTEGER) AS emp_part_time,
  CAST(coalesce(employment_type IN ('FL', 'freelance'), false) AS INTEGER) AS emp_freelance,
  CAST(coalesce(remote_ratio = 0, false) AS INTEGER) AS remote_onsite,
  CAST(coalesce(remote_ratio = 100, false) AS INTEGER) AS remote_remote,
  CAST(coalesce(company_location = employee_residence, false) AS INTEGER) AS same_country,
  years_experience, CASE WHEN NOT isnan(benefits_score) THEN benefits_score END AS b FROM c)
SELECT job_id, CASE WHEN d >= 0 THEN d END AS days_open, num_skills, experience_encoded, emp_full_time, emp_part_time,
  emp_freelance, remote_onsite, remote_remote, same_country, CAST(years_experience * num_skills AS BIGINT) AS exp_x_skills,
  b * years_experience AS benefits_x_exp FROM f"""


def validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 ingestion checks over all postings taken as one load."""
    return V.check_report(postings(spark, data_dir))


def validation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 offending values per failed check, for the same single load."""
    return V.offending_samples(postings(spark, data_dir))


def _suite_sql():
    r = spec.IngestionRules()
    parts = [f"SELECT 'not_null' AS check_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS u FROM job_postings"
             for c in r.not_null]
    for c, vals in r.in_set:
        lst = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in vals)
        parts.append(f"SELECT 'in_set', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({lst})) FROM job_postings")
    for c, lo, hi in r.between:
        nan = f" AND NOT isnan({c})" if c == "benefits_score" else ""
        parts.append(f"SELECT 'between', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL{nan} AND NOT ({c} BETWEEN {lo} AND {hi})) FROM job_postings")
    parts.append("SELECT 'unique', 'job_id', coalesce(sum(k) FILTER (WHERE k > 1), 0) FROM (SELECT count(*) AS k FROM job_postings GROUP BY job_id)")
    body = "\nUNION ALL ".join(parts)
    return f"""WITH n AS (SELECT count(*) AS n FROM job_postings), c AS ({body})
SELECT check_name, column_name, u = 0 AS success, n AS element_count, u AS unexpected_count,
  CASE WHEN n > 0 THEN 100.0 * u / n ELSE 0.0 END AS unexpected_percent FROM c, n
UNION ALL SELECT 'row_count', NULL, n BETWEEN {r.min_rows} AND {r.max_rows}, n, 0, 0.0 FROM n
UNION ALL SELECT 'columns', NULL, true, n, 0, 0.0 FROM n"""


VALIDATION_SUITE_SQL = _suite_sql()


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.one_per_request(read_table(spark, data_dir, "score_requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.validate_requests(score_requests(spark, data_dir)).select("request_id", "accepted", "errors")


_REQ_ERRORS_SQL = "list_sort(list_filter([" + ", ".join(
    [f"CASE WHEN {f} IS NULL THEN 'missing_{f}' END" for f in spec.REQUEST_REQUIRED_FIELDS]
    + [f"CASE WHEN NOT ({f} BETWEEN {lo} AND {hi}) THEN 'range_{f}' END" for f, lo, hi in spec.RequestRules().ranges]
    + ["CASE WHEN experience_level IS NOT NULL AND experience_level NOT IN ("
       + ", ".join(f"'{v}'" for v in spec.EXPERIENCE_CODES) + ") THEN 'unknown_level' END",
       f"CASE WHEN days_open IS NULL AND NOT coalesce(datediff('day', {_date_sql('posting_date')}, {_date_sql('application_deadline')}) >= 0, false) THEN 'dates' END"]
) + "], lambda e: e IS NOT NULL))"

VALIDATE_REQUESTS_SQL = f"""SELECT request_id, len(errs) = 0 AS accepted, errs AS errors FROM (
  SELECT request_id, {_REQ_ERRORS_SQL} AS errs FROM (SELECT DISTINCT * FROM score_requests))"""


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = RQ.validate_requests(score_requests(spark, data_dir)).where("accepted")
    return RQ.request_features(checked).select(*RQ.REQUEST_FEATURE_COLUMNS)


_ARR_SKILLS_SQL = "CAST(coalesce(len(list_filter(required_skills, lambda x: regexp_matches(x, '[^\\s\\p{Z}\\x{85}\\x{0b}\\x{1c}-\\x{1f}]'))), 0) AS INTEGER)"
REQUEST_FEATURES_SQL = f"""WITH v AS (SELECT * FROM (SELECT DISTINCT * FROM score_requests) WHERE len({_REQ_ERRORS_SQL}) = 0),
f AS (SELECT *, coalesce(days_open, datediff('day', {_date_sql('posting_date')}, {_date_sql('application_deadline')})) AS d,
  {_ARR_SKILLS_SQL} AS ns FROM v)
SELECT request_id, years_experience, remote_ratio, benefits_score, d AS days_open, ns AS num_skills,
  CAST(coalesce(company_location = employee_residence, false) AS INTEGER) AS same_country,
  years_experience * ns AS exp_x_skills, benefits_score * years_experience AS benefits_x_exp,
  CAST(CASE experience_level WHEN 'EN' THEN 0 WHEN 'entry_level' THEN 0 WHEN 'MI' THEN 1 WHEN 'mid_level' THEN 1
    WHEN 'SE' THEN 2 WHEN 'senior' THEN 2 WHEN 'lead' THEN 3 WHEN 'EX' THEN 4 WHEN 'executive' THEN 4 END AS INTEGER) AS experience_encoded,
  job_title, company_location, company_size, employee_residence, education_required, industry,
  coalesce(salary_currency, 'USD') AS salary_currency,
  CAST(coalesce(employment_type IN ('FT', 'full_time'), false) AS INTEGER) AS emp_full_time,
  CAST(coalesce(employment_type IN ('PT', 'part_time'), false) AS INTEGER) AS emp_part_time,
  CAST(coalesce(employment_type IN ('FL', 'freelance'), false) AS INTEGER) AS emp_freelance,
  CAST(coalesce(remote_ratio = 0, false) AS INTEGER) AS remote_onsite,
  CAST(coalesce(remote_ratio = 100, false) AS INTEGER) AS remote_remote FROM f"""


def request_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.with_defaults(score_requests(spark, data_dir)).select("request_id", RQ.fingerprint().alias("fingerprint"))


def parse_audit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _ = A.parse_audit_features(read_table(spark, data_dir, "prediction_audit"))
    return parsed


def audit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    _, bad = A.parse_audit_features(read_table(spark, data_dir, "prediction_audit"))
    return bad


def _splits(spark, data_dir):
    fs = read_table(spark, data_dir, "feature_splits")
    cols = spec.MODEL_FEATURES + [spec.TARGET]
    return (fs.where(F.col("split") == "train").select(*cols), fs.where(F.col("split") == "test").select(*cols))


def validate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _splits(spark, data_dir)
    return V.split_checks(train, test)


def validate_splits_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _splits(spark, data_dir)
    return V.split_checks(train, test, extended=True)
