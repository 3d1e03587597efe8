"""Exploratory and profiling queries over the landed postings.

Each function takes (spark, data_dir); the SQL constants restate the result in
DuckDB over the same tables for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast import spec
from wagecast.functions import columns as C
from wagecast.operators import exploration as X
from wagecast.operators import profiling as P
from wagecast.operators.cleaning import clean_postings
from wagecast.sources.tables import read_table

# White space as Python's str.strip() removes it, for the DuckDB restatements.
_WS = r"[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]"
_TITLE_SQL = f"regexp_replace(lower(job_title), '^{_WS}+|{_WS}+$', '', 'g')"
_LEVEL_SQL = ("CASE experience_level WHEN 'EN' THEN 'entry_level' WHEN 'MI' THEN 'mid_level' "
              "WHEN 'SE' THEN 'senior' WHEN 'EX' THEN 'executive' END")
_EMP_SQL = ("CASE employment_type WHEN 'FT' THEN 'full_time' WHEN 'PT' THEN 'part_time' "
            "WHEN 'CT' THEN 'contract' WHEN 'FL' THEN 'freelance' END")
EXCLUDED_LOCATION = "Israel"


def _postings(spark, data_dir, columns=None):
    return read_table(spark, data_dir, "job_postings", columns)


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_overview(_postings(spark, data_dir), spec.POSTING_COLUMNS)


COLUMN_OVERVIEW_SQL = "WITH t AS (SELECT count(*) AS n, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c == 'benefits_score' else ''}) AS m_{c}"
    for c in spec.POSTING_COLUMNS) + " FROM job_postings)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, n AS n_rows, m_{c} AS null_count, 100.0 * m_{c} / n AS null_percent FROM t"
    for c, t in zip(spec.POSTING_COLUMNS, [
        "string", "string", "bigint", "string", "string", "string", "string", "string", "string", "bigint",
        "string", "string", "bigint", "string", "string", "string", "bigint", "double", "string", "string", "timestamp"]))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(_postings(spark, data_dir), spec.POSTING_NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std,
  min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM job_postings WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"""
    for c in spec.POSTING_NUMERIC_COLUMNS)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_row_count(_postings(spark, data_dir), spec.POSTING_COLUMNS)


DUPLICATE_ROW_COUNT_SQL = f"""SELECT sum(c) AS n_rows, count(*) AS n_distinct_rows, sum(c) - count(*) AS duplicate_rows
FROM (SELECT count(*) AS c FROM job_postings GROUP BY {', '.join(spec.POSTING_COLUMNS)})"""


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_report(_postings(spark, data_dir), spec.POSTING_TEXT_COLUMNS)


PROFILE_REPORT_SQL = "WITH v AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM job_postings" for c in spec.POSTING_TEXT_COLUMNS) + """),
c AS (SELECT column_name, value, count(*) AS k FROM v GROUP BY ALL),
t AS (SELECT column_name, value, k, row_number() OVER (PARTITION BY column_name ORDER BY k DESC, value) AS r FROM c WHERE value IS NOT NULL)
SELECT c.column_name, sum(c.k) AS n_rows, coalesce(sum(c.k) FILTER (WHERE c.value IS NULL), 0) AS null_count,
  count(c.value) AS n_distinct, any_value(t.value) AS top_value, any_value(t.k) AS top_count
FROM c LEFT JOIN (SELECT * FROM t WHERE r = 1) t USING (column_name) GROUP BY c.column_name"""


DISTINCT_COLUMNS = ["job_title", "salary_currency", "experience_level", "employment_type", "company_location", "remote_ratio"]


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_values(_postings(spark, data_dir), DISTINCT_COLUMNS)


DISTINCT_VALUES_SQL = "\nUNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM job_postings WHERE {c} IS NOT NULL"
    for c in DISTINCT_COLUMNS)

VALUE_COUNT_COLUMNS = ["company_location", "job_title", "experience_level", "employment_type", "remote_ratio"]


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(_postings(spark, data_dir), VALUE_COUNT_COLUMNS)


VALUE_COUNTS_SQL = "WITH v AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM job_postings WHERE {c} IS NOT NULL"
    for c in VALUE_COUNT_COLUMNS) + """)
SELECT column_name, value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share
FROM (SELECT column_name, value, count(*) AS n_rows FROM v GROUP BY ALL)"""


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    salary = F.col(spec.TARGET).cast("double")
    return P.histogram(_postings(spark, data_dir, [spec.TARGET]),
                       {"salary_usd": salary, "log_salary": F.log1p(salary)}, n_bins=50)


SALARY_HISTOGRAM_SQL = """WITH v AS (SELECT 'salary_usd' AS measure, CAST(salary_usd AS DOUBLE) AS x FROM job_postings WHERE salary_usd IS NOT NULL
  UNION ALL SELECT 'log_salary', ln(1 + salary_usd) FROM job_postings WHERE salary_usd IS NOT NULL),
b AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM v GROUP BY measure),
c AS (SELECT measure, CAST(least(floor((x - lo) / ((hi - lo) / 50)), 49) AS INTEGER) AS bin, count(*) AS n FROM v JOIN b USING (measure) GROUP BY ALL),
g AS (SELECT measure, lo, hi, CAST(range AS INTEGER) AS bin FROM b, range(50))
SELECT g.measure, g.bin, lo + g.bin * (hi - lo) / 50 AS lower, lo + (g.bin + 1) * (hi - lo) / 50 AS upper, coalesce(n, 0) AS count
FROM g LEFT JOIN c USING (measure, bin)"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(_postings(spark, data_dir, spec.POSTING_NUMERIC_COLUMNS), spec.POSTING_NUMERIC_COLUMNS)


CORRELATION_MATRIX_SQL = "WITH d AS (SELECT " + ", ".join(
    f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS {c}" for c in spec.POSTING_NUMERIC_COLUMNS
) + " FROM job_postings)\n" + "\nUNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n_pairs,
  CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2
        AND stddev_samp(CASE WHEN {y} IS NOT NULL THEN {x} END) > 0 AND stddev_samp(CASE WHEN {x} IS NOT NULL THEN {y} END) > 0
       THEN {'1.0' if x == y else f'corr({x}, {y})'} END AS corr FROM d"""
    for x in spec.POSTING_NUMERIC_COLUMNS for y in spec.POSTING_NUMERIC_COLUMNS)


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    salary = F.col(spec.TARGET).cast("double")
    return P.iqr_outlier_report(_postings(spark, data_dir, [spec.TARGET]),
                                {"salary_usd": salary, "log_salary": F.log1p(salary)},
                                {"salary_usd": lambda c: c, "log_salary": F.expm1})


IQR_OUTLIER_REPORT_SQL = """WITH v AS (SELECT 'salary_usd' AS measure, CAST(salary_usd AS DOUBLE) AS x FROM job_postings
  UNION ALL SELECT 'log_salary', ln(1 + salary_usd) FROM job_postings),
q AS (SELECT measure, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY measure),
f AS (SELECT measure, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.measure, q1, q3, lower, upper,
  CASE WHEN f.measure = 'salary_usd' THEN lower ELSE exp(lower) - 1 END AS lower_usd,
  CASE WHEN f.measure = 'salary_usd' THEN upper ELSE exp(upper) - 1 END AS upper_usd,
  count(*) FILTER (WHERE x < lower OR x > upper) AS outliers,
  100.0 * count(*) FILTER (WHERE x < lower OR x > upper) / count(*) AS outlier_percent
FROM f JOIN v USING (measure) GROUP BY ALL"""


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _postings(spark, data_dir, [spec.TARGET, "experience_level"]).select(
        C.decode("experience_level", spec.EXPERIENCE_LABELS).alias("experience_level_text"), spec.TARGET)
    return P.box_summary(df, "experience_level_text", spec.TARGET)


DISTRIBUTION_SUMMARY_SQL = f"""WITH v AS (SELECT {_LEVEL_SQL} AS g, CAST(salary_usd AS DOUBLE) AS x FROM job_postings WHERE salary_usd IS NOT NULL),
s AS (SELECT g, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, quantile_cont(x, 0.25) AS q1,
  quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v WHERE g IS NOT NULL GROUP BY g)
SELECT s.g AS experience_level_text, n, mean, std, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM s JOIN v USING (g) GROUP BY ALL"""


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_quantiles(_postings(spark, data_dir, [spec.TARGET]), spec.TARGET, DECILES, rank_error=0.001)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct(_postings(spark, data_dir, spec.POSTING_TEXT_COLUMNS), spec.POSTING_TEXT_COLUMNS, rsd=0.01)


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.salary_by_experience(_postings(spark, data_dir, [spec.TARGET, "experience_level", "employment_type"]))


SALARY_BY_EXPERIENCE_SQL = f"""SELECT {_LEVEL_SQL} AS experience_level_text, count(*) AS n_rows,
  avg(salary_usd) AS mean_salary, median(CAST(salary_usd AS DOUBLE)) AS median_salary
FROM job_postings WHERE salary_usd IS NOT NULL AND experience_level IS NOT NULL AND employment_type IS NOT NULL
  AND {_LEVEL_SQL} IS NOT NULL GROUP BY 1"""


def salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    df = X.exclude_value(_postings(spark, data_dir, ["company_location", spec.TARGET]), "company_location", EXCLUDED_LOCATION)
    return X.salary_by(df, "company_location", with_rows=True)


SALARY_BY_LOCATION_SQL = f"""SELECT company_location, count(*) AS n_rows, count(salary_usd) AS n_salaries, avg(salary_usd) AS mean_salary
FROM job_postings WHERE company_location IS NOT NULL AND company_location <> '{EXCLUDED_LOCATION}' GROUP BY 1"""


def salary_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _postings(spark, data_dir, ["employment_type", spec.TARGET])
    return X.salary_by(df, ("employment_type_text", C.decode("employment_type", spec.EMPLOYMENT_LABELS)))


SALARY_BY_EMPLOYMENT_SQL = f"""SELECT {_EMP_SQL} AS employment_type_text, count(salary_usd) AS n_salaries, avg(salary_usd) AS mean_salary
FROM job_postings WHERE {_EMP_SQL} IS NOT NULL GROUP BY 1"""


def salary_by_same_country(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _postings(spark, data_dir, ["company_location", "employee_residence", spec.TARGET])
    label = F.when(F.col("company_location") == C.strip_white("employee_residence"), "Same Country").otherwise("Different Country")
    return X.salary_by(df, ("label", label))


SALARY_BY_SAME_COUNTRY_SQL = f"""SELECT CASE WHEN company_location = regexp_replace(employee_residence, '^{_WS}+|{_WS}+$', '', 'g')
  THEN 'Same Country' ELSE 'Different Country' END AS label, count(salary_usd) AS n_salaries, avg(salary_usd) AS mean_salary
FROM job_postings GROUP BY 1"""


def salary_by_skill_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.salary_by_skill_count(_postings(spark, data_dir, ["experience_level", "required_skills", spec.TARGET]))


SALARY_BY_SKILL_COUNT_SQL = f"""SELECT {_LEVEL_SQL} AS experience_level_text, CAST(len(string_split(lower(required_skills), ', ')) AS INTEGER) AS num_skills,
  count(*) AS n_rows, avg(salary_usd) AS mean_salary, min(salary_usd) AS min_salary, max(salary_usd) AS max_salary
FROM job_postings WHERE salary_usd IS NOT NULL AND required_skills IS NOT NULL AND {_LEVEL_SQL} IS NOT NULL GROUP BY 1, 2"""


def top_locations_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = X.exclude_value(_postings(spark, data_dir, ["company_location", spec.TARGET]), "company_location", EXCLUDED_LOCATION)
    return X.top_by_mean(df, "company_location")


TOP_LOCATIONS_BY_SALARY_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY avg(salary_usd) DESC, company_location) AS INTEGER) AS rank,
  company_location, avg(salary_usd) AS mean_salary FROM job_postings
WHERE company_location IS NOT NULL AND company_location <> '{EXCLUDED_LOCATION}' AND salary_usd IS NOT NULL
GROUP BY company_location ORDER BY rank LIMIT 10"""


def top_industries_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.top_by_mean(_postings(spark, data_dir, ["industry", spec.TARGET]), "industry")


TOP_INDUSTRIES_BY_SALARY_SQL = """SELECT CAST(row_number() OVER (ORDER BY avg(salary_usd) DESC, industry) AS INTEGER) AS rank,
  industry, avg(salary_usd) AS mean_salary FROM job_postings WHERE industry IS NOT NULL AND salary_usd IS NOT NULL
GROUP BY industry ORDER BY rank LIMIT 10"""


def top_titles_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.top_by_mean(_postings(spark, data_dir, ["job_title", spec.TARGET]), ("job_title", C.normalize_title("job_title")))


TOP_TITLES_BY_SALARY_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY avg(salary_usd) DESC, t) AS INTEGER) AS rank,
  t AS job_title, avg(salary_usd) AS mean_salary
FROM (SELECT {_TITLE_SQL} AS t, salary_usd FROM job_postings WHERE job_title IS NOT NULL AND salary_usd IS NOT NULL)
GROUP BY t ORDER BY rank LIMIT 10"""


def top_values_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _postings(spark, data_dir, ["job_title", "company_location"])
    return X.top_by_count(df, ("job_title", C.normalize_title("job_title"))).unionByName(
        X.top_by_count(df, "company_location"))


TOP_VALUES_BY_COUNT_SQL = f"""WITH v AS (SELECT 'job_title' AS column_name, {_TITLE_SQL} AS value FROM job_postings
  UNION ALL SELECT 'company_location', company_location FROM job_postings),
c AS (SELECT column_name, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) AS INTEGER) AS rank, value, n_rows FROM c)
SELECT * FROM r WHERE rank <= 10"""


def notebook_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.notebook_columns(_postings(spark, data_dir))


NOTEBOOK_COLUMNS_SQL = f"""SELECT job_id, batch_id, {_TITLE_SQL} AS title_norm,
  regexp_replace(employee_residence, '^{_WS}+|{_WS}+$', '', 'g') AS residence_norm,
  ln(1 + salary_usd) AS log_salary,
  CASE WHEN years_experience + 1 <> 0 THEN salary_usd / (years_experience + 1) END AS salary_per_year_exp,
  {_LEVEL_SQL} AS experience_level_text, {_EMP_SQL} AS employment_type_text,
  CASE remote_ratio WHEN 0 THEN 'onsite' WHEN 50 THEN 'hybrid' WHEN 100 THEN 'remote' END AS remote_type,
  CASE WHEN company_location = regexp_replace(employee_residence, '^{_WS}+|{_WS}+$', '', 'g') THEN 'Same Country' ELSE 'Different Country' END AS same_country_text,
  string_split(lower(required_skills), ', ') AS skills_list,
  CAST(len(string_split(lower(required_skills), ', ')) AS INTEGER) AS n_skill_items
FROM job_postings"""


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _postings(spark, data_dir, ["job_id", "batch_id", "employment_type", "remote_ratio"])
    return X.one_hot_drop_first(df, {"emp": ("employment_type", spec.EMPLOYMENT_LABELS),
                                     "remote": ("remote_ratio", spec.REMOTE_LABELS)})


ONE_HOT_DROP_FIRST_SQL = """SELECT job_id, batch_id, coalesce(employment_type = 'FL', false) AS emp_freelance,
  coalesce(employment_type = 'FT', false) AS emp_full_time, coalesce(employment_type = 'PT', false) AS emp_part_time,
  coalesce(remote_ratio = 0, false) AS remote_onsite, coalesce(remote_ratio = 100, false) AS remote_remote FROM job_postings"""


def invalid_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _postings(spark, data_dir, ["job_id", "batch_id", "posting_date", "application_deadline"])
    return X.invalid_date_ranges(df)


INVALID_DATE_RANGES_SQL = """SELECT job_id, batch_id, posting_date, application_deadline FROM job_postings
WHERE regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(application_deadline, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(posting_date, '%Y-%m-%d') IS NOT NULL AND try_strptime(application_deadline, '%Y-%m-%d') IS NOT NULL
  AND try_strptime(posting_date, '%Y-%m-%d') >= try_strptime(application_deadline, '%Y-%m-%d')"""


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    splits = read_table(spark, data_dir, "feature_splits", ["split", spec.TARGET])
    return splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(spec.MODEL_FEATURES)).alias("n_features"),
        F.avg(F.col(spec.TARGET).cast("double")).alias("target_mean"),
        F.stddev_samp(F.col(spec.TARGET).cast("double")).alias("target_std"))


TARGET_SUMMARY_SQL = """SELECT split, count(*) AS n_rows, CAST(21 AS INTEGER) AS n_features, avg(salary_usd) AS target_mean,
  stddev_samp(salary_usd) AS target_std FROM feature_splits GROUP BY split"""


def skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which skills pay: salaries of the cleaned postings by skill, beside those of the same experience levels."""
    return X.skill_premium(clean_postings(_postings(spark, data_dir)))


SKILL_PREMIUM_SQL = f"""WITH first AS (SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ingested_at, batch_id) = 1),
c AS (SELECT *, avg(salary_usd) OVER (PARTITION BY experience_level) AS expected FROM first
  WHERE salary_usd IS NOT NULL AND experience_level IS NOT NULL AND employment_type IS NOT NULL),
s AS (SELECT DISTINCT job_id, salary_usd, expected, unnest(list_transform(string_split(required_skills, ','),
  lambda x: lower(regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')))) AS skill FROM c)
SELECT skill, count(*) AS n_postings, avg(salary_usd) AS mean_salary, avg(expected) AS expected_salary,
  avg(salary_usd) / nullif(avg(expected), 0) AS premium FROM s WHERE skill <> '' GROUP BY skill"""
