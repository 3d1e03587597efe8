"""Exploratory salary reports: salary by group, rankings and the notebook's derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagecast import spec
from wagecast.functions import columns as C
from wagecast.operators.ranking import join_small, quantiles_wide


def drop_critical_nulls(df: DataFrame, columns=None) -> DataFrame:
    return df.dropna(subset=list(columns or spec.CRITICAL_COLUMNS))


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Remove rows equal to ``value``; NULL rows stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def salary_by_experience(df: DataFrame, target: str = spec.TARGET) -> DataFrame:
    """Mean and exact median salary per experience label."""
    rows = drop_critical_nulls(df).select(
        C.decode("experience_level", spec.EXPERIENCE_LABELS).alias("experience_level_text"),
        F.col(target).cast("double").alias("value")).where(F.col("experience_level_text").isNotNull())
    stats = rows.groupBy("experience_level_text").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("value").alias("mean_salary"))
    counts = rows.groupBy("experience_level_text", "value").agg(F.count(F.lit(1)).alias("_w"))
    med = quantiles_wide(counts, [0.5], ["median_salary"], ["experience_level_text"])
    return stats.join(med, "experience_level_text").select("experience_level_text", "n_rows", "mean_salary", "median_salary")


def salary_by(df: DataFrame, key, target: str = spec.TARGET, with_rows: bool = False) -> DataFrame:
    """Non-NULL salary count and mean salary per non-NULL ``key`` (a column name or (name, Column))."""
    name, expr = (key, F.col(key)) if isinstance(key, str) else key
    keyed = df.select(expr.alias(name), F.col(target)).where(F.col(name).isNotNull())
    aggs = ([F.count(F.lit(1)).alias("n_rows")] if with_rows else []) + [
        F.count(target).alias("n_salaries"), F.avg(F.col(target).cast("double")).alias("mean_salary")]
    return keyed.groupBy(name).agg(*aggs)


def top_by_mean(df: DataFrame, key, target: str = spec.TARGET, k: int = 10) -> DataFrame:
    """The ``k`` keys of highest mean salary; ties by key ascending; rank 1 is the highest."""
    name = key if isinstance(key, str) else key[0]
    means = salary_by(df.where(F.col(target).isNotNull()), key, target).select(name, "mean_salary")
    top = means.orderBy(F.desc("mean_salary"), F.asc(name)).limit(k)
    w = Window.orderBy(F.desc("mean_salary"), F.asc(name))
    return top.select(F.row_number().over(w).alias("rank"), name, "mean_salary")


def top_by_count(df: DataFrame, key, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values; ties by value ascending."""
    name, expr = (key, F.col(key)) if isinstance(key, str) else key
    counts = df.select(expr.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc("value")).limit(k)
    w = Window.orderBy(F.desc("n_rows"), F.asc("value"))
    return top.select(F.lit(name).alias("column_name"), F.row_number().over(w).alias("rank"), "value", "n_rows")


def salary_by_skill_count(df: DataFrame, target: str = spec.TARGET) -> DataFrame:
    rows = df.where(F.col(target).isNotNull() & F.col("required_skills").isNotNull()).select(
        C.decode("experience_level", spec.EXPERIENCE_LABELS).alias("experience_level_text"),
        F.size(C.split_skills("required_skills")).cast("int").alias("num_skills"), F.col(target))
    return rows.where(F.col("experience_level_text").isNotNull()).groupBy("experience_level_text", "num_skills").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col(target).cast("double")).alias("mean_salary"),
        F.min(target).alias("min_salary"), F.max(target).alias("max_salary"))


def notebook_columns(df: DataFrame, target: str = spec.TARGET) -> DataFrame:
    """The exploratory notebook's normalised, derived and decoded columns per posting row."""
    residence = C.strip_white("employee_residence")
    salary = F.col(target).cast("double")
    divisor = F.col("years_experience") + 1
    skills = F.when(F.col("required_skills").isNotNull(), C.split_skills("required_skills"))
    return df.select(
        "job_id", "batch_id",
        C.normalize_title("job_title").alias("title_norm"),
        residence.alias("residence_norm"),
        F.log1p(salary).alias("log_salary"),
        F.try_divide(salary, divisor.cast("double")).alias("salary_per_year_exp"),
        C.decode("experience_level", spec.EXPERIENCE_LABELS).alias("experience_level_text"),
        C.decode("employment_type", spec.EMPLOYMENT_LABELS).alias("employment_type_text"),
        C.decode("remote_ratio", spec.REMOTE_LABELS).alias("remote_type"),
        F.when(F.col("company_location") == residence, "Same Country").otherwise("Different Country").alias("same_country_text"),
        skills.alias("skills_list"),
        F.size(skills).cast("int").alias("n_skill_items"),
    ).withColumn("salary_per_year_exp", F.when(F.col("salary_per_year_exp").isNotNull() & ~F.isnan("salary_per_year_exp"),
                                                F.col("salary_per_year_exp")))


def one_hot_drop_first(df: DataFrame, labelled: dict, keep=("job_id", "batch_id")) -> DataFrame:
    """One boolean column per observed label except the alphabetically first one per source column.

    ``labelled`` maps a prefix to (source column, code -> label map). Vocabularies
    come from the labels actually present (bounded by the code maps).
    """
    labels = {prefix: C.decode(src, mapping) for prefix, (src, mapping) in labelled.items()}
    seen = df.select(*[F.collect_set(expr).alias(p) for p, expr in labels.items()]).first()
    outs = [F.col(c) for c in keep]
    for prefix, expr in labels.items():
        vocab = sorted(seen[prefix] or [])
        for label in vocab[1:]:
            outs.append(F.coalesce(expr == F.lit(label), F.lit(False)).alias(f"{prefix}_{label}"))
    return df.select(*outs)


def invalid_date_ranges(df: DataFrame, posting="posting_date", deadline="application_deadline") -> DataFrame:
    """Rows whose posting date is on or after the deadline, both valid ISO dates."""
    return df.where(C.days_between(posting, deadline) <= 0)


def preview(df: DataFrame, key, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key``: a stable head() for a table without row order."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys).limit(n)


def skill_premium(postings: DataFrame) -> DataFrame:
    """Per skill: postings that list it, their mean salary, and how that compares with others of their level.

    ``expected_salary`` is what these postings would pay on average if each paid
    the mean of its experience level; ``premium`` is the ratio to it. Skills are
    compared without outer white space and in lower case, once per posting.
    """
    level, salary = "experience_level", F.col(spec.TARGET)
    levels = postings.groupBy(level).agg(F.avg(salary).alias("level_mean"))
    items = F.transform(F.split("required_skills", ","), lambda item: F.lower(C.strip_white(item)))
    skills = F.explode(F.array_distinct(F.filter(items, lambda item: item != ""))).alias("skill")
    counts = postings.select(level, salary.alias("salary"), skills).groupBy("skill", level).agg(
        F.count(F.lit(1)).alias("n"), F.sum("salary").alias("total"))
    per = join_small(counts, levels, level).groupBy("skill").agg(
        F.sum("n").alias("n_postings"), (F.sum("total") / F.sum("n")).alias("mean_salary"),
        (F.sum(F.col("n") * F.col("level_mean")) / F.sum("n")).alias("expected_salary"))
    return per.withColumn("premium", F.try_divide("mean_salary", "expected_salary"))
