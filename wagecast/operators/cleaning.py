"""Cleaning of landed postings and derivation of the model's engineered features."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecast import spec
from wagecast.functions import columns as C


def standardize_columns(df: DataFrame) -> DataFrame:
    """Column names stripped, lower-cased, each space turned into '_'."""
    return df.toDF(*[re.sub(" ", "_", c.strip().lower()) for c in df.columns])


def add_batch_metadata(df: DataFrame, batch_id: str | Column | None = None, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with its load's batch id and UTC load time; ``batch_id`` may be a column if there are several loads."""
    batch_id = str(uuid.uuid4()) if batch_id is None else batch_id
    ingested_at = ingested_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return df.withColumns({"batch_id": F.lit(batch_id), "ingested_at": F.lit(ingested_at).cast("timestamp")})


def deduplicate(df: DataFrame, key: str = "job_id", order=("ingested_at", "batch_id")) -> DataFrame:
    """One row per key: the row of the earliest load.

    A grouped ``min_by`` rather than a window: partial aggregation collapses a
    key's rows inside each task before the shuffle, so a key holding a large
    share of all rows never lands in one task whole.
    """
    others = [c for c in df.columns if c != key]
    kept = df.groupBy(key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return kept.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def drop_metadata_columns(df: DataFrame, columns=None) -> DataFrame:
    return df.drop(*(columns or spec.METADATA_COLUMNS))


def drop_critical_nulls(df: DataFrame, columns=None) -> DataFrame:
    return df.dropna(subset=list(columns or spec.CRITICAL_COLUMNS))


def clean_postings(df: DataFrame) -> DataFrame:
    """Deduplicate by job_id, drop load metadata, drop rows missing a critical field."""
    return drop_critical_nulls(drop_metadata_columns(deduplicate(df)))


def engineered_columns(df: DataFrame, skills_are_array: bool = False) -> dict:
    """The engineered feature expressions, by name, for postings or requests."""
    skills = (C.count_skills_array if skills_are_array else C.count_skills_text)("required_skills")
    cols = {
        "num_skills": skills,
        "experience_encoded": C.experience_code("experience_level"),
        **{name: C.employment_flag(codes) for name, codes in spec.EMPLOYMENT_FLAGS.items()},
        "remote_onsite": C.remote_flag(0),
        "remote_remote": C.remote_flag(100),
        "same_country": C.same_country(),
    }
    if "days_open" not in df.columns:
        cols = {"days_open": C.days_open().cast("int"), **cols}
    return cols


def engineer_features(df: DataFrame, skills_are_array: bool = False) -> DataFrame:
    """Add days_open, num_skills, the experience code, the five flags, same_country and interactions.

    Interactions are computed before any imputation, so a missing input gives NULL.
    """
    out = df.withColumns(engineered_columns(df, skills_are_array))
    exp_x_skills, benefits_x_exp = C.interactions()
    return out.withColumns({"exp_x_skills": exp_x_skills.cast("bigint"), "benefits_x_exp": benefits_x_exp.cast("double")})


ENGINEERED = ["days_open", "num_skills", "experience_encoded", "emp_full_time", "emp_part_time", "emp_freelance",
              "remote_onsite", "remote_remote", "same_country", "exp_x_skills", "benefits_x_exp"]
