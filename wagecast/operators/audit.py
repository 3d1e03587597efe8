"""The prediction audit log: JSON request text to typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = ["job_title", "experience_level", "employment_type", "company_location", "industry"]
INT_FIELDS = ["years_experience", "remote_ratio", "days_open"]
DOUBLE_FIELDS = ["benefits_score"]

# Every field is read as text first: a number token keeps its digits, a string its decoded text,
# an array its JSON text. Typed values are then cast from that text.
_SCHEMA = "struct<" + ",".join(f"`{f}`:string" for f in TEXT_FIELDS + INT_FIELDS + DOUBLE_FIELDS + ["required_skills"]) + ">"


def parse_audit_features(audit: DataFrame, text: str = "input_features"):
    """(parsed, quarantine): typed request fields per row whose text is a JSON object, and the rest.

    A row parses when its text is one complete JSON object; NULL, truncated or
    non-object text goes to the quarantine with its id and text.
    """
    # As the one element of an array, nothing may follow the object.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit("]"))) == 1
    is_object = F.json_object_keys(F.col(text)).isNotNull() & alone
    tagged = audit.withColumn("_ok", F.coalesce(is_object, F.lit(False)))
    good = tagged.where("_ok").withColumn("_j", F.from_json(F.col(text), _SCHEMA))
    skills = F.col("_j.required_skills")
    # The text of an array may also come from a string that looks like one.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col(text)), "$.required_skills", "variant"))
    parsed = good.select(
        "id",
        *[F.col(f"_j.{f}").alias(f) for f in TEXT_FIELDS],
        *[_to_long(F.col(f"_j.{f}")).alias(f) for f in INT_FIELDS],
        *[F.col(f"_j.{f}").try_cast("double").alias(f) for f in DOUBLE_FIELDS],
        F.when(kind.startswith("ARRAY"), F.json_array_length(skills)).cast("int").alias("num_skills"),
        "predicted_salary", "model_version", (F.col("from_cache") == 1).alias("from_cache"), "prediction_timestamp")
    quarantine = tagged.where(~F.col("_ok")).select("id", F.col(text).alias("input_features"))
    return parsed, quarantine


def _to_long(c):
    """Whole numbers written as integers, decimals or text; anything else is NULL."""
    d = c.try_cast("double")
    return F.when(d.isNotNull() & (d == F.floor(d)), c.try_cast("decimal(38,10)").try_cast("bigint"))
