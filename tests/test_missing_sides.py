"""Drift of columns that have no value on one side, and request texts that only look like JSON objects."""

import os

import pytest
from pyspark.sql import functions as F
from wagecast.operators.audit import parse_audit_features


def test_only_whole_objects_parse(spark):
    texts = ['{"required_skills": "[1,2]"}', '{"required_skills": [1, 2]} ', '{"a": 1} trailing', '{"a": 1}, {"b": 2}', "[1]", None]
    audit = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, input_features string").withColumns({
        "predicted_salary": F.lit(1.0), "model_version": F.lit("m"), "from_cache": F.lit(0), "prediction_timestamp": F.current_timestamp()})
    parsed, rest = parse_audit_features(audit)
    assert {r["id"]: r["num_skills"] for r in parsed.collect()} == {0: None, 1: 2}
    assert {r["id"] for r in rest.collect()} == {2, 3, 4, 5}
