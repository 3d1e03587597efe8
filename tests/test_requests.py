"""Request fingerprints, prediction reuse and audit parsing against brute force."""

import json
import math
import os

import pandas as pd
import pytest

from wagecast.plans import preparation as PR


def _requests(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "score_requests.parquet")).drop_duplicates("request_id")


def _payload(r):
    vals = []
    for f in ["job_title", "experience_level", "employment_type", "company_location", "employee_residence",
              "company_size", "education_required", "industry"]:
        vals.append(None if pd.isna(r[f]) else r[f])
    vals.append("USD" if pd.isna(r["salary_currency"]) else r["salary_currency"])
    for f in ["years_experience", "remote_ratio", "benefits_score", "days_open"]:
        vals.append(None if pd.isna(r[f]) else float(r[f]))
    skills = r["required_skills"]
    vals.append(tuple() if skills is None else tuple(skills))
    vals += [None if pd.isna(r[f]) else r[f] for f in ["posting_date", "application_deadline"]]
    return tuple(vals)


def test_fingerprint_equal_exactly_when_payload_equal(spark, odd):
    fp = {r.request_id: r.fingerprint for r in PR.request_fingerprint(spark, odd).collect()}
    req = _requests(odd)
    by_payload = {}
    for _, r in req.iterrows():
        by_payload.setdefault(_payload(r), set()).add(fp[int(r["request_id"])])
    assert all(len(v) == 1 for v in by_payload.values())
    assert len(set(fp.values())) == len(by_payload)


def _valid(r):
    req = ["years_experience", "remote_ratio", "benefits_score", "experience_level", "employment_type", "job_title",
           "company_location", "employee_residence", "company_size", "education_required", "industry"]
    if any(pd.isna(r[f]) for f in req):
        return False
    if not (0 <= r["years_experience"] <= 50 and 0 <= r["remote_ratio"] <= 100 and 0 <= r["benefits_score"] <= 10):
        return False
    if not pd.isna(r["days_open"]) and not (0 <= r["days_open"] <= 3650):
        return False
    if r["experience_level"] not in ("EN", "MI", "SE", "EX", "entry_level", "mid_level", "senior", "lead", "executive"):
        return False
    if pd.isna(r["days_open"]):
        try:
            import datetime as dt
            a = dt.date.fromisoformat(r["posting_date"]) if len(str(r["posting_date"])) == 10 else None
            b = dt.date.fromisoformat(r["application_deadline"]) if len(str(r["application_deadline"])) == 10 else None
        except (TypeError, ValueError):
            return False
        if a is None or b is None or b < a:
            return False
    return True


def test_validation_agrees_with_brute_force(spark, odd):
    got = {r.request_id: r.accepted for r in PR.validate_requests(spark, odd).collect()}
    req = _requests(odd)
    want = {int(r["request_id"]): _valid(r) for _, r in req.iterrows()}
    assert got == want


def test_audit_parsing_matches_json_module(spark, odd):
    parsed = {r.id: r for r in PR.parse_audit_features(spark, odd).collect()}
    bad = {r.id for r in PR.audit_quarantine(spark, odd).collect()}
    audit = pd.read_parquet(os.path.join(odd, "prediction_audit.parquet"))
    for _, row in audit.iterrows():
        text = row["input_features"]
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        rid = int(row["id"])
        if not isinstance(obj, dict):
            assert rid in bad and rid not in parsed
            continue
        got = parsed[rid]
        for f in ["job_title", "experience_level", "employment_type", "company_location", "industry"]:
            v = obj.get(f)
            assert getattr(got, f) == (v if isinstance(v, str) or v is None else getattr(got, f)), (rid, f)
        v = obj.get("years_experience")
        if isinstance(v, bool) or v is None:
            pass
        elif isinstance(v, (int, float)) and float(v).is_integer():
            assert got.years_experience == int(v)
        b = obj.get("benefits_score")
        if isinstance(b, (int, float)) and not isinstance(b, bool):
            assert math.isclose(got.benefits_score, float(b))
        skills = obj.get("required_skills")
        assert got.num_skills == (len(skills) if isinstance(skills, list) else None)


def test_offending_samples_are_offending_and_bounded(spark, odd):
    report = {(r.check_name, r.column_name): r for r in PR.validation_suite(spark, odd).collect()}
    samples = {(r.check_name, r.column_name): r.sample_values for r in PR.validation_samples(spark, odd).collect()}
    for key, values in samples.items():
        expected = report[key].unexpected_count
        assert len(values) == min(20, expected) or key[0] == "unique", (key, len(values), expected)
        assert 0 < len(values) <= 20
    levels = samples.get(("in_set", "experience_level"), [])
    assert levels and all(v not in ("EN", "MI", "SE", "EX") for v in levels)
    for key, r in report.items():
        if r.column_name is not None and r.unexpected_count:
            assert key in samples, key
