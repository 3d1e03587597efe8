"""Column -> Column helpers.

All of them compile to native Spark expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagecast import spec

__all__ = [
    "present", "nan_to_null", "parse_log_time", "parse_iso_date", "days_between",
    "days_open", "count_skills_text", "count_skills_array", "split_skills",
    "experience_code", "employment_flag", "remote_flag", "same_country", "interactions",
    "strip_white", "normalize_title", "decode", "try_number", "LOG_TIME_PATTERN",
]

# A prediction-log time: yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional 1-6 fraction digits.
LOG_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# White space as Unicode defines it, plus the ASCII separators Python also strips.
WHITE = r"[\s\x1c-\x1f]"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL so that every missing value has one representation."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def present(c) -> Column:
    """True when a numeric value is neither NULL nor NaN."""
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c)


def parse_log_time(c) -> Column:
    """Parse a logged UTC time; anything else becomes NULL (the row is then unusable)."""
    c = _c(c)
    text = F.concat(F.regexp_replace(c, "T", " "), F.lit("Z"))
    return F.when(c.rlike(LOG_TIME_PATTERN), text.try_cast("timestamp"))


def parse_iso_date(c) -> Column:
    """Strict yyyy-MM-dd; impossible dates such as 04-31 and other formats give NULL."""
    c = _c(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` when both are valid ISO dates."""
    return F.datediff(parse_iso_date(end), parse_iso_date(start))


def days_open(posting="posting_date", deadline="application_deadline") -> Column:
    """Days a posting stays open; a negative span is treated as unknown, 0 stays."""
    d = days_between(posting, deadline)
    return F.when(d >= 0, d)


def count_skills_text(c="required_skills") -> Column:
    """Comma-separated items that are not blank; NULL text has none; repeats count."""
    c = _c(c)
    items = F.filter(F.split(c, ","), lambda x: x.rlike(r"(?U)[^\s\x1c-\x1f]"))
    return F.coalesce(F.size(items), F.lit(0)).cast("int")


def count_skills_array(c="required_skills") -> Column:
    """Skill-list elements that are not blank; a NULL list has none."""
    c = _c(c)
    items = F.filter(c, lambda x: x.rlike(r"(?U)[^\s\x1c-\x1f]"))
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(items)).cast("int")


def split_skills(c="required_skills") -> Column:
    """Lower-cased skills split on ', ' with blank items kept (the notebook's reading)."""
    return F.split(F.lower(_c(c)), ", ")


def _case(c: Column, mapping: dict, otherwise=None) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == F.lit(key), F.lit(value)) if expr is None
                else expr.when(c == F.lit(key), F.lit(value)))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def experience_code(c="experience_level", codes=None) -> Column:
    """Ordinal code of an experience level, exact match; unknown gives NULL."""
    return _case(_c(c), codes or spec.EXPERIENCE_CODES).cast("int")


def employment_flag(values, c="employment_type") -> Column:
    """1 when the employment type is one of ``values``; anything else, NULL included, is 0."""
    return F.when(_c(c).isin(list(values)), 1).otherwise(0).cast("int")


def remote_flag(ratio: int, c="remote_ratio") -> Column:
    return F.when(_c(c) == ratio, 1).otherwise(0).cast("int")


def same_country(a="company_location", b="employee_residence") -> Column:
    """1 when both locations are equal; NULL on either side gives 0."""
    return F.when(_c(a) == _c(b), 1).otherwise(0).cast("int")


def interactions(years="years_experience", skills="num_skills", benefits="benefits_score"):
    """(years x skills, benefits x years); NULL or NaN inputs give NULL."""
    y, s, b = _c(years), _c(skills), nan_to_null(benefits)
    return (y * s), (b * y)


def strip_white(c) -> Column:
    """Remove leading and trailing white space, no-break space included."""
    return F.regexp_replace(_c(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def normalize_title(c="job_title") -> Column:
    return strip_white(F.lower(_c(c)))


def decode(c, mapping: dict) -> Column:
    """Map codes to labels; unmapped and NULL codes give NULL."""
    return _case(_c(c), mapping)


def try_number(c, to: str = "double") -> Column:
    """Text to number; text that is not a number gives NULL."""
    return _c(c).try_cast(to)
