"""Column roles, code tables and thresholds of the salary model.

Every operator takes column names and thresholds as arguments; the values
here are the defaults that describe the job-postings data set.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 21 columns of a landed posting batch, in file order.
POSTING_COLUMNS = [
    "job_id", "job_title", "salary_usd", "salary_currency", "experience_level",
    "employment_type", "company_location", "company_size", "employee_residence",
    "remote_ratio", "required_skills", "education_required", "years_experience",
    "industry", "posting_date", "application_deadline", "job_description_length",
    "benefits_score", "company_name", "batch_id", "ingested_at",
]

# The 15 text columns of a posting.
POSTING_TEXT_COLUMNS = [
    "job_id", "job_title", "salary_currency", "experience_level", "employment_type",
    "company_location", "company_size", "employee_residence", "required_skills",
    "education_required", "industry", "posting_date", "application_deadline",
    "company_name", "batch_id",
]

# Numeric posting columns summarised by the profiling reports.
POSTING_NUMERIC_COLUMNS = [
    "salary_usd", "remote_ratio", "years_experience", "job_description_length", "benefits_score",
]

# Columns removed before feature engineering; job_id stays as the row key.
METADATA_COLUMNS = ["job_description_length", "batch_id", "company_name", "ingested_at"]

# A row without one of these cannot be used for training.
CRITICAL_COLUMNS = ["salary_usd", "experience_level", "employment_type"]

TARGET = "salary_usd"

# Model input roles. Output order: numeric, ordinal, categorical (as <name>_encoded), flags.
NUMERIC_FEATURES = [
    "years_experience", "remote_ratio", "benefits_score", "days_open", "num_skills",
    "same_country", "exp_x_skills", "benefits_x_exp",
]
ORDINAL_FEATURES = ["experience_encoded"]
CATEGORICAL_FEATURES = [
    "job_title", "company_location", "company_size", "employee_residence",
    "education_required", "industry", "salary_currency",
]
FLAG_FEATURES = ["emp_full_time", "emp_part_time", "emp_freelance", "remote_onsite", "remote_remote"]

# The 21 transformed features in training order.
MODEL_FEATURES = (
    NUMERIC_FEATURES + ORDINAL_FEATURES + [c + "_encoded" for c in CATEGORICAL_FEATURES] + FLAG_FEATURES
)

# Experience level (code or word) to its ordinal code.
EXPERIENCE_CODES = {
    "EN": 0, "entry_level": 0,
    "MI": 1, "mid_level": 1,
    "SE": 2, "senior": 2,
    "lead": 3,
    "EX": 4, "executive": 4,
}

# Display labels used by the exploratory reports.
EXPERIENCE_LABELS = {"EN": "entry_level", "MI": "mid_level", "SE": "senior", "EX": "executive"}
EMPLOYMENT_LABELS = {"FT": "full_time", "PT": "part_time", "CT": "contract", "FL": "freelance"}
REMOTE_LABELS = {0: "onsite", 50: "hybrid", 100: "remote"}
SAME_COUNTRY_LABELS = {1: "Same Country", 0: "Different Country"}

# Employment flags: flag name -> accepted codes and words.
EMPLOYMENT_FLAGS = {
    "emp_full_time": ["FT", "full_time"],
    "emp_part_time": ["PT", "part_time"],
    "emp_freelance": ["FL", "freelance"],
}

# Request fields in the order a request payload lists them.
REQUEST_TEXT_FIELDS = [
    "job_title", "experience_level", "employment_type", "company_location",
    "employee_residence", "company_size", "education_required", "industry", "salary_currency",
]
REQUEST_FIELDS = REQUEST_TEXT_FIELDS + [
    "years_experience", "remote_ratio", "benefits_score", "required_skills", "days_open",
    "posting_date", "application_deadline",
]
REQUEST_REQUIRED_FIELDS = [
    "years_experience", "remote_ratio", "benefits_score", "experience_level", "employment_type",
    "job_title", "company_location", "employee_residence", "company_size", "education_required",
    "industry",
]
DEFAULT_CURRENCY = "USD"


@dataclass(frozen=True)
class IngestionRules:
    """The 19 checks a landed batch must pass before it is loaded."""

    not_null: tuple = (
        "job_id", "job_title", "salary_usd", "experience_level", "employment_type",
        "company_location", "batch_id", "ingested_at",
    )
    in_set: tuple = (
        ("experience_level", ("EN", "MI", "SE", "EX")),
        ("employment_type", ("FT", "PT", "CT", "FL")),
        ("company_size", ("S", "M", "L")),
        ("remote_ratio", (0, 50, 100)),
    )
    between: tuple = (
        ("salary_usd", 5000, 1000000),
        ("years_experience", 0, 50),
        ("benefits_score", 0, 10),
        ("job_description_length", 10, 50000),
    )
    unique: tuple = ("job_id",)
    min_rows: int = 100
    max_rows: int = 500000
    columns: tuple = tuple(POSTING_COLUMNS)
    sample_size: int = 20


@dataclass(frozen=True)
class RequestRules:
    """Bounds a scoring request must respect."""

    required: tuple = tuple(REQUEST_REQUIRED_FIELDS)
    ranges: tuple = (
        ("years_experience", 0, 50),
        ("remote_ratio", 0, 100),
        ("benefits_score", 0, 10),
        ("days_open", 0, 3650),
    )
    levels: tuple = tuple(EXPERIENCE_CODES)


@dataclass(frozen=True)
class DriftSettings:
    """Drift-test choice and alert thresholds of the monitor."""

    window_days: int = 7
    distance_threshold: float = 0.1
    categorical_max_distinct: int = 5
    min_std: float = 0.001
    dataset_share: float = 0.5
    alert_share: float = 0.30
    alert_prediction_score: float = 0.15
    small_sample_rows: int = 1000
    exact_rows: int = 20_000
    p_value: float = 0.05


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings of the baseline salary regressor."""

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    subsample: float = 0.8
    colsample: float = 0.8
    min_child_weight: float = 1.0
    seed: int = 42
    max_bins: int = 64


@dataclass(frozen=True)
class AcceptanceRule:
    """A cross-validated baseline is kept when it reaches both bounds."""

    min_r2: float = 0.70
    max_rmse: float = 25000.0


@dataclass(frozen=True)
class SearchSpace:
    """Ranges of the hyper-parameter search."""

    n_trees: tuple = (80, 350)
    learning_rate: tuple = (0.01, 0.3)
    max_depth: tuple = (3, 10)
    min_child_weight: tuple = (0.5, 8.0)
    subsample: tuple = (0.6, 1.0)
    colsample: tuple = (0.6, 1.0)
    max_trials: int = 8
    timeout_seconds: float = 300.0
    n_folds: int = 3
    seed: int = 42


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the model's input columns."""

    numeric: list = field(default_factory=lambda: list(NUMERIC_FEATURES))
    ordinal: list = field(default_factory=lambda: list(ORDINAL_FEATURES))
    categorical: list = field(default_factory=lambda: list(CATEGORICAL_FEATURES))
    flags: list = field(default_factory=lambda: list(FLAG_FEATURES))
    target: str = TARGET

    @property
    def output_features(self) -> list:
        return self.numeric + self.ordinal + [c + "_encoded" for c in self.categorical] + self.flags
