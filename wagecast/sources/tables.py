"""Table access by name.

Every table is one Parquet dataset (a file or a folder of files) under a data
folder. Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wagecast.operators.cleaning import standardize_columns
from wagecast.operators.ranking import join_small


# Texts that stand for a missing value in landed CSV files.
MISSING_TEXTS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names, local or remote."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """The file or folder ``name``.parquet in ``data_dir`` or, where there is none, the folder ``name``."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return path if path_exists(spark, path) else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; ``columns`` projects and checks presence."""
    df = spark.read.parquet(table_path(spark, data_dir, name))
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*columns)
    return df


DAY = "log_date"


def stored_days(spark: SparkSession, path: str) -> list[dt.date]:
    """The days for which a log folder has a ``log_date=...`` folder, ascending; none if it isn't kept by day."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(target):
        return []
    names = [status.getPath().getName() for status in files.listStatus(target)]
    return sorted(dt.date.fromisoformat(day) for day in (name.removeprefix(f"{DAY}=") for name in names if name.startswith(f"{DAY}="))
                  if day[:1].isdigit())


def read_log_folder(spark: SparkSession, path: str, last_days: int | None = None) -> DataFrame:
    """Read one Parquet file or every Parquet file of a folder, aligning columns by name.

    Files written by older writers may lack newer columns; those read as NULL.
    Of a log kept by day, ``last_days`` reads only the newest day and so many
    before it; other folders aren't even listed. Raises FileNotFoundError when the
    path holds no Parquet file; a log that is there but can't be read raises
    Spark's own error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no Parquet log found at {path}")
    reader = spark.read.options(mergeSchema="true", pathGlobFilter="*.parquet")
    days = stored_days(spark, path)
    try:
        if not days:
            return reader.option("recursiveFileLookup", "true").parquet(path)
        if last_days is None:
            return reader.parquet(path)
        first = days[-1] - dt.timedelta(days=last_days)
        folders = [os.path.join(path, f"{DAY}={day}") for day in days if day >= first]
        return reader.option("basePath", path).parquet(*folders).where(F.col(DAY) >= F.lit(first))
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise FileNotFoundError(f"no Parquet log found at {path}") from exc


def store_by_day(log: DataFrame, path: str) -> list[dt.date | None]:
    """Bring the store at ``path`` up to date with ``log``, a folder per ``log_date``; returns the days written.

    Only days whose rows differ in number or content are written, each as a
    whole; other days stay as they are. So a log that has grown adds its new rows,
    and storing it again changes nothing. Rows without a day go to a folder of
    their own. A store holds one log.
    """
    spark = log.sparkSession
    columns = [c for c in log.columns if c != DAY]
    content = F.sum(F.xxhash64(*columns).cast("decimal(20, 0)"))
    digests = lambda rows: {tuple(r) for r in rows.groupBy(DAY).agg(F.count(F.lit(1)), content).collect()}
    known = digests(spark.read.schema(log.schema).parquet(path)) if path_exists(spark, path) else set()
    days = [day for day, *_ in digests(log) - known]
    if days:
        changed = F.col(DAY).isin([day for day in days if day]) | (F.col(DAY).isNull() & F.lit(None in days))
        (log.where(changed).hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY).parquet(path))
    return sorted(days, key=lambda day: day or dt.date.min)


POSTINGS_CSV_SCHEMA = (
    "job_id string, job_title string, salary_usd bigint, salary_currency string, experience_level string, "
    "employment_type string, company_location string, company_size string, employee_residence string, "
    "remote_ratio bigint, required_skills string, education_required string, years_experience bigint, "
    "industry string, posting_date string, application_deadline string, job_description_length bigint, "
    "benefits_score double, company_name string")


# Text is kept exactly (no white space trimmed, quotes escaped by doubling); as in any plain CSV an
# empty text and a missing value are both an empty field, and both read back as NULL.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Headed CSV copy of ``df`` that read_postings_csv reads back.

    With ``partition_by`` one folder per value, and rewriting a value replaces
    only that value's folder; without it the path must not exist yet.
    """
    if partition_by is None:
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        return
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
     .partitionBy(partition_by).csv(path))


# Column for the texts of a row that are no numbers but should be: from column name to text, NULL if there are none.
UNPARSED = "unparsed_numbers"


def read_postings_csv(spark: SparkSession, path: str, keep_unparsed: bool = False) -> DataFrame:
    """Read one landed posting CSV (header row, double-quote escaping, dates kept as text).

    Headings are tidied and columns found by name, in any order. Fields that
    are empty or hold one of ``MISSING_TEXTS`` become NULL, as do numbers that
    don't parse; ``keep_unparsed`` adds the column UNPARSED with their texts. Other
    text stays as it is. Fails on a missing path or when no data row is present.
    """
    return typed_postings(_landed(spark, path), keep_unparsed)


def _landed(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    if df.isEmpty():
        raise ValueError(f"no posting rows in {path}")
    return df


def read_loads_csv(spark: SparkSession, loads: Sequence[tuple[str, str]], load_column: str) -> list[DataFrame]:
    """Read many landed posting CSVs, given as (path, load), as ``read_postings_csv`` does; ``load_column`` tells their load.

    Files with the same headings are read together, so that plans don't grow with
    the number of files. Returns a table for each row of headings.
    """
    alike: dict[tuple[str, ...], list[tuple[str, str, list[str]]]] = {}
    for path, load in loads:
        df = _landed(spark, path)
        alike.setdefault(tuple(df.columns), []).append((path, load, df.inputFiles()))
    tables = []
    for headings, group in alike.items():
        schema = StructType([StructField(heading, StringType()) for heading in headings])
        rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(list(dict.fromkeys(path for path, _, _ in group)))
        files = spark.createDataFrame([(file, load) for _, load, files in group for file in files], f"_file string, {load_column} string")
        typed = typed_postings(rows, True, F.input_file_name().alias("_file"))
        tables.append(join_small(typed, files, "_file").drop("_file"))
    return tables


def typed_postings(landed: DataFrame, keep_unparsed: bool, *others: Column) -> DataFrame:
    """Rows of text as landed, with tidy headings and the types of postings, and ``others``; see ``read_postings_csv``."""
    df = standardize_columns(landed)
    types = dict(field.split(" ") for field in POSTINGS_CSV_SCHEMA.split(", "))
    given = {c: F.when(~F.col(c).isin(MISSING_TEXTS), F.col(c)) for c in df.columns}
    typed = [text.try_cast(types.get(c, "string")).alias(c) for c, text in given.items()]
    if keep_unparsed:
        texts = F.map_from_entries(F.array_compact(F.array(*[
            F.when(text.isNotNull() & text.try_cast(types[c]).isNull(), F.struct(F.lit(c), text))
            for c, text in given.items() if types.get(c, "string") != "string"]).cast("array<struct<key:string,value:string>>")))
        typed.append(F.when(F.size(texts) > 0, texts).alias(UNPARSED))
    return df.select(*typed, *others)


def aligned_union(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old rows aligned to the new columns (extra columns dropped, missing ones NULL), then the new rows."""
    return old.unionByName(new, allowMissingColumns=True).select(*new.columns)
