"""From raw documents to training tokens: filter, deduplicate, decontaminate, tokenise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.llm import bpe, contamination, lines, simhash, toxicity
from wagecast.session import job_dir
from wagecast.sources.tables import read_table

MAX_TOXICITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below the limit, learned from the table of labels."""
    scored = toxicity.scored(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return scored.where(F.col("toxicity") < MAX_TOXICITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    kept = lines.deduplicate_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group whose SimHash fingerprints lie close together."""
    return simhash.deduplicate(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return contamination.decontaminate(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.tokenize(docs).select("doc_id", "n_tokens", "token_ids", "decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has written."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
