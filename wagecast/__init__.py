"""wagecast: a Spark-native salary-model platform.

Ingestion and validation of landed job postings, profiling and exploratory
aggregates, feature engineering, fitted preprocessing, boosted-tree training,
batch and streaming scoring, and drift monitoring, all expressed as
DataFrame operators, ``pyspark.ml`` stages and Structured Streaming jobs.
"""

__version__ = "0.1.0"
