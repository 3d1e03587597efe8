"""Prediction reuse over a stream, judged in the order of request time.

Whether a request reuses a prediction depends on those made before it, which may
arrive after it. So requests wait until none of an earlier time is expected any
more, ``delay`` behind the newest one, and are then judged together by the batch
rule. Between micro-batches only two small tables are kept: the waiting requests,
and each payload's latest fresh prediction while it can still be reused.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.operators.reuse import reuse_flags
from wagecast.session import freeze

ROWS = "fingerprint string, request_ts timestamp, request_id long"
STEP = "judged_to timestamp"


def _step(out_dir: str, batch_id: int, name: str) -> str:
    return os.path.join(out_dir, "steps", f"batch={batch_id}", name)


def _kept(spark: SparkSession, out_dir: str, batch_id: int):
    """(time up to which requests are judged, waiting requests, latest fresh predictions) after a micro-batch."""
    if batch_id < 0:
        return None, spark.createDataFrame([], ROWS), spark.createDataFrame([], ROWS)
    judged_to = spark.read.schema(STEP).parquet(_step(out_dir, batch_id, "judged_to")).first()["judged_to"]
    return judged_to, *(spark.read.schema(ROWS).parquet(_step(out_dir, batch_id, name)) for name in ("waiting", "fresh"))


def _judge(ready: DataFrame, fresh: DataFrame, ttl_seconds: int) -> DataFrame:
    """``ready`` and ``fresh`` rows with ``from_cache``; a fresh one is the first of its payload, so it stays fresh."""
    rows = ready.withColumn("known", F.lit(False)).unionByName(fresh.withColumn("known", F.lit(True)))
    flags = reuse_flags(rows.withColumn("accepted", F.lit(True)), ttl_seconds=ttl_seconds)
    return rows.join(flags, "request_id")


def judge_batch(requests: DataFrame, batch_id: int, out_dir: str, delay: dt.timedelta, ttl_seconds: int = 3600) -> None:
    """Take in a micro-batch of valid requests with fingerprints and write the flags that are settled by it.

    ``flags`` gets (request_id, from_cache, late). A request that comes after its
    time has been judged is late: it counts as fresh and changes no other flag.
    Everything is written to folders of this batch id, so a replay replaces its own.
    """
    spark = requests.sparkSession
    judged_to, waiting, fresh = _kept(spark, out_dir, batch_id - 1)
    rows = freeze(requests.select("fingerprint", "request_ts", F.col("request_id").cast("long")))
    newest = rows.agg(F.max("request_ts")).first()[0]
    until = max((t for t in (judged_to, newest and newest - delay) if t is not None), default=None)
    is_late = F.lit(False) if judged_to is None else F.col("request_ts") < F.lit(judged_to)
    settled = F.lit(False) if until is None else F.col("request_ts") < F.lit(until)

    pending = rows.where(~is_late).unionByName(waiting)
    judged = freeze(_judge(pending.where(settled), fresh, ttl_seconds))
    late = rows.where(is_late).select("request_id", F.lit(False).alias("from_cache"), F.lit(True).alias("late"))
    (judged.where("not known").select("request_id", "from_cache", F.lit(False).alias("late")).unionByName(late)
     .write.mode("overwrite").parquet(os.path.join(out_dir, "flags", f"batch={batch_id}")))
    latest = judged.where("not from_cache").groupBy("fingerprint").agg(
        F.max(F.struct("request_ts", "request_id")).alias("last")).select("fingerprint", "last.*")
    if until is not None:
        latest = latest.where(F.col("request_ts") > F.lit(until - dt.timedelta(seconds=ttl_seconds)))
    latest.write.mode("overwrite").parquet(_step(out_dir, batch_id, "fresh"))
    pending.where(~settled).write.mode("overwrite").parquet(_step(out_dir, batch_id, "waiting"))
    spark.createDataFrame([(until,)], STEP).write.mode("overwrite").parquet(_step(out_dir, batch_id, "judged_to"))


def current_flags(spark: SparkSession, out_dir: str, last_batch: int, ttl_seconds: int = 3600) -> DataFrame:
    """(request_id, from_cache, late) of all requests so far; those still waiting are judged as if no more came."""
    _, waiting, fresh = _kept(spark, out_dir, last_batch)
    now = _judge(waiting, fresh, ttl_seconds).where("not known").select("request_id", "from_cache", F.lit(False).alias("late"))
    settled = spark.read.schema("request_id long, from_cache boolean, late boolean").parquet(
        *[os.path.join(out_dir, "flags", f"batch={n}") for n in range(last_batch + 1)])
    return settled.unionByName(now)
