"""Session-level helpers: reliable checkpoints and job output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder the session names in spark.checkpoint.dir.

    On a cluster the folder must be on storage every executor can reach; a
    lost executor's checkpointed partitions are then read back instead of
    recomputed, and an unset folder is an error. A local-mode session runs on
    one machine, so there a fresh temporary folder stands in when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        configured = tempfile.mkdtemp(prefix="wagecast-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows twice (for example
    partition ids that a second evaluation could assign differently), and to
    keep iterative plans from growing with every step.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of job ``name`` beside the checkpoints."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, grouped maps).

    Zips the package once per Spark context and adds it with addPyFile, so
    executors on other machines load the same code as the driver.
    """
    sc = spark.sparkContext
    if getattr(sc, "_wagecast_shipped", False):
        return
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="wagecast-pkg-"), "wagecast.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("wagecast", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    sc._wagecast_shipped = True
