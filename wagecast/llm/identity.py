"""Ids for documents that come without one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecast.session import freeze


def with_own_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with a doc_id of its own for every row that has none, and the last real id, below all new ones."""
    last = max(0, docs.agg(F.max("doc_id")).first()[0] or 0)
    # Frozen, since a second evaluation could number the rows differently.
    new = freeze(docs.where("doc_id is null").withColumn("doc_id", F.lit(last + 1) + F.monotonically_increasing_id()))
    return (docs if new.isEmpty() else docs.where("doc_id is not null").unionByName(new)), last
