"""Sharding documents along a Hilbert curve over their metadata.

Each metadata column is cut into steps that hold about equally many rows, so a
document is a cell of a grid. The Hilbert curve visits neighbouring cells one
after another: shards that are runs of it are narrow in every column at once.
Their files can be skipped by a filter on any of the columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wagecast.operators.ranking import running_totals
from wagecast.session import freeze, ship_package
from wagecast.sources.tables import read_table

# Bits of a cell's position in each column; a column has at most 2 ** BITS steps.
BITS = 5
DIMENSIONS = ("lang", "source", "n_chars")


def hilbert_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """Position on the Hilbert curve of cells given by one array of coordinates per dimension.

    Coordinates are below 2 ** bits; dimensions times bits may be 63 at most.
    """
    axes = [np.asarray(axis, np.int64).copy() for axis in cells]
    # From the coarsest bit down, undo how the curve turns and mirrors its finer parts.
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in axes:
            mirrored = axis >> bit & 1 == 1
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & finer)
            axis ^= swap
            axes[0] ^= np.where(mirrored, finer, swap)
    # The bits of all axes, taken in turn, are a Gray code of the position.
    position = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> bit & 1
            position = position << 1 | parity
    return position


def step_limits(rows: DataFrame, column: str, steps: int) -> list:
    """At most ``steps`` values of ``column``, ascending, that cut it into steps of about equally many rows.

    Exact, from one row per distinct value. A value that fills several steps stands once.
    """
    counts = freeze(rows.where(F.col(column).isNotNull())
                    .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    n = counts.agg(F.sum("n")).first()[0]
    step = lambda place: F.floor(place * steps / n)
    limits = running_totals(counts, ["value"], ["n"]).where(step(F.col("_before_n") + F.col("n")) > step(F.col("_before_n")))
    return sorted(row["value"] for row in limits.select("value").collect())


def place_on_curve(docs: DataFrame, dimensions=DIMENSIONS, bits: int = BITS) -> dict[str, Column]:
    """Columns that give every row of ``docs`` a place of its own along the curve over ``dimensions``.

    NULLs lie with a dimension's smallest values. Within a cell, rows are in the
    order of doc_id, NULL first. ``size`` is the text's UTF-8 length plus 8; a
    NULL text counts as empty.
    """
    ship_package(docs.sparkSession)

    def cell(name: str) -> Column:
        limits = F.array(*map(F.lit, step_limits(docs, name, 1 << bits))).cast(ArrayType(docs.schema[name].dataType))
        return F.size(F.filter(limits, lambda limit: limit < F.col(name))).alias(name)

    @F.pandas_udf("long")
    def position(grid: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index([grid[name].to_numpy() for name in grid], bits))

    text = F.coalesce("text", F.lit(""))
    return {"curve": position(F.struct(*map(cell, dimensions))), "doc_id": F.col("doc_id"), "text_crc32": F.crc32(text.cast("binary")),
            "size": (F.octet_length(text) + 8).cast("long")}


def cut_runs(places: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows that hold the columns of ``place_on_curve``.

    Along the curve, rows are cut into ``n_shards`` runs whose lengths differ by
    one at most; ``slot`` counts from 0 within a run. Repeated rows lie next to each other.
    """
    places = freeze(places)
    n = places.count()
    ranked = running_totals(places.withColumn("_one", F.lit(1)), ["curve", "doc_id", "text_crc32", "size"], ["_one"])
    return (ranked.withColumn("shard", F.expr(f"int(_before__one * {n_shards} div {max(n, 1)})"))
            .withColumn("slot", F.expr(f"_before__one - (shard * {n}L + {n_shards - 1}) div {n_shards}"))
            .drop("_before__one", "_one"))


def write_shards(docs: DataFrame, path: str, n_shards: int, dimensions=DIMENSIONS, bits: int = BITS) -> None:
    """Write ``docs`` as Parquet, one folder per shard, each file a short run of the curve.

    A filter on any of the dimensions skips the files that lie elsewhere. Texts
    are shuffled once: the shards' first places, few and small, tell where a row
    belongs. Rows that agree in id and text stay in one shard. A column named
    ``shard`` is replaced. ``path`` must not exist.
    """
    place = place_on_curve(docs, dimensions, bits)
    placed = docs.select(F.struct(*[c for c in docs.columns if c != "shard"]).alias("row"),
                         F.struct(*[column.alias(name) for name, column in place.items()]).alias("at"))
    starts = cut_runs(placed.select("at.*"), n_shards).where("slot = 0").orderBy("shard").collect()
    types = placed.schema["at"].dataType
    starts = [F.struct(F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in types]).alias("at"),
                       F.lit(row["shard"]).alias("shard")) for row in starts]
    if starts:
        shard = F.element_at(F.filter(F.array(*starts), lambda start: start["at"] <= F.col("at")), -1)["shard"]
    else:
        shard = F.lit(0)
    (placed.withColumn("shard", shard).repartitionByRange("shard", "at").sortWithinPartitions("shard", "at")
     .select("row.*", "shard").write.mode("errorifexists").partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Shard and slot of every document, in equally long runs of the curve over language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    places = docs.select(*[column.alias(name) for name, column in place_on_curve(docs).items()])
    return cut_runs(places, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
