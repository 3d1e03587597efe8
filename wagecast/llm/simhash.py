"""Near-duplicate documents by SimHash, compared exactly in tiles.

Distinct fingerprints are dealt into tiles by the population counts of their
four 16-bit lanes. The lane counts of two fingerprints differ in total by no
more than the fingerprints do in bits, so only tiles whose counts lie within
the radius are compared: each pair by numpy exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.llm.components import connected_components
from wagecast.session import freeze, ship_package
from wagecast.sources.tables import read_table

LANES = 4
LANE_BITS = 16
# Fingerprints in one block of a tile; larger tiles are split into blocks, and all block pairs are compared.
BLOCK = 4096
# Cells of a comparison matrix held at once.
CELLS = 1 << 20


def fingerprint(text: bytes | None, shingle: int, seed: int) -> int:
    """64-bit SimHash of word shingles, as a signed integer.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A bit is
    set if it is set in over half of the shingles' XXH64 hashes, repeats
    included. A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(join(words[i:i + shingle]), seed) for i in range(n)), "<u8", n)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def fingerprints(text, shingle: int = 3, seed: int = 42):
    """Column of the SimHash fingerprint of ``text`` (see ``fingerprint``)."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle, seed) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def links(codes: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits of each other.

    ``codes`` holds distinct fingerprints in column ``code``. Of the pairs within
    the radius in two blocks, those are returned that a spanning forest needs:
    components stay whole while a dense group costs a link per member, not per pair.
    """
    lanes = [F.bit_count(F.shiftrightunsigned("code", LANE_BITS * i).bitwiseAND((1 << LANE_BITS) - 1))
             for i in range(LANES)]
    # A lane's count takes 0-16 of 32 values, so a neighbour's number is found by adding a step.
    tile = sum((lane * 32 ** i for i, lane in enumerate(lanes)), F.lit(0))
    steps = [sum(d * 32 ** i for i, d in enumerate(step))
             for step in product(range(-radius, radius + 1), repeat=LANES) if sum(map(abs, step)) <= radius]
    tiled = codes.select("code", tile.alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_blocks"))
    blocks = freeze(tiled.join(sizes, "tile")
                    .groupBy("tile", F.pmod(F.xxhash64("code"), "n_blocks").alias("block"))
                    .agg(F.collect_list("code").alias("codes")))
    left = blocks.select("tile", "block", "codes",
                         F.explode(F.array(*[F.lit(s) for s in steps if s >= 0])).alias("step"))
    right = blocks.select(F.col("tile").alias("to_tile"), F.col("block").alias("to_block"),
                          F.col("codes").alias("to_codes"))
    pairs = left.join(right, (F.col("tile") + F.col("step") == F.col("to_tile"))
                      & ((F.col("step") > 0) | (F.col("block") <= F.col("to_block"))))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [forest(np.asarray(a), np.asarray(b), radius) for a, b in zip(batch["codes"], batch["to_codes"])]
            yield pd.DataFrame(np.concatenate([np.empty((0, 2), np.int64), *found]), columns=["a", "b"])

    return pairs.select("codes", "to_codes").mapInPandas(compare, "a long, b long")


def forest(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Pairs (from a, from b) within ``radius`` bits, without most of those that close a circle."""
    found = []
    rows = max(1, CELLS // len(b))
    parent = np.arange(len(a) + len(b))
    for start in range(0, len(a), rows):
        near = np.bitwise_count(a[start:start + rows, None] ^ b[None, :]) <= radius
        if not near.any():
            continue
        i, j = np.nonzero(near)
        i, j = i + start, j + len(a)
        # Hook roots to smaller roots until no pair of this stripe joins two trees.
        while len(i):
            ri, rj = parent[i], parent[j]
            apart = ri != rj
            i, j, ri, rj = i[apart], j[apart], ri[apart], rj[apart]
            # One link for each larger root: each merges its tree into another.
            high, first = np.unique(np.maximum(ri, rj), return_index=True)
            found.append(np.stack([a[i[first]], b[j[first] - len(a)]], axis=1))
            parent[high] = np.minimum(ri, rj)[first]
            while (parent[parent] != parent).any():
                parent = parent[parent]
    pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    return pairs[pairs[:, 0] != pairs[:, 1]]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id reachable over links. Every input
    row gives one row, repeated ones too. Documents without words share
    fingerprint 0 and link like any others. Rows without a doc_id take part;
    a component of such rows alone has a NULL id.
    """
    ship_package(docs.sparkSession)
    coded = freeze(docs.select("doc_id", fingerprints(F.col("text"), shingle, seed).alias("fingerprint")))
    codes = coded.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(codes.select("code"), radius))
    linked = roots.join(codes, roots["node"] == codes["code"]).select("code", "root", "first_id")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    joined = linked.join(lowest, "root").select("code", "component_id")
    classes = (codes.join(joined, "code", "left")
               .select(F.col("code").alias("fingerprint"), F.coalesce("component_id", "first_id").alias("component_id")))
    return coded.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def deduplicate(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates, all columns kept.

    Rows that repeat a kept doc_id stay as well; rows without a doc_id stay only
    where their whole group has none.
    """
    groups = near_duplicates(docs, shingle, radius)
    kept = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("_kept_id")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
