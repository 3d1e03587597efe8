"""Importance draws, shards along the Hilbert curve and centroids, each against a plain restatement."""

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import data_root
from wagecast.llm import centroids, importance, sharding

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_keys_are_xxh64():
    rng = np.random.default_rng(1)
    first, last = rng.integers(0, 2 ** 64, 50, np.uint64), rng.integers(0, 2 ** 32, 50, np.uint64)
    expected = [xxhash.xxh64_intdigest(int(a).to_bytes(8, "little") + int(b).to_bytes(4, "little")) for a, b in zip(first, last)]
    assert importance.xxh64_of_12_bytes(first, last).tolist() == expected


def test_equal_hashes_get_slots_of_their_own(monkeypatch):
    monkeypatch.setattr(importance, "xxh64_of_12_bytes", lambda first, last: np.zeros(len(first), np.uint64))
    first, last = np.array([1, 2, 1, 1, 2], np.uint64), np.array([0, 0, 0, 3, 0], np.uint64)
    slots, holders = importance.interned(first, last)
    assert slots[0] == slots[2] and slots[1] == slots[4] and len(set(slots)) == 3 == (holders >= 0).sum()


@pytest.mark.parametrize("block", [3, 1 << 16])
def test_draw_matches_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(importance, "BLOCK_WORDS", block)
    monkeypatch.setattr(importance, "BLOCK_BYTES", 4 * block)
    docs = [(i, f"The cat{i % 3} sat, on THE mat É{'x' * i} " * (i % 7)) for i in range(1, 60)]
    docs += [(60, None), (61, ""), (62, " ,; "), (63, "y" * 5000 + " end"), (5, docs[4][1])]
    target = [("the mat on the cat1",), (None,), ("É sat",)]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 100 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text)[1])
    for text, in target:
        t.update(features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100))))
    expected = []
    for doc, text in docs:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        expected.append([doc, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))])
    eligible = sorted((-row[4], row[0]) for row in expected if row[1] >= 20)
    drawn = eligible[:20 * len(eligible) // 100]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    wanted = spark.createDataFrame(target, "text string")
    rows = importance.draw(table, wanted, percent=20, n_buckets=100).collect()
    assert sorted(list(r)[:5] for r in rows) == sorted(expected)
    assert sorted((r["rank"], -r["score"], r["doc_id"]) for r in rows if r["rank"]) == [(i + 1, *d) for i, d in enumerate(drawn)]
    assert len(drawn) > 3


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
        position = sharding.hilbert_index(list(cells), bits)
        assert sorted(position) == list(range(len(position)))
        assert (np.abs(np.diff(cells[:, np.argsort(position)], axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_and_whole(spark):
    folder = os.path.join(data_root(), "sf0.001")
    shards = sharding.document_shards(spark, folder).toPandas()
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).toPandas()
    sizes = shards.groupby("shard").size()
    assert len(sizes) == 24 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in shards.groupby("shard"))
    texts = docs.set_index("doc_id")["text"].fillna("").str.encode("utf-8")
    assert shards.set_index("doc_id")["size"].to_dict() == (texts.map(len) + 8).to_dict()
    assert shards.set_index("doc_id")["text_crc32"].to_dict() == texts.map(crc32).to_dict()


def test_written_shards_are_narrow(spark, scratch_dir):
    docs = spark.range(4096).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), (F.col("id") % 64).alias("a"),
                                    F.floor(F.col("id") / 64).alias("b"), F.lit("x").alias("curve"))
    path = os.path.join(scratch_dir, "shards")
    sharding.write_shards(docs, path, 16, dimensions=("a", "b"))
    written = spark.read.parquet(path)
    assert written.count() == 4096 and sorted(written.columns) == sorted([*docs.columns, "shard"])
    spans = written.groupBy("shard").agg(F.count("a").alias("n"), (F.max("a") - F.min("a")).alias("a"), (F.max("b") - F.min("b")).alias("b")).collect()
    assert all(tuple(r)[1:] == (256, 15, 15) for r in spans) and len(spans) == 16


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(3)
    groups = rng.normal(size=(5, 64))
    rows = [(i, (groups[i % 5] + rng.normal(size=64) * (i % 4)).tolist()) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(30)]
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [math.nan] * 64), (904, [math.inf] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centers = x[order[:16]]
    for step in range(7):
        distance = ((x[:, None] - centers) ** 2).sum(2)
        nearest = distance.argmin(1)
        if step < 6:
            centers = np.array([x[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centers[c] for c in range(16)])
    found, last = centroids.cluster_vectors(centroids.whole_vectors(table), rounds=6)
    assert (last == centers).all()
    assert sorted(map(tuple, found.collect())) == [(rows[i][0], nearest[i], distance[i].min()) for i in range(len(rows))]


def test_odd_tables(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, shard string, curve string, _one string"
    rows = [(1, "a b", "en", None, 3, "x", "x", "x")] * 30 + [(None, None, None, None, None, None, None, None), (2, "word " * 30_000, "de", "s", 9, "x", "x", "x")]
    docs = spark.createDataFrame(rows, schema)
    for table, n in ((docs, 32), (docs.where("false"), 0)):
        assert importance.draw(table, table).count() == n
        places = table.select(*[c.alias(name) for name, c in sharding.place_on_curve(table).items()])
        cut = sharding.cut_runs(places, 5).groupBy("shard").count().collect()
        assert sum(r["count"] for r in cut) == n and (not n or {r["count"] for r in cut} == {6, 7})
    assert importance.resample(docs, docs, percent=100).columns == docs.columns
    vectors = spark.createDataFrame([(None, [1e30] * 64), (1, [0.0] * 64), (1, [0.0] * 64)], "vec_id long, embedding array<double>")
    for table, n in ((vectors, 3), (vectors.where("false"), 0)):
        assert centroids.cluster_vectors(centroids.whole_vectors(table))[0].count() == n
