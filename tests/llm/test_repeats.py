"""Removed strings against a search through all strings of the corpus."""

import random
import zlib

import numpy as np

from wagecast.llm.repeats import ENTRIES, LENGTH, Entries, phrases, remove_repeats


def expected(docs):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            string = data[at:at + LENGTH]
            if string in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    return out


def test_every_repeat(spark):
    draw = random.Random(5)
    source = "".join(draw.choice("abé ") for _ in range(900))

    def piece():
        at = draw.randrange(800)
        return draw.choice([source[at:at + draw.randrange(300)], "a" * draw.randrange(300), "xyz" * draw.randrange(90), str(draw.random())])

    docs = [(i, "".join(piece() for _ in range(6))) for i in range(60)]
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found.collect()} == expected(docs)


def test_entries_pack_tightly():
    draw = np.random.default_rng(5)
    texts = [draw.integers(97, 123, 3000, np.uint8) for _ in range(200)]
    entries = Entries((trigger, phrase, np.full(len(start), doc), start, length)
                      for doc, text in enumerate(texts) for trigger, phrase, start, length in [phrases(text)])
    entries.settle()
    n = len(entries.columns[0])
    packed = b"".join(b"".join(row[2:]) for row in entries.packed(np.ones(n, bool), ENTRIES, 4))
    # Two hashes and a place; the documents' ids and the numbers of strings add little.
    assert len(zlib.compress(packed, 1)) < 20 * n


def test_texts_are_shuffled_once(spark, tmp_path):
    spark.range(50).selectExpr("id as doc_id", "repeat(cast(id % 7 as string), 200) as text").write.parquet(f"{tmp_path}/docs")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = remove_repeats(spark.read.parquet(f"{tmp_path}/docs"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan
