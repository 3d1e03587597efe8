"""Text statistics against plain Python, and outliers in groups of every size."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from wagecast.llm import quality


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice(["a", "b", "é", "😀", " ", "\n", "\t", "#", "\x1c", "\xa0"]) for _ in range(120)) for _ in range(150)]
    texts += [None, "", " \n\n", "a", "a a a a", "a b c a b c", "x\n x\nx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = quality.with_statistics(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
            for r in found} == {i: statistics(text) for i, text in enumerate(texts)}


def test_distances(spark):
    draw = np.random.default_rng(2)
    names = list(quality.STATISTICS)
    points = draw.normal(size=(400, 4)) @ np.array([[2, 1, 0, 0], [0, 1, 0, .5], [0, 0, 1, 0], [0, 0, 0, 1]]) + 5
    points[:60] += 40
    rows = [(i, "g", *map(float, p)) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "i long, g string, " + ", ".join(f"{n} double" for n in names))
    found = quality.distances(table, ["g"]).orderBy("i").toPandas()["distance"].to_numpy()
    # The same steps from the medians until nothing changes.
    least = np.diag([deviation ** 2 for deviation in quality.STATISTICS.values()])
    low, middle, high = np.percentile(points, [25, 50, 75], axis=0)
    mean, shape = middle, np.diag(((high - low) / 1.349) ** 2)
    for _ in range(50):
        apart = np.einsum("ij,jk,ik->i", points - mean, np.linalg.inv(shape + least), points - mean)
        half = points[apart <= np.median(apart)]
        mean, shape = half.mean(axis=0), np.cov(half.T, bias=True)
    expected = apart * quality.CHI2_MEDIAN / max(np.median(apart), quality.CHI2_MEDIAN)
    assert ((found > quality.CHI2_CUTOFF) == (np.arange(400) < 60)).all()
    assert np.corrcoef(found[60:], expected[60:])[0, 1] > 0.98


def test_small_groups_are_judged(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 9)))
    prose = lambda: " ".join(word() for _ in range(draw.randrange(80, 200)))
    junk = lambda: " ".join(word() + "#$%|" for _ in range(100))
    docs = [(i, prose(), "en", "web") for i in range(120)] + [(200 + i, prose(), "en", "rare") for i in range(5)]
    docs += [(300 + i, prose(), "fr", "web") for i in range(4)] + [(1000, junk(), "en", "web"), (1001, junk(), "en", "rare"),
                                                                  (1002, junk(), "fr", "web"), (1003, junk(), None, None)]
    judged = quality.judge(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"))
    assert judged.count() == len(docs) and judged.where("distance is null").count() == 0
    assert sorted(r[0] for r in judged.where(~F.col("kept")).select("doc_id").collect()) == [1000, 1001, 1002, 1003]
