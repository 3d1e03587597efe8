"""Drawing documents that resemble a target, by importance weights over hashed word runs.

Every run of one to three words falls into one of many buckets. A bucket that
is more frequent in the target than in the corpus gains weight, a rarer one
loses it; a document's weight is the sum over its runs. Adding seeded Gumbel
noise and taking the highest scores draws without replacement, in proportion
to the weights.

Runs are interned block by block in an open-addressed table of NumPy arrays: the
XXH64 of a run's bytes (its words' numbers) leads to its slot, and the bytes are
compared there. A run's bucket is so worked out once per block, and each
occurrence finds its gain by the number of its slot.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.operators.ranking import running_totals
from wagecast.session import freeze, ship_package
from wagecast.sources.tables import read_table

N_BUCKETS = 10_000
LONGEST_RUN = 3
# Words whose runs share one table, and bytes of a text that are split into words at once.
BLOCK_WORDS, BLOCK_BYTES = 1 << 16, 1 << 19
# Lower-cases A-Z; bytes that belong to no word become spaces.
WORD_BYTES = bytes(b if b >= 128 or chr(b) in digits + ascii_lowercase else ord(" ") for b in range(256))
FOLD = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()).translate(WORD_BYTES)
# The five primes of XXH64.
P1, P2, P3, P4, P5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                                     0x27D4EB2F165667C5))


def xxh64_of_12_bytes(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """XXH64 (seed 0) of each string of 12 bytes, given as its first 8 and last 4 bytes (little-endian, both uint64)."""
    def rotate(x, bits):
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    h = rotate(first * P2, 31) * P1 ^ (P5 + np.uint64(12))
    h = rotate(h, 27) * P1 + P4
    h = rotate(h ^ last * P1, 23) * P2 + P3
    h = (h ^ h >> np.uint64(33)) * P2
    h = (h ^ h >> np.uint64(29)) * P3
    return h ^ h >> np.uint64(32)


@cache
def crc_shifts() -> list[np.ndarray]:
    """Tables, by byte of a CRC-32, of what it turns into as 1, 2, 4, ... zero bytes follow."""
    tables = [np.array([[crc32(b"\0", b << 8 * k) ^ crc32(b"\0") for b in range(256)] for k in range(4)], np.uint32)]
    while len(tables) < 32:
        tables.append(crc_shifted(tables[-1], tables[-1]))
    return tables


def crc_shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def crc_joined(left: np.ndarray, right: np.ndarray, right_length: np.ndarray) -> np.ndarray:
    """CRC-32 of pairs of strings set one after the other, from their CRCs and the second's length."""
    left = left.copy()
    for bit in range(int(right_length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(right_length >> bit & 1)
        left[longer] = crc_shifted(left[longer], crc_shifts()[bit])
    return left ^ right


def interned(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each 12-byte string in an open-addressed table, and the string that each slot holds (-1: none).

    Strings with the same hash but other bytes get slots of their own.
    """
    size = 1 << (2 * len(first)).bit_length()
    holders = np.full(size, -1, np.int32)
    slots = (xxh64_of_12_bytes(first, last) & np.uint64(size - 1)).astype(np.int32)
    seeking = np.arange(len(first), dtype=np.int32)
    while len(seeking):
        at = slots[seeking]
        free = holders[at] < 0
        holders[at[free]] = seeking[free]  # of several claims to a slot, one stays
        holder = holders[at]
        seeking = seeking[(first[holder] != first[seeking]) | (last[holder] != last[seeking])]
        slots[seeking] = slots[seeking] + 1 & size - 1
    return slots, holders


def word_blocks(texts: Iterable[bytes | None]) -> Iterator[tuple[list[bytes], np.ndarray, int]]:
    """Blocks of (words, the row of each word's text, how many of the first words ended the block before)."""
    words, rows, known = [], [], 0
    for row, text in enumerate(texts):
        text, start = (text or b"").translate(FOLD), 0
        while start < len(text):
            end = text.find(b" ", start + BLOCK_BYTES)
            end = len(text) if end < 0 else end
            part = text[start:end].split()
            words += part
            rows += repeat(row, len(part))
            start = end
            if len(words) >= BLOCK_WORDS:
                yield words, np.array(rows), known
                words, rows = words[1 - LONGEST_RUN:], rows[1 - LONGEST_RUN:]
                known = len(words)
    yield words, np.array(rows, np.int64), known


def run_blocks(texts: Iterable[bytes | None], n_buckets: int) -> Iterator[tuple]:
    """For each block of words: (rows of its words, rows of its runs, slots of its runs, the slots' buckets, their counts)."""
    for words, rows, known in word_blocks(texts):
        numbers = defaultdict(None, {b"": 0})
        numbers.default_factory = numbers.__len__
        number = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
        # A run is the numbers of its one to three words; 0 stands for no word.
        ends = [np.arange(max(known, n), len(words)) for n in range(LONGEST_RUN)]
        ends = [end[rows[end] == rows[end - n]] for n, end in enumerate(ends)]
        none = np.zeros(len(words), np.uint64)
        parts = [[number[end - n + i] if i <= n else none[:len(end)] for i in range(LONGEST_RUN)] for n, end in enumerate(ends)]
        one, two, three = map(np.concatenate, zip(*parts))
        slots, holders = interned(one | two << np.uint64(32), three)
        used = np.flatnonzero(holders >= 0)
        one, two, three = (x[holders[used]].astype(np.int64) for x in (one, two, three))
        crcs = np.fromiter(map(crc32, numbers), np.uint32, len(numbers))
        spaced = np.fromiter((crc32(b" " + word) for word in numbers), np.uint32, len(numbers))
        lengths = np.fromiter(map(len, numbers), np.int64, len(numbers)) + 1
        crc = crcs[one]
        for more in (two, three):
            has = np.flatnonzero(more)
            crc[has] = crc_joined(crc[has], spaced[more[has]], lengths[more[has]])
        buckets = np.zeros(len(holders), np.int64)
        buckets[used] = crc % n_buckets
        yield rows[known:], np.concatenate([rows[end] for end in ends]), slots, buckets, np.bincount(slots, minlength=len(holders))


def bucket_counts(texts: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How many word runs of all ``texts`` (column ``text``) fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for *_, buckets, counts in run_blocks(batch["text"], n_buckets):
                total += np.bincount(buckets, counts, n_buckets).astype(np.int64)
        bucket = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": bucket, "n": total[bucket]})

    counted = (texts.select(F.col("text").cast("binary").alias("text"))
               .mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    result = np.zeros(n_buckets, np.int64)
    for row in counted.collect():
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    n = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + n, int(target.sum()) + n
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def importance(docs: DataFrame, target: DataFrame, n_buckets: int = N_BUCKETS, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row of ``docs``.

    ``weight`` says how much more its word runs are typical of ``target`` than
    of ``docs``; ``score`` adds noise that depends on the seed and the doc_id
    alone. NULL, empty and wordless texts weigh 0. Repeated rows give equal
    rows; a NULL doc_id has the noise of an empty one. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, n_buckets), bucket_counts(target, n_buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_words, n_features, weight = np.zeros((3, len(batch)), np.int64)
            for words, runs, slots, buckets, _ in run_blocks(batch["text"], n_buckets):
                n_words += np.bincount(words, minlength=len(batch))
                n_features += np.bincount(runs, minlength=len(batch))
                weight += np.bincount(runs, gains[buckets][slots], len(batch)).astype(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n_words, "n_features": n_features, "weight": weight})

    # Ids travel as text: a column of numbers with NULLs would become floating-point.
    weighed = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text")).mapInPandas(
        weigh, "doc_id string, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce("doc_id", F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return weighed.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "n_words", "n_features", "weight",
                          (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"))


def draw(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, n_buckets: int = N_BUCKETS,
         seed: int = 42) -> DataFrame:
    """``importance`` of every row of ``docs`` and its ``rank`` in the draw, NULL where it isn't drawn.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) with the highest scores are drawn; ties go to the smaller
    doc_id. Each repeated row takes part by itself.
    """
    scored = freeze(importance(docs, target, n_buckets, seed).withColumns({
        "_short": (F.col("n_words") < min_words).cast("int"), "_one": F.lit(1)}))
    n_drawn = scored.where("_short = 0").count() * percent // 100
    ranked = running_totals(scored.withColumn("_down", -F.col("score")), ["_short", "_down", "doc_id"], ["_one"])
    rank = F.col("_before__one") + 1
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(rank <= n_drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """The drawn documents with all their columns; every row that shares a drawn doc_id is returned."""
    drawn = draw(docs, target, percent, min_words, seed=seed).where("rank is not null")
    drawn = drawn.select(F.col("doc_id").alias("_drawn_id")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn_id"]), "left_semi")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw towards the benchmark's texts."""
    drawn = draw(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                 read_table(spark, data_dir, "benchmark", ["text"]))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
