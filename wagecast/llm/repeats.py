"""Removing long strings that occur earlier in the corpus, by parsing it into phrases.

A rolling hash is taken at every byte. The smallest one inside each string of
the sought length triggers a phrase: neighbouring strings with the same trigger
belong together. Equal strings have equal triggers wherever they occur, so a
string can only repeat in phrases of the same trigger:

- A phrase seen before, with all that its strings reach, is a repeat as a whole.
- A trigger with a single phrase repeats nothing.
- Only where one trigger has different phrases are their strings compared one by one.

Highly repetitive text thus costs little more than its distinct phrases. Every
batch of documents settles its own repeats first and passes on one phrase a
trigger, so a passage in a third of all documents is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.llm.identity import with_own_ids
from wagecast.session import freeze, ship_package, shuffle_partitions
from wagecast.sources.tables import read_table

LENGTH = 100
GRAM = 32
BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes hashed at once; about 150 times as many are in memory meanwhile.
CHUNK = 1 << 20
# Phrases or strings compared in one group, about.
BUCKET_BYTES = 64 << 20
# Stands for "several phrases" where one phrase is expected.
SEVERAL = 0

# Packed rows of three kinds: entries to compare with those of other batches, dealt by key; repeats and phrases that
# are still open, dealt by document.
ROWS = "bucket int, kind string, keys binary, phrases binary, docs binary, starts binary, lengths binary"
# A phrase has at most LENGTH - GRAM + 1 strings, so a byte holds their number.
PACKED = {"keys": "<u8", "phrases": "<u8", "docs": "<i8", "starts": "<i4", "lengths": "u1"}
ENTRIES, REPEATS, OPEN = "entries", "repeats", "open"


def mixed(h: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, joined from those of halves."""
    powers = {1: text.astype(np.uint64) + np.uint64(1)}
    n = 1
    while 2 * n <= size:
        shorter = powers[n]
        powers[2 * n] = shorter[:-n] * _power(n) + shorter[n:]
        n *= 2
    whole, covered = powers[n], n
    for part in sorted(powers, reverse=True)[1:]:
        if covered + part <= size:
            after = powers[part][covered:]
            whole = whole[:len(after)] * _power(part) + after
            covered += part
    return whole


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 1 << 64))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    n = 1
    while 2 * n <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[:len(values) - (width - n)], values[width - n:])


def phrases(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(trigger, phrase hash, start, number of strings) of the phrases of a text of LENGTH bytes or more."""
    strings, grams = hashes(text, LENGTH), mixed(hashes(text, GRAM))
    trigger = lowest(grams, LENGTH - GRAM + 1)
    # A phrase ends where another hash is the smallest, or the same hash at a later place. So no string is twice in
    # it, and its first and last string overlap: their hashes stand for all of it.
    ends = (trigger[1:] != trigger[:-1]) | (grams[:len(trigger) - 1] == trigger[:-1])
    change = np.flatnonzero(np.concatenate([[True], ends]))
    runs = np.diff(np.append(change, len(trigger)))
    whole = mixed(strings[change] ^ mixed(strings[change + runs - 1] + runs.astype(np.uint64))) | np.uint64(1)
    return trigger[change], whole, change, runs


def pieces(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(offset, bytes) of parts of a text that together hold each of its strings once."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - LENGTH + 1, CHUNK):
        yield start, data[start:start + CHUNK + LENGTH - 1]


class Entries:
    """Phrases (or single strings) as parallel arrays: key, phrase, document, start, number of strings."""

    def __init__(self, parts: Iterable[tuple]):
        kinds = (np.uint64, np.uint64, np.int64, np.int32, np.int32)
        columns = list(zip(*parts)) or [()] * 5
        self.columns = [np.concatenate([np.empty(0, kind), *column]).astype(kind) for kind, column in zip(kinds, columns)]

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Masks of sorted entries: repeats of an earlier equal phrase, the first of each phrase, those with a rival phrase."""
        key, phrase, doc, start, _ = self.columns
        order = np.lexsort((start, doc, phrase, key))
        self.columns = key, phrase, doc, start, _ = [c[order] for c in self.columns]
        new_key = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
        new_phrase = new_key | np.concatenate([[True], phrase[1:] != phrase[:-1]])[:len(key)]
        head = np.maximum.accumulate(np.where(new_phrase, np.arange(len(key)), 0)) if len(key) else np.empty(0, int)
        # A row that occurs twice in the table is no repeat of itself.
        repeat = (doc != doc[head]) | (start != start[head])
        group = np.cumsum(new_key) - 1
        rivals = (np.bincount(group, weights=new_phrase) > 1)[group] if len(key) else np.empty(0, bool)
        return repeat, new_phrase, rivals

    def packed(self, chosen: np.ndarray, kind: str, buckets: int) -> Iterator[tuple]:
        """One row for each bucket of chosen entries."""
        dealt_by = self.columns[0] if kind == ENTRIES else self.columns[2].astype(np.uint64)
        bucket = (dealt_by[chosen] % np.uint64(buckets)).astype(np.int32)
        # In the order of the documents, whose ids then compress to little.
        order = np.lexsort((self.columns[3][chosen], self.columns[2][chosen], bucket))
        columns = [c[chosen][order].astype(kind) for c, kind in zip(self.columns, PACKED.values())]
        found, first = np.unique(bucket[order], return_index=True)
        for b, low, high in zip(found, first, [*first[1:], len(bucket)]):
            packed = [c[low:high].tobytes() for c in columns]
            yield (b, kind, *(packed if kind == ENTRIES else (None, None, *packed[2:])))


def _frame(rows: Iterable[tuple]) -> pd.DataFrame:
    return pd.DataFrame(list(rows), columns=[c.split()[0] for c in ROWS.split(", ")], dtype=object)


def _settled(entries: Entries, buckets: int, last: bool = False) -> Iterator[tuple]:
    """Rows for what a batch of entries shows; nothing is left to compare after the ``last`` time."""
    repeat, first, rivals = entries.settle()
    real = entries.columns[1] != SEVERAL
    yield from entries.packed(repeat & real, REPEATS, buckets)
    yield from entries.packed(first & rivals & real, OPEN, buckets)
    if not last:
        yield from entries.packed(first & ~rivals, ENTRIES, buckets)
        # One entry tells other batches that this key has several phrases.
        key = entries.columns[0]
        told = first & rivals & np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
        entries.columns[1] = np.where(told, np.uint64(SEVERAL), entries.columns[1])
        yield from entries.packed(told, ENTRIES, buckets)


def _compare(rows: DataFrame, buckets: int) -> DataFrame:
    """Settle entries bucket by bucket, each key having at most one phrase from every batch; other rows pass through."""
    def bucket(group: pd.DataFrame) -> pd.DataFrame:
        entries = group[group["kind"] == ENTRIES]
        columns = [[np.frombuffer(b, kind) for b in entries[name]] for name, kind in PACKED.items()]
        settled = _frame(_settled(Entries(zip(*columns)), buckets, last=True))
        return pd.concat([group[group["kind"] != ENTRIES].astype(object), settled])

    return rows.groupBy("bucket").applyInPandas(bucket, ROWS)


def _by_document(rows: DataFrame, kind: str) -> DataFrame:
    """(doc_id, starts, lengths): the packed rows of one kind, one row for each document."""
    def bucket(group: pd.DataFrame) -> pd.DataFrame:
        doc, start, length = [np.concatenate([np.frombuffer(b, PACKED[name]) for b in group[name]])
                              for name in ("docs", "starts", "lengths")]
        order = np.argsort(doc, kind="stable")
        found, first = np.unique(doc[order], return_index=True)
        return pd.DataFrame([(d, start[order[low:high]].tobytes(), length[order[low:high]].tobytes())
                             for d, low, high in zip(found, first, [*first[1:], len(doc)])],
                            columns=["doc_id", "starts", "lengths"])

    return (rows.where(F.col("kind") == kind).select("bucket", "docs", "starts", "lengths")
            .groupBy("bucket").applyInPandas(bucket, "doc_id long, starts binary, lengths binary"))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, starts, lengths): packed places where strings of LENGTH bytes start that also start earlier.

    ``docs`` has doc_id (no NULLs) and data (binary).
    """
    size = docs.agg(F.sum(F.length("data"))).first()[0] or 0
    buckets = max(shuffle_partitions(docs.sparkSession), size // BUCKET_BYTES)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _frame(_settled(Entries(
                (trigger, phrase, np.full(len(start), doc), start + offset, length)
                for doc, text in zip(batch["doc_id"], batch["data"])
                for offset, piece in pieces(text) for trigger, phrase, start, length in [phrases(piece)]), buckets))

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _frame(_settled(Entries(
                (strings[at], np.ones(len(at), np.uint64), np.full(len(at), doc), at + offset, np.ones(len(at), np.int32))
                for doc, text, starts, lengths in zip(batch["doc_id"], batch["data"], batch["starts"], batch["lengths"])
                for places in [_places(starts, lengths)]
                for offset, piece in pieces(text)
                for at in [places[(places >= offset) & (places < offset + len(piece) - LENGTH + 1)] - offset] if len(at)
                for strings in [mixed(hashes(piece, LENGTH))]), buckets))

    # Frozen once compared: the phrases themselves are many, what is left of them is little.
    by_phrase = freeze(_compare(docs.mapInPandas(parse, ROWS), buckets))
    still_open = docs.join(_by_document(by_phrase, OPEN), "doc_id")
    return _by_document(by_phrase.unionByName(_compare(still_open.mapInPandas(single, ROWS), buckets)), REPEATS)


def _places(starts: bytes, lengths: bytes) -> np.ndarray:
    """Every place in the runs given by packed starts and lengths, in order."""
    start, length = [np.frombuffer(b, PACKED[name]).astype(np.int64) for name, b in (("starts", starts), ("lengths", lengths))]
    before = np.repeat(np.cumsum(length) - length, length)
    return np.unique(np.repeat(start, length) + np.arange(length.sum()) - before)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of every document.

    ``kept`` is the UTF-8 text without the bytes covered by any string of LENGTH
    bytes that also starts earlier: in a document with a smaller doc_id, or
    further left in the same one. ``n_spans`` counts the removed runs. A cut may
    split a character, so ``kept`` is binary. NULL counts as empty; rows
    without an id come last, each as a document of its own. Rows that share a doc_id count as one document and
    lose bytes in the same places.
    """
    ship_package(docs.sparkSession)
    numbered, last = with_own_ids(docs.select("doc_id", "text"))
    # Every row has an id here. Said once more, both joins read the same rows, and the texts are shuffled once for both.
    data = numbered.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    places = repeated_strings(data)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, starts, lengths in zip(batch["doc_id"], batch["data"], batch["starts"], batch["lengths"]):
                covered = np.zeros(len(text) + 1, np.int32)
                if starts is not None:
                    at = _places(starts, lengths)
                    at = at[at + LENGTH <= len(text)]
                    covered[at] += 1
                    covered[at + LENGTH] -= 1
                gone = np.cumsum(covered)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                rows.append((doc, kept, len(text), int(gone.sum()), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    result = data.join(places, "doc_id", "left").mapInPandas(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return result.withColumn("doc_id", F.when(F.col("doc_id") <= last, F.col("doc_id")))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings that occur earlier in the corpus."""
    kept = remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
