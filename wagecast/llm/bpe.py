"""Byte-pair encoding of whole texts with a word-level BPE vocabulary, and decoding.

A word's symbols form a doubly linked list; a priority queue holds the rank of
every mergeable neighbour pair. Popping the lowest rank merges that pair and
queues the two new neighbours; entries whose symbols have changed meanwhile
are stale and skipped. A word of n symbols takes O(n log n), however long.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.session import ship_package
from wagecast.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
# After so many new encoded words a Python worker forgets those unused since it last did so; and the longest it remembers.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 250_000, 100
SEPARATORS = regex.compile("[\x1c-\x1f]")


def printable_bytes() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Bpe:
    """Encoder and decoder for one vocabulary file (tokenizers JSON, BPE with word ends)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.size = len(self.ids)
        pairs = [(self.ids[a], self.ids[b], a.removesuffix(self.end) + b) for a, b in map(tuple, model["merges"])]
        self.ranks = {a * self.size + b: rank for rank, (a, b, _) in enumerate(pairs)}
        self.merged = [self.ids[text] for *_, text in pairs]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: i.to_bytes(4, "little") for text, i in special.items()}
        self.strings = {i: s for s, i in (self.ids | special).items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split
        chars = printable_bytes()
        self.inner, self.last = [self.ids[c] for c in chars], [self.ids[c + self.end] for c in chars]
        self.packed = [i.to_bytes(4, "little") for i in range(self.size)]
        self.known = _Words(self)

    def merge(self, word: str) -> bytes:
        """Token ids of one word, as little-endian unsigned 32-bit integers."""
        data = word.encode("utf-8", "replace")
        symbols = list(map(self.inner.__getitem__, data))
        symbols[-1] = self.last[data[-1]]
        n, size, rank_of = len(symbols), self.size, self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is rank * n + position of the left symbol: equal ranks merge from the left.
        pairs = [a * size + b for a, b in zip(symbols, symbols[1:])]
        queue = [rank * n + i for i, rank in enumerate(map(rank_of, pairs)) if rank is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = after[i]
            if j >= n or rank_of(symbols[i] * size + symbols[j]) != rank:
                continue  # stale: one of the two has merged since
            merged = self.merged[rank]
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(merged * size + symbols[k])) is not None:
                    heapq.heappush(queue, rank * n + i)
            if (h := before[i]) >= 0 and (rank := rank_of(symbols[h] * size + merged)) is not None:
                heapq.heappush(queue, rank * n + h)
        return b"".join([self.packed[s] for s in symbols if s >= 0])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.forget()
        parts = self.cuts(text) if "<|" in text else [text]
        return b"".join(self.special[part] if k % 2 else b"".join(map(self.known.__getitem__, chunks(fold(part))))
                        for k, part in enumerate(parts))

    def decode(self, ids: bytes | None) -> str:
        return " ".join(map(self.strings.__getitem__, memoryview(ids).cast("I"))) if ids else ""


class _Words(dict):
    """Encoded pieces of text without white space; a missing one is split into words and encoded on first use."""

    def __init__(self, bpe: Bpe):
        self.bpe = bpe
        self.older: dict[str, bytes] = {}

    def forget(self) -> None:
        """Drop what wasn't used since the last call; frequent words thus stay, however many rare ones pass."""
        self.older = dict(self)
        self.clear()

    def __missing__(self, chunk: str) -> bytes:
        if (ids := self.older.get(chunk)) is not None:
            self[chunk] = ids
            return ids
        words = self.bpe.words(chunk)
        ids = self.bpe.merge(chunk) if words == [chunk] else b"".join(self[w] for w in words)
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = ids
        return ids


def chunks(text: str) -> list[str]:
    """The pieces between white space, which no word spans."""
    # str.split also cuts at these four control characters, which are not white space in Unicode.
    return text.split() if not SEPARATORS.search(text) else regex.split(r"\p{White_Space}+", text)


def fold(text: str) -> str:
    """Composed, lower-cased text; each character is lowered by itself, so a final sigma stays medial."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


_loaded: dict[str, Bpe] = {}


def _bpe(name: str) -> Bpe:
    """The vocabulary shipped with the job under ``name``, read once per Python worker."""
    if name not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _loaded[name] = Bpe(f.read())
    return _loaded[name]


def vocabulary(spark: SparkSession, path: str | None = None) -> str:
    """Ship a vocabulary file to the executors and return its name there.

    ``path`` defaults to the word-level vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ship_package(spark)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(text, name: str):
    """Column of the token ids of ``text``, packed as little-endian unsigned 32-bit integers.

    NULL and empty texts have no tokens (an empty value, never NULL).
    """
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(_bpe(name).encode)

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids, name: str):
    """Column of the vocabulary strings of packed token ids, joined by single spaces."""
    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        return packed.map(_bpe(name).decode)

    return decoded(ids)


def tokenize(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` (packed) and ``decoded_text`` to every document.

    Works row by row: repeated rows get equal results, NULL or empty texts get
    no tokens and an empty decoding, an empty table stays empty. Columns of
    these three names are replaced; all others pass through.
    """
    name = vocabulary(docs.sparkSession, path)
    return (docs.withColumn("token_ids", encode(F.col("text"), name))
            .withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))
            .withColumn("decoded_text", decode(F.col("token_ids"), name)))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return tokenize(docs).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
