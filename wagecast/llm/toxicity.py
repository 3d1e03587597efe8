"""Toxicity of documents from a weighted lexicon, matched by Aho-Corasick.

Texts are folded first: look-alike letters of other scripts become Latin ones,
digits and signs written for letters become those letters. Lexicon entries are
word beginnings, learned with their weights from labelled documents; innocent
phrases take back the weight of the entries they contain.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.session import freeze, ship_package
from wagecast.sources.tables import read_table

# Greek and Cyrillic letters that look like the Latin letters below them.
LOOK_ALIKES = ("αβεικνορτυχаеорсухікјѕмтвнԁԛԝ",
               "abeiknoptuxaeopcyxikjsmtbhdqw")
# Digits and signs written for letters; 1 stands for i and for l, so these three become one.
SUBSTITUTES = ("013457@$l", "oieastasi")
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalpha() and chr(c) not in SUBSTITUTES[0])
FOLDED = str.maketrans(LOOK_ALIKES[0] + SUBSTITUTES[0] + SEPARATORS,
                       LOOK_ALIKES[1] + SUBSTITUTES[1] + " " * len(SEPARATORS))

# Phrases in which a lexicon entry is no insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clown car", "pond scum", "sore loser")

# Labelled documents that the lexicon and the calibration are learned from, at most.
TRAINING_ROWS = 6_000
ENTRY_LENGTHS = range(4, 13)
# An entry needs this many different following words in toxic texts, so copies of one text add nothing.
LEAST_CONTEXTS = 8
# An entry is this many times as frequent in toxic texts as in others.
LEAST_RATIO = 8.0
CANDIDATES = 50_000


class Lexicon(NamedTuple):
    """Learned entries with weights, and what turns a text's weight into a score."""

    weights: dict[str, float]
    chance: float = 0.0    # weight that a word of an innocent text adds on average
    spread: float = 0.0    # variance of that weight
    slope: float = 1.0
    offset: float = -3.0


def fold(text: str | None) -> str:
    """Lower-cased text with look-alikes and substitutes as Latin letters, other ASCII signs as spaces."""
    return f" {text.lower().translate(FOLDED)} " if text else ""


@functools.lru_cache(maxsize=4)
def automaton(entries: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds entries at word beginnings; a phrase in ``exceptions`` weighs as much less as the entries in it."""
    found = ahocorasick.Automaton()
    for text, weight in entries:
        found.add_word(f" {text}", weight)
    for phrase in exceptions:
        phrase = fold(phrase)
        inside = sum(weight for text, weight in entries if f" {text}" in phrase)
        if inside:
            found.add_word(phrase, -inside)
    if len(found):
        found.make_automaton()
    return found


def excess(texts: pd.Series, lexicon: Lexicon, exceptions: Sequence[str]) -> np.ndarray:
    """Weight found in each text beyond chance for its length, in standard deviations (plus one)."""
    matcher = automaton(tuple(sorted(lexicon.weights.items())), tuple(exceptions))
    folded = [fold(t) for t in texts]
    weight = np.array([sum(w for _, w in matcher.iter(t)) if t and len(matcher) else 0.0 for t in folded])
    words = np.array([t.count(" ") for t in folded], dtype=float)
    return (weight - lexicon.chance * words) / np.sqrt(1 + lexicon.spread * words)


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS,
          exceptions: Sequence[str] = EXCEPTIONS) -> Lexicon:
    """Learn a lexicon from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1). Without toxic examples the lexicon
    is empty and every text scores alike, low.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows))
    # At most max_rows ids: small enough for every executor.
    sample = freeze(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))

    toxic = _contexts(sample.where("toxic = 1"), None).where(F.col("contexts") >= LEAST_CONTEXTS)
    toxic = dict(map(tuple, toxic.orderBy(F.desc("contexts"), "entry").limit(CANDIDATES).collect()))
    if not toxic:
        return Lexicon({})
    clean = dict(map(tuple, _contexts(sample.where("toxic = 0"), frozenset(toxic)).collect()))
    words = dict(map(tuple, sample.groupBy("toxic").agg(F.sum(F.size(F.split("text", r"\s+")))).collect()))
    n_toxic, n_clean = words.get(1) or 1, words.get(0) or 1

    rated = []
    for entry, n in toxic.items():
        ratio = (n + 0.5) / n_toxic / ((clean.get(entry, 0) + 0.5) / n_clean)
        if ratio >= LEAST_RATIO:
            rated.append((n * math.log(ratio), len(entry), entry, math.log(ratio)))
    weights: dict[str, float] = {}
    # The strongest entry of those that begin alike, and the longest of equals.
    for *_, entry, weight in sorted(rated, reverse=True):
        if not any(entry.startswith(w) or w.startswith(entry) for w in weights):
            weights[entry] = weight
    rates = {entry: (clean.get(entry, 0) + 0.5) / n_clean for entry in weights}
    lexicon = Lexicon(weights, sum(w * rates[e] for e, w in weights.items()),
                      sum(w * w * rates[e] for e, w in weights.items()))
    points = sample.select(_excess(F.col("text"), lexicon, exceptions).alias("x"), "toxic").toPandas()
    return lexicon._replace(**dict(zip(("slope", "offset"), calibrate(points["x"], points["toxic"]))))


def _contexts(sample: DataFrame, only: frozenset[str] | None) -> DataFrame:
    """(entry, contexts): in how many different following words each word beginning is found."""
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = set()
            for text in batch["text"]:
                words = fold(text).split()
                for word, following in zip(words, [*words[1:], ""]):
                    for n in ENTRY_LENGTHS:
                        if n > len(word):
                            break
                        if only is None or word[:n] in only:
                            seen.add((word[:n], following))
            yield pd.DataFrame(list(seen), columns=["entry", "following"], dtype=str)

    return (sample.select("text").mapInPandas(pairs, "entry string, following string").distinct()
            .groupBy("entry").agg(F.count(F.lit(1)).alias("contexts")))


def calibrate(x: Sequence[float], y: Sequence[int]) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (x, y), by Newton's method with a slight ridge."""
    design, target = np.column_stack([np.asarray(x, float), np.ones(len(x))]), np.asarray(y, float)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (target - p) - 0.1 * beta
        beta += np.linalg.solve((design.T * (p * (1 - p))) @ design + 0.1 * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def _excess(text, lexicon: Lexicon, exceptions: Sequence[str]):
    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series(excess(texts, lexicon, exceptions))

    return weigh(text)


def toxicity(text, lexicon: Lexicon, exceptions: Sequence[str] = EXCEPTIONS):
    """Column of the toxicity (0 to 1) of ``text``; NULL and empty texts score as a text without any entry."""
    return 1 / (1 + F.exp(-(lexicon.slope * _excess(text, lexicon, exceptions) + lexicon.offset)))


def held_out(doc_id):
    """Whether a document's label is kept for evaluation: a quarter of ids, by checksum."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity``, learned from the labels that are not held out, to every row of ``docs``."""
    lexicon = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.withColumn("toxicity", toxicity(F.col("text"), lexicon))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    return scored(docs, labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
