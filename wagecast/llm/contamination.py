"""Benchmark decontamination by winnowing.

Of every window of consecutive words the k-gram with the smallest hash is
kept as a fingerprint. Two texts that share a whole window keep the same k-gram
at the same place in it, so joining the fingerprints finds every shared
window; each hit is then extended over the windows around it and checked word
for word. Only fingerprints travel, two in seven positions, and documents are
never shuffled against a benchmark small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.llm.expressions import ascii_lower
from wagecast.operators.ranking import join_small
from wagecast.sources.tables import read_table

WINDOW = 10
GRAM = 5
# k-grams in a window.
GRAMS = WINDOW - GRAM + 1
# The benchmark's fingerprints (about 300 bytes each) are broadcast up to this number, and joined by a shuffle beyond.
BROADCAST_FINGERPRINTS = 200_000


def words(text: Column) -> Column:
    """Runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters; none for NULL."""
    spaced = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.array_remove(F.split(spaced, " "), "")


def winnow(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprints of ``texts`` (keys, words): the k-gram hash, its place, and the words of all windows around it.

    ``lead`` is the number of words in ``around`` before the k-gram.
    """
    at = F.col("at")
    grams = F.transform("words", lambda word, i: F.xxhash64(word, *[F.get("words", i + j) for j in range(1, GRAM)]))
    hashed = texts.select(*keys, "words", grams.alias("grams"))
    # One row per window start, with the k-gram before the window (g0) and those in it. An outer explode keeps the
    # optimizer from computing the words twice for a filter on their number.
    starts = hashed.select(*keys, "words", "grams", F.posexplode_outer("grams").alias("at", "g1")).where(
        at <= F.size("words") - WINDOW)
    hashed = starts.select(*keys, "words", "at", *[F.get("grams", at + i - 1).alias(f"g{i}") for i in range(GRAMS + 1)])
    inner = [F.col(f"g{i + 1}") for i in range(GRAMS - 1)]
    low, entering, leaving = F.least(*inner), F.col(f"g{GRAMS}"), F.col("g0")
    # The leftmost smallest k-gram differs from the previous window's if a smaller one enters or the old one leaves.
    chosen = hashed.where((at == 0) | (entering < low) | (leaving <= low))
    offset = F.coalesce(F.when(entering < low, F.lit(GRAMS - 1)), *[F.when(g == low, F.lit(i)) for i, g in enumerate(inner)])
    place = chosen.select(*keys, "words", (at + offset).alias("at"), F.least(low, entering).alias("gram"))
    lead = F.least(at, F.lit(GRAMS - 1))
    return place.select(*keys, "gram", "at", lead.alias("lead"),
                        F.slice("words", at - lead + 1, lead + WINDOW).alias("around"))


def shared_windows(docs: DataFrame, items: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, item_id, starts, length): where windows of benchmark items occur in documents.

    ``docs`` has keys and words, ``items`` item_id and words. A window is ``WINDOW``
    consecutive words; a shorter item is one window of its own length.
    """
    theirs = winnow(items, ["item_id"]).select(
        "gram", "item_id", F.col("lead").alias("item_lead"), F.col("around").alias("item_around"))
    hits = join_small(winnow(docs, keys), theirs, "gram", max_rows=BROADCAST_FINGERPRINTS)

    def window(around: str, lead: str, back: int) -> Column:
        return F.slice(around, F.greatest(F.col(lead) - back, F.lit(0)) + 1, WINDOW)

    starts = F.array_compact(F.array(*[
        F.when((F.least("lead", "item_lead") >= back) & (F.size(window("around", "lead", back)) == WINDOW)
               & (window("around", "lead", back) == window("item_around", "item_lead", back)), F.col("at") - back)
        for back in range(GRAMS)]))
    found = (hits.select(*keys, "item_id", starts.alias("starts"), F.lit(WINDOW).alias("length"))
             .where(F.size("starts") > 0))

    short = items.where(F.size("words").between(1, WINDOW - 1)).select(
        "item_id", F.size("words").alias("length"), F.col("words").alias("window"))
    for length in sorted(r[0] for r in short.select("length").distinct().collect()):  # nine lengths at most
        places = (docs.select(*keys, "words", F.posexplode_outer("words").alias("at", "_word"))
                  .where(F.col("at") <= F.size("words") - length)
                  .select(*keys, F.array("at").alias("starts"),
                          F.array(*[F.get("words", F.col("at") + j) for j in range(length)]).alias("window")))
        same = join_small(places, short.where(F.col("length") == length), "window", max_rows=BROADCAST_FINGERPRINTS)
        found = found.union(same.select(*keys, "item_id", "starts", "length"))
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, item_ids): words of each document inside windows of benchmark items.

    ``n_hit`` counts words inside any occurrence of a window, ``item_ids`` is the
    sorted array (as strings) of the items whose windows occur. NULL and empty
    texts have no words and no hits. Rows that repeat both doc_id and text get
    one row; items without an id count as one item named ''.
    """
    keys = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             words(F.col("text")).alias("words"))
    spans = shared_windows(texts, items, keys).select(
        *keys, "item_id", F.transform("starts", lambda s: F.struct(s.alias("from"), (s + F.col("length")).alias("to"))).alias("spans"))
    merged = spans.groupBy(*keys).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans"))
    # Spans in order of their start: each adds the words beyond the furthest end so far.
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    counted = F.aggregate("spans", start, lambda acc, s: F.struct(
        (acc["hit"] + F.greatest(F.lit(0), s["to"] - F.greatest(s["from"], acc["end"]))).alias("hit"),
        F.greatest(acc["end"], s["to"]).alias("end")), lambda acc: acc["hit"])
    hits = merged.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "item_ids",
                         counted.cast("long").alias("n_hit"))
    sizes = texts.select(*keys, F.size("words").cast("long").alias("n_words"))
    return (sizes.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select(*keys, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a window of any benchmark item; all columns kept."""
    hit = (contamination(docs, benchmark).where("n_hit > 0")
           .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_hash"]), "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and the items they belong to."""
    found = contamination(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
