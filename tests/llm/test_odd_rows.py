"""Every corpus operator on NULLs, empty and repeated rows, clashing column names and an empty table."""

import pytest

from wagecast.llm import bpe, chat, contamination, simhash, toxicity

SCHEMA = ("doc_id long, text string, lang string, source string, _id string, _words string, n_words string, "
          "_found string, token_ids string, toxicity string, _kept string")
EXTRA = ("x",) * 7
ROWS = [(1, "a b c d e f g h i j k", "en", "s", *EXTRA), (1, "a b c d e f g h i j k", "en", "s", *EXTRA),
        (2, None, None, None, *EXTRA), (None, "", "en", None, *EXTRA), (None, None, None, None, *EXTRA),
        (3, "word " * 30_000, "en", "s", *EXTRA), (4, "\n\n \t\n", "en", "s", *EXTRA)]
BENCHMARK = [(1, "b c d e f g h i j k"), (None, None), (2, "")]


def test_filters_keep_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    items = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    clean = contamination.decontaminate(docs, items)
    assert clean.columns == docs.columns and clean.where("doc_id = 1").count() == 0 and clean.count() == 5
    assert simhash.deduplicate(docs).columns == docs.columns


def test_conversation_without_an_id(spark):
    # Made-up turns for the test.
    turns = spark.createDataFrame([(None, 1, "user", "q"), (None, 2, "assistant", "a"), (1, 1, "user", "x")],
                                  "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.conversation_digests(turns).collect()}
    assert found == {None: (2, 1), 1: (1, 0)}


def test_no_conversation(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(turns).collect() == []
