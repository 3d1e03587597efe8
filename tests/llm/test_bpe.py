"""The encoder and decoder against the tokenizers library."""

import itertools
import os
import random

from tokenizers import Tokenizer

from tests.conftest import data_root
from wagecast.llm import bpe
from wagecast.llm.bpe import VOCABULARY, Bpe


def test_same_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as f:
        mine = Bpe(f.read())
    theirs = Tokenizer.from_file(path)
    texts = [r[0] or "" for r in spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet")).select("text").collect()]
    draw = random.Random(1)
    texts += ["".join(draw.choice("aeéÉ ßΣσς'’\n\t\x1c\x85 123½!?.😀中ا") for _ in range(60)) for _ in range(200)]
    texts += ["", " ", "ΟΔΟΣ İ ﬁ", "<|endoftext|>Hi<|startoftext|> don't", "<|x", "a" * 3000]
    for text in texts:
        expected = theirs.encode(text, add_special_tokens=False).ids
        ids = mine.encode(text)
        assert list(memoryview(ids).cast("I") if ids else []) == expected
        assert mine.decode(ids) == theirs.decode(expected, skip_special_tokens=False)


def test_frequent_words_stay_known(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 20)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        mine = Bpe(f.read())
    merged = []
    merge = mine.merge
    monkeypatch.setattr(mine, "merge", lambda word: merged.append(word) or merge(word))
    rare = ["".join(letters) for letters in itertools.product("abcdef", repeat=3)]
    for word in rare:
        mine.encode(f"often {word}")
    assert merged.count("often") == 1 and len(merged) == len(rare) + 1
    assert len(mine.known) + len(mine.known.older) <= 2 * 22
