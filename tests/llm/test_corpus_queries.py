"""Fingerprint groups, benchmark hits, toxicity, pseudonyms and reply trees on small or held-out data."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from wagecast.llm import chat, contamination, hosts, pseudonyms, simhash, toxicity


def folder(size):
    return os.path.join(data_root(), size)


def test_groups_match_all_pairs(spark):
    found = simhash.fingerprint_groups(spark, folder("sf0.001")).toPandas()
    codes = np.array([int(x, 16) for x in found["fingerprint"]], dtype=np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    label = found["doc_id"].to_numpy()
    for _ in range(len(label)):
        label = np.array([label[row].min() for row in near])
    assert (label == found["component_id"]).all()


def test_dense_groups_need_few_links():
    codes = np.array([1 << i for i in range(60)], dtype=np.int64)
    assert 59 <= len(simhash.forest(codes, codes, 2)) < 200


def test_benchmark_words(spark):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    items = [(1, "the"), (2, "of the and"), (3, "x a a a a a a a a a a a a a y"), (4, "É B c d e f g h i j k")]
    docs = [(1, "X a a a a a a a a a a a a a a Y of The! and"), (2, "q é b c d e f g h i j k l"), (3, "É b c d e f g h i j k"), (4, "é")]
    windows = {}
    for item, text in items:
        w = words(text)
        for at in range(max(1, len(w) - 9)):
            windows.setdefault(tuple(w[at:at + 10]), set()).add(str(item))
    expected = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit |= {*range(at, at + len(window))}
                    found |= owners
        expected[doc] = (len(w), len(hit), sorted(found))
    rows = contamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in rows} == expected


def test_toxicity_on_held_out_labels(spark):
    labels = spark.read.parquet(os.path.join(folder("sf0.1"), "labels.parquet"))
    judged = toxicity.toxicity_scores(spark, folder("sf0.1")).where("held_out").join(labels, "doc_id")
    right, found, toxic = judged.agg(F.count_if((F.col("predicted") == 1) & (F.col("toxic") == 1)), F.sum("predicted"), F.sum("toxic")).first()
    assert right / found > 0.95 and right / toxic > 0.9


def test_pseudonyms_keep_formats(spark):
    # Made up for the test: none of these belongs to anyone.
    text = "4111 1111 1111 1111, 4111111111111111, +1 (017) 555-7713, 1980-02-29, 2001-02-30, 97.51.17.173, a.b@mail.example.com"
    changed = pseudonyms.pseudonymise(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"), "key").collect()
    assert changed[0]["text"] == changed[1]["text"] and changed[0]["n_replaced"] == 6
    card, plain, phone, date, no_date, address, email = changed[0]["text"].split(", ")
    assert card.replace(" ", "") == plain != "4111111111111111"
    assert sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(plain))) % 10 == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone) and re.fullmatch(r"\d{4}-\d\d-\d\d", date)
    assert no_date == "2001-02-30" and email.endswith("@mail.example.com") and all(int(x) < 256 for x in address.split("."))


def test_more_formats(spark):
    # Made up for the test: none of these belongs to anyone.
    text = "12/25/1990, 02/30/1990, +49 30 1234567, +49301234567, 4111 1111 1111 1112"
    changed = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    month_first, no_date, phone, plain, card = changed["text"].split(", ")
    assert re.fullmatch(r"(0\d|1[0-2])/(1[3-9]|2\d|3[01])/\d{4}", month_first) and month_first != "12/25/1990"
    assert no_date == "02/30/1990" and changed["n_replaced"] == 4
    assert re.fullmatch(r"\+49 \d\d \d{7}", phone) and phone.replace(" ", "") == plain != "+49301234567"
    assert sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(card.replace(" ", "")))) % 10


def test_card_numbers_and_dates_are_one_to_one(spark):
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("n"))
    changed = numbers.select("n", pseudonyms.permuted_card(F.col("n"), "key").alias("m"))
    valid = lambda n: pseudonyms.check_digit(F.substr(n, F.lit(1), F.lit(3))) == F.right(n, F.lit(1))
    assert changed.select("m").distinct().count() == 10_000
    assert changed.where(valid(F.col("n")) != valid(F.col("m"))).count() == 0
    days = spark.range(146_097).select(F.date_add(F.lit("1800-01-01").cast("date"), F.col("id").cast("int")).alias("day")).where(
        F.day("day") > 12).select(F.date_format("day", "MM/dd/yyyy").alias("d"))
    other = days.select(pseudonyms.permuted_month_first(F.col("d"), "key").alias("d"))
    assert other.distinct().exceptAll(days).count() == 0 and other.distinct().count() == days.count()


def test_disguised_insults():
    lexicon = toxicity.Lexicon({"ciown": 5.0})
    assert [round(x) for x in toxicity.excess(["clown", "c1own", "CL0WN", "clown fish", "crown"], lexicon, ("clown fish",))] == [5, 5, 5, 0, 0]


def test_url_rules_and_reputation(spark):
    pages = [(i, f"http://bad.example.org/{i}") for i in range(60)] + [(100 + i, f"http://good.example.org/{i + 100}?x=1") for i in range(60)]
    pages += [(200, "http://Bad.example.org/new"), (201, "HTTP://a.EXAMPLE.com/en/1"), (202, "x://www.example.com/en/1"),
              (203, "x://a.net/es/"), (204, None), (205, "no scheme"), (206, "x://mynet/es/")]
    labels = [(i, 0) for i in range(60)] + [(i + 100, 1) for i in range(60)] + [(None, 0), (5, 1)]
    judged = hosts.judge(hosts.with_outcomes(spark.createDataFrame(pages, "page_id long, url string"),
                                             spark.createDataFrame(labels, "doc_id long, quality int")))
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in judged.collect()}
    assert len(found) == len(pages) == judged.count()
    assert all(found[i] == (None, "block") for i in [*range(60), 200]) and all(found[100 + i] == (None, "allow") for i in range(60))
    assert found[201] == ("example.com/en/", "block") and found[202] == ("www.example.com/en/", "allow")
    assert found[203] == ("net/es/", "block") and found[204][0] is found[205][0] is found[206][0] is None


def test_permutation_is_one_to_one(spark):
    numbers = spark.range(10_000).select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 4, "0"), "key", "x").alias("n"))
    assert numbers.distinct().where("n rlike '^[0-9]{4}$'").count() == 10_000


def test_best_branch_of_a_tree(spark):
    # Made-up replies: 1 has two answers, of which 3 leads to the better branch; 8 and 9 answer each other.
    rows = [(1, 1, None, "user", "q<|im_end|>", 0.0), (1, 2, 1, "assistant", "bad", -1.0), (1, 3, 1, "assistant", "<|good", 1.0),
            (1, 4, 3, "user", None, 0.0), (1, 5, 4, "assistant", "end", 1.0), (1, 8, 9, "user", "x", 9.0), (1, 9, 8, "user", "y", 9.0)]
    tree = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    made = chat.format_branches(tree).withColumn("turns", chat.read_turns(F.col("conversation"))).collect()
    assert len(made) == 1
    assert [tuple(t) for t in made[0]["turns"]] == [("user", "q<|im_end|>"), ("assistant", "<|good"), ("user", ""), ("assistant", "end")]
    assert [made[0]["conversation"][s["start"]:s["start"] + s["length"]] for s in made[0]["loss_spans"]] == ["<\\|good", "end"]
