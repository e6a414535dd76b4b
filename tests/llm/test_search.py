"""Ranked search against a brute-force version. All texts here are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from logshelf.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    """(item, rank, document, score) rows, every document scored for every item."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, c in counted:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(4000)] + ["ÉTÉ", "été", "It's", "x_y", "東京"]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    docs = [None, "", " ,;\n", "W1 w1-W2"] + [text(rng.choice([1, 5, 40, 300])) for _ in range(900)] + [text(12)] * 90
    docs.append(text(300_000))
    items = [None, "", "...", "absent"] + [text(rng.choice([1, 3, 30])) for _ in range(40)]
    return list(zip(rng.sample(range(9999), len(docs)), docs)), list(enumerate([*items, items[5], docs[-2]]))


@pytest.mark.parametrize("block_queries, cells", [(1000, 1 << 22), (17, 1)])
def test_best_documents(spark, texts, monkeypatch, block_queries, cells):
    monkeypatch.setattr(search, "BLOCK_QUERIES", block_queries)
    monkeypatch.setattr(search, "_MATRIX_CELLS", cells)
    docs = spark.createDataFrame([(*d, 1) for d in texts[0]], "doc_id bigint, text string, score int").repartition(6)
    items = spark.createDataFrame(texts[1], "item_id int, text string")
    found = search.best_documents(docs, items, k=20)
    assert sorted(map(tuple, found.collect())) == brute_force(*texts, 20)


def test_text_ids_nulls_and_repeated_rows(spark):
    docs = spark.createDataFrame([("b", "red fox"), (None, "red fox"), ("b", "red fox"), ("a", "red fox"), ("c", "owl")],
                                 "name string, text string")
    queries = spark.createDataFrame([("q", "fox"), ("q", "fox"), (None, "owl")], "name string, text string")
    found = search.best_documents(docs, queries, 3, "name", "text", "name").collect()
    assert sorted((r["query_name"] or "", r["rank"], r["name"] or "") for r in found) == [
        ("", 1, "c"), *[("q", rank, name) for rank, name in ((1, ""), (2, "a"), (3, "b")) for _ in range(2)]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "fox")], "item_id int, text string")
    assert search.best_documents(docs, items).count() == 0
    assert search.best_documents(items.select(items.item_id.alias("doc_id"), "text"), items.limit(0)).count() == 0


def test_stored_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    want = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 50)
    assert sorted(map(tuple, search.benchmark_search(spark, folder).collect())) == want
