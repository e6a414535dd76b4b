"""Phrases against a brute-force version. All texts here are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from logshelf.llm import phrases


def brute_force(docs, least, top, covered=80):
    rows, by_lang = [], {}
    for lang, text in docs:
        by_lang.setdefault(lang or "und", []).append(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    for lang, texts in by_lang.items():
        f = Counter()
        for text in texts:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                f.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
        total = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        dropped = {q[i:i + n] for q, c in found.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
                   if 100 * c >= covered * f[q[i:i + n]]}
        scored = []
        for p, a in found.items():
            if p not in dropped:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, rank, p.decode(), -a, left, right, total, -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.8)) % 300}" for _ in range(3000)] + ["ÉTÉ", "été", "New", "x\x1fy", "a b"]
    fixed = ["New York City hall", "once upon a time", "once upon a day", "to be or not to be"]

    def text(n):
        parts = [rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) + rng.choice(words if rng.random() < 0.9 else fixed)
                 for _ in range(n)]
        return "".join(parts)

    found = [(rng.choice(["en", "en", "de", None]), text(rng.choice([0, 1, 3, 80]))) for _ in range(500)]
    return [*found, ("en", None), ("en", "a a a a a a a a"), ("en", text(20_000)), ("de", " . , ")] + [("fr", "very same words again here")] * 300


@pytest.mark.parametrize("group_suffixes, flush", [(1 << 20, 1 << 20), (500, 3000), (40, 100)])
def test_phrases(spark, docs, monkeypatch, group_suffixes, flush):
    monkeypatch.setattr(phrases, "_FLUSH_WORDS", flush)
    table = spark.createDataFrame([(*d, "x") for d in docs], "lang string, text string, words string").repartition(3)
    found = phrases.find_phrases(table, least=6, top=150, group_suffixes=group_suffixes)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, 6, 150)


def test_empty_tables(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.find_phrases(spark.createDataFrame([("en", None), (None, "")], "lang string, text string")).count() == 0


def test_stored_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    want = brute_force([(r["lang"], r["text"]) for r in docs.collect()], 30, 2000)
    assert sorted(map(tuple, phrases.document_phrases(spark, f"{data_dir}/sf0.01").collect())) == want
