"""Repeated lines against a brute-force version. All texts here are made up for the tests."""

import hashlib
import random
import re

import pytest

from logshelf.llm import lines

SCHEMA = "doc_id bigint, text string, kept string, hash string"


def expected(rows, min_chars=10):
    """Kept text, lines and dropped lines of (id, text) rows with distinct ids."""
    def key(line):
        return re.sub(r"[A-Z]+", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    first = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    out = {}
    for doc_id, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < min_chars or first[key(x)] == doc_id]
        out[doc_id] = ("\n".join(kept), len(own), len(own) - len(kept))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    common = ["All rights reserved here", "  ALL RIGHTS RESERVED HERE\t", "short", "", "ÉTÉ à la plage", "été à la plage",
              "exactly 10", "line\x0bwith\x0codd ends \r", " kept blank at the front", "𝒜𝒜𝒜𝒜𝒜𝒜𝒜𝒜𝒜𝒜"]
    texts = [None, "", "\n", "\n\n", "All rights reserved here"]
    for i in range(150):
        texts.append("\n".join(rng.choice([*common, f"own line number {rng.randrange(400)}"]) for _ in range(rng.randrange(9))))
    texts += ["\n".join(f"own line number {i % 500}" for i in range(20_000))] + ["a text\nof many copies"] * 40
    ids = rng.sample(range(-500, 5000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("batches", [1, 3, 9])
def test_repeated_lines(spark, rows, batches):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(4)
    found = lines.drop_repeated_lines(docs, batches=batches)
    assert found.columns == ["doc_id", "text", "hash", "kept", "n_lines", "n_dropped"]
    assert {r["doc_id"]: (r["kept"] or "", r["n_lines"], r["n_dropped"]) for r in found.collect()} == expected(rows)


def test_rows_without_or_with_repeated_ids(spark):
    line = "a line that all of them hold"
    rows = [(None, line), (None, line), (1, f"{line}\nx"), (1, f"{line}\nx"), (1, f"y\n{line}"), (2, f"z\n{line}")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in found.collect()) == [
        (0, line), (0, line), (1, f"{line}\nx"), (1, f"{line}\nx"), (1, f"y\n{line}"), (2, "z")]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert lines.document_lines(spark, str(tmp_path)).count() == 0


def test_runs_are_merged_and_hold_each_hash_once(spark):
    runs = lines.LineRuns(spark, runs_per_level=2)
    for batch in range(7):
        runs.add(spark.createDataFrame([(bytes([h]), batch) for h in range(batch, batch + 5)], "hash binary, first bigint"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert sorted((r["hash"][0], r["first"]) for r in runs.table().collect()) == [(h, max(0, h - 4)) for h in range(11)]
    runs.remove()


def test_stored_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    want = expected([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    found = lines.document_lines(spark, f"{data_dir}/sf0.01").collect()
    assert {r["doc_id"]: (r["kept_sha256"], r["n_lines"], r["n_dropped"]) for r in found} == {
        k: (hashlib.sha256(t.encode()).hexdigest(), n, d) for k, (t, n, d) in want.items()}
