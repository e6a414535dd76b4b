"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from logshelf.llm import (
    bpe, decontamination, language, passages, quality, shards, simhash, token_files, url_filter, vectors)
from logshelf.llm.chunks import ChunkEncoder
from logshelf.llm.components import connected_components
from logshelf.llm.scratch import Scratch

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in ("", "n", "r", "st")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Documents with copies, near copies, shared passages, odd white space, one very long text, nulls and blanks."""
    rng = random.Random(5)
    shared, found = prose(rng, 45), [None, "", " \n ", "one", "one two", "ÉTÉ Naïve\x0bcafé 東京 \u00a0x"]
    for i in range(60):
        text = prose(rng, rng.choice([5, 19, 20, 21, 60, 200]))
        found += [text, text] if i % 9 == 0 else [text]
        if i % 5 == 0:
            found.append(f"{prose(rng, 7)}\n{shared}\t{prose(rng, i)}")
    base = prose(rng, 900).split(" ")
    found += [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 900, 30)]
    return found + ["again and again " * 40, prose(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups(n, linked):
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def simple_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(v >> b & 1 for v in values) * 2 > len(values))


def test_simhash_groups(docs, texts):
    prints = [simple_fingerprint(t) for t in texts]
    roots = groups(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots))}
    assert sorted(r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(roots))


@pytest.mark.parametrize("distance, bucket_rows", [(2, 256), (2, 2), (3, 256), (3, 1)])
def test_fingerprint_links_join_the_same_groups_in_crowded_buckets(spark, distance, bucket_rows):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values)[:4]:
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(40)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    scratch = Scratch(spark)
    frame = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    links = simhash.fingerprint_links(frame, distance, scratch, bucket_rows=bucket_rows)
    found = {r["node"]: r["root"] for r in connected_components(links, scratch).collect()}
    near = lambda a, b: ((signed[a] ^ signed[b]) & (1 << 64) - 1).bit_count() <= distance
    assert [found.get(v, v) for v in signed] == [signed[r] for r in groups(len(signed), near)]


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 500), (7, 7), (None, 3)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in connected_components(links, Scratch(spark)).collect()}
    assert roots == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def without_repeats(texts, window=20):
    seen, found = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for p in range(len(words) - window + 1):
            run = tuple(words[p:p + window])
            gone |= set(range(p, p + window)) if run in seen else set()
            seen.add(run)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        found[i] = (len(words), len(gone), kept.decode())
    return found


def test_repeated_passages(docs, texts):
    cut = passages.remove_repeated_passages(docs)
    rows = cut.select("doc_id", "n_words", "n_removed", passages.kept_words(cut["kept"]).alias("words")).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == without_repeats(texts)
    left = {r["doc_id"]: r for r in passages.drop_repeated_passages(docs).collect()}
    expected = without_repeats(texts)
    assert set(left) == {i for i, (n, gone, _) in expected.items() if gone < n or not n}
    assert all(r["text"] == texts[i] for i, r in left.items() if not expected[i][1])


def test_passages_that_differ_in_one_long_word(spark):
    # Two words whose letters alternate in opposite ways: simple rolling hashes take them for equal.
    flips = [bin(i).count("1") % 2 for i in range(1 << 12)]
    a, b = ("".join("ab"[x ^ y] for x in flips) for y in (0, 1))
    rest = " ".join(WORDS[:19])
    docs = spark.createDataFrame([(1, f"{a} {rest}"), (2, f"{b} {rest}"), (3, f"{a} {rest}")], "doc_id bigint, text string")
    found = passages.remove_repeated_passages(docs).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, found)) == [(1, 0), (2, 0), (3, 20)]


def test_passages_are_found_in_few_texts_at_once():
    text = " ".join(map(str, range(100)))
    batch = pa.RecordBatch.from_pydict({"id": list(range(2000)), "copy": [0] * 2000, "text": [text] * 2000,
                                        "spans": [[{"start": 3, "more": 1}]] * 2000})
    found = list(passages._path_rows(20, 6)(iter([batch.select(["id", "copy", "text"])])))
    assert max(len(part.column(0).unique()) for part in found) <= 256
    assert pa.Table.from_batches(found)["id"].unique().to_pylist() == list(range(2000))


def test_passages_with_repeated_ids(spark):
    text, other = prose(random.Random(2), 40), prose(random.Random(3), 40)
    rows = [(1, text), (1, text), (1, other), (None, other)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r["doc_id"], r["n_removed"]) for r in found) == {(1, 0): 2, (1, 40): 1, (None, 0): 1}


def test_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 12))
    rows = [(c + rng.normal(size=12) * s).tolist() for c in centres for s in (0, 0.1, 0.2, 0.3) for _ in range(5)]
    rows += [rows[3]] * 4 + [None, [], [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [1.0] * 5]
    matrix = np.array(rows[:-6])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = matrix @ matrix.T >= 0.95
    roots = groups(len(matrix), lambda a, b: linked[a, b]) + list(range(len(matrix), len(rows)))
    links = [int(n) - 1 for n in linked.sum(axis=1)] + [0] * 6
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    found = {r[0]: tuple(r[1:]) for r in vectors.near_duplicate_vectors(frame).collect()}
    assert found == {i: (n, r, i == r) for i, (n, r) in enumerate(zip(links, roots))}


def test_vector_blocks_skip_nothing():
    rng = np.random.default_rng(8)
    a = vectors.unit_rows(np.sort(rng.normal(size=(700, 3)), axis=0))
    linked = vectors.linked_pairs(a, a[::2], np.eye(3), 0.99)
    assert (linked == (a @ a[::2].T >= 0.99)).all()


def test_vectors_are_not_shuffled_to_each_pair_of_blocks(spark, monkeypatch):
    rows = np.random.default_rng(3).normal(size=(300, 64))
    rows = np.concatenate([rows, rows[:40] + 0.02, rows[:20] - 0.02])
    plans, close_blocks = [], vectors._close_blocks

    def planned(*args):
        joined = close_blocks(*args)
        plans.append(joined._jdf.queryExecution().executedPlan().toString())
        return joined

    monkeypatch.setattr(vectors, "_BLOCK_ROWS", 10)
    monkeypatch.setattr(vectors, "_close_blocks", planned)
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicate_vectors(frame).collect()}
    unit = vectors.unit_rows(rows)
    assert found == dict(enumerate(((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()))
    assert "CartesianProduct" in plans[0] and "hashpartitioning(a" not in plans[0]


def test_language_held_out_accuracy(spark, data_dir):
    rows = language.document_languages(spark, f"{data_dir}/sf0.01").join(
        spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_language_mixture(spark):
    rows = [(i, t, k, "", 0) for i, (t, k) in enumerate([("the weather of the north", "en"), ("le temps du nord est beau", "fr")] * 20)]
    model = language.learn_languages(spark.createDataFrame(rows, SCHEMA))
    assert list(model.mixture("the north of the weather")) == ["en"]
    both = model.mixture("the weather of the north " * 6 + "le temps du nord est beau " * 4)
    assert list(both) == ["en", "fr"] and abs(sum(both.values()) - 1) < 0.01
    assert model.mixture(None) == model.mixture("12 !?") == {}


def test_letters_of_every_script_count():
    for text in ("\U0001e900\U0001e901", "\U000104b0", "\U0001d400\U0001d401", "\U00020000", "\u00e9"):
        assert len(language.ngram_counts(text)[0])
    for text in ("\U0001f600", "12 + 3", "\U0003fffd", "", None):
        assert not len(language.ngram_counts(text)[0])


def test_unlabelled_documents_with_letters_stay(spark):
    texts = ["some words", "\u0434\u0430", "12 + 3 = 15", "", None]
    docs = spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    assert {r["doc_id"] for r in language.keep_identified(docs).collect()} == {0, 1}
    assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {0, 1}


def test_quality_held_out_accuracy(spark, data_dir):
    scored = quality.document_quality(spark, f"{data_dir}/sf0.01").filter("held_out")
    rows = scored.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    rows = sorted(token_files.read_token_files(spark, path).collect())
    assert [r["token_ids"] for r in rows] == expected
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert token_files.read_document(spark, path, 9) == expected[9]
    assert token_files.read_document(spark, path, -1) is None


def test_byte_bpe_equals_the_reference_tokenizer(docs, texts):
    codec = bpe.ByteBPE(bpe.parse_ranks(bpe._read_ranks(None)))
    encoder = ChunkEncoder(codec.encode, cache_bytes=10_000)
    ranks = {t: r for r, t in codec.tokens.items()}
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, tokens = random.Random(6), [t.decode() for t in ranks if t.decode("utf-8", "ignore").encode() == t]
    samples = ["".join(rng.choice(tokens) for _ in range(rng.randint(1, 15))) for _ in range(3000)]
    samples += ["".join(rng.choice(" \n\t'sa\u3000é!") for _ in range(20)) for _ in range(1000)] + ["ab" * 5000]
    for text in samples:
        ids = expected.encode_ordinary(text)
        assert codec.encode(text) == encoder.ids(text).tolist() == ids
        assert codec.decode(ids) == text.encode()
    for row in docs.select("doc_id", bpe.digest_ids(bpe.encode_text(docs["text"])).alias("d")).collect():
        text = texts[row["doc_id"]] or ""
        ids = expected.encode_ordinary(text)
        assert tuple(row["d"]) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                   hashlib.sha256(text.encode()).hexdigest())


def test_words_of_many_texts_are_encoded_once():
    codec, calls = bpe.ByteBPE(bpe.parse_ranks(bpe._read_ranks(None))), []

    def encode_many(pieces):
        calls.append(pieces)
        return codec.encode_pieces(pieces)

    encoder = ChunkEncoder(codec.encode, plain=bpe._PLAIN, split=codec.split, encode_many=encode_many)
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé.,'s\n中") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts = [rng.choice([" ", " ", "  ", " \n"]).join(rng.choices(words, k=50)) for _ in range(200)] + [None, "", " ", " a "]
    for _ in range(2):
        assert [i.tolist() for i in encoder.ids_of(texts)] == [codec.encode(t or "") for t in texts]
    pieces = [p for call in calls for p in call]
    assert len(pieces) == len(set(pieces)) > 300


def test_token_file_encoder_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        encoder = token_files._encoder(f.read())
    rng = random.Random(5)
    texts = ["".join(rng.choice("  \n'slmveré!.1ab中\x85") for _ in range(rng.randint(0, 20))) for _ in range(5000)]
    texts += ["<|endoftext|> a", "it's.\nThen they'll"]
    assert [i.tolist() for i in encoder.ids_of(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_file_encoder_makes_no_string_for_each_word():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = token_files._encoder(f.read())
    texts, n_words = ["so it is. " * 1000 + "end"] * 100, 300_100
    tracemalloc.start()
    try:
        ids = encoder.ids_of(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(map(len, ids)) == n_words + 100_000  # each full stop is a token
    assert peak < 32 * n_words


def test_url_rules_and_vocabulary(spark):
    urls = {None: ("", "", None, "allow"), "example.org/es/1": ("", "", None, "allow"),
            "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
            "x://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
            "x://example.org?a/b://c": ("example.org", "", None, "allow"),
            "x://casino.test/": ("casino.test", "/", None, "block"), "x://casinos.test/": ("casinos.test", "/", None, "allow"),
            "x://free.test/free": ("free.test", "/free", None, "allow"), "x://free.test/pills": ("free.test", "/pills", None, "block")}
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found == urls


def test_vocabulary_sees_the_whole_address(spark):
    urls = {"http://a.test/go?to=casino": "block", "http://a.test/#jackpot": "block", "casino.test/jackpot": "block",
            "http://a.test/?q=my%20casino": "block", "http://a.test/?q=casinos": "allow", "a.test/?q=1": "allow",
            "http://a.test/?utm_medium=ads": "allow", "http://ads.test/?go=tracker": "block",
            "http://a.org/?q=casino": "allow", None: "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["url"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()} == urls


def test_one_telling_word_blocks_an_address():
    judged = url_filter.UrlFilter()
    for word in ("adult", "casino", "gambling", "porn", "spam", "warez"):
        assert judged.judge(f"blog.{word}-corner.test", "/1") == (None, "block")
        assert judged.judge("blog.test", f"/{word}/1") == (None, "block")
    for host in ("free-range-farm.test", "cheap.test", "adulthood.test"):
        assert judged.judge(host, "/1") == (None, "allow")


def test_shards_match_the_mixture(docs, texts):
    rows = shards.assign_shards(docs, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    sizes = Counter(r["shard"] for r in rows)
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for name, n in Counter(source.values()).items():
        own = Counter(r["shard"] for r in rows if source[r["doc_id"]] == name)
        assert all(abs(own[s] - n / 4) <= 2 for s in range(4))


def test_small_sources_spread_over_all_shards(spark):
    rows = [(i, f"text {i}", "large" if i % 2 else f"site {i}") for i in range(4000)]
    placed = shards.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), 8).collect()
    small = Counter(r["shard"] for r in placed if r["doc_id"] % 2 == 0)
    assert len(small) == 8 and min(small.values()) > 190 and max(small.values()) < 310


def test_benchmark_items_in_long_documents(spark, docs):
    rng = random.Random(11)
    items = [prose(rng, n) for n in (5, 12, 40)]
    half = " ".join(items[2].split()[:24])
    most = " ".join(items[2].split()[:37])
    long = prose(rng, 4000)
    texts = [f"{long} {items[0]} {long}", f"{long}\n{items[1].upper()}! {long}", half, f"{long} {most}", long, None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, ""), (None, items[0])], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(frame, benchmark).collect()}
    assert found == {(0, 0), (0, None), (1, 1), (3, 2)}
    assert [r["doc_id"] for r in decontamination.drop_contaminated(frame, benchmark).orderBy("doc_id").collect()] == [2, 4, 5, 6]


def test_empty_tables(spark, empty, tmp_path):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vectors.near_duplicate_vectors(none).count() == 0
    for result in (simhash.drop_near_duplicates(empty), passages.drop_repeated_passages(empty), shards.assign_shards(empty),
                   language.keep_identified(empty), decontamination.drop_contaminated(empty, empty.withColumnRenamed("doc_id", "item_id")),
                   bpe.tokenize(empty)):
        assert result.count() == 0
    token_files.write_token_files(empty, str(tmp_path / "t"))
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0


def test_pipeline_stages_keep_columns(spark, docs, texts, data_dir):
    frame = docs.selectExpr("*", "'x' as component_id", "'y' as kept", "1 as name", "2 as id", "3 as spans", "4 as gone_id")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, frame, f"{data_dir}/sf0.001")
        assert after.columns == frame.columns
        kept = {r["doc_id"] for r in after.collect()}
        assert kept and kept <= set(range(len(texts)))
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").columns == ["doc_id", "token_ids", "n_tokens"]
