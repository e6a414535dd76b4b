"""Token ids of documents as compressed files with direct access to single documents.

A token folder holds two Parquet tables. ``packs`` has one row for a run of consecutive documents in id order:
their ids, token counts, and the end of each one's Zstandard frame in the ``frames`` blob, so that a reader
fetches and decompresses only the frame it wants. ``dictionary`` has the shared compression dictionary, which
short documents need to compress at all; each pack names it by its hash. Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logshelf.llm.chunks import cut, joined
from logshelf.llm.scratch import new_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: The dictionary is trained on about this many documents, and on at most this many characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 500, 8192
_DICTIONARY_BYTES = 32 * 1024
_PACK_BYTES, _PACK_DOCS = 1 << 20, 4096
# Bytes of text whose ids are held at once, and distinct words that are Python strings at once.
_BYTES_AT_ONCE, _WORDS_AT_ONCE = 4 << 20, 4096
# White space next to a space, or a space at the end: such texts are not cut at every space.
_SPACE = "[\t-\r\x1c- \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_JOINING_SPACE = f"{_SPACE} | {_SPACE}| $"
# Chunks of Latin letters, digits, signs and line breaks, and the tokenizer's split pattern for them.
_PLAIN = r"^[!-~À-ÖØ-öø-ÿ](?:[\n!-~À-ÖØ-öø-ÿ]*[!-~À-ÖØ-öø-ÿ])?$"
_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|\n+(?!\S)|\n+")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    """Tokenizer of a definition, built once per worker process."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


def _strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _runs(values: pa.Array) -> Iterator[list[str]]:
    return (_strings(values.slice(n, _WORDS_AT_ONCE)) for n in range(0, len(values), _WORDS_AT_ONCE))


def _chunks(texts: pa.LargeStringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Chunks of all texts as ``cut`` gives them, and 0 and the number of chunks up to the end of each text.

    An empty text has one chunk, the mark of a first chunk.
    """
    marked = pc.binary_join_element_wise(pa.scalar("\n", texts.type), texts, pa.scalar("", texts.type))
    chunks = pc.split_pattern(marked, " ")
    joining = np.flatnonzero(pc.match_substring_regex(marked, _JOINING_SPACE))
    if len(joining):
        order = np.arange(len(texts))
        order[joining] = len(texts) + np.arange(len(joining))
        chunks = pa.concat_arrays([chunks, pa.array(map(cut, _strings(texts.take(joining))), chunks.type)]).take(order)
    return chunks.flatten().dictionary_encode(), np.append(0, np.cumsum(pc.list_value_length(chunks)))


class TextEncoder:
    """Token ids of whole texts, of which each distinct word is encoded once.

    Words stay in Arrow; only distinct ones become Python strings. Nothing is remembered between calls: most words that are
    rare enough to be new to one call are new to the next one too, and frequent ones are few.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._tokenize = tokenizer, tokenizer.model.tokenize
        self._letters = _byte_letters()

    def _piece_ids(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Packed ids of single pieces of the split pattern, which can go to the model directly."""
        ids, counts = [], [0]
        for run in _runs(pieces):
            spelled = "\0".join(run).encode().decode("latin-1").translate(self._letters).split(self._letters[0])
            tokens = list(map(self._tokenize, spelled))
            counts.extend(map(len, tokens))
            ids.append(np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32))
        ends = 4 * np.cumsum(counts, dtype=np.int64)
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(ids))])

    def _plain_ids(self, chunks: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Packed ids of chunks that hold no white space but line breaks inside."""
        # The first piece of each chunk starts with a space, and no other does.
        pieces = pa.concat_arrays([pa.array(_PIECE.findall(" " + " ".join(run)), pa.large_string()) for run in _runs(chunks)])
        first = np.flatnonzero(pc.starts_with(pieces, " "))
        pieces = pieces.dictionary_encode()
        return joined(self._piece_ids(pieces.dictionary).take(pieces.indices), np.append(first, len(pieces)))

    def _whole_ids(self, chunk: str) -> bytes:
        text = chunk[1:] if chunk[0] == "\n" else " " + chunk
        return array("i", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids_of(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text as 32-bit integers; null is an empty text."""
        if not texts:
            return []
        chunks, ends = _chunks(pa.array(texts, pa.large_string()).fill_null(""))
        is_plain = pc.match_substring_regex(chunks.dictionary, _PLAIN)
        plain, others = chunks.dictionary.filter(is_plain), chunks.dictionary.filter(pc.invert(is_plain))
        ids = pa.array(map(self._whole_ids, chain.from_iterable(_runs(others))), pa.large_binary())
        if len(plain):
            ids = pa.concat_arrays([self._plain_ids(plain), ids])
        place = np.argsort(np.argsort(pc.invert(is_plain), kind="stable"))
        whole = joined(ids.take(pa.array(place[chunks.indices])), ends)
        return [np.frombuffer(t.as_buffer(), np.int32) if t.as_buffer().size else np.zeros(0, np.int32) for t in whole]


def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(_tokenizer(definition))


def _portions(texts: pa.Array) -> list[pa.Array]:
    """Runs of texts of about ``_BYTES_AT_ONCE``; a longer text ends its run."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(sizes // _BYTES_AT_ONCE)) + 1), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(edges, edges[1:])]


def _with_end(ids: np.ndarray) -> bytes:
    return np.append(ids, END_ID).astype("<u4").tobytes()


def train_dictionary(samples: list[bytes]) -> bytes:
    """Zstandard dictionary for serialized ids; too few samples give their plain content instead."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:_DICTIONARY_BYTES]


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if len(dictionary) >= 8 else {}


def _write_packs(definition: str, dictionary: bytes, id_type: pa.DataType):
    digest = xxhash.xxh64_hexdigest(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = _encoder(definition), zstandard.ZstdCompressor(**_compression(dictionary))
        part, start = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def pack() -> pa.RecordBatch:
            row = {"part": part, "start_in_part": start, "ids": ids, "counts": counts,
                   "ends": np.cumsum([len(f) for f in frames]).tolist(), "dictionary": digest, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("start_in_part", pa.int64()), ("ids", pa.list_(id_type)),
                ("counts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("dictionary", pa.string()),
                ("frames", pa.binary())]))

        for batch in batches:
            found = (i for texts in _portions(batch.column(1)) for i in encoder.ids_of(texts.to_pylist()))
            for doc_id, own in zip(batch.column(0).to_pylist(), found):
                data = _with_end(own)
                ids.append(doc_id)
                counts.append(len(data) // 4)
                frames.append(compressor.compress(data))
                size += len(frames[-1])
                if size >= _PACK_BYTES or len(ids) >= _PACK_DOCS:
                    yield pack()
                    start += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield pack()
    return run


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_path: str | None = None) -> None:
    """Encode every document, add the end id, and write the token folder ``path`` in ascending id order.

    Null texts are written as empty ones, which hold the end id alone. A null id comes first; documents that share
    an id stand side by side, ordered by text. ``tokenizer_path`` defaults to the file in the folder that
    ``TOKENIZER_DIR`` names.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    share = max(1, texts.count() // SAMPLE_DOCS)
    sample = texts.filter(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select(F.substring("text", 1, SAMPLE_CHARS))
    encoder = _encoder(definition)
    samples = [r[0] for r in sample.limit(2 * SAMPLE_DOCS).collect()]
    dictionary = train_dictionary([_with_end(ids) for ids in encoder.ids_of(samples)])

    id_type = docs.schema[id_col].dataType
    schema = (f"part int, start_in_part bigint, ids array<{id_type.simpleString()}>, counts array<bigint>, "
              "ends array<bigint>, dictionary string, frames binary")
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(_write_packs(definition, dictionary, to_arrow_type(id_type)), schema).write.parquet(f"{path}/packs")
    docs.sparkSession.createDataFrame([(xxhash.xxh64_hexdigest(dictionary), bytearray(dictionary))],
                                      "dictionary string, content binary").write.parquet(f"{path}/dictionary")


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r["dictionary"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: id, ``start`` (ids of all documents before it) and ``token_ids``."""
    dictionaries = _dictionaries(spark, path)
    packs = spark.read.parquet(f"{path}/packs")
    sizes = packs.groupBy("part").agg(F.min(F.element_at("ids", 1)).alias("first_id"), F.max(
        F.col("start_in_part") + F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    # One row per written partition, in the order of the ranges they hold.
    starts, before = {}, 0
    for row in sorted(sizes.collect(), key=lambda r: r["part"]):
        starts[row["part"]] = before
        before += row["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {k: zstandard.ZstdDecompressor(**_compression(d)) for k, d in dictionaries.items()}
        for batch in batches:
            for pack in range(batch.num_rows):
                part, start, ids, counts, ends, digest, frames = (c.slice(pack, 1) for c in batch.columns)
                blob, ends, counts = frames[0].as_buffer(), [0, *ends[0].as_py()], counts[0].as_py()
                reader, first = readers[digest[0].as_py()], starts[part[0].as_py()] + start[0].as_py()
                data = [reader.decompress(blob[a:b]) for a, b in zip(ends, ends[1:])]
                offsets = np.cumsum([0, *counts])
                values = pa.array(np.frombuffer(b"".join(data), "<u4").astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [ids.flatten(), pa.array(first + offsets[:-1]),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)], ["id", "start", "token_ids"])

    id_type = packs.schema["ids"].dataType.elementType.simpleString()
    return packs.mapInArrow(run, f"id {id_type}, start bigint, token_ids array<int>")


def read_document(spark: SparkSession, path: str, doc_id: object) -> list[int] | None:
    """Token ids of one document, from its own frame; None if the folder doesn't hold it."""
    at = F.array_position("ids", doc_id).cast("int")
    begin = F.when(at > 1, F.element_at("ends", at - 1)).otherwise(0).cast("int")
    row = spark.read.parquet(f"{path}/packs").filter(at > 0).select(
        "dictionary", F.substring("frames", begin + 1, F.element_at("ends", at).cast("int") - begin).alias("frame")).first()
    if row is None:
        return None
    reader = zstandard.ZstdDecompressor(**_compression(_dictionaries(spark, path)[row["dictionary"]]))
    return np.frombuffer(reader.decompress(bytes(row["frame"])), "<u4").tolist()


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token folder of ``documents`` and reports each document as read back from it."""
    path = new_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)

    def checksum(lists: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(v.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()) for v in lists],
                        pa.int64())

    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", F.size("token_ids").cast(
        "bigint").alias("n_tokens"), F.arrow_udf(checksum, "bigint")("token_ids").alias("ids_crc32"))
