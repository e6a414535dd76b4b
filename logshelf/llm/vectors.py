"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of unit length are a bounded distance apart if their cosine is high enough. They are laid on a grid of that
width along the leading principal dimensions and sorted by grid cell; distances in these dimensions never exceed the whole
distance. The sorted sequence is cut into blocks, and the sequence is joined with itself by recursion on intervals: a
pair of intervals whose bounding boxes are too far apart is dropped, any other is split, down to the
blocks. Only then are vectors compared, again by halves.

Where few blocks are close, the close pairs are brought together by a shuffle. Where most are, that would write the vectors
once for each pair, so each task reads two parts of the stored blocks instead and nothing but links is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logshelf.llm.components import connected_components
from logshelf.llm.scratch import Scratch

#: Principal dimensions are fitted on about this many vectors; any directions give right results, good ones fast ones.
SAMPLE_VECTORS = 4096
_DIMENSIONS = 8
_BLOCK_ROWS = 2048
_LEAF_ROWS = 256
_FANOUT = 8
_SLACK = 1e-9
#: Up to this many close pairs per block, vectors are shuffled to their pairs.
_SHUFFLED_PAIRS = 4


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return unit_rows(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def _is_valid(vector: Column, size: int) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == size) & ~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal directions of the largest variance, as columns."""
    centred = sample - sample.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :_DIMENSIONS]


def _gap(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> float:
    """Squared distance between two boxes."""
    gaps = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
    return float(gaps @ gaps)


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float) -> np.ndarray:
    """Boolean matrix of the rows of ``a`` and ``b`` whose cosine is at least ``cosine``.

    Both are in grid order; halves whose boxes along ``axes`` are too far apart are skipped. Single precision rules out
    most of the others; what comes within its error of ``cosine`` is decided in double precision.
    """
    linked = np.zeros((len(a), len(b)), bool)
    short_a, short_b = a.astype(np.float32), b.astype(np.float32)
    doubtful = cosine - (a.shape[1] + 8) * float(np.finfo(np.float32).eps)
    at_a, at_b, limit = a @ axes, b @ axes, 2 - 2 * cosine + _SLACK

    def join(a0: int, a1: int, b0: int, b1: int) -> None:
        box_a, box_b = at_a[a0:a1], at_b[b0:b1]
        if _gap(box_a.min(0), box_a.max(0), box_b.min(0), box_b.max(0)) > limit:
            return
        if max(a1 - a0, b1 - b0) <= _LEAF_ROWS:
            near = short_a[a0:a1] @ short_b[b0:b1].T >= doubtful
            if near.any():
                rows, columns = a0 + np.flatnonzero(near.any(axis=1)), b0 + np.flatnonzero(near.any(axis=0))
                linked[np.ix_(rows, columns)] = a[rows] @ b[columns].T >= cosine
        elif a1 - a0 >= b1 - b0:
            join(a0, (a0 + a1) // 2, b0, b1)
            join((a0 + a1) // 2, a1, b0, b1)
        else:
            join(a0, a1, b0, (b0 + b1) // 2)
            join(a0, a1, (b0 + b1) // 2, b1)

    join(0, len(a), 0, len(b))
    return linked


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and for columns, a row of the same component of the link matrix (-1: no link)."""
    row_root, column_root = np.full(len(linked), -1), np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if row_root[start] >= 0:
            continue
        rows = np.array([start])
        while len(rows):
            row_root[rows] = start
            columns = np.flatnonzero(linked[rows].any(axis=0) & (column_root < 0))
            column_root[columns] = start
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & (row_root < 0))
    return row_root, column_root


def _blocks(axes: np.ndarray, id_type: pa.DataType):
    """Cuts a partition in grid order into blocks with their bounding boxes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_ROWS):
                ids, counts, vectors = (c.slice(start, _BLOCK_ROWS) for c in batch.columns[:3])
                places = _matrix(vectors) @ axes
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                    pa.array([ids.to_pylist()], pa.list_(id_type)), pa.array([counts.to_pylist()], pa.list_(pa.int64())),
                    pa.array([vectors.flatten().to_numpy(zero_copy_only=False).astype("<f8").tobytes()], pa.binary()),
                    pa.array([places.min(0).tolist()]), pa.array([places.max(0).tolist()])],
                    ["part", "number", "ids", "counts", "vectors", "low", "high"])
                number += 1
    return run


def _join_blocks(axes: np.ndarray, cosine: float, id_type: pa.DataType):
    """Links of each vector within a pair of blocks: their number, and one vector of the same component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = [c[i] for c in batch.columns]
                same = row[0].as_py() == row[1].as_py()
                (ids_a, counts_a, a), (ids_b, counts_b, b) = (
                    (np.array(r[0].as_py(), object), np.array(r[1].as_py(), np.int64),
                     unit_rows(np.frombuffer(r[2].as_buffer(), "<f8").reshape(len(r[0]), -1)))
                    for r in (row[2:5], row[5:8]))
                linked = linked_pairs(a, b, axes, cosine)
                some_a, some_b = linked.any(axis=1), linked.any(axis=0)
                if not some_a.any():
                    continue
                linked = linked[some_a][:, some_b]
                ids_a, counts_a, ids_b, counts_b = ids_a[some_a], counts_a[some_a], ids_b[some_b], counts_b[some_b]
                # Within one block, rows and columns are the same vectors; each one's link to itself tells so.
                rows, columns = _roots(linked)
                if same:
                    np.fill_diagonal(linked, False)
                sides = [(ids_a, linked @ counts_b, rows)] + ([] if same else [(ids_b, counts_a @ linked, columns)])
                for ids, links, roots in sides:
                    some = links > 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[some].tolist(), id_type), pa.array(links[some], pa.int64()),
                         pa.array(ids_a[roots[some]].tolist(), id_type)], ["id", "links", "near"])
    return run


def _close(a: str, b: str, limit: float) -> Column:
    """Whether two boxes (column prefixes) are at most ``sqrt(limit)`` apart."""
    gaps = F.zip_with(F.zip_with(f"{a}_low", f"{b}_high", lambda x, y: x - y),
                      F.zip_with(f"{b}_low", f"{a}_high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g) <= limit


def _block_pairs(boxes: DataFrame, count: int, limit: float, scratch: Scratch) -> DataFrame:
    """Pairs ``a <= b`` of block numbers whose boxes are close, by recursion from the whole sequence downwards."""
    levels = [boxes]
    while count > 1:
        count = ceil(count / _FANOUT)
        levels.append(levels[-1].groupBy(F.floor(F.col("block") / _FANOUT).alias("block")).agg(
            *[F.array(*[f(F.element_at(side, i + 1)) for i in range(_DIMENSIONS)]).alias(side)
              for side, f in (("low", F.min), ("high", F.max))]))
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "a bigint, b bigint")
    for level in reversed(levels[:-1]):
        a, b = (level.select(F.floor(F.col("block") / _FANOUT).alias(side), F.col("block").alias(f"{side}_block"),
                             F.col("low").alias(f"{side}_low"), F.col("high").alias(f"{side}_high")) for side in "ab")
        pairs = scratch.save(pairs.join(a, "a").join(b, "b").filter("a_block <= b_block").filter(
            _close("a", "b", limit)).select(F.col("a_block").alias("a"), F.col("b_block").alias("b")), "interval-pairs")
    return pairs


def _close_blocks(blocks: DataFrame, pairs: DataFrame, dense: bool, limit: float) -> DataFrame:
    """The contents of each pair of close blocks, side by side; ``dense`` says that most blocks are close."""
    contents = ("ids", "counts", "vectors")
    a, b = (blocks.select(F.col("block").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in (*contents, "low", "high")])
            for side in "ab")
    if dense:
        joined = a.hint("shuffle_replicate_nl").join(b, (F.col("a") <= F.col("b")) & _close("a", "b", limit))
    else:
        joined = pairs.join(a, "a").join(b, "b")
    return joined.select("a", "b", *[f"{side}_{c}" for side in "ab" for c in contents])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Links and group of every vector: columns id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``. ``component_id`` is the
    smallest id that links reach; ``kept`` marks the vector with that id. Equal vectors are compared once and
    counted in full. Vectors that are null or zero, hold nulls or non-finite numbers, or have another length than
    most, are linked with nothing. Each row gets a row, also where ids repeat; a null id never names a component.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession)
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"))
    usual = rows.filter("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    valid = rows.filter(_is_valid(F.col("vector"), usual["n"] if usual else 0))
    classes = scratch.save(valid.groupBy("vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n")).filter(
        "rep is not null"), "distinct-vectors")
    total = classes.count()
    isolated = rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    if not total:
        return isolated

    every = max(1, total // SAMPLE_VECTORS)
    sample = classes.filter(F.pmod(F.xxhash64("rep"), F.lit(every)) == 0).select("vector").limit(2 * SAMPLE_VECTORS)
    found = [r[0] for r in sample.collect()] or [classes.first()["vector"]]
    axes = _principal_axes(unit_rows(np.array(found)))
    axes = np.pad(axes, ((0, 0), (0, _DIMENSIONS - axes.shape[1])))
    limit = 2 - 2 * cosine + _SLACK
    width = sqrt(limit)

    def cells(batch: pa.Array) -> pa.Array:
        return pa.array(np.floor(_matrix(batch) @ axes / width).astype(np.int32).tolist(), pa.list_(pa.int32()))

    id_type = vectors.schema[id_col].dataType
    arrow_id, sql_id = to_arrow_type(id_type), id_type.simpleString()
    # The id in the sort order spreads a crowded cell over several partitions.
    ordered = classes.select("rep", "n", "vector", F.arrow_udf(cells, "array<int>")("vector").alias("cell")).repartitionByRange(
        ceil(total / _BLOCK_ROWS / 2), "cell", "rep").sortWithinPartitions("cell", "rep")
    blocks = scratch.save(ordered.mapInArrow(
        _blocks(axes, arrow_id), f"part int, number int, ids array<{sql_id}>, counts array<bigint>, vectors binary, "
        "low array<double>, high array<double>"), "blocks")
    parts = blocks.groupBy("part").count()
    before = parts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    numbered = blocks.join(F.broadcast(before), "part").withColumn("block", F.col("before") + F.col("number"))
    count = blocks.count()
    pairs = _block_pairs(numbered.select("block", "low", "high"), count, limit, scratch)
    compared = _close_blocks(numbered, pairs, pairs.count() > _SHUFFLED_PAIRS * count, limit)
    links = scratch.save(compared.mapInArrow(_join_blocks(axes, cosine, arrow_id),
                                             f"id {sql_id}, links bigint, near {sql_id}"), "vector-links")
    roots = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b")), scratch)
    groups = (classes.join(links.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left")
              .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                      F.coalesce("root", "rep").alias("component_id")))
    return (rows.join(groups, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table in ``folder``."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
