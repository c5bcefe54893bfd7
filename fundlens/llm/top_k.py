"""Exact search for the vectors with the largest inner product.

A vector is cut into segments, at three resolutions, and each segment is described by its
mean and its deviation from it. For two vectors, the product of the means plus the product
of the deviations bounds a segment's share of the inner product from above, which is the
same as a lower bound on their distance. Candidates are tested coarse to fine, against the
worst of a query's best results so far; only survivors are multiplied in full.

Vectors and queries travel in packed blocks. Every block of vectors meets every block of
queries, and a pair of blocks returns at most ``k`` rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
QUERY_BLOCK = 512
# Vectors examined between two updates of the results so far.
STEP = 512
# Lengths of the segments, coarse to fine.
SEGMENTS = (32, 8, 4)
_PACKED = "size int, ids binary, vectors binary"
# Components travel as the smallest of these types that holds a whole block.
_KINDS = {2: np.int16, 4: np.int32, 8: np.float64}


def _packed_vectors(vectors: np.ndarray) -> bytes:
    low, high = vectors.min(), vectors.max()
    for kind in (np.int16, np.int32):
        if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max:
            return vectors.astype(kind).tobytes()
    return vectors.tobytes()


def _unpacked_vectors(packed: bytes, rows: int, size: int) -> np.ndarray:
    kind = _KINDS[len(packed) // (rows * size)]
    return np.frombuffer(packed, kind).reshape(rows, size).astype(np.float64)


def _pack(rows: int):
    """Pack the valid vectors of a partition, by their length, into blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*waiting.pop(size), strict=True))
            if len(ids) > rows:
                waiting[size] = [(ids[rows:], vectors[rows:])]
            return pa.RecordBatch.from_pydict(
                {
                    "size": pa.array([size], pa.int32()),
                    "ids": pa.array([ids[:rows].tobytes()], pa.binary()),
                    "vectors": pa.array([_packed_vectors(vectors[:rows])], pa.binary()),
                }
            )

        for batch in batches:
            ids, vectors = batch.column(0), batch.column(1)
            valid = np.array(ids.is_valid()) & np.array(vectors.is_valid())
            ids, vectors = ids.filter(pa.array(valid)), vectors.filter(pa.array(valid))
            values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            sizes = np.array(vectors.value_lengths(), dtype=np.int64)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes[sizes > 0]).tolist():
                own = sizes == size
                found = values[starts[own][:, None] + np.arange(size)]
                finite = np.isfinite(found).all(1)  # a null component reads as NaN
                part = (np.array(ids, dtype=np.int64)[own][finite], found[finite])
                waiting.setdefault(size, []).append(part)
                while sum(len(i) for i, _ in waiting.get(size, [])) >= rows:
                    yield block(size)
        for size in list(waiting):
            if sum(len(i) for i, _ in waiting[size]):
                yield block(size)

    return pack


def _described(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that their product is the bound."""
    size = vectors.shape[1]
    padded = np.pad(vectors, ((0, 0), (0, -size % length)))
    parts = padded.reshape(len(vectors), -1, length)
    means = parts.mean(2)
    deviations = np.sqrt(((parts - means[:, :, None]) ** 2).sum(2))
    return np.hstack([means * np.sqrt(length), deviations])


def _search(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                vectors, queries = (
                    _unpacked_vectors(row[c], len(i), row["size"])
                    for c, i in (("vectors", ids), ("queries", query_ids))
                )
                found = _best_of_block(ids, vectors, query_ids, queries, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in found], ["query_id", "vec_id", "score"]
                )

    return best


def _best_of_block(ids, vectors, query_ids, queries, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best vectors of one block for every query."""
    order = np.argsort(ids, kind="stable")  # ties then go to the smaller id
    ids, vectors = ids[order], vectors[order]
    levels = [(_described(queries, n), _described(vectors, n)) for n in SEGMENTS]
    scores = np.full((len(queries), k), -np.inf)
    places = np.full((len(queries), k), -1)
    for begin in range(0, len(ids), STEP):
        part = slice(begin, begin + STEP)
        worst = scores.min(1)
        alive = np.ones((len(queries), len(ids[part])), bool)
        for of_queries, of_vectors in levels:
            # A bound is rounded, so it gets a little room.
            bound = of_queries @ of_vectors[part].T
            alive &= bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 > worst[:, None]
            if not alive.any():
                break
        some, left = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        if not len(some):
            continue
        product = queries[some] @ vectors[part][left].T
        product[~alive[np.ix_(some, left)]] = -np.inf
        product[query_ids[some][:, None] == ids[part][left]] = -np.inf
        joined = np.hstack([scores[some], product])
        at = np.hstack([places[some], np.broadcast_to(left + begin, product.shape)])
        top = np.argsort(-joined, axis=1, kind="stable")[:, :k]
        scores[some] = np.take_along_axis(joined, top, 1)
        places[some] = np.take_along_axis(at, top, 1)
    rows, ranks = np.nonzero(np.isfinite(scores))
    chosen = places[rows, ranks]
    return query_ids[rows], ids[chosen], scores[rows, ranks].astype(np.int64)


def top_k(
    vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = 1024
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's best vectors.

    Every component x counts as floor(``scale`` * x), and the score is the integer inner
    product. A query's own id is no candidate, and ties go to the smaller id. Rows that are
    null, empty, or hold a null or non-finite component take no part; vectors only meet
    queries of their own length. Scores are exact below 2**53. A repeated row is a further candidate, but a repeated query
    id is searched once, with the smallest of its vectors.
    """

    def whole(frame: DataFrame) -> DataFrame:
        usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return frame.where(usable & F.col(vec_id).isNotNull()).select(
            F.col(vec_id).cast("long").alias("id"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
        )

    asked = whole(queries).groupBy("id").agg(F.min("v").alias("v"))
    # Each share of the vector blocks gets its own copy of the query blocks.
    shares = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = whole(vectors).mapInArrow(_pack(BLOCK), _PACKED)
    blocks = blocks.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int"))
    asked_blocks = asked.mapInArrow(_pack(QUERY_BLOCK), _PACKED).select(
        "size",
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
    )
    # The copies of the queries are far larger than the queries, whose size Spark goes by, so
    # neither side may be broadcast.
    met = blocks.join(asked_blocks.hint("merge"), ["size", "share"])
    partial = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
