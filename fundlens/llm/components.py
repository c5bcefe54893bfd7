"""Connected components of a graph held in a Spark table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import materialize


# Edges that a task joins at once (16 bytes each, and a few times that while it works).
CHUNK = 2_000_000


def _stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Edges from each node to the smallest one that these edges connect it with."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    least = np.arange(len(ids))
    while True:
        lower = np.minimum(least[a], least[b])
        if (lower == least[a]).all() and (lower == least[b]).all():
            break
        for end in (least[a], least[b]):
            np.minimum.at(least, end, lower)
        while (least[least] != least).any():
            least = least[least]
    at = np.flatnonzero(least != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[least[at]])], ["a", "b"])


def _joined_in_chunks(edges: DataFrame, count: int) -> DataFrame:
    """Fewer edges with the same components: each chunk of the ``count`` edges becomes stars."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append([batch["a"].to_numpy(), batch["b"].to_numpy()])
            rows += batch.num_rows
            if rows >= CHUNK:
                yield _stars(*map(np.concatenate, zip(*waiting)))
                waiting, rows = [], 0
        if rows:
            yield _stars(*map(np.concatenate, zip(*waiting)))

    tasks = max(1, count // CHUNK)
    return materialize(edges.coalesce(tasks).mapInArrow(join, "a long, b long").distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either points at one other node or is only pointed at."""
    ends = edges.select("a", F.lit(1).alias("out")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("a").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return nodes.where("out > 1 or out = 1 and least = 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in an edge.

    ``edges`` has two long columns ``a`` and ``b``. Chunks of edges are joined within a task
    first, which leaves little to do between them. Every round links each node's larger
    neighbours, then its smaller ones, to the smallest node it sees, until all point at
    their component's smallest id. Rounds grow with the logarithm of the graph, and a node
    with very many edges is aggregated in parts before it is shuffled. The joins are never
    broadcast: over many rounds, that would fill the driver.
    """
    edges = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    count = edges.count()
    edges = _joined_in_chunks(edges, count)
    # Edges that fit into one chunk are joined completely by then.
    while count >= CHUNK and not _only_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(least.hint("merge"), "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(rest.union(least).distinct())
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        roots.select("b", "b")
    )
