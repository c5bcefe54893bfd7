"""Near-duplicate documents by bottom-k sketches and exact similarity.

A document is the set of its runs of a few words, as 64-bit hashes. Its sketch keeps the
smallest hashes. The search has these steps:

1. Documents with equal sets form a class, which its smallest id stands for.
2. Inverted lists of neighbouring retained values bring likely partners together. Every
   member is compared with its list's smallest id first. Lists whose members are joined by
   then are done; in the others, the members outside the largest joined part meet all.
3. The sketch of the union of two sets estimates their similarity. Pairs well below the
   threshold end here; the others form candidate clusters.
4. Within a cluster, full sets are compared, and exact similarity decides. All members meet
   the first one; only those that it isn't similar to go on to meet all others.

A long list or cluster is dealt into blocks that are compared pairwise in separate tasks,
so none has to fit into one. Only links that join separate parts leave a task, never all
pairs of a group. Two sets at the threshold miss each other with a chance of about 1e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from fundlens.llm.components import connected_components
from fundlens.llm.words import mix, shingles, word_runs
from fundlens.session import materialize

# Retained values of a sketch, and how many of the smallest make inverted lists.
RETAINED = 64
LISTED = 24
# A block holds about this many documents, or set elements if those are more.
BLOCK_ROWS = 512
BLOCK_VALUES = 500_000
# Cluster members up to this count travel to the executors whole (16 bytes each).
BROADCAST_ROWS = 500_000

_SKETCH = (
    StructType()
    .add("n", "long")
    .add("sum", "long")
    .add("mixed", "long")
    .add("sketch", "binary")
)


def _sketches(size: int):
    @F.arrow_udf(_SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        n, total, mixed, kept = [], [], [], []
        for words in word_runs(texts):
            owner, hashes = shingles(words, size)
            counts = np.bincount(owner, minlength=words.n_texts)
            ends = np.cumsum(counts)
            for name, values in ((total, hashes), (mixed, mix(hashes + np.uint64(1)))):
                sums = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(values, out=sums[1:])
                name.append((sums[ends] - sums[ends - counts]).view(np.int64))
            n.append(counts)
            # The upper half of a hash keeps the order and is enough to tell values apart.
            upper = (hashes >> np.uint64(32)).astype(np.uint32)
            kept += [upper[e - c : min(e, e - c + RETAINED)].tobytes() for e, c in zip(ends, counts)]
        columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (n, total, mixed)]
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns), pa.array(kept, pa.binary())],
            ["n", "sum", "mixed", "sketch"],
        )

    return sketch


def _full_sets(size: int):
    @F.arrow_udf(BinaryType())
    def full(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for words in word_runs(texts):
                owner, hashes = shingles(words, size)
                ends = np.cumsum(np.bincount(owner, minlength=words.n_texts))
                sets = np.split(hashes, ends[:-1])
                yield pa.array([part.tobytes() for part in sets], pa.binary())

    return full


@F.arrow_udf(ArrayType(LongType()))
def _list_keys(sketches: pa.Array) -> pa.Array:
    """A key for each two neighbouring values among a sketch's smallest."""
    rows = []
    for sketch in sketches:
        values = np.frombuffer(sketch.as_py(), np.uint32)[:LISTED].astype(np.uint64)
        rows.append(mix(values[:-1] << np.uint64(32) | values[1:]).view(np.int64))
    return pa.array(rows, pa.list_(pa.int64()))


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common values of every set on the left with every set on the right."""
    counts = np.zeros((len(left), len(right)), np.float32)
    sides = []
    for sets in (left, right):
        values = np.concatenate(sets)
        sides.append((values, np.repeat(np.arange(len(sets)), [len(s) for s in sets])))
    shared = np.intersect1d(np.unique(sides[0][0]), np.unique(sides[1][0]), assume_unique=True)
    places = []
    for values, rows in sides:
        at = np.searchsorted(shared, values)
        at[at == len(shared)] = 0
        hit = shared[at] == values if len(shared) else np.zeros(len(values), bool)
        order = np.argsort(at[hit], kind="stable")
        places.append((at[hit][order], rows[hit][order]))
    step = 2048
    for begin in range(0, len(shared), step):
        width = min(step, len(shared) - begin)
        dense = []
        for (columns, rows), sets in zip(places, (left, right), strict=True):
            part = slice(*np.searchsorted(columns, [begin, begin + width]))
            matrix = np.zeros((len(sets), width), np.float32)
            matrix[rows[part], columns[part] - begin] = 1
            dense.append(matrix)
        counts += dense[0] @ dense[1].T
    return counts


def _least_estimate(percent: int) -> float:
    """Estimate below which a pair cannot be expected to reach the threshold."""
    share = percent / 100
    return share - 5.5 * (share * (1 - share) / RETAINED) ** 0.5


def _may_be_similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Estimate the similarity of two sets from the sketch of their union."""
    # Both sketches are complete up to the smaller of their last values.
    limit = min([s[-1] for s in (a, b) if len(s) == RETAINED], default=None)
    if limit is not None:
        a, b = a[a <= limit], b[b <= limit]
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= least * (len(a) + len(b) - common)


def _pairs_may_be_similar(percent: int):
    least = _least_estimate(percent)

    @F.arrow_udf(BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        sets = [[np.frombuffer(x.as_py(), np.uint32) for x in side] for side in (a, b)]
        return pa.array([_may_be_similar(x, y, least) for x, y in zip(*sets)], pa.bool_())

    return similar


def _cost() -> Column:
    """Share of a block that a member fills."""
    return F.greatest(F.lit(1 / BLOCK_ROWS), F.length("content") / (8.0 * BLOCK_VALUES))


def _with_first(members: DataFrame, few: bool) -> DataFrame:
    """Members of groups dealt into cells, in each of which a part of them meets the first one.

    A group is named after its first member. With ``few`` members their sets stay where they
    are, and the groups' sizes travel.
    """
    blocks = members.groupBy("group").agg(F.ceil(F.sum(_cost()) - 1e-6).alias("blocks"))
    blocks = F.broadcast(blocks) if few else blocks
    first = F.col("id") == F.col("group")
    all_blocks = F.expr("sequence(0L, blocks - 1)")
    return members.join(blocks, "group").select(
        "group", F.lit(0).cast("long").alias("i"),
        F.explode(F.when(first, all_blocks).otherwise(F.array(F.pmod(F.xxhash64("id"), "blocks")))).alias("j"),
        first.alias("in_left"), (~first).alias("in_right"), "id", F.col("id").alias("part"), "content",
    )


def _undecided(placed: DataFrame) -> DataFrame:
    """The members, stored, of those groups that still fall into several parts.

    ``placed`` has ``group``, ``id`` and ``part``. It is stored before its groups are judged,
    since a plan that repeats it for every use grows long, and the driver holds all plans.
    """
    placed = materialize(placed)
    several = placed.groupBy("group").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p != q")
    return materialize(placed.join(several, "group", "left_semi"))


def _dealt(members: DataFrame) -> DataFrame:
    """Members of groups dealt into cells, in which the left side meets the right side.

    ``members`` has ``group``, ``id``, ``part`` (members of one part are joined already) and
    ``content``. The members outside a group's largest part meet all its members. Large
    groups get more cells, so every cell is bounded.
    """
    parts = members.groupBy("group", "part").agg(F.sum(_cost()).alias("cost"))
    groups = parts.groupBy("group").agg(
        F.max(F.struct("cost", "part")).alias("top"), F.sum("cost").alias("cost"), F.count("*").alias("n")
    )
    groups = groups.where("n > 1").select(
        "group",
        F.col("top.part").alias("largest"),
        F.ceil(F.greatest(F.col("cost") - F.col("top.cost"), F.lit(1e-3)) - 1e-6).alias("lefts"),
        F.ceil(F.col("cost") - 1e-6).alias("rights"),
    )
    return (
        members.join(groups, "group")
        .withColumn("rest", F.col("part") != F.col("largest"))
        .withColumn("left", F.pmod(F.xxhash64("id", F.lit(1)), "lefts"))
        .withColumn("right", F.pmod(F.xxhash64("id", F.lit(2)), "rights"))
        .withColumn(
            "cell",
            F.explode(
                F.expr(
                    """concat(
                        transform(sequence(0L, lefts - 1), i -> struct(
                            i as i, right as j, rest and i = left as in_left, true as in_right)),
                        transform(filter(sequence(0L, rights - 1), j -> rest and j != right), j -> struct(
                            left as i, j as j, true as in_left, false as in_right)))"""
                )
            ),
        )
        .select("group", "cell.*", "id", "part", "content")
    )


def _links(cells: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Pairs of similar members that join separate parts of their cell.

    ``content`` holds full sets if ``exact``, else sketches, for which a pair counts when
    its estimate leaves it a chance.
    """
    least = _least_estimate(percent)
    kind = np.uint64 if exact else np.uint32

    def cell_links(ids, parts, in_left, in_right, sets) -> list[tuple[int, int]]:
        rows, columns = np.flatnonzero(in_left), np.flatnonzero(in_right)
        if not len(rows) or not len(columns):
            return []
        left, right = [sets[i] for i in rows], [sets[j] for j in columns]
        common = _common(left, right)
        sizes = np.array([len(s) for s in left])[:, None], np.array([len(s) for s in right])
        if exact:
            near = 100 * common >= percent * (sizes[0] + sizes[1] - common)
        else:
            near = common >= least * np.minimum(*sizes)
        near &= parts[rows][:, None] != parts[columns]
        root = {p: p for p in parts.tolist()}

        def find(p):
            while root[p] != p:
                root[p] = p = root[root[p]]
            return p

        found = []
        for i, j in np.argwhere(near).tolist():
            a, b = find(parts[rows[i]]), find(parts[columns[j]])
            if a != b and (exact or _may_be_similar(left[i], right[j], least)):
                root[a] = b
                found.append((ids[rows[i]], ids[columns[j]]))
        return found

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells arrive in order; the last one of a batch may go on in the next."""
        waiting: list[pa.RecordBatch] = []

        def finished(last: bool) -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            key = np.stack([table[c].to_numpy() for c in ("group", "i", "j")])
            begins = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(0)])
            ends = np.r_[begins[1:], table.num_rows]
            if not last:
                waiting.extend(table.slice(begins[-1]).to_batches())
                begins, ends = begins[:-1], ends[:-1]
            columns = [table[c].to_numpy() for c in ("id", "part", "in_left", "in_right")]
            found = []
            for begin, end in zip(begins, ends, strict=True):
                sets = [np.frombuffer(x.as_py(), kind) for x in table["content"][begin:end]]
                found += cell_links(*(c[begin:end] for c in columns), sets)
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                yield finished(last=False)
        if waiting:
            yield finished(last=True)

    order = ["group", "i", "j"]
    return cells.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a long, b long")


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of runs of ``words`` words share at least
    ``percent`` per cent of their union. ``component_id`` is the smallest id reachable over
    links. A text with fewer words is one run; a null or empty text has none and is linked
    with nothing, and neither is a row without an id. Repeated rows appear again.
    """
    docs = materialize(
        documents.select(F.col(doc_id).alias("doc_id"), _sketches(words)(F.col(text)).alias("s")).select(
            "doc_id", "s.*"
        )
    )
    same = ["n", "sum", "mixed"]
    classes = materialize(
        docs.where("doc_id is not null and n > 0")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"))
    )
    # Smaller sets cannot differ and still reach the threshold.
    sketches = classes.where(f"n * {100 - percent} >= {percent}").select("id", "sketch")

    keys = sketches.select("id", F.explode(_list_keys("sketch")).alias("key"))
    lists = (
        keys.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("ids"))
        .where("size > 1")
        .groupBy("size", "first", "ids")  # one of the lists with the same members is enough
        .agg(F.min("key").alias("key"))
    )
    members = materialize(keys.join(lists, "key").select("key", "first", "id"))

    pairs = members.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.col("sketch").alias(f"of_{side}")), side)
    near_first = materialize(pairs.where(_pairs_may_be_similar(percent)("of_a", "of_b")).select("a", "b"))

    parts = connected_components(near_first).withColumnRenamed("component", "part")
    placed = _undecided(
        members.join(parts, "id", "left").select(
            F.col("key").alias("group"), "id", F.coalesce("part", "id").alias("part")
        )
    )
    near = near_first
    if not placed.isEmpty():
        placed = placed.join(sketches.withColumnRenamed("sketch", "content"), "id")
        near = near.union(_links(_dealt(placed), percent, exact=False))

    clusters = materialize(connected_components(near))
    few = clusters.count() <= BROADCAST_ROWS
    sets = (
        documents.select(F.col(doc_id).alias("id"), F.col(text).alias("content"))
        .join(F.broadcast(clusters) if few else clusters, "id")
        .select("id", F.col("component").alias("group"), _full_sets(words)("content").alias("content"))
    )
    sets = materialize(sets)
    with_first = materialize(_links(_with_first(sets, few), percent, exact=True))
    # The first member is on the left of each pair.
    similar = with_first.select(F.col("b").alias("id"), F.col("a").alias("first"))
    placed = _undecided(
        clusters.join(similar, "id", "left").select(
            F.col("component").alias("group"), "id", F.coalesce("first", "id").alias("part")
        )
    )
    links = with_first
    if not placed.isEmpty():
        placed = (F.broadcast(placed) if few else placed).join(sets.select("id", "content"), "id")
        links = links.union(_links(_dealt(placed), percent, exact=True))

    joined = connected_components(links)
    classes = classes.join(joined, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return (
        docs.drop("sketch")
        .withColumns({c: F.when(F.col("doc_id").isNotNull(), F.col(c)) for c in ("sum", "mixed")})
        .join(classes, same, "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )
