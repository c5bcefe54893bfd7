"""Benchmark passages in training documents, found by winnowing.

Every document and benchmark item is cut into overlapping runs of four words. Of the
hashes in each sliding window, only the smallest is kept as a fingerprint. A span as long
as the window lies under the same smallest hash wherever it occurs, so two texts that share
such a span share a fingerprint. Fingerprints only propose places; the words around them
are then compared as text. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.session import materialize

RUN = 4
# Rows of benchmark fingerprints or hits that may travel to the executors whole.
BROADCAST_ROWS = 1_000_000

_WORD_ASCII = string.digits + string.ascii_lowercase
_BREAKS = "".join(
    chr(c) for c in range(128) if chr(c) not in _WORD_ASCII and chr(c) not in string.ascii_uppercase
)


def text_words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and all other characters beyond ASCII,
    with A-Z as a-z. A null or empty text has none."""
    plain = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + _BREAKS,
        string.ascii_lowercase + " " * len(_BREAKS),
    )
    return F.array_remove(F.split(plain, " "), "")


def _with_runs(frame: DataFrame, run: int) -> DataFrame:
    """Add ``runs``, the hash of the ``run`` words from each place on."""
    hashed = ", ".join(f"words[i + {k}]" for k in range(run))
    return frame.withColumn(
        "runs", F.expr(f"transform(sequence(0, size(words) - {run}), i -> xxhash64({hashed}))")
    )


def _fingerprints(frame: DataFrame, span: int) -> DataFrame:
    """``key`` and ``print``: the smallest run hash of every window within ``span`` words."""
    run = min(RUN, span)
    frame = _with_runs(frame.where(F.size("words") >= span), run).select("key", F.col("runs").alias("m"))
    covered, window = 1, span - run + 1
    while covered < window:
        # The minimum over twice the width comes from two neighbouring minima.
        step = min(covered, window - covered)
        frame = frame.withColumn(
            "m", F.expr(f"zip_with(m, slice(m, {step + 1}, size(m)), (a, b) -> least(a, b))")
        )
        covered += step
    return frame.select("key", F.explode(F.array_distinct("m")).alias("print"))


def _small(frame: DataFrame) -> DataFrame:
    """Store a frame, and broadcast it if its counted rows allow."""
    frame = materialize(frame)
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    span: int = 13,
) -> DataFrame:
    """Every place where a document repeats ``span`` consecutive words of a benchmark item.

    Returns ``doc_id``, ``start`` (the first word, from 0), ``length`` and ``item_id``. An
    item of fewer words, but not none, has to occur whole. Null and empty texts have no
    words and no hits. Repeated rows of an item count once, and so do those of a document.
    """
    docs = documents.select(F.col(doc_id).alias("key"), text_words(F.col(text)).alias("words"))
    items = materialize(
        benchmark.select(F.col(item_id).alias("key"), text_words(F.col(item_text)).alias("words"))
        .where("size(words) > 0")
        .withColumn("span", F.least(F.lit(span), F.size("words")))
        .distinct()
    )
    # At most ``span`` different lengths; usually all items are long enough for one.
    lengths = [row[0] for row in items.select("span").distinct().orderBy("span").collect()]
    hits = None
    for length in lengths:
        own = items.where(F.col("span") == length)
        run = min(RUN, length)
        prints = _small(_fingerprints(own, length).select("print").distinct())
        proposed = _small(
            _fingerprints(docs, length).join(prints, "print").groupBy("key").agg(F.collect_set("print").alias("prints"))
        )
        windows = _small(
            own.select(
                F.col("key").alias("item_id"),
                F.expr(f"explode(transform(sequence(1, size(words) - {length - 1}), "
                       f"i -> concat_ws(' ', slice(words, i, {length}))))").alias("window"),
            ).distinct()
        )
        # A proposed run can lie anywhere within a shared window.
        starts = (
            _with_runs(docs.join(proposed, "key"), run)
            .withColumn("at", F.expr("filter(sequence(0, size(runs) - 1), i -> array_contains(prints, runs[i]))"))
            .withColumn(
                "starts",
                F.expr(f"""array_distinct(flatten(transform(at, p -> sequence(
                    greatest(0, least(p, size(words) - {length}) - {length - run}),
                    least(p, size(words) - {length})))))"""),
            )
            .select(
                "key",
                F.expr(f"explode(transform(starts, s -> struct(s as start, "
                       f"concat_ws(' ', slice(words, s + 1, {length})) as window)))").alias("w"),
            )
            .select("key", "w.*")
        )
        found = starts.join(windows, "window").select(
            F.col("key").alias("doc_id"), "start", F.lit(length).alias("length"), "item_id"
        )
        hits = found if hits is None else hits.union(found)
    if hits is None:  # no item has words
        hits = items.join(docs.select(F.col("key").alias("doc_id")), F.lit(False)).select(
            "doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"), F.col("key").alias("item_id")
        )
    return hits.distinct()


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    span: int = 13,
    one_in: int = 20,
) -> DataFrame:
    """How much of each document repeats benchmark items.

    One row for each document with ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    repeated span), ``items`` (ids of the items, sorted as strings) and ``contaminated``:
    at least one word in ``one_in`` is hit. Texts without words are clean.
    """
    places = materialize(benchmark_hits(documents, benchmark, doc_id, text, span=span))
    found = places.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
    )
    # Words of a span count up to where the next span begins.
    found = found.select(
        "doc_id",
        "items",
        F.expr("""aggregate(spans, struct(0L as n, 0 as reached), (a, s) -> struct(
            a.n + greatest(0, s.start + s.length - greatest(s.start, a.reached)) as n,
            greatest(a.reached, s.start + s.length) as reached), a -> a.n)""").alias("n_hit"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        documents.select(F.col(doc_id).alias("doc_id"), F.size(text_words(F.col(text))).cast("long").alias("n_words"))
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )
