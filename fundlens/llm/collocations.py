"""Phrases whose words belong together, by dynamic itemset counting.

The texts are dealt into shards that are scanned in a cycle. Single words count from the
first scan on. A longer phrase counts as soon as both phrases that it has without its last
and without its first word have reached the threshold, and until it has seen every shard
once. Lengths are thus counted side by side instead of in one pass each.

Most phrases are rare, and there are far too many of them for counters of their own. The
scans therefore count in a table, where a phrase's hash gives its place.
Phrases can share a place, so its count is never too low and no frequent phrase is missed.
A last scan counts those whose place has reached the threshold by their words, exactly. The
table has more places for large corpora, or rare phrases would fill every place up to the
threshold and all be counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize, scratch_folder

LONGEST = 4
SHARDS = 3
# Least places of the table of counts, one byte each for the scans, in blocks for the shuffle.
PLACES = 1 << 25
# Words for each place at most, for the usual threshold of 30.
PLACE_WORDS = 16
BLOCK = 1 << 16
NEVER = 255
# Bytes of text that are read at once, and words in a row of word hashes.
RUN_BYTES = 1 << 22
ROW_WORDS = 1 << 14
# Phrases that a task sums up before it sends their counts.
WAITING = 1 << 23
# Words that a task of the exact count reads, unless there are too few for all cores.
TASK_WORDS = 25_000_000

_WORD, _BLANK, _BREAK = range(3)
_KIND = np.full(256, _WORD, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\v\f\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Bytes of a batch in runs, the end of every text in the batch, and where a run begins.

    A line end follows each text. Runs end at a break, so a long text is worked through in
    parts without cutting a phrase.
    """
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ends = (offsets[1:] - offsets[0]).astype(np.int64) + np.arange(1, len(texts) + 1)
    data = np.full(ends[-1], ord("\n"), np.uint8)
    filled = np.ones(len(data), bool)
    filled[ends - 1] = False
    if offsets[-1] > offsets[0]:
        data[filled] = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    breaks = np.flatnonzero(_KIND[data] == _BREAK)
    begin = 0
    while begin < len(data):
        # The last break within the limit, or the next one beyond it.
        last = max(int(np.searchsorted(breaks, begin + RUN_BYTES)) - 1, int(np.searchsorted(breaks, begin)))
        end = int(breaks[last]) + 1
        yield data[begin:end], ends, begin
        begin = end


@dataclass
class _Run:
    """The words of a run of text as numbers, in order of appearance."""

    names: pa.StringArray  # every distinct word
    words: np.ndarray  # index of each word's name
    piece: np.ndarray  # number of the piece that each word is in
    languages: pa.StringArray
    language: np.ndarray

    @classmethod
    def read(cls, data: np.ndarray, text_ends: np.ndarray, begin: int, languages: pa.DictionaryArray) -> _Run:
        kind = _KIND[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == _WORD
        starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(ends - starts, out=offsets[1:])
        buffers = pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])
        words = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()
        text = np.searchsorted(text_ends, starts + begin, "right")
        return cls(
            words.dictionary, words.indices.to_numpy(), np.cumsum(kind == _BREAK)[starts],
            languages.dictionary, languages.indices.to_numpy()[text],
        )

    def hashes(self) -> np.ndarray:
        """A hash of each word in its language, with a 0 between pieces and at the end."""
        names, languages = (
            np.array([xxhash.xxh32_intdigest(x) for x in values.to_pylist()], np.uint32)
            for values in (self.names, self.languages)
        )
        hashes = names[self.words] ^ languages[self.language]
        hashes[hashes == 0] = 1
        last = np.flatnonzero(np.diff(self.piece, append=-1))
        return np.insert(hashes, last + 1, 0)


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
    for batch in batches:
        if batch.num_rows:
            languages = batch["language"].dictionary_encode()
            for data, ends, begin in _runs(batch["text"]):
                yield _Run.read(data, ends, begin, languages)


def _hashed(texts: DataFrame) -> DataFrame:
    """The word hashes of all texts in rows of whole pieces, and the number of words in each."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _read_runs(batches):
            words = run.hashes()
            breaks = np.flatnonzero(words == 0) + 1
            cuts = breaks[np.flatnonzero(np.diff(breaks // ROW_WORDS, append=-1))]
            rows = [part for part in np.split(words, cuts) if len(part)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.tobytes() for r in rows], pa.binary()), pa.array([len(r) for r in rows], pa.int64())],
                ["words", "n"],
            )

    return texts.mapInArrow(hashed, "words binary, n long")


def _phrases(words: np.ndarray, since: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each size: where phrases begin whose parts have reached the threshold, their places
    in the table ``since``, and the step from which they count."""
    mask, n = np.uint64(len(since) - 1), len(words)
    single = words * _FACTOR
    at = np.flatnonzero(words)
    key, begun = single[at], np.zeros(len(at), np.uint8)
    for size in range(1, LONGEST + 1):
        places = ((key ^ (key >> np.uint64(32))) & mask).astype(np.uint32)
        yield size, at, places, begun
        # A phrase counts from the step after both parts have reached the threshold. Their places
        # may have reached it through other phrases, before the parts themselves were counted.
        reached = since[places]
        follows = (at[1:] == at[:-1] + 1) & (reached[1:] != NEVER) & (reached[:-1] != NEVER) & (words[at[:-1] + size] != 0)
        first = np.flatnonzero(follows)
        ready = np.maximum(reached[first], reached[first + 1]) + np.uint8(1)
        begun = np.maximum(ready, np.maximum(begun[first], begun[first + 1]))
        at = at[first]
        key = (key[first] ^ (key[first] >> np.uint64(29))) * _FACTOR + single[at + size]


def _bucket_counts(hashed: DataFrame, since: Broadcast, step: int, least: int) -> pa.Table:
    """How many phrases that are due in this step fall into each place of the table.

    Places arrive on the driver in blocks, as counts up to ``least``, so the table bounds their size.
    """
    kind = np.min_scalar_type(least)

    def packed(places: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(places), return_counts=True)
        blocks, begins = np.unique(found // BLOCK, return_index=True)
        ends = [*begins[1:], len(found)]
        inner, counts = (found % BLOCK).astype(np.uint16), np.minimum(counts, least).astype(kind)
        cut = [[x[b:e].tobytes() for b, e in zip(begins, ends)] for x in (inner, counts)]
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int32()), *(pa.array(c, pa.binary()) for c in cut)], ["block", "places", "counts"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for row in batch["words"]:
                words = np.frombuffer(row.as_buffer(), np.uint32).astype(np.uint64)
                for _, _, places, begun in _phrases(words, since.value):
                    waiting.append(places[(begun <= step) & (step < begun.astype(np.int16) + SHARDS)])
                    size += len(waiting[-1])
                if size >= WAITING:
                    yield packed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield packed(waiting)

    def total(rows: pa.Table) -> pa.Table:
        sums = np.zeros(BLOCK, np.int64)
        for places, counts in zip(rows["places"], rows["counts"], strict=True):
            sums[np.frombuffer(places.as_py(), np.uint16)] += np.frombuffer(counts.as_py(), kind)
        return pa.table({"block": rows["block"][:1], "counts": [np.minimum(sums, least).astype(kind).tobytes()]})

    found = hashed.select("words").mapInArrow(count, "block int, places binary, counts binary")
    return found.groupBy("block").applyInArrow(total, "block int, counts binary").toArrow()


def _table_size(words: int) -> int:
    """Places for a corpus of so many words, a power of two."""
    return max(PLACES, 1 << (-(-words // PLACE_WORDS) - 1).bit_length()) if words else PLACES


def _frequent_places(hashed: DataFrame, least: int, size: int) -> np.ndarray:
    """For each place of a table of this size, the step in which its phrases reached the threshold."""
    context = hashed.sparkSession.sparkContext
    counts = np.zeros(size, np.min_scalar_type(least))
    since = np.full(size, NEVER, np.uint8)
    step, last = 0, -1
    # Up to the end of the last cycle that a phrase reaching the threshold has begun.
    while step < SHARDS or last >= step - SHARDS:
        table = context.broadcast(since)
        found = _bucket_counts(hashed.where(F.col("shard") == step % SHARDS), table, step, least)
        table.destroy()
        for block, more in zip(found["block"].to_pylist(), found["counts"], strict=True):
            at = slice(block * BLOCK, (block + 1) * BLOCK)
            counts[at] = np.minimum(counts[at] + np.frombuffer(more.as_buffer(), counts.dtype).astype(np.int64), least)
            new = (counts[at] == least) & (since[at] == NEVER)
            if new.any():
                since[at][new] = last = step
        step += 1
    return since


def _exact_counts(texts: DataFrame, since: Broadcast) -> DataFrame:
    """Occurrences of every phrase whose place has reached the threshold, by run."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _read_runs(batches):
            yield named(run, np.arange(len(run.words)), 0)
            hashes = run.hashes()
            # Places in the hashes count the breaks as well.
            word_at = np.cumsum(hashes != 0) - 1
            for size, at, places, _ in _phrases(hashes.astype(np.uint64), since.value):
                yield named(run, word_at[at[since.value[places] != NEVER]], size)

    def named(run: _Run, at: np.ndarray, size: int) -> pa.RecordBatch:
        words = {f"w{i}": run.words[at + i] for i in range(size)}
        keys = ["language", *words]
        found = pa.table({"language": run.language[at], **words}).group_by(keys, use_threads=False).aggregate([([], "count_all")])
        language, *parts, a = (found[c].combine_chunks() for c in [*keys, "count_all"])
        phrase = pc.binary_join_element_wise(*[run.names.take(p) for p in parts], " ") if size else pa.array([""] * len(a), pa.string())
        sizes = pa.array(np.full(len(a), size, np.int32))
        return pa.RecordBatch.from_arrays([run.languages.take(language), sizes, phrase, a], ["language", "size", "phrase", "a"])

    return texts.mapInArrow(count, "language string, size int, phrase string, a long")


def count_phrases(
    documents: DataFrame, least: int = 30, text: str = "text", language: str = "lang"
) -> DataFrame:
    """``language``, ``size``, ``phrase`` and ``a``, the exact number of occurrences, of all
    phrases of 1 to 4 words that occur at least ``least`` times in a language.

    The number of all words of a language is the count of its phrase of size 0.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language"), F.col(text).alias("text")
    )
    with scratch_folder(spark) as folder:
        shard = (F.monotonically_increasing_id() % SHARDS).cast("int")
        rows = _hashed(texts).withColumn("shard", shard)
        rows.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
        hashed = spark.read.schema("words binary, n long, shard int").parquet(folder)
        words = hashed.agg(F.sum("n")).first()[0] or 0
        since = spark.sparkContext.broadcast(_frequent_places(hashed, least, _table_size(words)))
        # Few large tasks send far fewer phrases than many small ones.
        tasks = max(spark.sparkContext.defaultParallelism, words // TASK_WORDS)
        exact = _exact_counts(texts.coalesce(tasks), since).groupBy("language", "size", "phrase").agg(F.sum("a").alias("a"))
        exact = materialize(exact.where((F.col("a") >= least) | (F.col("size") == 0)))
        since.destroy()
    return exact


def _part(begin: str, size: str) -> Column:
    """Some words of the phrase in ``words``, joined."""
    return F.expr(f"array_join(slice(words, {begin}, {size}), ' ')")


def collocations(
    documents: DataFrame, least: int = 30, covered: int = 80, top: int = 2000,
    text: str = "text", language: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language that hold together best.

    Words are runs of characters other than blanks and tabs, with A-Z as a-z; phrases don't
    cross ``. , ; : ! ?`` or line ends. A phrase that occurs ``a`` times, and whose parts
    before and after a cut occur ``l`` and ``r`` times, scores 2,000,000 * a / (l + r),
    rounded down; its weakest cut counts. Phrases that occur less than ``least`` times are
    left out, and so are those found inside one longer phrase in at least ``covered`` per
    cent of their occurrences.

    Returns ``language``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Documents without a language form the language ``und``; null
    and empty texts have no words. Repeated documents count each time.
    """
    counts = count_phrases(documents, least, text, language)
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    of = counts.where("size > 0").select("language", "phrase", "a")
    cuts = phrases.where("size > 1").select(
        "language", "phrase", "a", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")
    ).select("language", "phrase", "a", "k", _part("1", "k").alias("left"), _part("k + 1", "size(words) - k").alias("right"))
    for side in ("left", "right"):
        cuts = cuts.join(of.select("language", F.col("phrase").alias(side), F.col("a").alias(side[0])), ["language", side])
    # Decimals, because the product may pass 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (l + r)").alias("score")
    scored = cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select(
        "language", "a", "words", F.explode(F.expr("sequence(2, size - 1)")).alias("length")
    ).select("language", "a", "words", "length", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("at"))
    around = inner.groupBy("language", _part("at", "length").alias("phrase")).agg(F.max("a").alias("around"))
    kept = scored.join(around, ["language", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a"))
    )
    best = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    words = counts.where("size = 0").select("language", F.col("a").alias("n"))
    return (
        kept.withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
        .join(F.broadcast(words), "language")  # one row for each language
        .select("language", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
