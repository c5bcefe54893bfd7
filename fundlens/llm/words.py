"""Word hashes of whole Arrow text batches, computed on their bytes with numpy.

A batch is worked through in runs of whole texts of about half a megabyte, so memory does
not depend on the batch size. Words are separated by a table of separator bytes; bytes
above 0x7F always belong to words, and A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 19

_rng = np.random.default_rng(20240229)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}

# White space as separators: the space and the control characters 0x09 to 0x0D.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


def keep_batches_small(spark: SparkSession) -> SparkSession:
    """Send at most a thousand rows at a time to Python in this session.

    Texts are long: with Spark's default of ten thousand rows, one batch of them takes tens
    of megabytes on both sides of the exchange.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


@dataclass
class Words:
    """The words of a run of texts, in order of appearance."""

    first: int  # row of the first text in the batch
    n_texts: int
    hashes: np.ndarray  # uint64, one per word
    text: np.ndarray  # index of the word's text within the run
    prefixes: list[np.ndarray]  # uint64 hashes of the first bytes of each word


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(n, CHUNK_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * CHUNK_BYTES:
            _powers[base] = have
    return have[: n + 1]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slices of a batch that hold about half a megabyte of whole texts each.

    Operators that return much for each text answer slice by slice, so that a batch's
    results are never in memory together.
    """
    for first, _, offsets in text_runs(texts):
        yield slice(first, first + len(offsets) - 1)


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts; a null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_runs(
    texts: pa.Array, separators: np.ndarray = WHITE_SPACE, prefix_bytes: tuple[int, ...] = ()
) -> Iterator[Words]:
    """The word hashes of every text, and hashes of the words' first ``prefix_bytes``."""
    for first, data, offsets in text_runs(texts):
        data = _LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~separators[data]
        filled = offsets[:-1][np.diff(offsets) > 0]
        begins = inside[1:-1] & ~inside[:-2]
        begins[filled] = inside[1:-1][filled]
        ends = inside[1:-1] & ~inside[2:]
        last = offsets[1:][np.diff(offsets) > 0] - 1
        ends[last] = inside[1:-1][last]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * _power(_STEP, len(data))[:-1], out=total[1:])
        back = _power(pow(_STEP, -1, 2**64), len(data))[start]
        prefixes = [
            mix((total[np.minimum(start + n, end)] - total[start]) * back + np.uint64(n))
            for n in prefix_bytes
        ]
        yield Words(
            first,
            len(offsets) - 1,
            mix((total[end] - total[start]) * back),
            np.searchsorted(offsets, start, "right") - 1,
            prefixes,
        )


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted (text, hash) pairs of the distinct runs of ``size`` words of each text.

    A text with fewer words, but not none, has its whole sequence as its only shingle.
    """
    hashes, text = words.hashes, words.text
    counts = np.bincount(text, minlength=words.n_texts)
    ends = np.cumsum(counts)
    n = len(hashes)
    total = np.zeros(max(n - size + 1, 0), dtype=np.uint64)
    if len(total):
        for i in range(size):
            total = total * np.uint64(_STEP) + hashes[i : n - size + 1 + i]
        whole = text[: n - size + 1] == text[size - 1 :]
        total, owner = total[whole], text[: n - size + 1][whole]
    else:
        owner = np.zeros(0, dtype=text.dtype)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for i in range(size - 1):
            has = counts[short] > i
            at = (ends - counts)[short] + i
            extra[has] = extra[has] * np.uint64(_STEP) + hashes[at[has]]
        total = np.concatenate([total, mix(extra + counts[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    total = mix(total)
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    keep = np.ones(len(total), dtype=bool)
    keep[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return owner[keep], total[keep]
