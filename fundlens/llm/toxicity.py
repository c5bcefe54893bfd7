"""Convolutional text classifier for toxic writing, trained in numpy and applied by Spark.

Each word is the sum of hashed embeddings of the whole word and of its first letters, so
that unseen endings of a known stem still count. Filters of several widths run over the
word sequence, the largest response of each filter in the whole text is kept, and a
logistic layer turns these into a score. Only the words of a text enter its score;
languages get their own decision thresholds afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.words import Words, word_runs

BUCKETS = 1 << 18
SIZE = 8
FILTERS = 12
WIDTHS = (1, 2, 3)
PREFIXES = (4, 5, 6)
# Texts in one training step.
BATCH = 32
# Decision point of calibrated scores.
DECISION = 0.7
# Width of the score bins that thresholds are chosen from, in log odds.
BIN = 0.05
# Scores are rounded, to steps of 2**-24 just below 1; one rounded to 1 lies half a step off.
LEAST_REST = 2.0**-25
# Toxic rows a language needs for a threshold of its own.
OWN_THRESHOLD = 20
_PAD = BUCKETS  # row of zeros between texts


def _sequence(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all words with padding between texts, and where each text begins."""
    gap = max(WIDTHS)
    counts = np.bincount(words.text, minlength=words.n_texts)
    begins = np.cumsum(counts + gap) - (counts + gap)
    at = np.arange(len(words.hashes)) + words.text * gap
    rows = np.full((int((counts + gap).sum()), 1 + len(PREFIXES)), _PAD, dtype=np.int32)
    for i, hashes in enumerate([words.hashes, *words.prefixes]):
        rows[at, i] = (hashes >> np.uint64(20)) % np.uint64(BUCKETS)
    return rows, begins


@dataclass
class ToxicityModel:
    """Weights of the classifier and the decision threshold of each language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # one array (width, SIZE, FILTERS) for each width
    offsets: np.ndarray  # bias of every filter
    weights: np.ndarray
    bias: float = 0.0
    threshold: float = DECISION
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        table = rng.normal(0, 0.02, (BUCKETS + 1, SIZE)).astype(np.float32)
        table[_PAD] = 0
        filters = [rng.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        return cls(table, filters, np.zeros(n, np.float32), np.full(n, 0.3, np.float32), -1.0)

    def pooled(self, rows: np.ndarray, begins: np.ndarray) -> tuple[list, np.ndarray]:
        """Word vectors' responses to every filter, and their maximum in each text."""
        vectors = self.embeddings[rows[:, 0]]
        for i in range(1, rows.shape[1]):
            vectors += self.embeddings[rows[:, i]]
        responses = []
        for kernel in self.filters:
            out = vectors @ kernel[0]
            for i in range(1, len(kernel)):
                out[:-i] += vectors[i:] @ kernel[i]
            responses.append(out)
        best = np.hstack([np.maximum.reduceat(r, begins, axis=0) for r in responses])
        return [vectors, responses], best

    def logits(self, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return np.maximum(self.pooled(rows, begins)[1] + self.offsets, 0) @ self.weights + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts."""
        out = np.empty(len(texts))
        for words in word_runs(texts, prefix_bytes=PREFIXES):
            at = slice(words.first, words.first + words.n_texts)
            out[at] = 1 / (1 + np.exp(-np.clip(self.logits(*_sequence(words)), -30, 30)))
        return out


def _train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ToxicityModel:
    """Fit all weights by stochastic gradients; the gradient follows each filter's maximum."""
    model = ToxicityModel.new(seed)
    rng = np.random.default_rng(seed)
    samples: list[np.ndarray] = []
    for words in word_runs(texts, prefix_bytes=PREFIXES):
        rows, begins = _sequence(words)
        samples += np.split(rows, begins[1:])
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
    power = np.zeros(BUCKETS + 1, np.float32)  # squared gradients of each embedding row
    n = len(samples)
    order = np.concatenate([rng.permutation(n) for _ in range(-(-steps * BATCH // n))])
    for step in range(steps):
        rate = 0.05 * (1 - step / steps) + 0.005
        batch = order[step * BATCH : (step + 1) * BATCH]
        rows = np.concatenate([samples[i] for i in batch])
        lengths = np.array([len(samples[i]) for i in batch])
        begins = np.cumsum(lengths) - lengths
        (vectors, responses), best = model.pooled(rows, begins)
        active = best + model.offsets
        hidden = np.maximum(active, 0)
        logit = np.clip(hidden @ model.weights + model.bias, -30, 30)
        error = ((1 / (1 + np.exp(-logit)) - labels[batch]) * balance[batch] / len(batch)).astype(
            np.float32
        )
        back = error[:, None] * model.weights * (active > 0)
        model.weights -= rate * (hidden.T @ error + 1e-4 * model.weights)
        model.bias -= rate * float(error.sum())
        model.offsets -= rate * back.sum(0)
        for k, (kernel, response) in enumerate(zip(model.filters, responses, strict=True)):
            change_of = np.zeros_like(kernel)
            for t, (begin, length) in enumerate(zip(begins, lengths, strict=True)):
                part = back[t, k * FILTERS : (k + 1) * FILTERS]
                top = response[begin : begin + length].argmax(0) + begin
                for i in range(len(kernel)):
                    seen = np.minimum(top + i, len(rows) - 1)
                    change_of[i] += (vectors[seen] * part[:, None]).T
                    change = part[:, None] * kernel[i].T
                    for column in rows[seen].T:
                        np.add.at(power, column, (change**2).mean(1))
                        np.add.at(
                            model.embeddings,
                            column,
                            -rate * change / np.sqrt(power[column] + 1e-8)[:, None],
                        )
            kernel -= rate * change_of
        model.embeddings[_PAD] = 0
    return model


def _log_odds(score: float) -> float:
    return float(np.log(score / (1 - score)))


def _threshold(bins: list[Row]) -> float:
    """The middle of the gap between score bins that gives the best F1.

    Rows that trained the weights are left out if others of both classes exist. Those others
    then count for all rows of their class, so the classes keep their natural proportion.
    """
    count = np.array([b["count"] for b in bins], dtype=float)
    toxic = np.array([b["toxic"] == 1 for b in bins])
    new = np.array([not b["trained"] for b in bins])
    if (new & toxic).any() and (new & ~toxic).any():
        for own in (toxic, ~toxic):
            count[own & new] *= count[own].sum() / count[own & new].sum()
        count[~new] = 0
    at = np.array([b["bin"] for b in bins])
    levels = np.unique(at[count > 0])[::-1]
    level = np.searchsorted(-levels, -at[count > 0])
    weights = [np.bincount(level, count[count > 0] * own[count > 0], len(levels)) for own in (toxic, ~toxic)]
    hits, false = np.cumsum(weights[0]), np.cumsum(weights[1])
    best = int((2 * hits / (hits + false + hits[-1])).argmax())
    used = [b for b, n in zip(bins, count, strict=True) if n > 0]
    above = min(b["low"] for b in used if b["bin"] == levels[best])
    below = max((b["high"] for b in used if b["bin"] < levels[best]), default=0.0)
    return (above + below) / 2


def _score_bins(documents: DataFrame, labelled: DataFrame, trained: pa.Array, model: ToxicityModel) -> list[Row]:
    """How many labelled documents of each language and class have which scores.

    ``documents`` has ``_id``, ``text`` and ``lang``. Documents are scored before they meet
    their labels, so no text is moved.
    """
    spark = documents.sparkSession
    seen = spark.createDataFrame(pa.table({"_id": trained})).withColumn("trained", F.lit(True))
    scored = documents.select("_id", "lang", toxicity_score(F.col("text"), model).alias("score"))
    return (
        scored.join(labelled, "_id")
        .join(F.broadcast(seen), "_id", "left")
        .groupBy(
            "lang",
            F.col("_label").alias("toxic"),
            F.coalesce("trained", F.lit(False)).alias("trained"),
            F.floor(F.log(F.col("score") / F.greatest(1 - F.col("score"), F.lit(LEAST_REST))) / BIN).alias("bin"),
        )
        .agg(F.count("*").alias("count"), F.min("score").alias("low"), F.max("score").alias("high"))
        .collect()
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    label: str = "toxic",
    max_rows: int = 6000,
    steps: int = 500,
    seed: int = 7,
) -> ToxicityModel:
    """Train weights on a bounded sample and set thresholds on all other labelled documents.

    At most ``max_rows`` documents reach the driver, up to half of them toxic, chosen by a
    hash of the id. Three quarters of them train the weights. All other labelled documents
    are scored by Spark; in the natural proportion of the classes they set one threshold for
    all texts and one for each language with at least 20 toxic rows among them. Documents without
    text and labels other than 0 and 1 are left out; of repeated labels the larger counts.
    Without a document of each class every text scores the same, below the decision point.
    """
    labelled = (
        labels.where(F.col(label).isin(0, 1))
        .groupBy(F.col(doc_id).alias("_id"))
        .agg(F.max(F.col(label)).cast("int").alias("_label"))
    )
    parts = [
        labelled.where(F.col("_label") == k).orderBy(F.xxhash64("_id"), "_id").limit(max_rows // 2)
        for k in (0, 1)
    ]
    named = documents.where(F.col(text).isNotNull()).select(
        F.col(doc_id).alias("_id"), F.col(text).alias("text"), F.col(language).alias("lang")
    )
    sample = (
        named.join(F.broadcast(parts[0].union(parts[1])), "_id")
        .select(F.col("_id").alias("id"), "text", "lang", F.col("_label").alias("toxic"))
        .toArrow()
        .sort_by([("id", "ascending"), ("text", "ascending")])
        .combine_chunks()
    )
    labels = sample["toxic"].to_numpy().astype(np.float32)
    model = ToxicityModel.new(seed)
    if len(set(labels.tolist())) < 2:
        model.weights[:] = 0
        return model
    texts = sample["text"].combine_chunks()
    held = np.arange(len(labels)) % 4 == 3
    model = _train(texts.filter(pa.array(~held)), labels[~held], steps, seed)
    bins = _score_bins(named, labelled, sample["id"].filter(pa.array(~held)).unique(), model)
    # Shift the scale so that the best overall threshold lies at the decision point.
    shift = _log_odds(DECISION) - _log_odds(_threshold(bins))
    model.bias += shift
    for name in sorted({b["lang"] for b in bins if b["lang"] is not None}):
        own = [b for b in bins if b["lang"] == name]
        if sum(b["count"] for b in own if b["toxic"] == 1 and not b["trained"]) >= OWN_THRESHOLD:
            model.thresholds[name] = float(1 / (1 + np.exp(-_log_odds(_threshold(own)) - shift)))
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; a null text scores like an empty one."""
    # About nine megabytes of weights, whatever the data's size.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.scores(texts))

    return score(text)


def toxicity_threshold(language: Column, model: ToxicityModel) -> Column:
    """The calibrated threshold of each row's language, or the common one."""
    common = F.lit(model.threshold)
    if not model.thresholds:
        return common
    known = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])
    return F.coalesce(F.try_element_at(known, language), common)
