"""Personal data in texts: well-formed identifiers, and others found by their contexts.

Four kinds have a fixed form and are found by pattern: e-mail addresses, IP addresses,
payment cards and phone numbers. They seed a bootstrapping step. The two words before an
identifier are a lexical pattern; Spark scores the graph between patterns and the strings
that follow them for a few rounds. A pattern that nearly always precedes one kind marks
the other strings that follow it as identifiers too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fundlens.llm.words import text_slices
from fundlens.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Kind of the spans that only their context gives away.
FOUND = "identifier"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A string that may be an unseen identifier has a digit and at least this many characters.
_LEAST_CHARS = 6
_CONTEXT_CHARS = 80

_SPAN = StructType().add("kind", "string").add("start", "integer").add("end", "integer")
_CONTEXT = StructType([StructField("pattern", StringType()), StructField("value", StringType()), *_SPAN])
_SCANNED = StructType().add("spans", ArrayType(_SPAN)).add("contexts", ArrayType(_CONTEXT))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers of a fixed form, by kind and then by place; ends are exclusive."""
    spans = []
    end = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if domain and start < at:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for match in _IP.finditer(text):
        if all(len(n.lstrip("0")) <= 3 and int(n) <= 255 for n in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_DIGIT.findall(match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def contexts(text: str, spans: list[tuple[str, int, int]]) -> list[tuple]:
    """The words before each identifier, and before each string that may be one."""
    places = [(start, end, kind) for kind, start, end in spans]
    covered = sorted((start, end) for _, start, end in spans)
    done, k = 0, 0
    for match in _DIGIT.finditer(text):
        start = match.start()
        if start < done:
            continue
        while k < len(covered) and covered[k][1] <= start:
            k += 1
        if k < len(covered) and covered[k][0] <= start:
            done = covered[k][1]
            continue
        end = start
        while start > done and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        done = end
        end = start + len(text[start:end].rstrip(".,;:!?)\"'"))
        if end - start >= _LEAST_CHARS and not any(s < end and start < e for s, e in covered):
            places.append((start, end, None))
    rows = []
    for start, end, kind in places:
        before = text[max(0, start - _CONTEXT_CHARS) : start].lower().split()[-2:]
        if len(before) == 2:
            rows.append((" ".join(before), text[start:end], kind, start, end))
    return rows


@F.arrow_udf(_SCANNED)
def _scan(texts: pa.Array) -> pa.Array:
    rows = []
    for value in texts:
        text = value.as_py() or ""
        spans = base_spans(text)
        rows.append(
            {
                "spans": [dict(zip(("kind", "start", "end"), s)) for s in spans],
                "contexts": [
                    dict(zip(("pattern", "value", "kind", "start", "end"), c))
                    for c in contexts(text, spans)
                ],
            }
        )
    return pa.array(rows, to_arrow_type(_SCANNED))


def confident_patterns(
    edges: DataFrame, rounds: int = 3, confidence: float = 0.9, support: float = 3.0
) -> DataFrame:
    """Patterns that nearly always precede one kind of identifier.

    ``edges`` has ``pattern``, ``value`` and ``kind`` (null where unknown). A known value
    scores 1 for its kind. In each round a pattern's score for a kind is the mean score of
    the distinct values after it, and an unknown value's score the mean over its patterns.
    Patterns reach the result with a mean of ``confidence`` and a sum of ``support``.
    """
    # Sums below use one row for each pattern and value, however often the pair occurs.
    pairs = edges.groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    sizes = pairs.groupBy("pattern").agg(F.count("*").alias("size"))
    degrees = pairs.where("kind is null").groupBy("value").agg(F.count("*").alias("degree"))
    seeds = pairs.where("kind is not null").select(
        "pattern", "value", F.col("kind").alias("scored_kind"), F.lit(1.0).alias("score")
    )
    unknown = pairs.where("kind is null").select("pattern", "value")
    known = seeds
    for step in range(rounds):
        patterns = materialize(
            known.groupBy("pattern", "scored_kind")
            .agg(F.sum("score").alias("total"))
            .join(sizes, "pattern")
            .select("pattern", "scored_kind", "total", (F.col("total") / F.col("size")).alias("mean"))
        )
        if step + 1 < rounds:
            values = (
                unknown.join(patterns.where("total >= 2"), "pattern")
                .groupBy("value", "scored_kind")
                .agg(F.sum("mean").alias("sum"))
                .join(degrees, "value")
                .select("value", "scored_kind", (F.col("sum") / F.col("degree")).alias("score"))
            )
            known = seeds.unionByName(unknown.join(values, "value"))
    return patterns.where((F.col("mean") >= confidence) & (F.col("total") >= support)).select(
        "pattern"
    ).distinct()


def _scanned(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    found = _scan(F.col(text))
    return materialize(
        documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), found.alias("f"))
        .select("doc_id", "text_hash", "f.*")
    ).withColumn("row", F.monotonically_increasing_id())


def _discovered(scanned: DataFrame) -> DataFrame:
    """Spans of unseen identifiers by ``row``, from the contexts of the whole corpus."""
    places = scanned.where(F.size("contexts") > 0).select("row", F.explode("contexts").alias("c"))
    patterns = confident_patterns(places.select("c.pattern", "c.value", "c.kind"))
    return (
        places.where("c.kind is null")
        .join(patterns, F.col("c.pattern") == patterns["pattern"], "left_semi")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct(F.lit(FOUND).alias("kind"), "c.start", "c.end"))).alias("more"))
    )


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id`` and ``spans``.

    Spans hold the kind, the first code point and the code point after the last, in the
    order of ``KINDS`` and then of place; identifiers found by context come last. A null or
    empty text has none. A repeated row is searched like any other and appears again.
    """
    scanned = _scanned(documents, doc_id, text)
    return scanned.join(_discovered(scanned), "row", "left").select(
        "doc_id", F.concat("spans", F.coalesce("more", F.array().cast(ArrayType(_SPAN)))).alias("spans")
    )


# Context spans up to this many rows travel to the executors whole.
_BROADCAST_ROWS = 100_000


@F.arrow_udf(StringType())
def _masked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, more in batches:
        for part in text_slices(texts):
            yield _mask(texts[part], more[part])


def _mask(texts: pa.Array, more: pa.Array) -> pa.Array:
    out = []
    for value, extra in zip(texts, more, strict=True):
        text = value.as_py()
        if text is not None:
            spans = base_spans(text)
            if extra.is_valid:
                spans += [(s["kind"], s["start"], s["end"]) for s in extra.as_py()]
            parts, end = [], 0
            for start, stop, kind in sorted((s, -e, k) for k, s, e in spans):
                if start >= end:
                    parts += [text[end:start], f"[{kind.upper()}]"]
                end = max(end, -stop)
            text = "".join([*parts, text[end:]]) if parts else text
        out.append(text)
    return pa.array(out, pa.string())


def mask_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every identifier in ``text`` replaced by its kind in brackets.

    All rows and columns are kept, null texts too. Overlapping spans become one mark.
    """
    scanned = _scanned(documents, doc_id, text)
    more = materialize(
        _discovered(scanned)
        .join(scanned.select("row", "doc_id", "text_hash"), "row")
        .groupBy("doc_id", "text_hash")
        .agg(F.first("more").alias("more"))
    )
    if more.count() <= _BROADCAST_ROWS:
        more = F.broadcast(more)
    name = f"d.`{text}`"
    same = F.col(f"d.`{doc_id}`").eqNullSafe(F.col("m.doc_id")) & (F.xxhash64(name) == F.col("m.text_hash"))
    masked = _masked(F.col(name), F.col("m.more")).alias(text)
    return documents.alias("d").join(more.alias("m"), same, "left").select(
        *[masked if c == text else F.col(f"d.`{c}`") for c in documents.columns]
    )
