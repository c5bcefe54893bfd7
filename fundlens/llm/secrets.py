"""Secrets in texts, and which of them belong to one owner only.

Assigned passwords and tokens, cloud access keys and long hexadecimal strings are found by
pattern. Examples from manuals look just like them, but many owners hold the same ones. The
values are therefore counted over the whole corpus, by hash: in how many repositories of how
many owners each occurs. A value with letters and digits that few owners hold is marked as
live. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

# Kinds in the order in which spans at one place are listed. The value is a match's end.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
LEAST_CHARS = {"assign": 6, "access": 20, "hex": 24}
# Kind of the spans that mark live values.
LIVE = "live"
# A value that very many texts share is dealt to this many tasks.
SPREAD = 16


def _scanned(documents: DataFrame, doc_id: str, text: str, repository: str, owner: str) -> DataFrame:
    """One row for each document, with all matches and the lengths of the texts between them."""
    found = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        F.col(text).alias("text"),
        *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(kind) for kind, p in PATTERNS.items()],
    )

    def matches(kind: str) -> Column:
        gaps = F.transform(F.split("text", PATTERNS[kind], -1), F.length)
        pairs = F.zip_with(F.slice(gaps, 1, F.size(kind)), kind, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        return F.when(F.size(kind) > 0, pairs).alias(kind)

    return materialize(found.select("doc_id", "repository", "owner", *map(matches, PATTERNS))).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _places(scanned: DataFrame) -> DataFrame:
    """Every match with its place in code points, its value and the value's hash."""
    kinds = None
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        one = scanned.where(F.col(kind).isNotNull()).select(
            "row", "repository", "owner", F.lit(number).alias("number"), F.lit(kind).alias("kind"),
            F.posexplode(kind).alias("i", "m"),
        ).withColumn("value", F.regexp_extract("m.match", pattern, 1))
        one = one.withColumn("kept", F.length("value") >= LEAST_CHARS[kind])
        kinds = one if kinds is None else kinds.union(one)
    before = Window.partitionBy("row", "number").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("m.match")
    end = F.sum(F.col("m.gap") + length).over(before)
    return (
        kinds.withColumn("end", end)
        .withColumn("start", F.col("end") - length)
        .where("kept")
        .select("row", "repository", "owner", "number", "kind", "start", "end", "value", F.sha2("value", 256).alias("hash"))
    )


def _ownership(places: DataFrame) -> DataFrame:
    """In how many repositories and owners each value occurs; no list of them is ever held."""
    return (
        places.select("hash", "repository", "owner").distinct()
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )


def find_secrets(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
    repository: str = "doc_id", owner: str = "source", max_owners: int = 1,
) -> DataFrame:
    """One row for each document: ``doc_id`` and ``spans``.

    A span has its ``kind``, the first code point, the code point after the last, and the
    numbers of ``repositories`` and ``owners`` that hold its value. Spans follow each other
    by start, then in the order of ``PATTERNS``. A value of letters and digits that at most
    ``max_owners`` owners hold has a second span of the kind ``live``, which covers the
    value alone. Rows without a repository or owner share one. A null or empty text has no
    spans; a repeated row appears again and adds no owner.
    """
    scanned = _scanned(documents, doc_id, text, repository, owner)
    places = materialize(_places(scanned))
    owners = _ownership(places).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    judged = places.withColumn("part", (F.col("row") % SPREAD).cast("int")).join(owners, ["hash", "part"])
    live = (F.col("owners") <= max_owners) & F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")

    def span(kind: Column, number: Column, start: Column) -> Column:
        return F.struct(
            start.cast("int").alias("start"), number.alias("number"), F.col("end").cast("int").alias("end"),
            kind.alias("kind"), "repositories", "owners",
        )

    base = span(F.col("kind"), F.col("number"), F.col("start"))
    marked = span(F.lit(LIVE), F.lit(len(PATTERNS)), F.col("end") - F.length("value"))
    spans = (
        judged.select("row", F.explode(F.when(live, F.array(base, marked)).otherwise(F.array(base))).alias("span"))
        .distinct()
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("span")).alias("spans"))
    )
    ordered = F.transform("spans", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "repositories", "owners")]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,repositories:bigint,owners:bigint>>")
    return scanned.select("doc_id", "row").join(spans, "row", "left").select(
        "doc_id", F.coalesce(ordered, none).alias("spans")
    )
