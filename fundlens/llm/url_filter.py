"""URL filtering by listed hosts and paths, through a blocked Bloom filter.

A listed entry is a canonical URL, a host and the beginning of a path. It covers the host
with all its subdomains. Each URL is looked up under every entry that could cover it. The
Bloom filter holds 64-bit blocks and rejects nearly all of these; an exact join decides the
rest, so false positives of the filter have no effect. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.session import materialize

# Entries per 64-bit block, and bits set for each entry.
ENTRIES_PER_BLOCK = 4
BITS = 5
# Filter blocks or entries that may travel to the executors whole.
BROADCAST_ROWS = 1_000_000


def url_host(url: Column) -> Column:
    """The host after the first ``://``, with A-Z as a-z; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path from the end of the host up to a query, a fragment or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _bits(entry: Column) -> Column:
    """The bits that an entry sets in its block."""
    bits = F.lit(0).cast("long")
    for i in range(BITS):
        place = F.pmod(F.xxhash64(F.lit(i), entry), F.lit(64)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks))


def judge_urls(urls: DataFrame, listed: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``url``, ``host``, ``path``, ``rule`` and ``verdict`` for every distinct URL.

    ``listed`` has ``host``, ``path`` and ``verdict``. An entry covers a URL if the URL's
    host is the entry's or below it and the URL's path starts with the entry's. The longest
    entry wins; of equally long ones, that with the longer host, then the smaller verdict.
    URLs that no entry covers get ``otherwise`` and a null rule. A null URL, or one without
    ``://``, has an empty host and path. Entries with nulls cover nothing.
    """
    listed = materialize(
        listed.where("host is not null and path is not null and verdict is not null")
        .select(F.concat("host", F.lit("\n"), "path").alias("entry"), "host", "path", "verdict")
        .groupBy("entry", "host", "path")
        .agg(F.min("verdict").alias("verdict"))
    )
    size = listed.count()
    blocks = max(1, -(-size // ENTRIES_PER_BLOCK))
    bloom = listed.groupBy(_block(F.col("entry"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("entry"))).alias("filter"))
    if size <= BROADCAST_ROWS:
        bloom, listed = F.broadcast(bloom), F.broadcast(listed)
    # Path beginnings and host endings are only worth trying at lengths that some entry has.
    lengths = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())
    depths = sorted(r[0] for r in listed.select(F.size(F.split("host", r"\."))).distinct().collect())

    distinct = urls.select(F.col(url).alias("url")).distinct()
    parsed = distinct.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    tried = (
        parsed.withColumn("labels", F.split("host", r"\."))
        .withColumn("depths", F.array(*[F.lit(n) for n in depths]).cast("array<int>"))
        .withColumn(
            "above",
            F.expr("transform(filter(depths, n -> n <= size(labels)), n -> concat_ws('.', slice(labels, -n, n)))"),
        )
        .withColumn("lengths", F.array(*[F.lit(n) for n in lengths]).cast("array<int>"))
        .withColumn("begun", F.expr("transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"))
        .select("url", F.explode("above").alias("h"), "begun")
        .select("url", "h", F.explode("begun").alias("p"))
        .select("url", F.concat("h", F.lit("\n"), "p").alias("entry"))
    )
    possible = (
        tried.withColumns({"block": _block(F.col("entry"), blocks), "bits": _bits(F.col("entry"))})
        .join(bloom, "block")
        .where(F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits"))
        .select("url", "entry")
    )
    length = F.length("host") + F.length("path")
    rules = (
        possible.join(listed, "entry")
        .groupBy("url")
        .agg(
            F.max_by(
                F.struct(F.concat("host", "path").alias("rule"), "verdict"), F.struct(length, F.length("host"))
            ).alias("r")
        )
    )
    return parsed.join(rules, "url", "left").select(
        "url", "host", "path", "r.rule", F.coalesce("r.verdict", F.lit(otherwise)).alias("verdict")
    )
