"""Default review parameters derived from the tables themselves.

A job run without explicit dates reviews the newest book: ``end`` is the
newest date of the default position source, ``past`` the newest such date
before ``end``'s month (the previous month's close) and ``start`` the first day
of ``end``'s quarter. Both dates come from one pass over the book's dates that
keeps the newest date of each calendar month. The main portfolio defaults to the portfolio code with
the most accounts, and the peers to every other account that belongs to a
portfolio. Each value is one small aggregate over the tables, computed again only
after files were added or changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fundlens import config
from fundlens.sources.tables import Tables


@dataclass(frozen=True)
class Review:
    start: dt.date
    end: dt.date
    past: dt.date
    portfolio: str
    accounts: tuple[str, ...]
    peers: tuple[str, ...]


_CACHE: dict[tuple, Review] = {}


def _state(spark: SparkSession, root: str) -> tuple:
    """Number, size and newest change of the files the defaults depend on. Listing them
    reads no data."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{root}/{name}.parquet" for name in ("positions", "funds")]
    )
    return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime")).first())


def review(spark: SparkSession, root: str) -> Review:
    """The default review of the tables under ``root``."""
    key = (root, *_state(spark, root))
    if key in _CACHE:
        return _CACHE[key]
    t = Tables(spark, root)
    book = t.positions.where(F.col("source_id") == config.POSITION_SOURCE_DEFAULT)
    # One pass: the newest book date of each calendar month (one row per month).
    month_ends = sorted(
        r.last for r in book.groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.max("date").alias("last")).collect()
    )
    if not month_ends:
        raise ValueError(f"no positions of source {config.POSITION_SOURCE_DEFAULT} under {root}")
    end = month_ends[-1]
    past = month_ends[-2] if len(month_ends) > 1 else None
    start = dt.date(end.year, 3 * ((end.month - 1) // 3) + 1, 1)
    # The fund table has one row per account, a small fixed-size table.
    funds = t.funds.where(F.col("portfolio").isNotNull()).select("portfolio", "account").collect()
    counts: dict[str, int] = {}
    for row in funds:
        counts[row.portfolio] = counts.get(row.portfolio, 0) + 1
    portfolio = sorted(counts, key=lambda p: (-counts[p], p))[0]
    accounts = tuple(sorted(r.account for r in funds if r.portfolio == portfolio))
    peers = tuple(sorted(r.account for r in funds if r.portfolio != portfolio))
    result = Review(start, end, past or end, portfolio, accounts, peers)
    _CACHE[key] = result
    return result


# The same defaults in SQL, for cross-checking queries in another engine.
REVIEW_SQL = """
review AS (
  SELECT e.end_date,
         (SELECT max(date) FROM positions
           WHERE source_id = 4 AND date < date_trunc('month', e.end_date)) AS past_date,
         CAST(date_trunc('quarter', e.end_date) AS DATE) AS start_date
  FROM (SELECT max(date) AS end_date FROM positions WHERE source_id = 4) e
),
main_portfolio AS (
  SELECT portfolio FROM funds WHERE portfolio IS NOT NULL
  GROUP BY portfolio ORDER BY count(*) DESC, portfolio LIMIT 1
),
main_funds AS (
  SELECT fund_id, account FROM funds WHERE portfolio = (SELECT portfolio FROM main_portfolio)
),
peer_funds AS (
  SELECT fund_id, account FROM funds
  WHERE portfolio IS NOT NULL AND portfolio <> (SELECT portfolio FROM main_portfolio)
)
"""
