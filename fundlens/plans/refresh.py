"""Keeping a stored valuation up to date when prices, rates or positions arrive late.

Beside the valuation lies a small table with a digest of what each date was valued from. A
refresh compares it with the tables as they are now and values only the dates that differ.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import as_date
from fundlens.operators import valuation as ops
from fundlens.plans.context import REVIEW_SQL
from fundlens.plans.valuation import FX_ALL_CTE, VALUATION_CTE
from fundlens.session import materialize, shared_dir
from fundlens.sources.sinks import stored, write_by_date
from fundlens.sources.tables import Tables


class TablesKnownAt:
    """The tables with only those prices that had been loaded before a moment."""

    def __init__(self, t, known: dt.datetime):
        self._t = t
        moment = F.lit(known.isoformat(" ")).cast("timestamp_ntz")
        self.prices = t.prices.where(F.col("loaded_at") < moment)

    def __getattr__(self, name):
        return getattr(self._t, name)


def _hash(kind: str, *columns: str) -> Column:
    """A hash of one input row, wide enough to be summed up."""
    return F.xxhash64(F.lit(kind), *columns).cast("decimal(38,0)")


def held_securities(t, start, end) -> DataFrame:
    """``security_id`` and ``date`` of everything held in a range, with the summed ``hash`` of its positions.

    Repeated positions count once. The rows are stored, as digests use them several times; there
    is one for a security and day, however many funds hold it.
    """
    book = t.positions.where(
        (F.col("source_id") == config.POSITION_SOURCE_DEFAULT)
        & F.col("date").between(as_date(start), as_date(end))
    ).select("security_id", "date", "fund_id", "position")
    # All parts are kept: merged by their packed size, they would hold too many rows for one task.
    tasks = int(book.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = book.repartition(tasks, "security_id", "date")
    # All windows share one sort, which takes less memory than hash tables of all positions.
    same_security = Window.partitionBy("security_id", "date")
    in_turn = same_security.orderBy("fund_id")
    copies = Window.partitionBy("security_id", "date", "fund_id", "position").orderBy("position")
    return materialize(
        dealt.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
        .withColumn("hash", F.sum(_hash("position", "security_id", "fund_id", "position")).over(same_security))
        .withColumn("place", F.row_number().over(in_turn)).where("place = 1")
        .select("security_id", "date", "hash")
    )


def input_digests(t, start, end, held: DataFrame | None = None) -> DataFrame:
    """``date`` and ``digest`` of the positions, held prices and rates of each book date.

    The digest is a sum of row hashes, so it is summed up in parts and doesn't depend on the
    order of rows. Repeated rows and missing prices change no valuation and don't count.
    ``held`` is :func:`held_securities` of the same positions and range, if it is there already.
    """
    days = F.col("date").between(as_date(start), as_date(end))
    held = held_securities(t, start, end) if held is None else held
    prices = t.prices.where(
        (F.col("source_id") == config.SOURCE_DEFAULT) & (F.col("price_type_id") == config.PRICE_LAST)
        & days & F.col("price").isNotNull()
    ).join(held, ["security_id", "date"], "left_semi")
    rates = t.fx_rates.where(days).select("date", "currency_id", "rate").distinct()
    return (
        held.select("date", "hash", F.lit(True).alias("held"))
        .union(prices.select("date", _hash("price", "security_id", "price"), F.lit(False)))
        .union(rates.select("date", _hash("rate", "currency_id", "rate"), F.lit(False)))
        .groupBy("date")
        .agg(F.sum("hash").cast("string").alias("digest"), F.max("held").alias("held"))
        .where("held").drop("held")
    )


def _valued_from(spark: SparkSession, out: str) -> dict[dt.date, tuple[int, str | None]]:
    """For each date ever valued: the refresh that did it, and the digest of its inputs."""
    rows = stored(spark, f"{out}-inputs")
    if rows is None:
        return {}
    newest = rows.groupBy("date").agg(F.max(F.struct("refresh", "digest")).alias("last"))
    return {r.date: (r.last.refresh, r.last.digest) for r in newest.collect()}


def refresh_valuation(
    spark: SparkSession, t, out: str, start, end, days_per_batch: int = 92, held: DataFrame | None = None
) -> list[dt.date]:
    """Bring the valuation stored at ``out`` up to date for a range; returns the dates written.

    Dates whose inputs are as they were keep their files, so a second refresh writes nothing.
    Digests are added after the valuation, so a run that stops in between is repeated. A date
    that has lost all its positions is marked and no longer read. One row for each calendar
    day reaches the driver. ``held`` can be given as for :func:`input_digests`.
    """
    before = _valued_from(spark, out)
    now = {r.date: r.digest for r in input_digests(t, start, end, held).collect()}
    changed = sorted(d for d, digest in now.items() if before.get(d, (0, None))[1] != digest)
    first, last = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in (start, end))
    gone = [d for d, (_, digest) in before.items() if digest is not None and first <= d <= last and d not in now]
    if changed:
        write_by_date(
            spark,
            lambda lo, hi: ops.market_value(t, lo, hi, days=[d for d in changed if lo <= d <= hi]),
            positions_dates=spark.createDataFrame([(d,) for d in changed], "date date"),
            out=out, start=first, end=last, days_per_batch=days_per_batch, resume=False,
        )
    if changed or gone:
        number = 1 + max((n for n, _ in before.values()), default=0)
        rows = [(d, number, now.get(d)) for d in changed + gone]
        digests = spark.createDataFrame(rows, "date date, refresh int, digest string")
        digests.coalesce(1).write.mode("append").parquet(f"{out}-inputs")
    return changed


def stored_valuation(spark: SparkSession, out: str) -> DataFrame:
    """The valuation that refreshes have stored at ``out``."""
    dates = [d for d, (_, digest) in _valued_from(spark, out).items() if digest is not None]
    return spark.read.parquet(out).where(F.col("date").isin(dates)).select(*ops.VALUATION_COLUMNS)


def valuation_refresh(
    spark: SparkSession, root: str, start=None, end=None, known: dt.datetime | None = None, out: str | None = None
) -> DataFrame:
    """The rows of all dates that prices loaded since ``known`` affect, valued anew.

    The valuation as of ``known`` (by default the begin of ``end``, the newest book date) is
    stored first, unless ``out`` holds it already; then it is brought up to date.
    """
    t = Tables(spark, root)
    book = t.positions.where(F.col("source_id") == config.POSITION_SOURCE_DEFAULT)
    span = book.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    start, end = start or span.first, end or span.last
    known = known or dt.datetime.combine(dt.date.fromisoformat(str(end)), dt.time())
    out = out or f"{shared_dir(spark)}/valuation-{uuid.uuid4().hex}"
    held = held_securities(t, start, end)  # the same positions at both times
    refresh_valuation(spark, TablesKnownAt(t, known), out, start, end, held=held)
    affected = refresh_valuation(spark, t, out, start, end, held=held)
    return stored_valuation(spark, out).where(F.col("date").isin(affected))


VALUATION_REFRESH_SQL = f"""
WITH {REVIEW_SQL}, {FX_ALL_CTE},
val_funds AS (SELECT DISTINCT fund_id FROM positions),
val_dates AS (
  SELECT DISTINCT p.date FROM prices p, review r
  WHERE p.source_id = 9 AND p.price_type_id = 6 AND p.price IS NOT NULL AND p.loaded_at >= r.end_date
    AND EXISTS (SELECT 1 FROM positions h
                WHERE h.source_id = 4 AND h.security_id = p.security_id AND h.date = p.date)
),
{VALUATION_CTE}
SELECT fund_id, account, security_id, issuer_id, date, position, price, currency_id,
       fx_rate, mkt_value_usd, fund_aum, weight FROM valuation
"""
