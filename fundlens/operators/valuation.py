"""Valuation: FX rates per USD, prices, positions and the USD market value of holdings.

Operators take ``t``, any object whose attributes are the tables as
DataFrames (a :class:`fundlens.sources.tables.Tables` or a namespace of test
frames), and return lazy DataFrames. Every fund is valued in the same plan; the
account or fund is a grouping column, never a loop.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import as_date, lookup, safe_div
from fundlens.session import materialize


def _in_range(column: str, start, end):
    c = F.col(column)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= as_date(start))
    if end is not None:
        cond = cond & (c <= as_date(end))
    return cond


def fx_usd(t, start=None, end=None) -> DataFrame:
    """Daily rates in local units per USD, keyed by security currency id.

    Feed ids are mapped to security currency ids and unmapped ids (USD's own
    feed id included) are dropped. Repeated identical rows count once; a
    (currency, date) with two different rates gets a null rate. Every date in
    range with any FX row gets USD at 1, exactly once. Zero and null rates are
    kept, so that a bad load shows up as a null value rather than a wrong one.
    """
    fx = t.fx_rates.where(_in_range("date", start, end))
    mapped = fx.select(
        lookup(config.FX_FEED_TO_CURRENCY, "currency_id").alias("currency_id"),
        "date",
        "rate",
    ).where(F.col("currency_id").isNotNull())
    rates = mapped.groupBy("currency_id", "date").agg(
        F.when(
            (F.count("rate") == F.count(F.lit(1))) & (F.min("rate") == F.max("rate")),
            F.min("rate"),
        ).alias("rate")
    )
    usd = fx.select("date").distinct().select(
        F.lit(config.USD).alias("currency_id"), "date", F.lit(1.0).alias("rate")
    )
    return rates.unionByName(usd)


def prices_in_range(
    t,
    security_ids: DataFrame | Iterable[str] | None = None,
    source_id: int = config.SOURCE_DEFAULT,
    price_type_id: int = config.PRICE_LAST,
    start=None,
    end=None,
) -> DataFrame:
    """Stored prices of the given securities with the security's currency (0 if unknown).

    ``security_ids`` is a DataFrame with a ``security_id`` column (semi-joined,
    so it can be as large as the price table) or a literal list.
    """
    px = t.prices.where(
        (F.col("source_id") == source_id)
        & (F.col("price_type_id") == price_type_id)
        & _in_range("date", start, end)
    )
    px = _restrict(px, security_ids)
    ccy = t.securities.select("security_id", "currency_id")
    return px.join(ccy, "security_id", "left").select(
        "security_id",
        "date",
        "price",
        F.coalesce(F.col("currency_id"), F.lit(0)).alias("currency_id"),
    )


def _restrict(df: DataFrame, security_ids) -> DataFrame:
    if security_ids is None:
        return df
    if isinstance(security_ids, DataFrame):
        ids = security_ids.select("security_id").distinct()
        return df.join(ids, "security_id", "left_semi")
    ids = sorted(set(security_ids))
    return df.where(F.col("security_id").isin(ids))


def prices_usd(
    t,
    security_ids=None,
    source_id: int = config.SOURCE_DEFAULT,
    price_type_id: int = config.PRICE_LAST,
    start=None,
    end=None,
) -> DataFrame:
    """Prices divided by the same-day FX rate of their currency; no carrying forward."""
    px = prices_in_range(t, security_ids, source_id, price_type_id, start, end)
    fx = fx_usd(t, start, end).withColumnRenamed("rate", "fx_rate")
    return px.join(fx, ["currency_id", "date"], "left").select(
        "security_id",
        "date",
        "price",
        "currency_id",
        safe_div("price", "fx_rate").alias("price_usd"),
    )


def fund_accounts(t, accounts: Iterable[str] | None = None) -> DataFrame:
    """Funds, optionally only those whose account is in ``accounts`` (exact codes)."""
    funds = t.funds.select("fund_id", "account")
    if accounts is not None:
        funds = funds.where(F.col("account").isin(sorted(set(accounts))))
    return funds


def positions_in_range(
    t,
    accounts: Iterable[str] | None = None,
    start=None,
    end=None,
    source_id: int = config.POSITION_SOURCE_DEFAULT,
) -> DataFrame:
    """Distinct position rows of the accounts' funds, with account and issuer.

    Rows whose fund or security is unknown drop out; null positions stay.
    """
    pos = t.positions.where((F.col("source_id") == source_id) & _in_range("date", start, end))
    pos = pos.select("fund_id", "security_id", "date", "position").distinct()
    funds = fund_accounts(t, accounts)
    secs = t.securities.select("security_id", "issuer_id")
    return pos.join(funds, "fund_id").join(secs, "security_id").select(
        "fund_id", "account", "security_id", "issuer_id", "date", "position"
    )


def holdings(
    t,
    start=None,
    end=None,
    source_id: int = config.POSITION_SOURCE_DEFAULT,
) -> DataFrame:
    """One row per (fund, security, date): the sum of the distinct position rows.

    Exact repeats of a row count once; distinct lots of one holding add up.
    The rows are hash partitioned on (security_id, date), which is the key of
    the price join that follows, so the aggregation and the join share one
    shuffle of the position table.
    """
    pos = t.positions.where((F.col("source_id") == source_id) & _in_range("date", start, end))
    pos = pos.select("fund_id", "security_id", "date", "position")
    if start is None and end is None:
        # A whole history keeps all its parts: merged by their packed size, they would hold far
        # more rows than one task can group in memory.
        tasks = int(pos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dealt = pos.repartition(tasks, "security_id", "date")
    else:
        dealt = pos.repartition("security_id", "date")
    return (
        dealt
        .groupBy("security_id", "date", "fund_id")
        .agg(F.sum_distinct("position").alias("position"))
    )


VALUATION_COLUMNS = [
    "fund_id",
    "account",
    "security_id",
    "issuer_id",
    "date",
    "position",
    "price",
    "currency_id",
    "fx_rate",
    "mkt_value_usd",
    "fund_aum",
    "weight",
]


def market_value(
    t,
    start=None,
    end=None,
    accounts: Iterable[str] | None = None,
    price_source_id: int = config.SOURCE_DEFAULT,
    price_type_id: int = config.PRICE_LAST,
    position_source_id: int = config.POSITION_SOURCE_DEFAULT,
    days: Iterable | None = None,
) -> DataFrame:
    """USD value, fund AUM and weight of every holding per day.

    ``mkt_value_usd = position * price / fx_rate`` with the price and the rate
    of the holding's own date (nothing is carried forward). ``fund_aum`` sums
    the non-null values of the fund on that date and ``weight`` is the share of
    it. Holdings without a price stay, with null value and weight. With
    ``accounts`` only the funds of those account codes are valued, with ``days``
    only those days of the range.

    The valued rows are stored once; fund totals are summed from them in parts and
    joined back, so neither a large fund nor a second use values anything again.
    """
    hold = holdings(t, start, end, position_source_id)
    funds = t.funds.select("fund_id", "account")
    if accounts is not None:
        funds = fund_accounts(t, accounts)
        hold = hold.join(funds.select("fund_id"), "fund_id", "left_semi")
    px = t.prices.where(
        (F.col("source_id") == price_source_id)
        & (F.col("price_type_id") == price_type_id)
        & _in_range("date", start, end)
    ).select("security_id", "date", "price")
    if days is not None:
        days = list(days)
        hold, px = (frame.where(F.col("date").isin(days)) for frame in (hold, px))
    secs = t.securities.select("security_id", "issuer_id", "currency_id")
    fx = fx_usd(t, start, end).withColumnRenamed("rate", "fx_rate")
    valued = materialize(
        hold.join(px, ["security_id", "date"], "left")
        .join(secs, "security_id", "left")
        .join(fx, ["currency_id", "date"], "left")
        .join(funds, "fund_id", "left")
        .withColumn(
            "mkt_value_usd", safe_div(F.col("position") * F.col("price"), F.col("fx_rate"))
        )
    )
    totals = valued.groupBy("fund_id", "date").agg(F.sum("mkt_value_usd").alias("fund_aum"))
    return (
        valued.join(totals, ["fund_id", "date"])
        .withColumn("weight", safe_div("mkt_value_usd", "fund_aum"))
        .select(*VALUATION_COLUMNS)
    )


class ValuedTables:
    """Tables plus one valuation computed up front for several reports.

    ``book`` is :func:`market_value` of ``accounts`` over ``start``..``end``.
    Operators that value holdings through :func:`valuation_of` slice it
    instead of valuing again, as long as the dates and accounts they ask for
    lie inside it. Every other attribute is the underlying table.
    """

    def __init__(self, t, book: DataFrame, start, end, accounts: Iterable[str]):
        self._t = t
        self.book = book
        self.start, self.end = _py_date(start), _py_date(end)
        self.accounts = frozenset(accounts)

    def __getattr__(self, name):
        return getattr(self._t, name)

    def covers(self, start, end, accounts) -> bool:
        if accounts is None or not set(accounts) <= self.accounts:
            return False
        return self.start <= _py_date(start) and _py_date(end) <= self.end


def _py_date(value):
    import datetime as dt

    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def with_valuation(t, start, end, accounts: Iterable[str]) -> ValuedTables:
    """Value ``accounts`` once over ``start``..``end`` for several reports."""
    accounts = sorted(set(accounts))
    book = market_value(t, start, end, accounts)
    return ValuedTables(t, book, start, end, accounts)


def valuation_on(t, days: Iterable, accounts: Iterable[str]) -> DataFrame:
    """The valuation of ``accounts`` on a few given days; only those are read and valued."""
    days = sorted({_py_date(d) for d in days})
    if isinstance(t, ValuedTables) and t.covers(days[0], days[-1], accounts):
        return valuation_of(t, days[0], days[-1], accounts).where(F.col("date").isin(days))
    return market_value(t, days[0], days[-1], accounts, days=days)


def valuation_of(t, start, end, accounts: Iterable[str] | None = None) -> DataFrame:
    """:func:`market_value`, or the matching slice of a valuation computed earlier."""
    if isinstance(t, ValuedTables) and t.covers(start, end, accounts):
        rows = t.book.where(F.col("date").between(as_date(start), as_date(end)))
        return rows.where(F.col("account").isin(sorted(set(accounts))))
    return market_value(t, start, end, accounts)


def price_waterfall(
    t,
    priority: Iterable[int] = config.WATERFALL_DEFAULT,
    price_type_id: int = config.PRICE_LAST,
    start=None,
    end=None,
) -> DataFrame:
    """One price per security and date from the first source in ``priority`` that has one.

    Sources are ranked by their place in the list and the price of the lowest
    rank wins (``min_by``), an aggregate Spark combines before the shuffle.
    """
    order = list(priority)
    rank = lookup({s: i for i, s in enumerate(order)}, "source_id")
    px = t.prices.where(
        F.col("source_id").isin(order)
        & (F.col("price_type_id") == price_type_id)
        & F.col("price").isNotNull()
        & _in_range("date", start, end)
    )
    best = px.groupBy("security_id", "date").agg(
        F.min_by(F.struct("price", "source_id"), rank).alias("b")
    )
    return best.select("security_id", "date", "b.price", "b.source_id")
