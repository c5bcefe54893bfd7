"""Liquidity: average daily traded value and the liquidation schedule of a portfolio.

The schedule is one row per (security, variant, day) generated with
``explode(sequence(1, days))`` and summed per (variant, day); the sum is
combined partially inside each task, so only a few hundred rows per task
reach the shuffle whatever the number of securities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import as_date, asset_class, safe_div, weekday_only
from fundlens.operators.valuation import valuation_of

VARIANTS = ("adtv", "adtv_ex_own")


def _held_non_cash(t, accounts: Sequence[str], end) -> DataFrame:
    funds = t.funds.where(F.col("account").isin(list(accounts))).select("fund_id")
    return (
        t.positions.where(
            (F.col("date") == as_date(end))
            & (F.col("source_id") == config.POSITION_SOURCE_DEFAULT)
        )
        .join(funds, "fund_id", "left_semi")
        .where(asset_class("security_id") != config.CLASS_CASH)
        .select("security_id")
        .distinct()
    )


def adtv(t, accounts: Sequence[str], end, horizon: str = "3M") -> DataFrame:
    """Mean weekday traded value of each non-cash holding, with and without own trades.

    Own trades are every fund's trades of the security on the day, summed
    first so that several trades on one day count once. A security without
    volume rows has null means.
    """
    months = config.horizon_months(horizon)
    lo = F.add_months(as_date(end), -months)
    held = _held_non_cash(t, accounts, end)
    volume = (
        t.prices.where(
            (F.col("source_id") == config.SOURCE_VOLUME)
            & (F.col("price_type_id") == config.PRICE_VOLUME)
            & (F.col("date") >= lo)
            & (F.col("date") <= as_date(end))
            & weekday_only("date")
        )
        .join(held, "security_id", "left_semi")
        .select("security_id", "date", F.col("price").alias("volume"))
    )
    own = (
        t.transactions.where(
            (F.col("trade_date") >= lo) & (F.col("trade_date") <= as_date(end))
        )
        .join(held, "security_id", "left_semi")
        .select("trade_id", "security_id", "trade_date", "net_amount_usd")
        .distinct()
        .groupBy("security_id", F.col("trade_date").alias("date"))
        .agg(F.sum("net_amount_usd").alias("own"))
    )
    daily = volume.join(own, ["security_id", "date"], "left").select(
        "security_id",
        F.coalesce("volume", F.lit(0.0)).alias("v"),
        F.coalesce(F.col("volume") - F.coalesce("own", F.lit(0.0)), F.lit(0.0)).alias("x"),
    )
    means = daily.groupBy("security_id").agg(
        F.avg("v").alias("adtv"), F.avg("x").alias("adtv_ex_own")
    )
    return held.join(means, "security_id", "left")


def _book(t, accounts: Sequence[str], end, horizon: str) -> DataFrame:
    """Holdings on end summed per security, with both ADTV variants."""
    val = valuation_of(t, end, end, accounts)
    per_sec = val.groupBy("security_id").agg(F.sum("mkt_value_usd").alias("value"))
    return per_sec.join(adtv(t, accounts, end, horizon), "security_id", "left")


def liquidation_curve(
    t,
    accounts: Sequence[str],
    end,
    participation: float = config.PARTICIPATION,
    horizon: str = "3M",
    days: int = config.LIQUIDATION_DAYS,
) -> DataFrame:
    """Share of the portfolio sold by each day 1..days selling ``participation`` of ADTV.

    Cash counts as sold on day 1; ADTV is not clipped, so a negative ex-own
    ADTV makes the remainder grow; a security without ADTV adds nothing.
    """
    book = _book(t, accounts, end, horizon)
    curve = _schedule(book, [participation], F.sequence(F.lit(1), F.lit(days)))
    grid = _variant_days(t.securities.sparkSession, days)
    return grid.join(curve.drop("participation"), ["variant", "day"], "left").select(
        "variant", "day", "fund_perc_liquidated"
    )


def liquidation_by_rate(
    t,
    accounts: Sequence[str],
    end,
    rates: Sequence[float] = config.PARTICIPATION_RATES,
    horizon: str = "3M",
    days: int = config.LIQUIDATION_DAYS,
) -> DataFrame:
    """The liquidation curve on its first and last day at each participation rate."""
    book = _book(t, accounts, end, horizon)
    return _schedule(book, rates, F.array(F.lit(1), F.lit(days)))


def _schedule(book: DataFrame, rates: Sequence[float], day_list: Column) -> DataFrame:
    """Share liquidated per (participation, variant, day) in one aggregation.

    Each holding is repeated for every rate, variant and day, so AUM, cash and
    the amount sold come out of the same pass over the book.
    """
    is_cash = asset_class("security_id") == config.CLASS_CASH
    per_day = book.select(
        "value",
        is_cash.alias("is_cash"),
        F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("participation"),
        F.explode(
            F.array(
                F.struct(F.lit("adtv").alias("variant"), F.col("adtv").alias("rate")),
                F.struct(F.lit("adtv_ex_own").alias("variant"), F.col("adtv_ex_own").alias("rate")),
            )
        ).alias("v"),
    ).select(
        "value", "is_cash", "participation", "v.variant", "v.rate",
        F.explode(day_list).alias("day"),
    )
    left = F.col("value") - F.col("day") * F.col("participation") * F.col("rate")
    remaining = F.when(left < 0, F.lit(0.0)).otherwise(left)
    sells = ~F.col("is_cash") & F.col("value").isNotNull() & F.col("rate").isNotNull()
    totals = per_day.groupBy("participation", "variant", "day").agg(
        F.sum("value").alias("aum"),
        F.coalesce(F.sum(F.when(F.col("is_cash"), F.col("value"))), F.lit(0.0)).alias("cash"),
        F.sum(F.when(sells, F.col("value") - remaining)).alias("sold"),
    )
    return totals.select(
        "participation",
        "variant",
        F.col("day").cast("int").alias("day"),
        (safe_div("cash", "aum") + F.coalesce(safe_div(F.col("sold"), F.col("aum")), F.lit(0.0)))
        .alias("fund_perc_liquidated"),
    )


def _variant_days(spark: SparkSession, days: int) -> DataFrame:
    """Every (variant, day) pair: two variants times ``days`` days, a fixed-size frame."""
    return (
        spark.range(1, days + 1)
        .select(F.col("id").cast("int").alias("day"))
        .select(F.explode(F.array(*[F.lit(v) for v in VARIANTS])).alias("variant"), "day")
    )


def liquidation_summary(t, accounts: Sequence[str], end, participation: float = config.PARTICIPATION,
                        horizon: str = "3M", days: int = config.LIQUIDATION_DAYS) -> DataFrame:
    """The liquidation curve on the first and the last day only."""
    curve = liquidation_curve(t, accounts, end, participation, horizon, days)
    return curve.where(F.col("day").isin(1, days))


def illiquid_tail(t, accounts: Sequence[str], end, participation: float = config.PARTICIPATION,
                  horizon: str = "3M", days: int = config.LIQUIDATION_DAYS) -> DataFrame:
    """Non-cash holdings with value left after the last day in either ADTV variant."""
    book = _book(t, accounts, end, horizon).where(
        (asset_class("security_id") != config.CLASS_CASH) & F.col("adtv").isNotNull()
    )

    def remaining(rate):
        left = F.col("value") - F.lit(days * participation) * F.col(rate)
        return F.when(left < 0, F.lit(0.0)).otherwise(left)

    rows = book.select(
        "security_id",
        F.col("value").alias("mkt_value_usd"),
        remaining("adtv").alias("remaining_adtv"),
        remaining("adtv_ex_own").alias("remaining_ex_own"),
    ).where((F.col("remaining_adtv") > 0) | (F.col("remaining_ex_own") > 0))
    names = t.securities.select("security_id", "issuer_id").join(
        t.issuers.select("issuer_id", "issuer_name"), "issuer_id", "left"
    )
    return rows.join(names, "security_id", "left").select(
        "security_id", "issuer_name", "mkt_value_usd", "remaining_adtv", "remaining_ex_own"
    )
