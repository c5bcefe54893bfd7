"""Prices that deserve a look: those that don't move, and moves out of the usual range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import asset_class
from fundlens.functions.periods import latest_up_to
from fundlens.operators.valuation import holdings, prices_usd

MISSING, UNCHANGED = "missing", "unchanged"


def stale_prices(t) -> DataFrame:
    """Periods in which a held security's price is missing or equals the one before.

    A period is the longest run of successive book dates on which the security is held and
    in the same state. ``held_value_usd`` is the mean value of all funds' units at the newest
    USD price known on each date; dates before the first price don't count. Cash is left out.
    """
    book = t.positions.where(F.col("source_id") == config.POSITION_SOURCE_DEFAULT)
    # One row for each calendar day; the window sees nothing else.
    days = book.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))
    units = (
        holdings(t).where(asset_class() != config.CLASS_CASH)
        .groupBy("security_id", "date").agg(F.sum(F.coalesce("position", F.lit(0.0))).alias("units"))
    )
    by_date = Window.partitionBy("security_id").orderBy("date")
    prices = (
        t.prices.where(
            (F.col("source_id") == config.SOURCE_DEFAULT) & (F.col("price_type_id") == config.PRICE_LAST)
            & F.col("price").isNotNull()
        )
        .select("security_id", "date", (F.lag("price").over(by_date) == F.col("price")).alias("same"))
        .withColumn("priced", F.lit(True))
    )
    state = F.when(F.col("priced").isNull(), MISSING).when(F.col("same"), UNCHANGED)
    # A security has one row for each day, so its runs are numbered in one window.
    run = F.col("day") - F.row_number().over(Window.partitionBy("security_id", "state").orderBy("date"))
    stale = (
        units.join(prices, ["security_id", "date"], "left").withColumn("state", state).where("state is not null")
        .join(days, "date").withColumn("run", run)
        .select("security_id", "date", "state", "run", "units")
    )
    worth = prices_usd(t).where("price > 0 and price_usd > 0").select("security_id", "price_usd", F.col("date").alias("price_date"))
    return (
        latest_up_to(stale, worth, ["security_id"], "date", "price_date")
        .groupBy("security_id", "state", "run")
        .agg(
            F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"),
            F.avg(F.col("units") * F.col("price_usd")).alias("held_value_usd"),
        )
        .drop("run")
    )


SERIES = ["source_id", "price_type_id", "security_id"]
# Size of the sketches: ranks are off by less than 0.1 per cent of a history.
SKETCH_SIZE = 8192
LOW, HIGH = 0.005, 0.995


def quoted_prices(t, start, end) -> DataFrame:
    """Positive prices of all sources and types, but traded volumes, from ``start`` to before ``end``."""
    prices = t.prices.where((F.col("price") > 0) & (F.col("price_type_id") != config.PRICE_VOLUME) & (F.col("date") < end))
    if start is not None:
        prices = prices.where(F.col("date") >= start)
    return prices.select(*SERIES, "date", "price")


def price_moves(prices: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Change of every price against the one before of the same series.

    The first one is compared with the last price that ``history`` holds of its series.
    """
    new = prices.withColumn("new", F.lit(True))
    if history is not None:
        last = history.where("last is not null").groupBy(*SERIES).agg(F.max("last").alias("last"))
        new = new.unionByName(last.select(*SERIES, "last.date", "last.price", F.lit(False).alias("new")))
    before = F.lag("price").over(Window.partitionBy(*SERIES).orderBy("date"))
    return new.withColumn("move", F.col("price") / before - 1).where("new").drop("new")


def _scoped(moves: DataFrame) -> DataFrame:
    """Each move twice: for its security and, without it, for its source."""
    own = F.struct(F.lit("security").alias("scope"), F.col("security_id").alias("owner"))
    whole = F.struct(F.lit("source").alias("scope"), F.lit(None).cast("string").alias("owner"))
    return moves.withColumn("s", F.explode(F.array(own, whole))).select("*", "s.*").drop("s")


def monthly_sketches(moves: DataFrame) -> DataFrame:
    """Quantile sketches of the moves of each month, by source and by security.

    Rows of a security also keep its last price, from which the next month goes on.
    """
    last = F.when(F.col("scope") == "security", F.struct("date", "price"))
    return (
        _scoped(moves).groupBy(F.trunc("date", "month").alias("month"), "scope", "source_id", "price_type_id", F.col("owner").alias("security_id"))
        .agg(F.kll_sketch_agg_double("move", F.lit(SKETCH_SIZE)).alias("sketch"), F.count("move").alias("moves"), F.max(last).alias("last"))
    )


def price_outliers(moves: DataFrame, history: DataFrame) -> DataFrame:
    """Moves below the 0.5% or above the 99.5% quantile of their source's or security's history.

    ``history`` holds the :func:`monthly_sketches` of earlier months, which are merged here.
    A move without a history is no outlier.
    """
    group = ["scope", "source_id", "price_type_id"]
    limits = (
        history.where("moves > 0").groupBy(*group, F.col("security_id").alias("owner"))
        .agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
        .select(
            *group, "owner", F.kll_sketch_get_quantile_double("sketch", F.lit(LOW)).alias("low"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(HIGH)).alias("high"),
        )
    )
    scoped = _scoped(moves.where("move is not null")).alias("m")
    same = [F.col(f"m.{c}") == F.col(f"l.{c}") for c in group] + [F.col("m.owner").eqNullSafe(F.col("l.owner"))]
    return scoped.join(limits.alias("l"), same).where("move < low or move > high").select(
        "m.scope", "m.source_id", "m.price_type_id", "security_id", "date", "move", "low", "high"
    )
