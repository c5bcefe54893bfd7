"""Realised gains: what sales earned over the cost of the units that they used up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import as_date
from fundlens.functions.running import add_running, in_parts

KEYS = ["fund_id", "security_id"]
# Quantities are summed up exactly, so that lots meet at the same place on both sides.
_UNITS = "decimal(38, 9)"


def realised_gains(t, end=None) -> DataFrame:
    """Gain of every sale up to ``end`` in USD, with the oldest units bought sold first.

    A fund's buys and sales of a security follow each other by date, on one date buys
    first, then by trade id. All units bought lie on a line in this order, and so do those
    sold: a sale takes the place after the last unit sold, up to what was bought before it.
    Where a sale's stretch of the line overlaps a buy's, it used that buy's units.

    Units beyond those (``quantity`` - ``matched_quantity``) were held before the records
    begin and count in no amount. ``proceeds_usd``, ``cost_usd`` and ``gain_usd`` are null
    if nothing matched or an amount they need is missing. A trade delivered twice counts
    once. A security with very many trades is spread over tasks (see
    :mod:`fundlens.functions.running`), and no buy is ever paired with each sale.
    """
    trades = t.transactions.where(
        F.col("type_id").isin(config.TRADE_BUY, config.TRADE_SELL) & (F.col("quantity") > 0)
    )
    if end is not None:
        trades = trades.where(F.col("trade_date") <= as_date(end))
    sale, buy = F.col("sale"), ~F.col("sale")
    order = ["trade_date", "sale", "trade_id"]
    trades = in_parts(
        trades.dropDuplicates(["trade_id"]).select(
            *KEYS, "trade_date", (F.col("type_id") == config.TRADE_SELL).alias("sale"), "trade_id",
            "quantity", "net_amount_usd", F.col("quantity").cast(_UNITS).alias("units"),
        ),
        KEYS, order,
    )
    placed = add_running(trades, KEYS, order, {
        "bought": ("sum", F.when(buy, F.col("units"))), "sold": ("sum", F.when(sale, F.col("units"))),
    })
    # The most that sales so far went beyond what was bought before them; no buy matches that.
    placed = add_running(placed, KEYS, order, {
        "beyond": ("min", F.when(sale, F.least(F.col("bought") - F.col("sold"), F.lit(0)))),
    })
    place = F.when(sale, F.col("sold") + F.col("beyond")).otherwise(F.col("bought"))

    # Between two neighbouring ends on the line, all units belong to the buy and the sale that
    # end next.
    line = ["place", *order]
    ends = in_parts(
        placed.select(*KEYS, place.cast(_UNITS).alias("place"), *order, "quantity", "net_amount_usd"), KEYS, line
    )
    pieces = add_running(ends, KEYS, line, {
        "lot": ("last", F.when(buy, F.struct("quantity", "net_amount_usd"))),
        "seller": ("last", F.when(sale, F.col("trade_id"))),
    }, backwards=True)
    pieces = add_running(pieces, KEYS, line, {"begin": ("previous", F.col("place"))})
    units = F.col("place") - F.coalesce("begin", F.lit(0))
    used = (
        pieces.withColumn("units", units).where("units > 0 and seller is not null")
        .withColumn("cost", F.col("lot.net_amount_usd") * F.col("units").cast("double") / F.col("lot.quantity"))
        .groupBy(F.col("seller").alias("trade_id"))
        .agg(
            F.sum("units").cast("double").alias("matched"),
            F.when(F.count("cost") == F.count("*"), F.sum("cost")).alias("cost_usd"),
        )
    )
    return (
        trades.where(sale).join(used, "trade_id", "left")
        .withColumn("matched_quantity", F.coalesce("matched", F.lit(0.0)))
        .withColumn("proceeds_usd", F.col("net_amount_usd") * F.col("matched") / F.col("quantity"))
        .select(
            "trade_id", *KEYS, "trade_date", "quantity", "matched_quantity", "proceeds_usd", "cost_usd",
            (F.col("proceeds_usd") - F.col("cost_usd")).alias("gain_usd"),
        )
    )
