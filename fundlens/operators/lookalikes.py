"""Funds that hold nearly the same: for each fund, those with the most similar weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.valuation import market_value
from fundlens.session import materialize

# Securities with up to this many holders give the first, partial similarities.
FEW_HOLDERS = 64
# Allowance for the rounding of sums when a bound decides.
ROUNDING = 1e-9


def _shared(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per pair of funds, the summed smaller weights and number of the securities both hold."""
    others = right.select("security_id", F.col("fund_id").alias("other_fund_id"), F.col("weight").alias("other_weight"))
    return (
        left.join(others, "security_id")
        .where("fund_id <> other_fund_id")
        .groupBy("fund_id", "other_fund_id")
        .agg(F.sum(F.least("weight", "other_weight")).alias("similarity"), F.count("*").alias("shared_securities"))
    )


def _ranked(pairs: DataFrame) -> DataFrame:
    """Rank of each pair within its fund. Equal sums may differ by rounding, so they are rounded first."""
    best_first = Window.partitionBy("fund_id").orderBy(F.round("similarity", 12).desc(), "other_fund_id")
    return pairs.withColumn("rank", F.row_number().over(best_first))


def fund_lookalikes(t, end, k: int = 5, few_holders: int = FEW_HOLDERS) -> DataFrame:
    """The ``k`` funds most similar to each fund on ``end``.

    The similarity of two funds is the sum of the smaller of their weights over all
    securities, cash included; negative and missing weights count as 0. Ties go to the lower
    ``fund_id``, funds without anything in common are no lookalikes.

    Securities that few funds hold give each fund ``k`` partial similarities, which the final
    ones can only exceed. A pair is compared in full only if it can still reach the lowest of
    them: its similarity over the fund's less widely held securities, plus the weight of all
    the others, is an upper bound. No fund's holdings have to fit into one task.
    """
    weights = materialize(
        market_value(t, end, end).where("weight > 0").select("fund_id", "security_id", "weight")
    )
    holders = weights.groupBy("security_id").agg(F.count("*").alias("holders"))
    held = materialize(weights.join(holders, "security_id"))

    rare = held.where(F.col("holders") <= few_holders)
    floors = _ranked(_shared(rare, rare)).where(F.col("rank") == k).select(
        "fund_id", (F.col("similarity") - ROUNDING).alias("floor")
    )
    # One row per fund and number of holders: the weight of everything held at least as widely.
    widest_first = Window.partitionBy("fund_id").orderBy(F.desc("holders"))
    levels = (
        held.groupBy("fund_id", "holders").agg(F.sum("weight").alias("weight"))
        .withColumn("rest", F.sum("weight").over(widest_first))
        .join(floors, "fund_id", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(0.0)))
    )
    # Funds that share only securities of the levels left out can't reach the floor.
    left_out = F.col("rest") < F.col("floor")
    bounds = levels.groupBy("fund_id").agg(
        F.max(F.when(~left_out, F.col("holders"))).alias("up_to"),
        F.coalesce(F.max(F.when(left_out, F.col("rest"))), F.lit(0.0)).alias("rest"),
        F.first("floor").alias("floor"),
    )
    telling = held.join(bounds, "fund_id").where("holders <= up_to").select("fund_id", "security_id", "weight")
    pairs = (
        _shared(telling, held).join(bounds, "fund_id")
        .where(F.col("similarity") + F.col("rest") >= F.col("floor"))
        .select("fund_id", "other_fund_id")
    )
    others = weights.select(F.col("fund_id").alias("other_fund_id"), "security_id", F.col("weight").alias("other_weight"))
    compared = (
        pairs.join(weights, "fund_id")
        .join(others, ["other_fund_id", "security_id"])
        .groupBy("fund_id", "other_fund_id")
        .agg(F.sum(F.least("weight", "other_weight")).alias("similarity"), F.count("*").alias("shared_securities"))
    )
    return _ranked(compared).where(F.col("rank") <= k).select(
        "fund_id", "rank", "other_fund_id", "similarity", "shared_securities"
    )
