"""How often analysts' target prices were reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.grouping import latest_per_key
from fundlens.functions.periods import latest_up_to
from fundlens.operators.valuation import fx_usd


def target_accuracy(t) -> DataFrame:
    """Whether each target price was reached within a year, and its analyst's hit rate.

    A target above the price of its day is reached by a price at or above it, another one by
    a price at or below it. A target for a depositary receipt is first turned into the
    receipt's currency and ratio. ``reached`` is null while the year is not over, and without
    a price up to the target's day. The analyst is the one who covered the issuer on that
    day; ``hit_rate`` is the share of reached targets among all that could be judged.
    """
    receipts = t.securities.select("security_id", "issuer_id", "adr_per_share", "underlying_currency_id")
    targets = t.targets.where("target_price > 0").join(receipts, "security_id")
    rates = fx_usd(t).where("rate > 0").select(
        F.col("currency_id").alias("underlying_currency_id"), "rate", F.col("date").alias("rate_date")
    )
    targets = latest_up_to(targets, rates, ["underlying_currency_id"], "date", "rate_date")
    in_receipts = F.try_divide(F.col("target_price") * F.coalesce("rate", F.lit(1.0)), F.col("adr_per_share"))
    targets = targets.select(
        "row_id", "security_id", "issuer_id", "date",
        F.when(F.col("adr_per_share").isNull(), F.col("target_price")).otherwise(in_receipts).alias("target"),
    )
    covered = latest_per_key(t.coverage.select("issuer_id", "date_in", "row_id", "analyst_id"), ["issuer_id", "date_in"], ["row_id"])
    targets = latest_up_to(targets, covered.drop("row_id"), ["issuer_id"], "date", "date_in")
    prices = t.prices.where(
        (F.col("source_id") == config.SOURCE_DEFAULT) & (F.col("price_type_id") == config.PRICE_LAST) & (F.col("price") > 0)
    ).select("security_id", F.col("date").alias("price_date"), "price")
    based = prices.withColumnRenamed("price", "base_price")
    targets = latest_up_to(targets, based, ["security_id"], "date", "price_date").drop("price_date")

    # A target meets the prices of one year, at most one a day.
    year_end = F.add_months("date", 12)
    hit = F.when(F.col("target") >= F.col("base_price"), F.col("price") >= F.col("target")).otherwise(
        F.col("price") <= F.col("target")
    )
    hits = (
        targets.where("base_price is not null").join(prices, "security_id")
        .where((F.col("price_date") > F.col("date")) & (F.col("price_date") <= year_end) & hit)
        .groupBy("row_id").agg(F.min("price_date").alias("reached_date"))
    )
    newest = F.lit(t.prices.agg(F.max("date")).first()[0])
    judged = targets.join(hits, "row_id", "left").withColumn(
        "reached",
        F.when(F.col("reached_date").isNotNull(), True).when(F.col("base_price").isNotNull() & (year_end <= newest), False),
    )
    rates = judged.groupBy("analyst_id").agg(F.avg(F.col("reached").cast("int")).alias("hit_rate"))
    return judged.join(rates, "analyst_id", "left").select(
        "row_id", "security_id", "date", "target", "base_price", "reached", "reached_date", "analyst_id", "hit_rate"
    )
