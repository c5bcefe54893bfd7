"""Research feeds: live target prices, recommendations, internal ratings and ESG forms.

The research store exports documents whose estimates are arrays of
``struct<period, value>``; each array element is one value. Values are free
text, so they are cleaned with built-in string functions (trimming, the
BUY/HOLD/SELL codes, a strict decimal pattern) and never with Python code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import asset_class, lookup, parse_decimal, strip_ws
from fundlens.functions.grouping import latest_per_key

# Recommendation words written in the feed and the code each stands for.
RECOMMENDATION_WORDS = {"HOLD": "0", "BUY": "1", "SELL": "-1"}

# Letter notches accepted from the internal-rating feed and their scale scores.
FEED_NOTCH_SCORES = {
    "CCC+": 17, "B-": 16, "B": 15, "B+": 14, "BB-": 13,
    "BB": 12, "BB+": 11, "BBB-": 10, "BBB": 9, "BBB+": 8,
}


def _live(t, accounts: list[int]) -> DataFrame:
    """Live documents of the accounts whose issuer is known, with the issuer alias."""
    docs = t.estimates.where((F.col("current") == 1) & F.col("account_id").isin(accounts))
    iss = t.issuers.select("issuer_id", "issuer_alias")
    return docs.join(iss, "issuer_id")


def feed_value(text) -> F.Column:
    """A feed value as a number: trimmed, recommendation words replaced, strict decimal."""
    v = strip_ws(text)
    for word, code in RECOMMENDATION_WORDS.items():
        v = F.replace(v, F.lit(word), F.lit(code))
    return parse_decimal(v)


def feed_targets(t) -> DataFrame:
    """Live targets and recommendations, averaged per (issuer, forecast date).

    Keys without any number are absent; a key with only one of the two has
    the other null.
    """
    docs = _live(t, [config.ESTIMATE_TARGET_PRICE, config.ESTIMATE_RECOMMENDATION])
    values = docs.select(
        "issuer_id", "issuer_alias", "forecast_date", "account_id",
        F.explode("estimates").alias("e"),
    ).select(
        "issuer_id", "issuer_alias", "forecast_date", "account_id",
        feed_value(F.col("e.value")).alias("x"),
    ).where(F.col("x").isNotNull())
    is_tp = F.col("account_id") == config.ESTIMATE_TARGET_PRICE
    return values.groupBy("issuer_id", "issuer_alias", "forecast_date").agg(
        F.avg(F.when(is_tp, F.col("x"))).alias("target_price"),
        F.avg(F.when(~is_tp, F.col("x"))).alias("recommendation"),
    )


def feed_ratings(t) -> DataFrame:
    """Live internal-rating values, one row per list element, exactly as stored."""
    docs = _live(t, [config.ESTIMATE_INTERNAL_RATING])
    return docs.select(
        "estimate_id", "issuer_id", "issuer_alias", "forecast_date",
        F.posexplode("estimates").alias("pos", "e"),
    ).select(
        "estimate_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "issuer_id", "issuer_alias", "forecast_date",
        F.col("e.value").alias("value"),
    )


def internal_score(text) -> F.Column:
    """Scale score of a feed rating: floored numbers 1..9 give 18 − n and 10..29 give 8;
    letter notches CCC+ .. BBB+ give their scale score; anything else is null."""
    v = strip_ws(text)
    d = parse_decimal(v)
    n = F.when(F.abs(d) < 1e9, F.floor(d))
    lo, hi = config.INTERNAL_SCORE_INVESTMENT_GRADE
    from_number = (
        F.when((n >= 1) & (n <= 9), 18 - n)
        .when((n >= lo) & (n <= hi), F.lit(8))
    )
    return F.when(d.isNotNull(), from_number).otherwise(lookup(FEED_NOTCH_SCORES, v)).cast("int")


def normalize_ratings(t) -> DataFrame:
    """The newest live internal rating per issuer, on the scale, for each of its bonds.

    The newest value is taken first (newest forecast date, then highest
    estimate id, then first list element) and only then mapped, so an issuer
    whose newest value cannot be read drops rather than falling back.
    """
    rows = feed_ratings(t).select(
        "issuer_id", "forecast_date", "estimate_id", "position", "value"
    )
    newest = latest_per_key(
        rows, ["issuer_id"], ["forecast_date", "estimate_id", -F.col("position")]
    )
    scored = newest.select(
        "issuer_id", "forecast_date", internal_score("value").alias("score")
    ).where(F.col("score").isNotNull())
    notches = lookup(dict(zip(config.RATING_SCORES, config.RATING_NOTCHES)), "score")
    bonds = t.securities.where(asset_class("security_id") == config.CLASS_FIXED).select(
        "security_id", "issuer_id"
    )
    return scored.join(bonds, "issuer_id").select(
        "security_id", "issuer_id", "forecast_date", "score", notches.alias("notch")
    )


def feed_gscores(esg_forms: DataFrame) -> DataFrame:
    """Newest ESG form per issuer among forms with non-empty data; ties to the higher score."""
    forms = esg_forms.where(F.size("data") > 0)
    return forms.groupBy("issuer_id").agg(
        F.max(F.struct("date", "original_score")).alias("f")
    ).select("issuer_id", F.col("f.date").alias("date"), F.col("f.original_score").alias("original_score"))
