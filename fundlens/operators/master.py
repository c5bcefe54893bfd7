"""Security-master queries: trades, identifiers, profiles, ratings, targets and scores.

"Latest" rows are chosen per key with an aggregate (``max_by`` over a
struct of the ordering columns), which Spark combines partially before the
shuffle; ties on the date go to the highest ``row_id``. Code tables are literal
frames of fixed size and are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import (
    as_date,
    asset_class,
    recommendation_label,
    transaction_label,
)
from fundlens.functions.grouping import latest_per_key


def _spark(t) -> SparkSession:
    return t.securities.sparkSession


def transactions_in_range(t, start=None, end=None) -> DataFrame:
    """Trades of all funds dated start..end with their type label.

    A trade delivered twice is one trade; trades of unknown funds and of
    unknown type ids drop.
    """
    tx = t.transactions
    if start is not None:
        tx = tx.where(F.col("trade_date") >= as_date(start))
    if end is not None:
        tx = tx.where(F.col("trade_date") <= as_date(end))
    tx = tx.where(F.col("type_id").isin(list(config.TRANSACTION_TYPES))).distinct()
    funds = t.funds.select("fund_id", "account")
    return tx.join(funds, "fund_id").select(
        "trade_id",
        "fund_id",
        "account",
        "security_id",
        "trade_date",
        transaction_label("type_id").alias("type"),
        "quantity",
        "net_amount_usd",
    )


def security_issuer(t) -> DataFrame:
    """Every security of a known issuer with the issuer's name and the ticker."""
    iss = t.issuers.select("issuer_id", "issuer_name")
    return t.securities.join(iss, "issuer_id").select(
        "security_id", "issuer_id", "issuer_name", "ticker"
    )


PROFILE_COLUMNS = [
    "security_id",
    "issuer_id",
    "issuer_name",
    "issuer_alias",
    "ticker",
    "isin",
    "local_id",
    "sedol",
    "figi",
    "country_id",
    "sector_id",
    "industry_id",
    "currency_id",
]

LOOKUP_FIELDS = ("issuer_id", "security_id", "isin")
SEARCH_FIELDS = ("issuer_name", "issuer_alias", "ticker")


def _profiles(t) -> DataFrame:
    iss = t.issuers.select(
        "issuer_id", "issuer_name", "issuer_alias", "country_id", "sector_id", "industry_id"
    )
    return t.securities.join(iss, "issuer_id", "left").select(*PROFILE_COLUMNS)


def security_lookup(t, values: DataFrame | Iterable[str], by: str = "issuer_id") -> DataFrame:
    """Profiles of the securities whose ``by`` field equals one of ``values`` exactly.

    ``values`` is a literal list or a DataFrame with one column of values,
    which is semi-joined so that it may be as large as the master itself.
    """
    if by not in LOOKUP_FIELDS:
        raise ValueError(f"by must be one of {LOOKUP_FIELDS}, not {by!r}")
    prof = _profiles(t)
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias(by)).distinct()
        return prof.join(keys, by, "left_semi").select(*PROFILE_COLUMNS)
    vals = sorted({v for v in values if v is not None})
    if not vals:
        return prof.limit(0)
    return prof.where(F.col(by).isin(vals))


def security_search(t, terms: Iterable[str], by: str = "issuer_name") -> DataFrame:
    """Securities whose ``by`` field contains any term, case not mattering."""
    if by not in SEARCH_FIELDS:
        raise ValueError(f"by must be one of {SEARCH_FIELDS}, not {by!r}")
    terms = [x for x in terms if x is not None]
    prof = _profiles(t)
    if not terms:
        return prof.limit(0).select(*PROFILE_COLUMNS[:6])
    field = F.lower(F.col(by))
    cond = F.lit(False)
    for term in terms:
        cond = cond | field.contains(F.lower(F.lit(term)))
    return prof.where(F.col(by).isNotNull() & cond).select(*PROFILE_COLUMNS[:6])


def security_search_analyst(t, terms: Iterable[str], coverage: DataFrame, analysts: DataFrame) -> DataFrame:
    """Securities of every issuer that an analyst whose name contains any term covers or
    once covered, with the start of that coverage, newest first.

    Case does not matter; accents and white space do. Departed analysts count, and
    securities without a known issuer are left out.
    """
    found = F.lit(False)
    for term in terms:
        if term is not None:
            found = found | F.lower("analyst_name").contains(F.lower(F.lit(term)))
    matching = analysts.where(found).select("analyst_id", "analyst_name")
    periods = coverage.join(matching, "analyst_id").select("issuer_id", "analyst_name", "date_in").distinct()
    issuers = t.issuers.select("issuer_id", "issuer_name", "issuer_alias")
    return (
        t.securities.select("security_id", "issuer_id", "ticker", "isin")
        .join(issuers, "issuer_id")
        .join(periods, "issuer_id")
        .select("security_id", "issuer_id", "issuer_name", "issuer_alias", "ticker", "isin", "analyst_name", "date_in")
        .orderBy(F.desc("date_in"))
    )


def security_holders(t, matched: DataFrame, on_date) -> DataFrame:
    """Matched securities held on ``on_date`` (any source), one row per holding account."""
    held = (
        t.positions.where((F.col("date") == as_date(on_date)) & F.col("position").isNotNull())
        .select("fund_id", "security_id")
        .join(t.funds.select("fund_id", "account"), "fund_id")
        .select("security_id", "account")
        .distinct()
    )
    return matched.select("security_id", "issuer_id", "issuer_name").join(
        held, "security_id"
    ).select("security_id", "issuer_id", "issuer_name", "account")


def equity_characteristics(t, security_ids: DataFrame | Iterable[str]) -> DataFrame:
    """Currency and depositary-receipt terms of the given ids that are known equities."""
    eq = t.securities.where(asset_class("security_id") == config.CLASS_EQUITY).select(
        "security_id", "currency_id", "adr_per_share", "underlying_currency_id"
    )
    if isinstance(security_ids, DataFrame):
        ids = security_ids.select(F.col(security_ids.columns[0]).alias("security_id")).distinct()
        return eq.join(ids, "security_id", "left_semi")
    return eq.where(F.col("security_id").isin(sorted(set(security_ids))))


def fund_directory(t, accounts: Iterable[str] | None = None) -> DataFrame:
    """Fund ids, names, accounts and portfolios; with ``accounts``, only those codes."""
    funds = t.funds.select("fund_id", "fund_name", "account", "portfolio")
    if accounts is not None:
        funds = funds.where(F.col("account").isin(sorted(set(accounts))))
    return funds


def rating_scale(spark: SparkSession) -> DataFrame:
    """The rating scale: score (lower is better), rating bucket and notch; 24 rows."""
    rows = list(zip(config.RATING_SCORES, config.RATING_BUCKETS, config.RATING_NOTCHES))
    return spark.createDataFrame(rows, "score int, rating string, notch string")


def internal_score_notches(spark: SparkSession) -> DataFrame:
    """Internal research scores 0..29 with the notch each maps to."""
    lo, hi = config.INTERNAL_SCORE_INVESTMENT_GRADE
    rows = list(config.INTERNAL_SCORE_NOTCHES.items())
    rows += [(n, config.INTERNAL_INVESTMENT_GRADE_NOTCH) for n in range(lo, hi + 1)]
    return spark.createDataFrame(rows, "score_internal int, internal_notch string")


def rating_conversion(spark: SparkSession) -> DataFrame:
    """The scale with every internal score that maps to each notch (43 rows:
    BBB+ matches twenty internal scores, and notches without one keep nulls)."""
    scale = rating_scale(spark)
    internal = internal_score_notches(spark)
    return scale.join(
        F.broadcast(internal), scale["notch"] == internal["internal_notch"], "left"
    ).select("score", "rating", "notch", "score_internal", "internal_notch")


RATING_GRADES = ("grade_min", "grade_avg", "grade_max")


def rating_history(t, source_id: int = config.RATING_EXTERNAL, grade: str = "grade_min") -> DataFrame:
    """All ratings of a source for known securities, with the chosen grade as a score
    (−1 when unrated) and its rating bucket and notch."""
    if grade not in RATING_GRADES:
        raise ValueError(f"grade must be one of {RATING_GRADES}, not {grade!r}")
    rt = t.ratings.where(F.col("source_id") == source_id).select(
        "row_id", "security_id", "date",
        F.coalesce(F.col(grade).cast("int"), F.lit(-1)).alias("score"),
    )
    secs = t.securities.select("security_id", "issuer_id")
    scale = F.broadcast(rating_scale(_spark(t)))
    return rt.join(secs, "security_id").join(scale, "score", "left").select(
        "row_id", "security_id", "issuer_id", "date", "score", "rating", "notch"
    )


def latest_ratings(
    t, source_id: int = config.RATING_EXTERNAL, grade: str = "grade_min", as_of=None
) -> DataFrame:
    """The newest rating of each security for a source, optionally as of a date."""
    hist = rating_history(t, source_id, grade)
    if as_of is not None:
        hist = hist.where(F.col("date") <= as_date(as_of))
    return latest_per_key(hist, ["security_id"], ["date", "row_id"]).select(
        "row_id", "security_id", "issuer_id", "date", "score", "rating", "notch"
    )


def target_history(t) -> DataFrame:
    """Stored target prices with a known recommendation, with its label."""
    return t.targets.where(
        F.col("recommendation_id").isin(list(config.RECOMMENDATION_LABELS))
    ).select(
        "row_id",
        "security_id",
        "recommendation_id",
        recommendation_label("recommendation_id").alias("recommendation"),
        "target_price",
        "date",
    )


def latest_targets(t, as_of=None) -> DataFrame:
    """The newest stored target of each security, optionally as of a date."""
    hist = target_history(t)
    if as_of is not None:
        hist = hist.where(F.col("date") <= as_date(as_of))
    return latest_per_key(hist, ["security_id"], ["date", "row_id"]).select(
        "row_id", "security_id", "recommendation_id", "recommendation", "target_price", "date"
    )


def gscore_history(t) -> DataFrame:
    """All stored governance scores of known issuers, with name and alias."""
    iss = t.issuers.select("issuer_id", "issuer_name", "issuer_alias")
    return t.gscores.join(iss, "issuer_id").select(
        "row_id", "issuer_id", "issuer_name", "issuer_alias", "g_score", "date"
    )


def latest_gscores(t, as_of=None) -> DataFrame:
    """Every issuer with its newest score; unscored issuers stay with nulls."""
    gs = t.gscores.select("issuer_id", "row_id", "g_score", "date")
    if as_of is not None:
        gs = gs.where(F.col("date") <= as_date(as_of))
    newest = latest_per_key(gs, ["issuer_id"], ["date", "row_id"])
    iss = t.issuers.select("issuer_id", "issuer_name", "issuer_alias")
    return iss.join(newest, "issuer_id", "left").select(
        "issuer_id", "issuer_name", "issuer_alias", "g_score", "date"
    )


def current_coverage(coverage: DataFrame, analysts: DataFrame, issuers: DataFrame | None = None) -> DataFrame:
    """The newest coverage row per issuer with the analyst's name and mail;
    null when that analyst has left (no fall-back to an earlier analyst)."""
    newest = latest_per_key(
        coverage.select("issuer_id", "row_id", "analyst_id", "date_in"),
        ["issuer_id"],
        ["date_in", "row_id"],
    )
    active = analysts.where(F.col("date_out").isNull()).select("analyst_id", "analyst_name", "mail")
    out = newest.join(active, "analyst_id", "left")
    if issuers is not None:
        out = issuers.select("issuer_id").join(out, "issuer_id", "left")
    return out.select("issuer_id", "analyst_id", "analyst_name", "mail", "date_in")
