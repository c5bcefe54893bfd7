"""Security-master jobs over a folder of tables, with review defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import config
from fundlens.operators import master as ops
from fundlens.operators import names
from fundlens.plans.context import REVIEW_SQL, review
from fundlens.sources.tables import Tables

# Default search terms: common words of issuer names.
DEFAULT_SEARCH_TERMS = ("infra", "corp")


def held_on(t, accounts, on_date) -> DataFrame:
    """Securities held on a date by the given accounts (default book)."""
    funds = t.funds.where(F.col("account").isin(list(accounts))).select("fund_id")
    return (
        t.positions.where(
            (F.col("date") == F.lit(on_date))
            & (F.col("source_id") == config.POSITION_SOURCE_DEFAULT)
        )
        .join(funds, "fund_id", "left_semi")
        .select("security_id")
        .distinct()
    )


def transactions_in_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Trades of all funds over the review range."""
    r = review(spark, root)
    return ops.transactions_in_range(Tables(spark, root), start or r.start, end or r.end)


def security_issuer(spark: SparkSession, root: str) -> DataFrame:
    """Every security of a known issuer with the issuer's name and the ticker."""
    return ops.security_issuer(Tables(spark, root))


def security_lookup(spark: SparkSession, root: str, values=None, by: str = "issuer_id") -> DataFrame:
    """Profiles by exact id; by default the issuers the main portfolio holds on end."""
    t = Tables(spark, root)
    if values is None:
        r = review(spark, root)
        held = held_on(t, r.accounts, r.end)
        values = held.join(t.securities, "security_id").select("issuer_id").distinct()
    return ops.security_lookup(t, values, by)


def security_search(spark: SparkSession, root: str, terms=DEFAULT_SEARCH_TERMS, by: str = "issuer_name") -> DataFrame:
    """Securities whose issuer name, alias or ticker contains any search term, case not
    mattering."""
    return ops.security_search(Tables(spark, root), terms, by)


def security_holders(spark: SparkSession, root: str, terms=DEFAULT_SEARCH_TERMS, by: str = "issuer_name", on_date=None) -> DataFrame:
    """Search matches held on a date (default the review start), one row per account."""
    t = Tables(spark, root)
    matched = ops.security_search(t, terms, by)
    return ops.security_holders(t, matched, on_date or review(spark, root).start)


def equity_characteristics(spark: SparkSession, root: str, security_ids=None) -> DataFrame:
    """Equity terms; by default of the securities the main portfolio holds on end."""
    t = Tables(spark, root)
    if security_ids is None:
        r = review(spark, root)
        security_ids = held_on(t, r.accounts, r.end)
    return ops.equity_characteristics(t, security_ids)


def fund_directory(spark: SparkSession, root: str, accounts=None) -> DataFrame:
    """Fund ids, names, accounts and portfolios; with account codes, only those funds."""
    return ops.fund_directory(Tables(spark, root), accounts)


def rating_scale(spark: SparkSession, root: str) -> DataFrame:
    """The rating scale: score, rating bucket and notch."""
    return ops.rating_scale(spark)


def rating_conversion(spark: SparkSession, root: str) -> DataFrame:
    """The rating scale with every internal research score that maps to each notch."""
    return ops.rating_conversion(spark)


def rating_history(spark: SparkSession, root: str, source_id: int = config.RATING_EXTERNAL, grade: str = "grade_min") -> DataFrame:
    """All stored ratings of a source with issuer, score and letters for the chosen grade."""
    return ops.rating_history(Tables(spark, root), source_id, grade)


def latest_ratings(spark: SparkSession, root: str, source_id: int = config.RATING_EXTERNAL, grade: str = "grade_min", as_of=None) -> DataFrame:
    """The newest stored rating of each security for a source."""
    return ops.latest_ratings(Tables(spark, root), source_id, grade, as_of)


def internal_rating_history(spark: SparkSession, root: str, grade: str = "grade_min") -> DataFrame:
    """All stored internal ratings (source 3) with issuer and letters."""
    return ops.rating_history(Tables(spark, root), config.RATING_INTERNAL, grade)


def latest_internal_ratings(spark: SparkSession, root: str, grade: str = "grade_min",
                            as_of=None) -> DataFrame:
    """The newest stored internal rating (source 3) of each security."""
    return ops.latest_ratings(Tables(spark, root), config.RATING_INTERNAL, grade, as_of)


def target_history(spark: SparkSession, root: str) -> DataFrame:
    """All stored target prices with a known recommendation and its label."""
    return ops.target_history(Tables(spark, root))


def latest_targets(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The newest stored target price and recommendation of each security."""
    return ops.latest_targets(Tables(spark, root), as_of)


def gscore_history(spark: SparkSession, root: str) -> DataFrame:
    """All stored governance scores of known issuers with name and alias."""
    return ops.gscore_history(Tables(spark, root))


def latest_gscores(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every issuer with its newest governance score; unscored issuers stay with nulls."""
    return ops.latest_gscores(Tables(spark, root), as_of)


# Cross-check SQL (DuckDB dialect) over views named like the tables.
RATING_SCALE_VALUES = ", ".join(
    f"({s}, '{r}', '{n}')"
    for s, r, n in zip(config.RATING_SCORES, config.RATING_BUCKETS, config.RATING_NOTCHES)
)
RATING_SCALE_CTE = f"scale(score, rating, notch) AS (VALUES {RATING_SCALE_VALUES})"

TRANSACTIONS_IN_RANGE_SQL = f"""
WITH {REVIEW_SQL}
SELECT DISTINCT x.trade_id, x.fund_id, f.account, x.security_id, x.trade_date,
       CASE x.type_id WHEN 1 THEN 'buy' WHEN 2 THEN 'sell' WHEN 3 THEN 'coupon'
                      WHEN 4 THEN 'dividend' WHEN 5 THEN 'transfer_in'
                      WHEN 6 THEN 'transfer_out' END AS type,
       x.quantity, x.net_amount_usd
FROM transactions x JOIN funds f ON f.fund_id = x.fund_id, review r
WHERE x.trade_date BETWEEN r.start_date AND r.end_date AND x.type_id BETWEEN 1 AND 6
"""

SECURITY_ISSUER_SQL = """
SELECT s.security_id, s.issuer_id, i.issuer_name, s.ticker
FROM securities s JOIN issuers i ON i.issuer_id = s.issuer_id
"""

_PROFILE_SELECT = """
SELECT s.security_id, s.issuer_id, i.issuer_name, i.issuer_alias, s.ticker, s.isin, s.local_id,
       s.sedol, s.figi, i.country_id, i.sector_id, i.industry_id, s.currency_id
FROM securities s LEFT JOIN issuers i ON i.issuer_id = s.issuer_id
"""

_HELD_ON_END = """
held_end AS (
  SELECT DISTINCT p.security_id FROM positions p, review r
  WHERE p.date = r.end_date AND p.source_id = 4
    AND p.fund_id IN (SELECT fund_id FROM main_funds)
)
"""

SECURITY_LOOKUP_SQL = f"""
WITH {REVIEW_SQL}, {_HELD_ON_END}
{_PROFILE_SELECT}
WHERE s.issuer_id IN (SELECT s2.issuer_id FROM held_end h
                      JOIN securities s2 ON s2.security_id = h.security_id)
"""

_SEARCH_WHERE = " OR ".join(
    f"lower(i.issuer_name) LIKE '%' || lower('{term}') || '%'" for term in DEFAULT_SEARCH_TERMS
)

SECURITY_SEARCH_SQL = f"""
SELECT s.security_id, s.issuer_id, i.issuer_name, i.issuer_alias, s.ticker, s.isin
FROM securities s LEFT JOIN issuers i ON i.issuer_id = s.issuer_id
WHERE i.issuer_name IS NOT NULL AND ({_SEARCH_WHERE})
"""

SECURITY_HOLDERS_SQL = f"""
WITH {REVIEW_SQL},
matched AS ({SECURITY_SEARCH_SQL})
SELECT DISTINCT m.security_id, m.issuer_id, m.issuer_name, f.account
FROM matched m JOIN positions p ON p.security_id = m.security_id
JOIN funds f ON f.fund_id = p.fund_id, review r
WHERE p.date = r.start_date AND p.position IS NOT NULL
"""

EQUITY_CHARACTERISTICS_SQL = f"""
WITH {REVIEW_SQL}, {_HELD_ON_END}
SELECT security_id, currency_id, adr_per_share, underlying_currency_id FROM securities
WHERE substr(security_id, 9, 2) = 'EQ' AND security_id IN (SELECT security_id FROM held_end)
"""

FUND_DIRECTORY_SQL = "SELECT fund_id, fund_name, account, portfolio FROM funds"

RATING_HISTORY_SQL = f"""
WITH {RATING_SCALE_CTE},
hist AS (
  SELECT r.row_id, r.security_id, s.issuer_id, r.date,
         coalesce(CAST(trunc(r.grade_min) AS INTEGER), -1) AS score
  FROM ratings r JOIN securities s ON s.security_id = r.security_id
  WHERE r.source_id = 1
)
SELECT h.*, c.rating, c.notch FROM hist h LEFT JOIN scale c ON c.score = h.score
"""

LATEST_RATINGS_SQL = f"""
WITH h AS ({RATING_HISTORY_SQL})
SELECT row_id, security_id, issuer_id, date, score, rating, notch FROM (
  SELECT h.*, row_number() OVER (PARTITION BY security_id ORDER BY date DESC, row_id DESC) AS rn
  FROM h) WHERE rn = 1
"""

INTERNAL_RATING_HISTORY_SQL = RATING_HISTORY_SQL.replace(
    "WHERE r.source_id = 1", "WHERE r.source_id = 3"
)

LATEST_INTERNAL_RATINGS_SQL = LATEST_RATINGS_SQL.replace(
    "WHERE r.source_id = 1", "WHERE r.source_id = 3"
)

TARGET_HISTORY_SQL = """
SELECT row_id, security_id, recommendation_id,
       CASE recommendation_id WHEN -1 THEN 'sell' WHEN 0 THEN 'hold' WHEN 1 THEN 'buy' END
         AS recommendation,
       target_price, date
FROM targets WHERE recommendation_id IN (-1, 0, 1)
"""

LATEST_TARGETS_SQL = f"""
SELECT row_id, security_id, recommendation_id, recommendation, target_price, date FROM (
  SELECT h.*, row_number() OVER (PARTITION BY security_id ORDER BY date DESC, row_id DESC) AS rn
  FROM ({TARGET_HISTORY_SQL}) h) WHERE rn = 1
"""

GSCORE_HISTORY_SQL = """
SELECT g.row_id, g.issuer_id, i.issuer_name, i.issuer_alias, g.g_score, g.date
FROM gscores g JOIN issuers i ON i.issuer_id = g.issuer_id
"""

LATEST_GSCORES_SQL = """
SELECT i.issuer_id, i.issuer_name, i.issuer_alias, g.g_score, g.date
FROM issuers i LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY issuer_id
                        ORDER BY date DESC, row_id DESC) AS rn FROM gscores) WHERE rn = 1
) g ON g.issuer_id = i.issuer_id
"""


def issuer_name_matches(spark: SparkSession, root: str, threshold: float = names.THRESHOLD) -> DataFrame:
    """Pairs of issuers whose names differ only by spelling, for a look at possible duplicates."""
    return names.issuer_name_matches(Tables(spark, root), threshold)


ISSUER_NAME_MATCHES_SQL = """
WITH names AS (
  SELECT issuer_id, issuer_name,
         trim(regexp_replace(strip_accents(lower(issuer_name)), '\\s+', ' ', 'g')) AS name FROM issuers
),
pairs AS (
  SELECT a.issuer_id AS issuer_a, b.issuer_id AS issuer_b, a.issuer_name AS issuer_name_a,
         b.issuer_name AS issuer_name_b, levenshtein(a.name, b.name) AS distance,
         greatest(length(a.name), length(b.name)) AS longer
  FROM names a JOIN names b ON a.issuer_id < b.issuer_id AND a.name <> '' AND b.name <> ''
)
SELECT issuer_a, issuer_b, issuer_name_a, issuer_name_b, distance, 1 - distance / longer AS similarity
FROM pairs WHERE 1 - distance / longer >= 0.85 - 1e-9
"""
