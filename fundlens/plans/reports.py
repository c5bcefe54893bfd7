"""Change-report jobs over a folder of tables: targets, rating migrations,
new securities, directions and routing.

The target and rating reports read only the master and the research feed.
Coverage, the analyst list, the security load log and the external migration
table are inputs many desks keep outside the master: each job takes them as
DataFrames, or reads them from the same folder when they are not passed, the
last two also from the table of deliveries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import as_date
from fundlens.operators import master, reports
from fundlens.plans.context import REVIEW_SQL, review
from fundlens.plans.loads import _RATING_CHANGES_CTE, _TARGET_CHANGES_CTE
from fundlens.plans.master import RATING_SCALE_CTE, held_on
from fundlens.session import materialize
from fundlens.sources.tables import Tables


def target_report(spark: SparkSession, root: str) -> DataFrame:
    """Changed and new feed targets per equity, old against new."""
    return reports.target_report(Tables(spark, root)).drop("_old_rec", "_new_rec")


def internal_migrations(spark: SparkSession, root: str) -> DataFrame:
    """Internal rating changes with ticker, issuer name and both notches."""
    return reports.internal_migrations(Tables(spark, root))


def target_report_analyst(spark: SparkSession, root: str) -> DataFrame:
    """The target report with the analyst covering each issuer."""
    t = Tables(spark, root)
    return reports.target_report_analyst(t, t.coverage, t.analysts)


def internal_migrations_analyst(spark: SparkSession, root: str) -> DataFrame:
    """Internal rating changes with the analyst covering each issuer."""
    t = Tables(spark, root)
    return reports.with_analyst(reports.internal_migrations(t), t.coverage, t.analysts)


def security_search_analyst(spark: SparkSession, root: str,
                            terms: Iterable[str] = ("mar", "ÑA")) -> DataFrame:
    """Securities that the analysts matching ``terms`` cover or once covered."""
    t = Tables(spark, root)
    return master.security_search_analyst(t, terms, t.coverage, t.analysts)


def change_direction(spark: SparkSession, root: str) -> DataFrame:
    """Up, down or neither for every line of the target and rating reports."""
    return reports.change_direction(Tables(spark, root))


def current_coverage(spark: SparkSession, root: str, coverage: DataFrame | None = None,
                     analysts: DataFrame | None = None) -> DataFrame:
    """Every issuer with the analyst covering it now (null if that analyst left)."""
    t = Tables(spark, root)
    return master.current_coverage(
        t.input("coverage", coverage), t.input("analysts", analysts), t.issuers
    )


def coverage_history(spark: SparkSession, root: str, values=None, by: str = "issuer_id",
                     coverage: DataFrame | None = None,
                     analysts: DataFrame | None = None) -> DataFrame:
    """Full profiles with every coverage row; by default of the issuers the main
    portfolio holds on the review end."""
    t = Tables(spark, root)
    if values is None:
        r = review(spark, root)
        values = held_on(t, r.accounts, r.end).join(t.securities, "security_id").select(
            "issuer_id").distinct()
    return reports.coverage_history(
        t, values, t.input("coverage", coverage), t.input("analysts", analysts), by
    )


def _logged(t: Tables, security_log: DataFrame | None, on_date):
    """The security load log and the day to report, by default the newest day it holds."""
    log = t.input("security_log", security_log)
    return log, on_date or log.agg(F.max("date")).first()[0]


def new_securities(spark: SparkSession, root: str, on_date=None,
                   security_log: DataFrame | None = None, coverage: DataFrame | None = None,
                   analysts: DataFrame | None = None) -> DataFrame:
    """Profiles of the securities logged on ``on_date`` (default the newest day of the log)."""
    t = Tables(spark, root)
    log, day = _logged(t, security_log, on_date)
    return reports.new_securities(
        t, log, day,
        t.input("coverage", coverage), t.input("analysts", analysts),
    )


def external_migrations(spark: SparkSession, root: str, start=None, end=None,
                        migrations: DataFrame | None = None, coverage: DataFrame | None = None,
                        analysts: DataFrame | None = None) -> DataFrame:
    """Changes of external ratings in the review range with the analyst covering each issuer."""
    t = Tables(spark, root)
    if start is None or end is None:
        r = review(spark, root)
        start, end = start or r.start, end or r.end
    moved = t.input("rating_migrations", migrations).where(F.col("date").between(as_date(start), as_date(end)))
    return reports.external_migrations(moved, t.input("coverage", coverage), t.input("analysts", analysts))


def report_recipients(spark: SparkSession, root: str, on_date=None,
                      fixed: Iterable[str] = config.REPORT_RECIPIENTS,
                      security_log: DataFrame | None = None, coverage: DataFrame | None = None,
                      analysts: DataFrame | None = None) -> DataFrame:
    """Who receives each non-empty daily report."""
    t = Tables(spark, root)
    log, day = _logged(t, security_log, on_date)
    return reports.daily_recipients(
        t, t.input("coverage", coverage), t.input("analysts", analysts),
        log, day, fixed,
    )


def change_reports(spark: SparkSession, root: str, on_date=None,
                   fixed: Iterable[str] = config.REPORT_RECIPIENTS,
                   security_log: DataFrame | None = None, coverage: DataFrame | None = None,
                   analysts: DataFrame | None = None) -> DataFrame:
    """All daily change reports as one routed table."""
    t = Tables(spark, root)
    log, day = _logged(t, security_log, on_date)
    return reports.change_reports(
        t, t.input("coverage", coverage), t.input("analysts", analysts),
        log, day, fixed, keep=materialize,
    )


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

COVERAGE_CTE = """
newest_cover AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY issuer_id
                          ORDER BY date_in DESC, row_id DESC) AS rn FROM coverage c) WHERE rn = 1
),
current_cover AS (
  SELECT n.issuer_id, n.analyst_id, a.analyst_name, a.mail, n.date_in
  FROM newest_cover n LEFT JOIN (SELECT * FROM analysts WHERE date_out IS NULL) a
    ON a.analyst_id = n.analyst_id
)"""

CURRENT_COVERAGE_SQL = f"""WITH {COVERAGE_CTE}
SELECT i.issuer_id, c.analyst_id, c.analyst_name, c.mail, c.date_in
FROM issuers i LEFT JOIN current_cover c ON c.issuer_id = i.issuer_id"""

COVERAGE_HISTORY_SQL = f"""WITH {REVIEW_SQL},
held AS (
  SELECT DISTINCT s.issuer_id FROM positions p JOIN securities s ON s.security_id = p.security_id,
       review r
  WHERE p.date = r.end_date AND p.source_id = 4 AND p.fund_id IN (SELECT fund_id FROM main_funds)
)
SELECT s.security_id, s.issuer_id, i.issuer_name, i.issuer_alias, s.ticker, s.isin, s.local_id,
       s.sedol, s.figi, i.country_id, i.sector_id, i.industry_id, s.currency_id,
       c.row_id, c.analyst_id, a.analyst_name, c.date_in, a.date_out
FROM securities s LEFT JOIN issuers i ON i.issuer_id = s.issuer_id
LEFT JOIN coverage c ON c.issuer_id = s.issuer_id
LEFT JOIN analysts a ON a.analyst_id = c.analyst_id
WHERE s.issuer_id IN (SELECT issuer_id FROM held)"""

SECURITY_SEARCH_ANALYST_SQL = """
SELECT DISTINCT s.security_id, s.issuer_id, i.issuer_name, i.issuer_alias, s.ticker, s.isin,
       a.analyst_name, c.date_in
FROM securities s JOIN issuers i ON i.issuer_id = s.issuer_id
JOIN coverage c ON c.issuer_id = s.issuer_id JOIN analysts a ON a.analyst_id = c.analyst_id
WHERE contains(lower(a.analyst_name), 'mar') OR contains(lower(a.analyst_name), 'ña')"""

_LABEL = "CASE {c} WHEN -1 THEN 'sell' WHEN 0 THEN 'hold' WHEN 1 THEN 'buy' END"

TARGET_REPORT_SQL = f"""WITH {_TARGET_CHANGES_CTE}
SELECT security_id, issuer_alias, change_type, old_target_price,
       target_price AS new_target_price,
       {_LABEL.format(c="old_recommendation_id")} AS old_recommendation,
       {_LABEL.format(c="recommendation_id")} AS new_recommendation,
       old_date, date AS new_date
FROM target_rows"""

_MIGRATIONS_CTE = """
migrations AS (
  SELECT c.security_id, s.ticker, c.issuer_id, i.issuer_name, c.old_score, c.old_notch,
         c.score AS new_score, c.notch AS new_notch
  FROM changed c LEFT JOIN securities s ON s.security_id = c.security_id
  LEFT JOIN issuers i ON i.issuer_id = c.issuer_id
)"""

TARGET_REPORT_ANALYST_SQL = f"""WITH {_TARGET_CHANGES_CTE}, {COVERAGE_CTE}
SELECT t.security_id, s.issuer_id, t.issuer_alias, t.change_type, t.old_target_price,
       t.target_price AS new_target_price,
       {_LABEL.format(c="t.old_recommendation_id")} AS old_recommendation,
       {_LABEL.format(c="t.recommendation_id")} AS new_recommendation,
       t.old_date, t.date AS new_date, c.analyst_name
FROM target_rows t LEFT JOIN securities s ON s.security_id = t.security_id
LEFT JOIN current_cover c ON c.issuer_id = s.issuer_id"""

INTERNAL_MIGRATIONS_ANALYST_SQL = f"""WITH {RATING_SCALE_CTE}, {_RATING_CHANGES_CTE}, {_MIGRATIONS_CTE},
{COVERAGE_CTE}
SELECT m.*, c.analyst_name FROM migrations m LEFT JOIN current_cover c ON c.issuer_id = m.issuer_id"""

INTERNAL_MIGRATIONS_SQL = f"""WITH {RATING_SCALE_CTE}, {_RATING_CHANGES_CTE}, {_MIGRATIONS_CTE}
SELECT * FROM migrations"""

CHANGE_DIRECTION_SQL = f"""WITH {RATING_SCALE_CTE}, {_RATING_CHANGES_CTE}, {_MIGRATIONS_CTE},
{_TARGET_CHANGES_CTE.strip()}
SELECT 'target' AS kind, security_id,
       CASE WHEN target_price > old_target_price THEN 'up'
            WHEN target_price < old_target_price THEN 'down' END AS price_direction,
       CASE WHEN recommendation_id > old_recommendation_id THEN 'up'
            WHEN recommendation_id < old_recommendation_id THEN 'down' END
         AS recommendation_direction,
       CAST(NULL AS VARCHAR) AS rating_direction
FROM target_rows
UNION ALL
SELECT 'rating', security_id, NULL, NULL,
       CASE WHEN old_score = -1 THEN NULL
            WHEN new_score < old_score THEN 'up'
            WHEN new_score > old_score THEN 'down' END
FROM migrations"""

_LOGGED_CTE = """
logged AS (
  SELECT DISTINCT subject_id AS security_id FROM deliveries
  WHERE kind = 'new_security' AND date = (SELECT max(date) FROM deliveries WHERE kind = 'new_security')
)"""

NEW_SECURITIES_SQL = f"""WITH {COVERAGE_CTE}, {_LOGGED_CTE}
SELECT s.security_id, s.issuer_id, i.issuer_name, i.issuer_alias, s.ticker, s.isin, s.local_id,
       s.sedol, s.figi, i.country_id, i.sector_id, i.industry_id, s.currency_id,
       n.analyst_id, a.analyst_name, n.date_in, a.date_out
FROM securities s JOIN logged USING (security_id) LEFT JOIN issuers i ON i.issuer_id = s.issuer_id
LEFT JOIN newest_cover n ON n.issuer_id = s.issuer_id
LEFT JOIN analysts a ON a.analyst_id = n.analyst_id"""

EXTERNAL_MIGRATIONS_SQL = f"""WITH {REVIEW_SQL}, {RATING_SCALE_CTE}, {COVERAGE_CTE},
migrations AS (
  SELECT DISTINCT subject_id AS security_id, date, CAST(trunc(new_grade) AS INT) AS grade_new,
         CAST(trunc(old_grade) AS INT) AS grade_old
  FROM deliveries, review WHERE kind = 'rating_migration' AND date BETWEEN start_date AND end_date
)
SELECT substr(m.security_id, 1, 8) AS issuer_id, m.*, n.notch AS rating_new, o.notch AS rating_old,
       c.analyst_name, c.mail
FROM migrations m LEFT JOIN scale n ON n.score = m.grade_new LEFT JOIN scale o ON o.score = m.grade_old
LEFT JOIN current_cover c ON c.issuer_id = substr(m.security_id, 1, 8)"""

_FIXED = ", ".join(f"('{mail}')" for mail in config.REPORT_RECIPIENTS)

REPORT_RECIPIENTS_SQL = f"""WITH {RATING_SCALE_CTE}, {COVERAGE_CTE}, {_LOGGED_CTE}, {_RATING_CHANGES_CTE},
{_MIGRATIONS_CTE}, {_TARGET_CHANGES_CTE.strip()},
lines AS (
  SELECT 'target_report' AS report, substr(security_id, 1, 8) AS issuer_id FROM target_rows
  UNION SELECT 'internal_migrations', issuer_id FROM migrations
  UNION SELECT 'new_securities', issuer_id FROM securities JOIN logged USING (security_id)
)
SELECT report, mail FROM (SELECT DISTINCT report FROM lines), (VALUES {_FIXED}) fixed(mail)
UNION
SELECT report, mail FROM lines JOIN current_cover USING (issuer_id)
WHERE mail IS NOT NULL AND report <> 'new_securities'"""
