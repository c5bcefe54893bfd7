"""Daily load-check jobs over a folder of tables; ``end`` defaults to the review end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import checks
from fundlens.plans.context import REVIEW_SQL, review
from fundlens.plans.loads import check_pending_targets
from fundlens.plans.valuation import FX_ALL_CTE, VALUATION_CTE
from fundlens.session import materialize
from fundlens.sources.sinks import export_exceptions
from fundlens.sources.tables import Tables


def _run(fn):
    def job(spark: SparkSession, root: str, end=None, delta_root: str | None = None) -> DataFrame:
        return fn(Tables(spark, root, delta_root), end or review(spark, root).end)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


check_fx_fresh = _run(checks.check_fx_fresh)
check_fx_missing = _run(checks.check_fx_missing)
check_fx_invalid = _run(checks.check_fx_invalid)
check_fx_duplicates = _run(checks.check_fx_duplicates)
check_fx_moves = _run(checks.check_fx_moves)
check_price_counts = _run(checks.check_price_counts)
check_position_counts = _run(checks.check_position_counts)
check_value_nulls = _run(checks.check_value_nulls)
check_value_duplicates = _run(checks.check_value_duplicates)
aum_summary = _run(checks.aum_summary)
check_rating_duplicates = _run(checks.check_rating_duplicates)
rating_counts = _run(checks.rating_counts)
check_vendor_prices = _run(checks.check_vendor_prices)
vendor_price_fault_counts = _run(checks.vendor_price_fault_counts)


def check_rating_runs(spark: SparkSession, root: str, end=None,
                      run_log: DataFrame | None = None) -> DataFrame:
    """Whether the rating run log (``rating_runs`` table unless passed) has one entry on ``end``."""
    run_log = Tables(spark, root).input("rating_runs", run_log)
    return checks.check_rating_runs(run_log, end or review(spark, root).end)


def load_report(spark: SparkSession, root: str, end=None,
                run_log: DataFrame | None = None, delta_root: str | None = None,
                exceptions_out: str | None = None) -> DataFrame:
    """Every daily load check as one table of results.

    The rating-run check is included when a run log is passed or a
    ``rating_runs`` table is under ``root``. With ``delta_root`` the rows the
    loads appended there are checked together with the stored ones. The failed
    lines are also saved to ``exceptions_out``, a new folder, one partition per check.
    """
    t = Tables(spark, root, delta_root)
    day = end or review(spark, root).end
    if run_log is None and t.has("rating_runs"):
        run_log = t.rating_runs
    pending = check_pending_targets(spark, root, day, delta_root)
    report = checks.load_report(t, day, pending_targets=pending, run_log=run_log)
    if exceptions_out is not None:
        report = materialize(report)
        export_exceptions(report.where(F.col("status") == "fail"), exceptions_out)
    return report


# ---------------------------------------------------------------- cross-check SQL (DuckDB)

_EXPECTED = "(1, 2, 3, 4, 5, 6, 7, 14, 15, 16, 17, 18, 19, 25, 26, 27)"

_FX_DATES_CTE = f"""
efx AS (SELECT * FROM fx_rates WHERE currency_id IN {_EXPECTED}),
fxd AS (
  SELECT (SELECT max(date) FROM efx, review r WHERE date <= r.end_date) AS newest,
         (SELECT max(date) FROM efx, review r WHERE date <= r.end_date
            AND date < (SELECT max(date) FROM efx, review r2 WHERE date <= r2.end_date)) AS previous
),
on_check AS (SELECT e.* FROM efx e, fxd WHERE e.date = fxd.newest OR e.date = fxd.previous),
expected AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 14, 15, 16, 17, 18, 19, 25, 26, 27]) AS currency_id)
"""

CHECK_FX_FRESH_SQL = f"""WITH {REVIEW_SQL}, {_FX_DATES_CTE}
SELECT r.end_date, fxd.newest, fxd.previous,
       coalesce(r.end_date = fxd.newest OR r.end_date = fxd.previous, false) AS passed
FROM review r, fxd"""

CHECK_FX_MISSING_SQL = f"""WITH {REVIEW_SQL}, {_FX_DATES_CTE}
SELECT x.currency_id, r.end_date AS date FROM expected x, review r
WHERE NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.currency_id = x.currency_id AND f.date = r.end_date)"""

CHECK_FX_INVALID_SQL = f"""WITH {REVIEW_SQL}, {_FX_DATES_CTE}
SELECT currency_id, date, rate FROM on_check WHERE rate IS NULL OR rate <= 0"""

CHECK_FX_DUPLICATES_SQL = f"""WITH {REVIEW_SQL}, {_FX_DATES_CTE},
c AS (SELECT currency_id, date, count(*) AS copies FROM on_check GROUP BY 1, 2 HAVING count(*) > 1)
SELECT o.currency_id, o.date, o.rate, c.copies FROM on_check o
JOIN c ON c.currency_id = o.currency_id AND c.date = o.date"""

CHECK_FX_MOVES_SQL = f"""WITH {REVIEW_SQL}, {_FX_DATES_CTE},
gate AS (
  SELECT coalesce(r.end_date = fxd.newest OR r.end_date = fxd.previous, false)
     AND NOT EXISTS (SELECT 1 FROM expected x WHERE NOT EXISTS (
           SELECT 1 FROM fx_rates f WHERE f.currency_id = x.currency_id AND f.date = r.end_date))
     AND NOT EXISTS (SELECT 1 FROM on_check WHERE rate IS NULL OR rate <= 0)
     AND NOT EXISTS (SELECT 1 FROM on_check GROUP BY currency_id, date HAVING count(*) > 1) AS ok
  FROM review r, fxd
),
m AS (
  SELECT x.currency_id, n.rate AS rate_newest, p.rate AS rate_previous,
         round_even((n.rate / p.rate - 1) * 100, 2) AS pct_change
  FROM expected x, fxd
  LEFT JOIN efx n ON n.currency_id = x.currency_id AND n.date = fxd.newest
  LEFT JOIN efx p ON p.currency_id = x.currency_id AND p.date = fxd.previous
)
SELECT m.*, coalesce(abs(pct_change) < 10, false) AS passed FROM m, gate WHERE gate.ok"""


def _count_sql(table: str, anchor: str, keys: str) -> str:
    return f"""WITH {REVIEW_SQL},
anchor AS (SELECT date FROM {table} WHERE {anchor}),
d AS (
  SELECT (SELECT max(date) FROM anchor, review r WHERE date <= r.end_date) AS today,
         (SELECT max(date) FROM anchor, review r WHERE date <= r.end_date AND date <
            (SELECT max(date) FROM anchor, review r2 WHERE date <= r2.end_date)) AS prev
),
c AS (
  SELECT {keys}, d.today, d.prev,
         count(*) FILTER (WHERE t.date = d.today) AS count_today,
         count(*) FILTER (WHERE t.date = d.prev) AS count_prev
  FROM {table} t, d WHERE t.date = d.today OR t.date = d.prev
  GROUP BY {keys}, d.today, d.prev
),
p AS (SELECT c.*, CASE WHEN count_prev <> 0
                       THEN (CAST(count_today AS DOUBLE) / count_prev - 1) * 100 END AS pct_change
      FROM c)
SELECT p.*, CASE WHEN count_prev = 0 THEN 'no_previous' WHEN count_today = 0 THEN 'missing_today'
                 WHEN abs(pct_change) <= 10 THEN 'pass' ELSE 'fail' END AS status
FROM p"""


CHECK_PRICE_COUNTS_SQL = _count_sql("prices", "source_id = 9", "source_id, price_type_id")
CHECK_POSITION_COUNTS_SQL = _count_sql("positions", "source_id = 4", "source_id")

_END_VALUATION = f"""WITH {REVIEW_SQL}, {FX_ALL_CTE},
val_funds AS (SELECT DISTINCT fund_id FROM positions),
val_dates AS (SELECT end_date AS date FROM review),
{VALUATION_CTE}"""

CHECK_VALUE_NULLS_SQL = _END_VALUATION + """
SELECT fund_id, security_id, date, position, price, fx_rate, mkt_value_usd, weight
FROM valuation
WHERE account IS NOT NULL AND (issuer_id IS NULL OR position IS NULL OR price IS NULL
   OR currency_id IS NULL OR fx_rate IS NULL OR mkt_value_usd IS NULL OR fund_aum IS NULL
   OR weight IS NULL)"""

CHECK_VALUE_DUPLICATES_SQL = _END_VALUATION + """
SELECT v.fund_id, v.security_id, v.mkt_value_usd FROM valuation v
JOIN (SELECT fund_id, mkt_value_usd FROM valuation GROUP BY 1, 2 HAVING count(*) > 1) d
  ON d.fund_id = v.fund_id AND d.mkt_value_usd IS NOT DISTINCT FROM v.mkt_value_usd"""

AUM_SUMMARY_SQL = _END_VALUATION + """,
a AS (
  SELECT account, date,
         CASE WHEN fund_id IN (18, 19, 20, 21) THEN max(fund_aum) / 100 ELSE max(fund_aum) END
           AS fund_aum
  FROM valuation WHERE account IS NOT NULL GROUP BY account, fund_id, date
),
l AS (
  SELECT a.*, CASE WHEN fund_aum > 1000000 THEN round_even(fund_aum / 1e6, 2)
                   ELSE round_even(fund_aum / 1e3, 2) END AS x
  FROM a
)
SELECT account, date, fund_aum,
       '$' || regexp_replace(format('{:,.2f}', x), '(\\.[0-9])0$', '\\1')
           || CASE WHEN fund_aum > 1000000 THEN ' M' ELSE ' k' END AS label,
       CAST(rank() OVER (ORDER BY fund_aum DESC NULLS LAST) AS INTEGER) AS rank
FROM l"""

CHECK_RATING_RUNS_SQL = f"""WITH {REVIEW_SQL},
n AS (SELECT count(*) AS runs FROM rating_runs, review WHERE run_date = end_date)
SELECT end_date, runs, runs = 1 AS passed FROM n, review"""

CHECK_RATING_DUPLICATES_SQL = f"""WITH {REVIEW_SQL},
t AS (SELECT r.* FROM ratings r, review v WHERE r.date = v.end_date)
SELECT t.row_id, t.security_id, t.source_id, t.grade_min, t.date FROM t
JOIN (SELECT security_id, source_id FROM t GROUP BY 1, 2 HAVING count(*) > 1) d
  ON d.security_id = t.security_id AND d.source_id = t.source_id"""

RATING_COUNTS_SQL = f"""WITH {REVIEW_SQL}
SELECT source_id, count(*) AS count FROM ratings r, review v WHERE r.date = v.end_date
GROUP BY source_id"""

CHECK_VENDOR_PRICES_SQL = f"""WITH {REVIEW_SQL}
SELECT p.security_id, s.isin, p.date,
       CASE p.price_type_id WHEN 1 THEN 'clean' WHEN 2 THEN 'dirty' WHEN 4 THEN 'bid'
            WHEN 5 THEN 'ask' WHEN 6 THEN 'last' WHEN 7 THEN 'volume' END AS price_type,
       p.price
FROM prices p JOIN review v ON p.date = v.end_date
LEFT JOIN securities s ON s.security_id = p.security_id
WHERE p.source_id = 10 AND (p.price IS NULL OR p.price <= 0)"""

VENDOR_PRICE_FAULT_COUNTS_SQL = f"""WITH x AS ({CHECK_VENDOR_PRICES_SQL})
SELECT price_type, count(*) AS count FROM x GROUP BY price_type"""
