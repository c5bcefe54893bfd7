"""Portfolio committee jobs: the main portfolio against its peers over the review dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import config
from fundlens.operators import liquidity, portfolio, returns as rets
from fundlens.operators.valuation import with_valuation
from fundlens.plans.context import REVIEW_SQL, review
from fundlens.plans.valuation import FX_ALL_CTE, VALUATION_CTE
from fundlens.session import materialize
from fundlens.sources.tables import Tables


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _setup(spark: SparkSession, root: str):
    return Tables(spark, root), review(spark, root)


def portfolio_snapshots(spark: SparkSession, root: str, accounts=None, peers=None,
                        start=None, end=None, past=None) -> DataFrame:
    """Valuations the review starts from: the portfolio over the range, at end and at past, and
    the peers at end, each row labelled by snapshot."""
    t, r = _setup(spark, root)
    return portfolio.portfolio_snapshots(
        t, accounts or r.accounts, peers or r.peers, start or r.start, end or r.end, past or r.past
    )


def net_trades(spark: SparkSession, root: str, accounts=None, past=None, end=None) -> DataFrame:
    """Quantity bought minus sold per issuer by the portfolio's funds from past to end, in
    securities still held at end."""
    t, r = _setup(spark, root)
    return portfolio.net_trades(t, accounts or r.accounts, past or r.past, end or r.end)


def overlap(spark: SparkSession, root: str, accounts=None, peers=None, past=None, end=None) -> DataFrame:
    """Issuer weights of the portfolio at end and past, trade status, moves, and each peer
    account's weight in the same issuers."""
    t, r = _setup(spark, root)
    return portfolio.overlap(t, accounts or r.accounts, peers or r.peers, past or r.past, end or r.end)


def turnover(spark: SparkSession, root: str, accounts=None, start=None, end=None) -> DataFrame:
    """Monthly turnover of the portfolio: the smaller of buys and sells over the month's mean
    daily AUM."""
    t, r = _setup(spark, root)
    return portfolio.turnover(t, accounts or r.accounts, start or r.start, end or r.end)


def review_triggers(spark: SparkSession, root: str, accounts=None, past=None, end=None,
                    tol_bp: float = config.REVIEW_TOL_BP,
                    z_threshold: float = config.REVIEW_Z_THRESHOLD) -> DataFrame:
    """Holdings whose contribution from past to end is a loss beyond the tolerance or an
    outlier in their fund."""
    t, r = _setup(spark, root)
    return portfolio.review_triggers(
        t, accounts or r.accounts, past or r.past, end or r.end, tol_bp, z_threshold
    )


def upside_vs_quality(spark: SparkSession, root: str, accounts=None, on_date=None) -> DataFrame:
    """Upside of each holding to its analyst target next to the issuer's governance score, with
    the chart quadrant."""
    t, r = _setup(spark, root)
    return portfolio.upside_vs_quality(t, accounts or r.accounts, on_date or r.end)


def exposure_trend(spark: SparkSession, root: str, accounts=None, start=None, end=None,
                   by: str = "sector_id") -> DataFrame:
    """USD value and weight of the portfolio per day, grouped by issuer, sector or country of
    the issuer."""
    t, r = _setup(spark, root)
    return portfolio.exposure_trend(t, accounts or r.accounts, start or r.start, end or r.end, by)


def adtv(spark: SparkSession, root: str, accounts=None, end=None, horizon: str = "3M") -> DataFrame:
    """Average weekday traded value of each non-cash holding over the horizon, with and without
    the firm's own trades."""
    t, r = _setup(spark, root)
    return liquidity.adtv(t, accounts or r.accounts, end or r.end, horizon)


def liquidation_curve(spark: SparkSession, root: str, accounts=None, end=None,
                      participation: float = config.PARTICIPATION, horizon: str = "3M") -> DataFrame:
    """Share of the portfolio that can be sold by each day 1..126 at the participation rate,
    for both ADTV variants."""
    t, r = _setup(spark, root)
    return liquidity.liquidation_curve(t, accounts or r.accounts, end or r.end, participation, horizon)


def liquidation_summary(spark: SparkSession, root: str, accounts=None, end=None,
                        participation: float = config.PARTICIPATION, horizon: str = "3M") -> DataFrame:
    """The liquidation curve on its first and last day."""
    t, r = _setup(spark, root)
    return liquidity.liquidation_summary(t, accounts or r.accounts, end or r.end, participation, horizon)


def liquidation_by_rate(spark: SparkSession, root: str, accounts=None, end=None,
                        rates=config.PARTICIPATION_RATES, horizon: str = "3M") -> DataFrame:
    """The liquidation curve on its first and last day at each participation rate."""
    t, r = _setup(spark, root)
    return liquidity.liquidation_by_rate(t, accounts or r.accounts, end or r.end, rates, horizon)


def illiquid_tail(spark: SparkSession, root: str, accounts=None, end=None,
                  participation: float = config.PARTICIPATION, horizon: str = "3M") -> DataFrame:
    """Holdings that still have value left after the last selling day in either ADTV variant."""
    t, r = _setup(spark, root)
    return liquidity.illiquid_tail(t, accounts or r.accounts, end or r.end, participation, horizon)


def returns(spark: SparkSession, root: str, accounts=None, start=None, end=None,
            time_frame: str = "12M", periodicity: str = "1d", in_usd: bool = False) -> DataFrame:
    """Simple returns over 1, 5 or 10 grid rows for every security the portfolio held in the
    range, prices carried forward."""
    t, r = _setup(spark, root)
    return rets.returns(t, accounts or r.accounts, start or r.start, end or r.end, time_frame,
                        periodicity, in_usd=in_usd)


def returns_usd(spark: SparkSession, root: str, accounts=None, start=None, end=None,
                time_frame: str = "12M", periodicity: str = "1d") -> DataFrame:
    """Returns of the portfolio's securities from prices converted to USD at the same day's rate."""
    return returns(spark, root, accounts, start, end, time_frame, periodicity, in_usd=True)


def covariance(spark: SparkSession, root: str, accounts=None, start=None, end=None,
               time_frame: str = "12M", periodicity: str = "1d", block_size: int = 256) -> DataFrame:
    """Pairwise sample covariance of the returns of the portfolio's securities, over the dates
    both returns exist."""
    t, r = _setup(spark, root)
    return rets.covariance(t, accounts or r.accounts, start or r.start, end or r.end,
                           time_frame, periodicity, block_size=block_size)


def momentum(spark: SparkSession, root: str, accounts=None, start=None, end=None,
             method: str = "monthly") -> DataFrame:
    """Last month's return against the prior year's per security, with four rankings of the
    difference."""
    t, r = _setup(spark, root)
    return rets.momentum(t, accounts or r.accounts, start or r.start, end or r.end, method=method,
                         partitions=int(spark.conf.get("spark.sql.shuffle.partitions")))


def momentum_cumulative(spark: SparkSession, root: str, accounts=None, start=None,
                        end=None) -> DataFrame:
    """Momentum with the prior-year return compounded over the twelve months before the last."""
    return momentum(spark, root, accounts, start, end, method="cumulative")


def _return_summary(t, accounts, start, end) -> DataFrame:
    """Per security over the look-back: number of daily returns, their mean and sample
    standard deviation, and the compounded return."""
    daily = rets.returns(t, accounts, start, end)
    return daily.groupBy("security_id").agg(
        F.count("ret").cast("double").alias("n_returns"),
        F.avg("ret").alias("mean_return"),
        F.stddev_samp("ret").alias("volatility"),
        (F.product(F.when(F.col("ret").isNotNull(), 1 + F.col("ret"))) - 1).alias("cumulative_return"),
    )


def committee_pack(spark: SparkSession, root: str, accounts=None, peers=None, start=None,
                   end=None, past=None) -> DataFrame:
    """The committee package as one long table of (section, item, metric, value).

    Sections: overlap weights and moves per issuer, the liquidation summary,
    ADTV per security, monthly turnover, return statistics and momentum per
    security, and the review triggers. Each section is its own distributed
    query; the union is a report of a few rows per holding.
    """
    base, r = _setup(spark, root)
    acc, prs = accounts or r.accounts, peers or r.peers
    s, e, p = start or r.start, end or r.end, past or r.past
    # Every section values the same funds; value them once over the whole
    # span, keep the result in reliable storage, and let the sections slice it.
    lo = min(_day(s), _day(p))
    t = with_valuation(base, lo, e, [*acc, *prs])

    def long(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            F.explode(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                for m in metrics
            ])).alias("kv"),
        ).select("section", "item", "kv.metric", "kv.value")

    ov = portfolio.overlap(t, acc, prs, p, e)
    parts = [
        long(ov.where(F.col("status").isNotNull()), "overlap", F.col("issuer_id"),
             ["mkt_value_usd", "weight", "diff_weight", "diff_position"]),
        long(liquidity.liquidation_summary(t, acc, e), "liquidity",
             F.concat_ws(":", "variant", "day"), ["fund_perc_liquidated"]),
        long(liquidity.adtv(t, acc, e), "adtv", F.col("security_id"), ["adtv", "adtv_ex_own"]),
        long(portfolio.turnover(t, acc, s, e), "turnover", F.col("label"),
             ["mean_aum", "buys", "sells", "turnover"]),
        long(_return_summary(t, acc, s, e), "returns", F.col("security_id"),
             ["n_returns", "mean_return", "volatility", "cumulative_return"]),
        long(rets.momentum(t, acc, s, e), "momentum", F.col("security_id"),
             ["one_month_ret", "last_year_ret", "diff", "rank_avg"]),
        long(portfolio.review_triggers(t, acc, p, e), "review_triggers",
             F.concat_ws(":", "fund_id", "security_id"), ["end_weight", "ret", "contribution"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Cross-check SQL (DuckDB dialect) over views named like the tables.
def _with_valuation(funds: str, dates: str) -> str:
    return (
        f"WITH {REVIEW_SQL}, {FX_ALL_CTE},\n"
        f"val_funds AS ({funds}),\nval_dates AS ({dates}),\n{VALUATION_CTE}"
    )


_MAIN = "SELECT fund_id FROM main_funds"
_MAIN_AND_PEERS = "SELECT fund_id FROM main_funds UNION SELECT fund_id FROM peer_funds"
_RANGE_DATES = (
    "SELECT DISTINCT p.date FROM positions p, review r WHERE p.date BETWEEN r.start_date AND r.end_date"
)
_END_DATE = "SELECT end_date AS date FROM review"
_END_PAST = "SELECT end_date AS date FROM review UNION SELECT past_date FROM review"

PORTFOLIO_SNAPSHOTS_SQL = _with_valuation(
    _MAIN_AND_PEERS, _RANGE_DATES + " UNION SELECT past_date FROM review"
) + """,
main_v AS (SELECT v.* FROM valuation v WHERE v.fund_id IN (SELECT fund_id FROM main_funds)),
peer_v AS (SELECT v.* FROM valuation v WHERE v.fund_id IN (SELECT fund_id FROM peer_funds)),
labelled AS (
  SELECT 'range' AS snapshot, m.* FROM main_v m, review r WHERE m.date BETWEEN r.start_date AND r.end_date
  UNION ALL SELECT 'end', m.* FROM main_v m, review r WHERE m.date = r.end_date
  UNION ALL SELECT 'past', m.* FROM main_v m, review r WHERE m.date = r.past_date
  UNION ALL SELECT 'peer', p.* FROM peer_v p, review r WHERE p.date = r.end_date
)
SELECT snapshot, fund_id, account, security_id, issuer_id, date, position, mkt_value_usd,
       fund_aum, weight FROM labelled
"""

_NET_TRADES_CTE = """
held_end AS (
  SELECT DISTINCT p.security_id FROM positions p, review r
  WHERE p.date = r.end_date AND p.source_id = 4 AND p.fund_id IN (SELECT fund_id FROM main_funds)
),
main_trades AS (
  SELECT DISTINCT x.* FROM transactions x, review r
  WHERE x.trade_date BETWEEN r.past_date AND r.end_date
    AND x.fund_id IN (SELECT fund_id FROM main_funds) AND x.type_id IN (1, 2)
    AND x.security_id IN (SELECT security_id FROM held_end)
),
net_trades AS (
  SELECT s.issuer_id, sum(CASE WHEN x.type_id = 1 THEN x.quantity ELSE -x.quantity END) AS net_quantity
  FROM main_trades x JOIN securities s ON s.security_id = x.security_id GROUP BY s.issuer_id
)
"""

NET_TRADES_SQL = f"WITH {REVIEW_SQL}, {_NET_TRADES_CTE} SELECT * FROM net_trades"

OVERLAP_SQL = _with_valuation(_MAIN_AND_PEERS, _END_PAST) + ", " + _NET_TRADES_CTE + """,
now_rows AS (SELECT v.* FROM valuation v, review r WHERE v.date = r.end_date
             AND v.fund_id IN (SELECT fund_id FROM main_funds) AND v.issuer_id IS NOT NULL),
past_rows AS (SELECT v.* FROM valuation v, review r WHERE v.date = r.past_date
              AND v.fund_id IN (SELECT fund_id FROM main_funds) AND v.issuer_id IS NOT NULL),
now_b AS (
  SELECT issuer_id, sum(mkt_value_usd) AS v, sum(position) AS u,
         CASE WHEN (SELECT sum(mkt_value_usd) FROM now_rows) <> 0
              THEN sum(mkt_value_usd) / (SELECT sum(mkt_value_usd) FROM now_rows) END AS w
  FROM now_rows GROUP BY issuer_id
),
past_b AS (
  SELECT issuer_id, sum(position) AS u,
         CASE WHEN (SELECT sum(mkt_value_usd) FROM past_rows) <> 0
              THEN sum(mkt_value_usd) / (SELECT sum(mkt_value_usd) FROM past_rows) END AS w
  FROM past_rows GROUP BY issuer_id
),
book AS (
  SELECT coalesce(n.issuer_id, p.issuer_id) AS issuer_id, n.v AS mkt_value_usd, n.w AS weight,
         CASE WHEN t.net_quantity > 0 THEN 'Bought' WHEN t.net_quantity < 0 THEN 'Sold'
              WHEN n.issuer_id IS NOT NULL AND p.issuer_id IS NOT NULL THEN 'Kept'
              WHEN n.issuer_id IS NOT NULL THEN 'New' ELSE 'Out' END AS status,
         coalesce(n.w, 0) - coalesce(p.w, 0) AS diff_weight,
         coalesce(n.u, 0) - coalesce(p.u, 0) AS diff_position
  FROM now_b n FULL JOIN past_b p ON p.issuer_id = n.issuer_id
  LEFT JOIN net_trades t ON t.issuer_id = coalesce(n.issuer_id, p.issuer_id)
),
peer_rows AS (SELECT v.* FROM valuation v, review r WHERE v.date = r.end_date
              AND v.fund_id IN (SELECT fund_id FROM peer_funds) AND v.issuer_id IS NOT NULL),
peer_iw AS (
  SELECT issuer_id, account,
         CASE WHEN fund_aum <> 0 THEN sum(mkt_value_usd) / fund_aum END AS w
  FROM peer_rows GROUP BY issuer_id, account, fund_aum
),
all_issuers AS (SELECT issuer_id FROM book UNION SELECT issuer_id FROM peer_iw),
peer_maps AS (
  SELECT a.issuer_id,
         map_from_entries(list({'k': pf.account, 'v': coalesce(w.w, 0.0)})) AS peer_weights
  FROM all_issuers a CROSS JOIN peer_funds pf
  LEFT JOIN peer_iw w ON w.issuer_id = a.issuer_id AND w.account = pf.account
  GROUP BY a.issuer_id
)
SELECT a.issuer_id, i.issuer_name, b.mkt_value_usd, b.weight, b.status, b.diff_weight,
       b.diff_position, m.peer_weights
FROM all_issuers a LEFT JOIN book b ON b.issuer_id = a.issuer_id
LEFT JOIN peer_maps m ON m.issuer_id = a.issuer_id
LEFT JOIN issuers i ON i.issuer_id = a.issuer_id
"""

TURNOVER_SQL = _with_valuation(_MAIN, _RANGE_DATES) + """,
daily AS (SELECT date, sum(mkt_value_usd) AS aum FROM valuation GROUP BY date
          HAVING sum(mkt_value_usd) IS NOT NULL),
monthly AS (SELECT last_day(date) AS month, avg(aum) AS mean_aum FROM daily GROUP BY 1),
tr AS (SELECT DISTINCT x.* FROM transactions x, review r
       WHERE x.trade_date BETWEEN r.start_date AND r.end_date
         AND x.fund_id IN (SELECT fund_id FROM main_funds) AND x.type_id IN (1, 2)),
tm AS (SELECT last_day(trade_date) AS month,
              sum(CASE WHEN type_id = 1 THEN net_amount_usd END) AS b,
              sum(CASE WHEN type_id = 2 THEN net_amount_usd END) AS s
       FROM tr GROUP BY 1)
SELECT m.month, strftime(m.month, '%b-%y') AS label, m.mean_aum,
       coalesce(tm.b, 0) AS buys, coalesce(tm.s, 0) AS sells,
       CASE WHEN m.mean_aum <> 0 THEN least(coalesce(tm.b, 0), coalesce(tm.s, 0)) / m.mean_aum END
         AS turnover
FROM monthly m LEFT JOIN tm ON tm.month = m.month
"""

REVIEW_TRIGGERS_SQL = _with_valuation(_MAIN, _END_PAST) + """,
p AS (SELECT v.* FROM valuation v, review r WHERE v.date = r.past_date AND v.mkt_value_usd IS NOT NULL),
e AS (SELECT v.* FROM valuation v, review r WHERE v.date = r.end_date AND v.mkt_value_usd IS NOT NULL),
both_rows AS (
  SELECT p.fund_id, p.security_id, e.weight AS end_weight, p.weight AS past_weight,
         CASE WHEN e.position <> 0 THEN e.mkt_value_usd / e.position END AS px_e,
         CASE WHEN p.position <> 0 THEN p.mkt_value_usd / p.position END AS px_p
  FROM p JOIN e ON e.fund_id = p.fund_id AND e.security_id = p.security_id
),
rows AS (
  SELECT fund_id, security_id, end_weight,
         CASE WHEN px_p <> 0 THEN px_e / px_p END - 1 AS ret,
         (CASE WHEN px_p <> 0 THEN px_e / px_p END - 1) * past_weight AS contribution
  FROM both_rows
),
stats AS (SELECT fund_id, avg(contribution) AS mu, stddev_samp(contribution) AS sd
          FROM rows GROUP BY fund_id)
SELECT r.fund_id, r.security_id, f.fund_name AS account, i.issuer_name AS issuer,
       r.end_weight, r.ret, r.contribution
FROM rows r JOIN stats s ON s.fund_id = r.fund_id
LEFT JOIN funds f ON f.fund_id = r.fund_id
LEFT JOIN securities sec ON sec.security_id = r.security_id
LEFT JOIN issuers i ON i.issuer_id = sec.issuer_id
WHERE r.contribution <= -35 / 10000.0
   OR (s.sd <> 0 AND (r.contribution - s.mu) / s.sd < -1.645)
"""

UPSIDE_VS_QUALITY_SQL = _with_valuation(_MAIN, _END_DATE) + """,
lt AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (PARTITION BY security_id ORDER BY date DESC, row_id DESC) AS rn
    FROM targets t WHERE recommendation_id IN (-1, 0, 1)) WHERE rn = 1
),
own AS (
  SELECT lt.security_id,
         CASE WHEN s.adr_per_share IS NOT NULL
              THEN CASE WHEN s.adr_per_share <> 0
                        THEN lt.target_price * coalesce(f.rate, 1.0) / s.adr_per_share END
              ELSE lt.target_price END AS own_target
  FROM lt LEFT JOIN securities s ON s.security_id = lt.security_id
  LEFT JOIN fx_usd f ON f.currency_id = s.underlying_currency_id
                    AND f.date = (SELECT end_date FROM review)
),
iss AS (
  SELECT issuer_id, target_price AS issuer_target FROM (
    SELECT lt.*, s.issuer_id,
           row_number() OVER (PARTITION BY s.issuer_id ORDER BY lt.date DESC, lt.row_id DESC) AS rn2
    FROM lt JOIN securities s ON s.security_id = lt.security_id) WHERE rn2 = 1
),
rows AS (
  SELECT v.fund_id, v.security_id, v.issuer_id, v.price,
         CASE WHEN o.security_id IS NOT NULL THEN o.own_target
              WHEN substr(v.security_id, 9, 2) = 'EQ' AND i.issuer_id IS NOT NULL
              THEN i.issuer_target END AS target_price,
         CASE WHEN o.security_id IS NOT NULL THEN 'own'
              WHEN substr(v.security_id, 9, 2) = 'EQ' AND i.issuer_id IS NOT NULL
              THEN 'issuer' END AS target_source
  FROM valuation v LEFT JOIN own o ON o.security_id = v.security_id
  LEFT JOIN iss i ON i.issuer_id = v.issuer_id
  WHERE o.security_id IS NOT NULL OR substr(v.security_id, 9, 2) = 'EQ'
),
gs AS (
  SELECT issuer_id, g_score FROM (
    SELECT *, row_number() OVER (PARTITION BY issuer_id ORDER BY date DESC, row_id DESC) AS rn
    FROM gscores) WHERE rn = 1
),
scored AS (
  SELECT r.*, CASE WHEN r.price <> 0 THEN r.target_price / r.price END - 1 AS upside, g.g_score
  FROM rows r LEFT JOIN gs g ON g.issuer_id = r.issuer_id
)
SELECT fund_id, security_id, issuer_id, price, target_price, target_source, upside, g_score,
       CASE WHEN g_score IS NOT NULL AND upside IS NOT NULL THEN
         (CASE WHEN g_score >= 0.75 THEN 'high' ELSE 'low' END) ||
         (CASE WHEN upside >= 0 THEN '_up' ELSE '_down' END) END AS quadrant
FROM scored
"""

EXPOSURE_TREND_SQL = _with_valuation(_MAIN, _RANGE_DATES) + """,
vi AS (SELECT v.date, v.mkt_value_usd, i.sector_id FROM valuation v
       LEFT JOIN issuers i ON i.issuer_id = v.issuer_id),
g AS (SELECT date, CAST(sector_id AS VARCHAR) AS group_value, sum(mkt_value_usd) AS value
      FROM vi GROUP BY 1, 2),
tot AS (SELECT date, sum(mkt_value_usd) AS total FROM vi GROUP BY 1)
SELECT g.date, g.group_value, g.value, CASE WHEN tot.total <> 0 THEN g.value / tot.total END AS weight
FROM g LEFT JOIN tot ON tot.date = g.date
"""

_ADTV_CTE = """
held_nc AS (
  SELECT DISTINCT p.security_id FROM positions p, review r
  WHERE p.date = r.end_date AND p.source_id = 4 AND p.fund_id IN (SELECT fund_id FROM main_funds)
    AND substr(p.security_id, 9, 2) <> 'CA'
),
vol AS (
  SELECT p.security_id, p.date, p.price AS volume FROM prices p, review r
  WHERE p.source_id = 1 AND p.price_type_id = 7
    AND p.date >= CAST(r.end_date - INTERVAL 3 MONTH AS DATE) AND p.date <= r.end_date
    AND isodow(p.date) <= 5 AND p.security_id IN (SELECT security_id FROM held_nc)
),
own AS (
  SELECT security_id, trade_date AS date, sum(net_amount_usd) AS own
  FROM (SELECT DISTINCT trade_id, security_id, trade_date, net_amount_usd FROM transactions) x
  GROUP BY 1, 2
),
daily AS (
  SELECT v.security_id, coalesce(v.volume, 0) AS v,
         coalesce(v.volume - coalesce(o.own, 0), 0) AS x
  FROM vol v LEFT JOIN own o ON o.security_id = v.security_id AND o.date = v.date
),
adtv AS (
  SELECT h.security_id, avg(d.v) AS adtv, avg(d.x) AS adtv_ex_own
  FROM held_nc h LEFT JOIN daily d ON d.security_id = h.security_id GROUP BY h.security_id
)
"""

ADTV_SQL = f"WITH {REVIEW_SQL}, {_ADTV_CTE} SELECT * FROM adtv"

_BOOK_CTE = """
book AS (
  SELECT b.security_id, b.value, a.adtv, a.adtv_ex_own
  FROM (SELECT security_id, sum(mkt_value_usd) AS value FROM valuation GROUP BY 1) b
  LEFT JOIN adtv a ON a.security_id = b.security_id
)
"""

LIQUIDATION_CURVE_SQL = _with_valuation(_MAIN, _END_DATE) + ", " + _ADTV_CTE + ", " + _BOOK_CTE + """,
tot AS (SELECT sum(value) AS aum,
               coalesce(sum(CASE WHEN substr(security_id, 9, 2) = 'CA' THEN value END), 0) AS cash
        FROM book),
long AS (
  SELECT 'adtv' AS variant, value, adtv AS rate FROM book
  WHERE substr(security_id, 9, 2) <> 'CA' AND value IS NOT NULL AND adtv IS NOT NULL
  UNION ALL
  SELECT 'adtv_ex_own', value, adtv_ex_own FROM book
  WHERE substr(security_id, 9, 2) <> 'CA' AND value IS NOT NULL AND adtv_ex_own IS NOT NULL
),
days AS (SELECT range AS day FROM range(1, 127)),
sched AS (
  SELECT variant, day,
         sum(value - CASE WHEN value - day * 0.25 * rate < 0 THEN 0 ELSE value - day * 0.25 * rate END)
           AS sold
  FROM long, days GROUP BY 1, 2
),
grid AS (SELECT v.variant, d.day FROM (VALUES ('adtv'), ('adtv_ex_own')) v(variant), days d),
curve AS (
  SELECT g.variant, CAST(g.day AS INTEGER) AS day,
         CASE WHEN tot.aum <> 0 THEN tot.cash / tot.aum END
           + coalesce(CASE WHEN tot.aum <> 0 THEN s.sold / tot.aum END, 0) AS fund_perc_liquidated
  FROM grid g LEFT JOIN sched s ON s.variant = g.variant AND s.day = g.day, tot
)
"""

LIQUIDATION_CURVE_SQL_FULL = LIQUIDATION_CURVE_SQL + " SELECT * FROM curve"

LIQUIDATION_BY_RATE_SQL = _with_valuation(_MAIN, _END_DATE) + ", " + _ADTV_CTE + ", " + _BOOK_CTE + """,
tot AS (SELECT sum(value) AS aum,
               coalesce(sum(CASE WHEN substr(security_id, 9, 2) = 'CA' THEN value END), 0) AS cash
        FROM book),
long AS (
  SELECT 'adtv' AS variant, value, adtv AS rate FROM book
  WHERE substr(security_id, 9, 2) <> 'CA' AND value IS NOT NULL AND adtv IS NOT NULL
  UNION ALL
  SELECT 'adtv_ex_own', value, adtv_ex_own FROM book
  WHERE substr(security_id, 9, 2) <> 'CA' AND value IS NOT NULL AND adtv_ex_own IS NOT NULL
),
rates AS (SELECT * FROM (VALUES (0.25), (0.20), (0.15), (0.10), (0.05)) t(participation)),
days AS (SELECT * FROM (VALUES (1), (126)) t(day)),
sched AS (
  SELECT participation, variant, day,
         sum(value - CASE WHEN value - day * participation * rate < 0 THEN 0
                          ELSE value - day * participation * rate END) AS sold
  FROM long, rates, days GROUP BY 1, 2, 3
),
grid AS (SELECT r.participation, v.variant, d.day
         FROM rates r, (VALUES ('adtv'), ('adtv_ex_own')) v(variant), days d)
SELECT CAST(g.participation AS DOUBLE) AS participation, g.variant, CAST(g.day AS INTEGER) AS day,
       CASE WHEN tot.aum <> 0 THEN tot.cash / tot.aum END
         + coalesce(CASE WHEN tot.aum <> 0 THEN s.sold / tot.aum END, 0) AS fund_perc_liquidated
FROM grid g LEFT JOIN sched s
  ON s.participation = g.participation AND s.variant = g.variant AND s.day = g.day, tot
"""
LIQUIDATION_SUMMARY_SQL = LIQUIDATION_CURVE_SQL + " SELECT * FROM curve WHERE day IN (1, 126)"

ILLIQUID_TAIL_SQL = _with_valuation(_MAIN, _END_DATE) + ", " + _ADTV_CTE + ", " + _BOOK_CTE + """,
rem AS (
  SELECT security_id, value AS mkt_value_usd,
         CASE WHEN value - 31.5 * adtv < 0 THEN 0 ELSE value - 31.5 * adtv END AS remaining_adtv,
         CASE WHEN value - 31.5 * adtv_ex_own < 0 THEN 0 ELSE value - 31.5 * adtv_ex_own END
           AS remaining_ex_own
  FROM book WHERE substr(security_id, 9, 2) <> 'CA' AND adtv IS NOT NULL
)
SELECT r.security_id, i.issuer_name, r.mkt_value_usd, r.remaining_adtv, r.remaining_ex_own
FROM rem r LEFT JOIN securities s ON s.security_id = r.security_id
LEFT JOIN issuers i ON i.issuer_id = s.issuer_id
WHERE r.remaining_adtv > 0 OR r.remaining_ex_own > 0
"""


def _returns_cte(months: int, lag: int, usd: bool = False) -> str:
    if usd:
        price = "p.price / f.rate"
        fx_join = ("JOIN securities s ON s.security_id = p.security_id "
                   "JOIN fx_usd f ON f.currency_id = s.currency_id AND f.date = p.date AND f.rate <> 0")
        fx_cte = FX_ALL_CTE + ","
    else:
        price, fx_join, fx_cte = "p.price", "", ""
    return f"""{fx_cte}
uni AS (
  SELECT DISTINCT p.security_id FROM positions p, review r
  WHERE p.source_id = 4 AND p.date BETWEEN r.start_date AND r.end_date
    AND p.fund_id IN (SELECT fund_id FROM main_funds)
),
px AS (
  SELECT p.security_id, p.date, {price} AS price FROM prices p {fx_join}, review r
  WHERE p.source_id = 9 AND p.price_type_id = 6 AND p.price IS NOT NULL
    AND p.date >= CAST(r.end_date - INTERVAL {months} MONTH AS DATE) AND p.date <= r.end_date
    AND p.security_id IN (SELECT security_id FROM uni)
),
grid AS (SELECT DISTINCT date FROM px),
filled AS (
  SELECT u.security_id, g.date,
         last_value(px.price IGNORE NULLS) OVER (
           PARTITION BY u.security_id ORDER BY g.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM uni u CROSS JOIN grid g
  LEFT JOIN px ON px.security_id = u.security_id AND px.date = g.date
),
rets AS (
  SELECT security_id, date,
         CASE WHEN lag(p, {lag}) OVER w <> 0 THEN p / lag(p, {lag}) OVER w END - 1 AS ret
  FROM filled WINDOW w AS (PARTITION BY security_id ORDER BY date)
)
"""


RETURNS_SQL = f"WITH {REVIEW_SQL}, {_returns_cte(12, 1)} SELECT * FROM rets"

RETURNS_USD_SQL = f"WITH {REVIEW_SQL}, {_returns_cte(12, 1, usd=True)} SELECT * FROM rets"

COVARIANCE_SQL = f"""
WITH {REVIEW_SQL}, {_returns_cte(12, 1)},
pairs AS (
  SELECT a.security_id AS security_a, b.security_id AS security_b,
         CASE WHEN count(*) >= 2 THEN covar_samp(a.ret, b.ret) END AS covariance
  FROM rets a JOIN rets b ON a.date = b.date
  WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.security_id AS security_a, b.security_id AS security_b, p.covariance
FROM uni a CROSS JOIN uni b
LEFT JOIN pairs p ON p.security_a = a.security_id AND p.security_b = b.security_id
"""

_MOMENTUM_TEMPLATE = f"""
WITH {REVIEW_SQL}, {_returns_cte(14, 1)},
g AS (
  SELECT r.security_id,
    coalesce(product(CASE WHEN date_trunc('month', r.date) = date_trunc('month', v.end_date)
                          THEN 1 + r.ret END), 1) AS g0,
    coalesce(product(CASE WHEN date_trunc('month', r.date)
                               = date_trunc('month', v.end_date) - INTERVAL 1 MONTH
                          THEN 1 + r.ret END), 1) AS g1,
    coalesce(product(CASE WHEN date_trunc('month', r.date)
                               = date_trunc('month', v.end_date) - INTERVAL 13 MONTH
                          THEN 1 + r.ret END), 1) AS g13,
    coalesce(product(CASE WHEN date_trunc('month', r.date)
                               BETWEEN date_trunc('month', v.end_date) - INTERVAL 12 MONTH
                                   AND date_trunc('month', v.end_date) - INTERVAL 1 MONTH
                          THEN 1 + r.ret END), 1) AS g_year
  FROM rets r, review v GROUP BY r.security_id
),
s AS (
  SELECT security_id, CASE WHEN g1 <> 0 THEN g0 / g1 END - 1 AS one_month_ret,
         {{last_year}} AS last_year_ret
  FROM g
),
d AS (SELECT *, one_month_ret - last_year_ret AS diff FROM s),
rk AS (
  SELECT *,
    rank() OVER (ORDER BY diff DESC NULLS LAST) AS r_desc,
    count(*) OVER (PARTITION BY diff) AS ties,
    rank() OVER (ORDER BY diff ASC NULLS LAST) AS r_asc,
    count(diff) OVER () AS n_nn,
    count(*) OVER () AS n_all
  FROM d
)
SELECT security_id, one_month_ret, last_year_ret, diff,
  CASE WHEN diff IS NOT NULL THEN r_desc + (ties - 1) / 2.0 END AS rank_avg,
  CASE WHEN diff IS NOT NULL THEN CAST(r_desc AS DOUBLE) END AS rank_min,
  CASE WHEN diff IS NOT NULL THEN r_desc + (ties - 1) / 2.0
       ELSE (n_nn + 1 + n_all) / 2.0 END AS rank_bottom,
  CASE WHEN diff IS NOT NULL THEN r_asc / n_nn END AS pct_rank
FROM rk
"""
MOMENTUM_SQL = _MOMENTUM_TEMPLATE.format(last_year="CASE WHEN g13 <> 0 THEN g1 / g13 END - 1")
MOMENTUM_CUMULATIVE_SQL = _MOMENTUM_TEMPLATE.format(last_year="g_year - 1")



def _long(source: str, section: str, item: str, metrics: list[str], where: str = "TRUE") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{section}' AS section, CAST({item} AS VARCHAR) AS item, '{m}' AS metric, "
        f"CAST({m} AS DOUBLE) AS value FROM {source} WHERE {where}"
        for m in metrics
    )


RETURN_SUMMARY_SQL = f"""WITH {REVIEW_SQL}, {_returns_cte(12, 1)}
SELECT security_id, CAST(count(ret) AS DOUBLE) AS n_returns, avg(ret) AS mean_return,
       stddev_samp(ret) AS volatility, product(1 + ret) - 1 AS cumulative_return
FROM rets GROUP BY security_id"""

COMMITTEE_PACK_SQL = f"""WITH
ov AS ({OVERLAP_SQL}),
lq AS ({LIQUIDATION_SUMMARY_SQL}),
ad AS ({ADTV_SQL}),
tu AS ({TURNOVER_SQL}),
rs AS ({RETURN_SUMMARY_SQL}),
mo AS ({MOMENTUM_SQL}),
rt AS ({REVIEW_TRIGGERS_SQL})
{_long("ov", "overlap", "issuer_id", ["mkt_value_usd", "weight", "diff_weight", "diff_position"],
       "status IS NOT NULL")}
UNION ALL
{_long("lq", "liquidity", "variant || ':' || CAST(day AS VARCHAR)", ["fund_perc_liquidated"])}
UNION ALL
{_long("ad", "adtv", "security_id", ["adtv", "adtv_ex_own"])}
UNION ALL
{_long("tu", "turnover", "label", ["mean_aum", "buys", "sells", "turnover"])}
UNION ALL
{_long("rs", "returns", "security_id",
       ["n_returns", "mean_return", "volatility", "cumulative_return"])}
UNION ALL
{_long("mo", "momentum", "security_id", ["one_month_ret", "last_year_ret", "diff", "rank_avg"])}
UNION ALL
{_long("rt", "review_triggers", "CAST(fund_id AS VARCHAR) || ':' || security_id",
       ["end_weight", "ret", "contribution"])}"""
