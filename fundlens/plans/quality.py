"""Price quality and target accuracy over a folder of tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import accuracy
from fundlens.operators import price_quality as ops
from fundlens.plans.valuation import FX_ALL_CTE
from fundlens.session import shared_dir
from fundlens.sources.sinks import stored
from fundlens.sources.tables import Tables


def target_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Every analyst target price: whether it was reached, and its analyst's hit rate."""
    return accuracy.target_accuracy(Tables(spark, root))


def stale_prices(spark: SparkSession, root: str) -> DataFrame:
    """Periods of missing or unmoved prices of all securities that funds hold."""
    return ops.stale_prices(Tables(spark, root))


def price_outliers(spark: SparkSession, root: str, month: dt.date | None = None, history: str | None = None) -> DataFrame:
    """Unusual price moves of a month, by default that of the newest price.

    The folder ``history`` keeps the sketches of each month. Only months after the last one
    there are read and added, so a monthly run reads two months of prices. Prices that arrive
    for an older month don't change its sketches. Without ``history`` a new folder is filled.
    """
    t = Tables(spark, root)
    month = (month or t.prices.agg(F.max("date")).first()[0]).replace(day=1)
    history = history or f"{shared_dir(spark)}/price-moves-{uuid.uuid4().hex}"
    known = stored(spark, history)
    newest = known.agg(F.max("month")).first()[0] if known is not None else None
    begin = F.add_months(F.lit(newest), 1) if newest else None
    moves = ops.price_moves(ops.quoted_prices(t, begin, F.lit(month)), known)
    ops.monthly_sketches(moves).write.mode("append").partitionBy("month").parquet(history)
    known = spark.read.parquet(history).where(F.col("month") < F.lit(month))
    following = F.add_months(F.lit(month), 1)
    return ops.price_outliers(ops.price_moves(ops.quoted_prices(t, F.lit(month), following), known), known)


# The same results in SQL (DuckDB dialect) over views named like the tables.
TARGET_ACCURACY_SQL = f"""
WITH {FX_ALL_CTE},
px AS (SELECT security_id, date AS price_date, price FROM prices WHERE source_id = 9 AND price_type_id = 6 AND price > 0),
adjusted AS (
  SELECT t.row_id, t.security_id, s.issuer_id, t.date,
         CASE WHEN s.adr_per_share IS NULL THEN t.target_price
              WHEN s.adr_per_share <> 0 THEN t.target_price * coalesce(x.rate, 1) / s.adr_per_share END AS target
  FROM targets t JOIN securities s ON s.security_id = t.security_id
  ASOF LEFT JOIN (SELECT * FROM fx_usd WHERE rate > 0) x
    ON x.currency_id = s.underlying_currency_id AND x.date <= t.date
  WHERE t.target_price > 0
),
based AS (
  SELECT a.*, p.price AS base_price, c.analyst_id FROM adjusted a
  ASOF LEFT JOIN px p ON p.security_id = a.security_id AND p.price_date <= a.date
  ASOF LEFT JOIN (SELECT issuer_id, date_in, arg_max(analyst_id, row_id) AS analyst_id FROM coverage GROUP BY 1, 2) c
    ON c.issuer_id = a.issuer_id AND c.date_in <= a.date
),
dated AS (
  SELECT b.*, (SELECT min(p.price_date) FROM px p
               WHERE p.security_id = b.security_id AND p.price_date > b.date AND p.price_date <= b.date + INTERVAL 1 YEAR
                 AND CASE WHEN b.target >= b.base_price THEN p.price >= b.target ELSE p.price <= b.target END
                 AND b.base_price IS NOT NULL) AS reached_date
  FROM based b
),
judged AS (
  SELECT *, CASE WHEN reached_date IS NOT NULL THEN true
                 WHEN base_price IS NOT NULL AND date + INTERVAL 1 YEAR <= (SELECT max(date) FROM prices) THEN false
            END AS reached
  FROM dated
)
SELECT row_id, security_id, date, target, base_price, reached, reached_date, analyst_id,
       CASE WHEN analyst_id IS NOT NULL THEN avg(CAST(reached AS INT)) OVER (PARTITION BY analyst_id) END AS hit_rate
FROM judged
"""

STALE_PRICES_SQL = f"""
WITH {FX_ALL_CTE},
days AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM positions WHERE source_id = 4)),
held AS (
  SELECT security_id, date, sum(coalesce(units, 0)) AS units FROM (
    SELECT fund_id, security_id, date, sum(DISTINCT position) AS units FROM positions
    WHERE source_id = 4 AND substr(security_id, 9, 2) <> 'CA' GROUP BY 1, 2, 3) GROUP BY 1, 2
),
px AS (
  SELECT security_id, date, price, price = lag(price) OVER (PARTITION BY security_id ORDER BY date) AS same
  FROM prices WHERE source_id = 9 AND price_type_id = 6 AND price IS NOT NULL
),
usd AS (
  SELECT p.security_id, p.date, p.price / x.rate AS usd FROM px p JOIN securities s ON s.security_id = p.security_id
  JOIN fx_usd x ON x.currency_id = s.currency_id AND x.date = p.date WHERE p.price > 0 AND x.rate > 0
),
states AS (
  SELECT h.*, d.day, CASE WHEN p.price IS NULL THEN 'missing' WHEN p.same THEN 'unchanged' END AS state
  FROM held h JOIN days d ON d.date = h.date
  LEFT JOIN px p ON p.security_id = h.security_id AND p.date = h.date
),
runs AS (
  SELECT *, day - row_number() OVER (PARTITION BY security_id, state ORDER BY date) AS run FROM states WHERE state IS NOT NULL
)
SELECT r.security_id, r.state, min(r.date) AS start_date, max(r.date) AS end_date, count(*) AS days,
       avg(r.units * u.usd) AS held_value_usd
FROM runs r ASOF LEFT JOIN usd u ON u.security_id = r.security_id AND u.date <= r.date
GROUP BY r.security_id, r.state, r.run
"""
