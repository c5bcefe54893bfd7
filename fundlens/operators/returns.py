"""Returns, pairwise covariance and momentum of the securities a portfolio held.

Returns are kept long, one row per (security, grid date). The grid is the
set of dates on which any universe security has a price; it lies inside the
look-back window, so it has at most one date per calendar day of that window
and is attached to every security as a literal-sized array.

Covariance is computed in blocks: securities are hashed into blocks of about
``block_size``, each block's rows are sent to the groups of the block pairs it
belongs to, and each group multiplies two masked (date x security) matrices
with NumPy. No task ever holds more than two blocks, and no per-date pair of
securities is ever materialised.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import as_date, nan_to_null
from fundlens.functions.ranks import add_ranks
from fundlens.operators.valuation import fx_usd


def universe(t, accounts: Sequence[str], start, end) -> DataFrame:
    """Securities the accounts' funds held on any date start..end (default book)."""
    funds = t.funds.where(F.col("account").isin(list(accounts))).select("fund_id")
    return (
        t.positions.where(
            (F.col("source_id") == config.POSITION_SOURCE_DEFAULT)
            & F.col("date").between(as_date(start), as_date(end))
        )
        .join(funds, "fund_id", "left_semi")
        .select("security_id")
        .distinct()
    )


def returns(
    t,
    accounts: Sequence[str],
    start,
    end,
    time_frame: str = "12M",
    periodicity: str = "1d",
    price_source_id: int = config.SOURCE_DEFAULT,
    price_type_id: int = config.PRICE_LAST,
    in_usd: bool = False,
) -> DataFrame:
    """Simple returns over ``periodicity`` grid rows for every universe security.

    Prices are carried forward along the grid, so a missing day yields a
    return of 0 and the first rows of a security are null. Prices are in the
    quote currency unless ``in_usd``, which divides each by the same day's
    USD rate of the security's currency (a price without a rate is missing).
    """
    lag_rows = config.periodicity_rows(periodicity)
    lo = F.add_months(as_date(end), -config.horizon_months(time_frame))
    secs = universe(t, accounts, start, end)
    px = (
        t.prices.where(
            (F.col("source_id") == price_source_id)
            & (F.col("price_type_id") == price_type_id)
            & (F.col("date") >= lo)
            & (F.col("date") <= as_date(end))
            & F.col("price").isNotNull()
        )
        .join(secs, "security_id", "left_semi")
        .select("security_id", "date", "price")
    )
    if in_usd:
        ccy = t.securities.select("security_id", "currency_id")
        fx = fx_usd(t, lo, end).withColumnRenamed("rate", "fx_rate")
        px = (
            px.join(ccy, "security_id", "left")
            .join(fx, ["currency_id", "date"], "left")
            .select("security_id", "date", F.try_divide("price", "fx_rate").alias("price"))
            .where(F.col("price").isNotNull())
        )
    grid = px.agg(F.sort_array(F.collect_set("date")).alias("g")).scalar()
    rows = secs.select("security_id", F.explode(grid).alias("date"))
    return carried_returns(rows.join(px, ["security_id", "date"], "left"), ["security_id"], lag_rows)


def carried_returns(rows: DataFrame, by: Sequence[str], lag_rows: int = 1) -> DataFrame:
    """``ret`` over ``lag_rows`` dates of each series ``by``, its ``price`` carried forward."""
    w = Window.partitionBy(*by).orderBy("date")
    filled = rows.withColumn(
        "p", F.last("price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    prev = F.lag("p", lag_rows).over(w)
    return filled.select(
        *by, "date", (F.try_divide(F.col("p"), F.when(prev != 0, prev)) - 1).alias("ret")
    )


def block_covariance(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sample covariance of every pair across the two blocks of one group."""
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    ids_all = sorted(pdf["security_id"].unique())
    wide = pdf.pivot(index="date", columns="security_id", values="ret").reindex(columns=ids_all)
    block_of = pdf.drop_duplicates("security_id").set_index("security_id")["block"]
    left_ids = [s for s in ids_all if block_of[s] == bi]
    right_ids = [s for s in ids_all if block_of[s] == bj]
    values = wide.to_numpy(dtype="float64")
    mask = ~np.isnan(values)
    # Shift each security by its own mean; covariance does not change, rounding error shrinks.
    with np.errstate(invalid="ignore"):
        centre = np.where(mask.any(axis=0), np.nanmean(np.where(mask, values, np.nan), axis=0), 0.0)
    x0 = np.where(mask, values - centre, 0.0)
    m = mask.astype("float64")
    li = [ids_all.index(s) for s in left_ids]
    rj = [ids_all.index(s) for s in right_ids]
    xa, ma = x0[:, li], m[:, li]
    xb, mb = x0[:, rj], m[:, rj]
    n = ma.T @ mb
    sa = xa.T @ mb
    sb = ma.T @ xb
    sab = xa.T @ xb
    with np.errstate(invalid="ignore", divide="ignore"):
        cov = (sab - sa * sb / n) / (n - 1)
    cov = np.where(n >= 2, cov, np.nan)
    a = np.repeat(np.array(left_ids, dtype=object), len(right_ids))
    b = np.tile(np.array(right_ids, dtype=object), len(left_ids))
    c = cov.reshape(-1)
    out = pd.DataFrame({"security_a": a, "security_b": b, "covariance": c})
    if bi != bj:
        mirror = pd.DataFrame({"security_a": b, "security_b": a, "covariance": c})
        out = pd.concat([out, mirror], ignore_index=True)
    out["covariance"] = out["covariance"].astype("float64")
    return out


def to_block_pairs(rets: DataFrame, blocks: Column) -> DataFrame:
    """Hash securities into ``blocks`` and repeat each row for all pairs of blocks
    (``bi`` <= ``bj``) that include its own."""
    return (
        rets.withColumn("block", F.pmod(F.xxhash64("security_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumn("bi", F.least("block", "other"))
        .withColumn("bj", F.greatest("block", "other"))
        .drop("other")
    )


def covariance(
    t,
    accounts: Sequence[str],
    start,
    end,
    time_frame: str = "12M",
    periodicity: str = "1d",
    price_source_id: int = config.SOURCE_DEFAULT,
    block_size: int = 256,
) -> DataFrame:
    """Sample covariance (n − 1, not annualised) of every ordered pair of universe
    securities over the dates where both returns exist; null below two dates."""
    rets = returns(t, accounts, start, end, time_frame, periodicity, price_source_id)
    n_secs = universe(t, accounts, start, end).count()
    blocks = max(1, math.ceil(n_secs / block_size))
    cov = to_block_pairs(rets, F.lit(blocks)).groupBy("bi", "bj").applyInPandas(
        block_covariance, "security_a string, security_b string, covariance double"
    )
    return cov.withColumn("covariance", nan_to_null("covariance"))


def momentum(
    t,
    accounts: Sequence[str],
    start,
    end,
    price_source_id: int = config.SOURCE_DEFAULT,
    method: str = "monthly",
    partitions: int = 8,
) -> DataFrame:
    """Last month's return against the prior year's, with four rankings of the difference.

    ``G(m)`` is the product of (1 + daily return) over month ``m`` (1 when
    empty) and ``M`` is end's month. By default ``one_month_ret = G(M)/G(M−1) − 1``
    and ``last_year_ret = G(M−1)/G(M−13) − 1``; ``method="cumulative"`` uses the
    compounded return over months M−12..M−1 for the prior year instead.
    """
    rets = returns(t, accounts, start, end, "14M", "1d", price_source_id)
    month = F.trunc("date", "month")
    m_end = F.trunc(as_date(end), "month")
    growth = 1 + F.col("ret")

    def g(offset: int):
        return F.coalesce(
            F.product(F.when(month == F.add_months(m_end, -offset), growth)), F.lit(1.0)
        )

    agg = [g(0).alias("g0"), g(1).alias("g1"), g(13).alias("g13")]
    if method == "cumulative":
        agg.append(
            F.coalesce(
                F.product(
                    F.when(
                        (month >= F.add_months(m_end, -12)) & (month <= F.add_months(m_end, -1)),
                        growth,
                    )
                ),
                F.lit(1.0),
            ).alias("g_year")
        )
    per_sec = rets.groupBy("security_id").agg(*agg)
    one = F.try_divide(F.col("g0"), F.col("g1")) - 1
    if method == "cumulative":
        year = F.col("g_year") - 1
    else:
        year = F.try_divide(F.col("g1"), F.col("g13")) - 1
    scored = per_sec.select(
        "security_id", one.alias("one_month_ret"), year.alias("last_year_ret")
    ).withColumn("diff", F.col("one_month_ret") - F.col("last_year_ret"))
    ranked = add_ranks(
        scored, "diff", partitions,
        avg="rank_avg", min_rank="rank_min", bottom="rank_bottom", pct="pct_rank",
    )
    return ranked.select(
        "security_id", "one_month_ret", "last_year_ret", "diff",
        "rank_avg", "rank_min", "rank_bottom", "pct_rank",
    )
