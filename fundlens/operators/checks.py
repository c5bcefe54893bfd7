"""Daily load checks of FX, prices, positions, targets, ratings and vendor prices.

Each check returns rows (the exceptions or the measured counts) rather than
text, so the report is a table that can be filtered, stored and exported.
The "two newest dates" of a check are found first, in a recent window of the
history, and used as literals in the filters that follow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import as_date, price_type_label
from fundlens.functions.grouping import duplicated
from fundlens.operators.valuation import market_value


def _spark(t):
    return t.funds.sparkSession


def _one_row(t, *cols: Column) -> DataFrame:
    return _spark(t).range(1).select(*cols)


def _two_newest(dates: DataFrame, end,
                lookback_days: int = config.CHECK_LOOKBACK_DAYS) -> tuple[Column, Column]:
    """The newest and the previous distinct date of ``dates`` on or before ``end``.

    The search reads only the ``lookback_days`` before ``end`` first, so
    partition pruning and Parquet statistics skip the older history; only
    when that window holds fewer than two dates is the whole history read.
    The two dates come back as literals.
    """
    if isinstance(end, Column):
        upto = dates.where(F.col("date") <= end)
        newest = upto.agg(F.max("date")).scalar()
        return newest, upto.where(F.col("date") < newest).agg(F.max("date")).scalar()
    day = _py_date(end)

    def two(frame: DataFrame) -> list:
        top = frame.select("date").distinct().orderBy(F.col("date").desc()).limit(2)
        return [r[0] for r in top.collect()]

    found = two(dates.where(F.col("date").between(
        F.lit(day - dt.timedelta(days=lookback_days)), F.lit(day))))
    if len(found) < 2:
        found = two(dates.where(F.col("date") <= F.lit(day)))
    found += [None, None]
    return F.lit(found[0]).cast("date"), F.lit(found[1]).cast("date")


def _py_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# ---------------------------------------------------------------- FX


def _expected_fx(t) -> DataFrame:
    return t.fx_rates.where(F.col("currency_id").isin(config.EXPECTED_FX_FEED_IDS))


def fx_check_dates(t, end) -> tuple[Column, Column]:
    return _two_newest(_expected_fx(t).select("date"), end)


def check_fx_fresh(t, end, dates: tuple[Column, Column] | None = None) -> DataFrame:
    """Whether ``end`` is one of the two newest FX dates of the expected currencies.

    ``dates`` are the two check dates when a caller has already found them.
    """
    newest, previous = dates or fx_check_dates(t, end)
    e = as_date(end)
    passed = F.coalesce((newest == e) | (previous == e), F.lit(False))
    return _one_row(
        t, e.alias("end_date"), newest.alias("newest"), previous.alias("previous"),
        passed.alias("passed"),
    )


def check_fx_missing(t, end) -> DataFrame:
    """Expected FX currencies with no row dated ``end`` (a null rate counts as present)."""
    expected = _spark(t).createDataFrame(
        [(c,) for c in config.EXPECTED_FX_FEED_IDS], "currency_id int"
    )
    present = t.fx_rates.where(F.col("date") == as_date(end)).select("currency_id")
    return expected.join(present, "currency_id", "left_anti").select(
        "currency_id", as_date(end).alias("date")
    )


def _fx_on_check_dates(t, end, dates=None) -> DataFrame:
    newest, previous = dates or fx_check_dates(t, end)
    return _expected_fx(t).where((F.col("date") == newest) | (F.col("date") == previous))


def check_fx_invalid(t, end, dates: tuple[Column, Column] | None = None) -> DataFrame:
    """FX rows of the check dates whose rate is null or not positive."""
    return _fx_on_check_dates(t, end, dates).where(
        F.col("rate").isNull() | (F.col("rate") <= 0)
    ).select("currency_id", "date", "rate")


def check_fx_duplicates(t, end, dates: tuple[Column, Column] | None = None) -> DataFrame:
    """FX rows of the check dates sharing currency and date with another row."""
    rows = _fx_on_check_dates(t, end, dates).select("currency_id", "date", "rate")
    return duplicated(rows, ["currency_id", "date"], "copies")


def check_fx_moves(t, end, tol_pct: float = config.FX_MOVE_TOL_PCT,
                   dates: tuple[Column, Column] | None = None) -> DataFrame:
    """Percent move of each expected rate between the check dates; empty unless the
    freshness, missing, invalid and duplicate checks all pass."""
    dates = dates or fx_check_dates(t, end)
    newest, previous = dates
    fx = _expected_fx(t)
    expected = _spark(t).createDataFrame(
        [(c,) for c in config.EXPECTED_FX_FEED_IDS], "currency_id int"
    )
    now = fx.where(F.col("date") == newest).select("currency_id", F.col("rate").alias("rate_newest"))
    before = fx.where(F.col("date") == previous).select(
        "currency_id", F.col("rate").alias("rate_previous")
    )
    pct = F.bround((F.try_divide(F.col("rate_newest"), F.col("rate_previous")) - 1) * 100, 2)
    rows = expected.join(now, "currency_id", "left").join(before, "currency_id", "left").select(
        "currency_id", "rate_newest", "rate_previous", pct.alias("pct_change"),
        F.coalesce(F.abs(pct) < tol_pct, F.lit(False)).alias("passed"),
    )
    gate = (
        check_fx_fresh(t, end, dates).select("passed").scalar()
        & (check_fx_missing(t, end).agg(F.count(F.lit(1))).scalar() == 0)
        & (check_fx_invalid(t, end, dates).agg(F.count(F.lit(1))).scalar() == 0)
        & (check_fx_duplicates(t, end, dates).agg(F.count(F.lit(1))).scalar() == 0)
    )
    return rows.where(gate)


# ---------------------------------------------------------------- row counts


def _count_check(rows: DataFrame, anchor_dates: DataFrame, keys: Sequence[str], end,
                 tol_pct: float = config.LOAD_COUNT_TOL_PCT) -> DataFrame:
    """Row counts per key on the two newest anchor dates, with the move between them."""
    today, prev = _two_newest(anchor_dates, end)
    counts = rows.where((F.col("date") == today) | (F.col("date") == prev)).groupBy(*keys).agg(
        F.count(F.when(F.col("date") == today, F.lit(1))).alias("count_today"),
        F.count(F.when(F.col("date") == prev, F.lit(1))).alias("count_prev"),
    )
    pct = (F.try_divide(F.col("count_today").cast("double"), F.col("count_prev")) - 1) * 100
    status = (
        F.when(F.col("count_prev") == 0, F.lit("no_previous"))
        .when(F.col("count_today") == 0, F.lit("missing_today"))
        .when(F.abs(F.col("pct_change")) <= tol_pct, F.lit("pass"))
        .otherwise(F.lit("fail"))
    )
    return counts.select(
        *keys, today.alias("today"), prev.alias("prev"), "count_today", "count_prev",
        pct.alias("pct_change"),
    ).withColumn("status", status)


def check_price_counts(t, end) -> DataFrame:
    """Price rows per (source, type) on the two newest default-source price dates."""
    anchor = t.prices.where(F.col("source_id") == config.SOURCE_DEFAULT).select("date")
    return _count_check(t.prices, anchor, ["source_id", "price_type_id"], end)


def check_position_counts(t, end) -> DataFrame:
    """Position rows per source on the two newest default-book position dates."""
    anchor = t.positions.where(F.col("source_id") == config.POSITION_SOURCE_DEFAULT).select("date")
    return _count_check(t.positions, anchor, ["source_id"], end)


# ---------------------------------------------------------------- valuation


def _valuation_on(t, end, valued: DataFrame | None = None) -> DataFrame:
    valued = market_value(t, end, end) if valued is None else valued
    return valued.where(F.col("account").isNotNull())


def check_value_nulls(t, end, valued: DataFrame | None = None) -> DataFrame:
    """Valuation rows on ``end`` (funds with an account) with any null column.

    ``valued`` is the day's valuation, if a caller has it already.
    """
    val = _valuation_on(t, end, valued)
    any_null = F.lit(False)
    for c in val.columns:
        any_null = any_null | F.col(c).isNull()
    return val.where(any_null).select(
        "fund_id", "security_id", "date", "position", "price", "fx_rate", "mkt_value_usd", "weight"
    )


def check_value_duplicates(t, end, valued: DataFrame | None = None) -> DataFrame:
    """Valuation rows on ``end`` sharing fund and USD value with another row (nulls equal)."""
    valued = market_value(t, end, end) if valued is None else valued
    val = valued.select("fund_id", "security_id", "mkt_value_usd")
    return duplicated(val, ["fund_id", "mkt_value_usd"]).drop("copies")


def money_label(amount: Column) -> Column:
    """'$12.5 M' above one million, else '$3.0 k': two decimals at most, one at least."""
    millions = amount > 1_000_000
    scaled = F.when(millions, amount / 1e6).otherwise(amount / 1e3)
    text = F.format_number(F.bround(scaled, 2), 2)
    text = F.regexp_replace(text, r"(\.[0-9])0$", "$1")
    return F.concat(F.lit("$"), text, F.when(millions, F.lit(" M")).otherwise(F.lit(" k")))


def aum_summary(t, end, per_hundred_funds: Sequence[int] = config.PER_HUNDRED_FUNDS) -> DataFrame:
    """Assets under management per account on ``end``, largest first, with a money label.

    Funds quoted per 100 nominal (``per_hundred_funds``) are divided by 100 here.
    Accounts without a value come last. There is one row per account, so ranking them in
    one task is safe.
    """
    val = _valuation_on(t, end)
    per_fund = val.groupBy("account", "fund_id", "date").agg(F.max("fund_aum").alias("aum"))
    aum = F.when(F.col("fund_id").isin(list(per_hundred_funds)), F.col("aum") / 100).otherwise(
        F.col("aum")
    )
    rows = per_fund.select("account", "date", aum.alias("fund_aum"))
    largest_first = F.col("fund_aum").desc_nulls_last()
    return rows.select(
        "account", "date", "fund_aum", money_label(F.col("fund_aum")).alias("label"),
        F.rank().over(Window.orderBy(largest_first)).alias("rank"),
    ).orderBy(largest_first, "account")


# ---------------------------------------------------------------- ratings


def check_rating_runs(run_log: DataFrame, end) -> DataFrame:
    """Whether the rating run log has exactly one entry dated ``end``."""
    runs = run_log.where(F.col("run_date") == as_date(end)).agg(F.count(F.lit(1))).scalar()
    return run_log.sparkSession.range(1).select(
        as_date(end).alias("end_date"), runs.alias("runs"), (runs == 1).alias("passed")
    )


def check_rating_duplicates(t, end) -> DataFrame:
    """Ratings dated ``end`` that share security and source with another such row."""
    today = t.ratings.where(F.col("date") == as_date(end)).select(
        "row_id", "security_id", "source_id", "grade_min", "date"
    )
    return duplicated(today, ["security_id", "source_id"]).drop("copies")


def rating_counts(t, end) -> DataFrame:
    """Ratings stored for ``end`` per rating source."""
    return t.ratings.where(F.col("date") == as_date(end)).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("count")
    )


# ---------------------------------------------------------------- vendor prices


def check_vendor_prices(t, end) -> DataFrame:
    """Vendor-feed prices on ``end`` that are null, zero or negative, with the ISIN."""
    bad = t.prices.where(
        (F.col("source_id") == config.SOURCE_VENDOR)
        & (F.col("date") == as_date(end))
        & (F.col("price").isNull() | (F.col("price") <= 0))
    )
    isin = t.securities.select("security_id", "isin")
    return bad.join(isin, "security_id", "left").select(
        "security_id", "isin", "date", price_type_label("price_type_id").alias("price_type"), "price"
    )


def vendor_price_fault_counts(t, end) -> DataFrame:
    """Faulty vendor-feed prices on ``end`` per price type."""
    return check_vendor_prices(t, end).groupBy("price_type").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- report


REPORT_COLUMNS = ["check", "subject", "status", "observed", "threshold"]


def _rows(df: DataFrame, check: str, subject: Column, status: Column, observed: Column,
          threshold: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(check).alias("check"),
        subject.cast("string").alias("subject"),
        status.alias("status"),
        observed.cast("string").alias("observed"),
        (threshold if threshold is not None else F.lit(None)).cast("string").alias("threshold"),
    )


def load_report(t, end, pending_targets: DataFrame | None = None,
                run_log: DataFrame | None = None) -> DataFrame:
    """All load checks as one table of (check, subject, status, observed, threshold).

    Row-level checks contribute one 'fail' row per exception; count checks
    one row per measured key; pass/fail checks one row each.
    """
    fail, ok = F.lit("fail"), F.lit("pass")
    dates = fx_check_dates(t, end)
    valued = market_value(t, end, end)
    fresh = check_fx_fresh(t, end, dates)
    parts = [
        _rows(fresh, "fx_fresh", F.col("end_date"), F.when(F.col("passed"), ok).otherwise(fail),
              F.concat_ws(",", F.col("newest").cast("string"), F.col("previous").cast("string"))),
        _rows(check_fx_missing(t, end), "fx_missing", F.col("currency_id"), fail, F.col("date")),
        _rows(check_fx_invalid(t, end, dates), "fx_invalid", F.col("currency_id"), fail,
              F.col("rate")),
        _rows(check_fx_duplicates(t, end, dates), "fx_duplicates", F.col("currency_id"), fail,
              F.col("copies")),
        _rows(check_fx_moves(t, end, dates=dates), "fx_moves", F.col("currency_id"),
              F.when(F.col("passed"), ok).otherwise(fail), F.col("pct_change"),
              F.lit(config.FX_MOVE_TOL_PCT)),
        _rows(check_price_counts(t, end), "price_counts",
              F.concat_ws(":", "source_id", "price_type_id"), F.col("status"),
              F.col("pct_change"), F.lit(config.LOAD_COUNT_TOL_PCT)),
        _rows(check_position_counts(t, end), "position_counts", F.col("source_id"),
              F.col("status"), F.col("pct_change"), F.lit(config.LOAD_COUNT_TOL_PCT)),
        _rows(check_value_nulls(t, end, valued), "value_nulls",
              F.concat_ws(":", "fund_id", "security_id"), fail, F.col("mkt_value_usd")),
        _rows(check_value_duplicates(t, end, valued), "value_duplicates",
              F.concat_ws(":", "fund_id", "security_id"), fail, F.col("mkt_value_usd")),
        _rows(check_rating_duplicates(t, end), "rating_duplicates",
              F.concat_ws(":", "security_id", "source_id"), fail, F.col("row_id")),
        _rows(rating_counts(t, end), "rating_counts", F.col("source_id"), F.lit("info"),
              F.col("count")),
        _rows(check_vendor_prices(t, end), "vendor_prices",
              F.concat_ws(":", "security_id", "price_type"), fail, F.col("price")),
    ]
    if pending_targets is not None:
        parts.append(_rows(pending_targets, "pending_targets", F.lit("targets"),
                           F.when(F.col("passed"), ok).otherwise(fail),
                           F.concat_ws(",", F.col("pending").cast("string"),
                                       F.col("loaded_today").cast("string"))))
    if run_log is not None:
        parts.append(_rows(check_rating_runs(run_log, end), "rating_runs", F.col("end_date"),
                           F.when(F.col("passed"), ok).otherwise(fail), F.col("runs"), F.lit(1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
