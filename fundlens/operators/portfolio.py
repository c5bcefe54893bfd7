"""Portfolio analytics over valuations: snapshots, overlap, turnover, triggers, upside, trends.

A portfolio is a set of account codes; every operator groups by fund or
issuer, so a call values all the portfolio's funds in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import as_date, asset_class, safe_div
from fundlens.functions.grouping import latest_per_key
from fundlens.operators import master
from fundlens.operators.valuation import fx_usd, valuation_of, valuation_on

SNAPSHOT_COLUMNS = [
    "snapshot", "fund_id", "account", "security_id", "issuer_id", "date",
    "position", "mkt_value_usd", "fund_aum", "weight",
]


def portfolio_snapshots(
    t, accounts: Sequence[str], peers: Sequence[str], start, end, past
) -> DataFrame:
    """Valuations a committee review starts from, labelled by snapshot.

    'range': the portfolio's funds on every date start..end; 'end' and 'past':
    them on those dates; 'peer': the peer accounts on end. The portfolio's
    funds are valued once over the dates they need, so a row can carry more
    than one label.
    """
    lo = min(as_date_py(start), as_date_py(past))
    main = valuation_of(t, lo, end, accounts).where(
        F.col("date").between(as_date(start), as_date(end)) | (F.col("date") == as_date(past))
    )
    labels = F.array(
        F.when(F.col("date").between(as_date(start), as_date(end)), F.lit("range")),
        F.when(F.col("date") == as_date(end), F.lit("end")),
        F.when(F.col("date") == as_date(past), F.lit("past")),
    )
    main = main.withColumn("snapshot", F.explode(F.filter(labels, lambda x: x.isNotNull())))
    peer = valuation_of(t, end, end, peers).withColumn("snapshot", F.lit("peer"))
    return main.select(*SNAPSHOT_COLUMNS).unionByName(peer.select(*SNAPSHOT_COLUMNS))


def as_date_py(value):
    import datetime as dt

    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _portfolio_trades(t, accounts: Sequence[str], lo, hi) -> DataFrame:
    """Each trade once, of the accounts' funds, dated lo..hi."""
    funds = t.funds.where(F.col("account").isin(list(accounts))).select("fund_id")
    return (
        t.transactions.where(F.col("trade_date").between(as_date(lo), as_date(hi)))
        .join(funds, "fund_id", "left_semi")
        .distinct()
    )


def net_trades(t, accounts: Sequence[str], past, end) -> DataFrame:
    """Net quantity bought minus sold per issuer, past..end, in securities held on end."""
    funds = t.funds.where(F.col("account").isin(list(accounts))).select("fund_id")
    held = (
        t.positions.where(
            (F.col("date") == as_date(end))
            & (F.col("source_id") == config.POSITION_SOURCE_DEFAULT)
        )
        .join(funds, "fund_id", "left_semi")
        .select("security_id")
        .distinct()
    )
    trades = (
        _portfolio_trades(t, accounts, past, end)
        .where(F.col("type_id").isin(config.TRADE_BUY, config.TRADE_SELL))
        .join(held, "security_id", "left_semi")
    )
    signed = F.when(F.col("type_id") == config.TRADE_BUY, F.col("quantity")).otherwise(
        -F.col("quantity")
    )
    secs = t.securities.select("security_id", "issuer_id")
    return (
        trades.join(secs, "security_id")
        .groupBy("issuer_id")
        .agg(F.sum(signed).alias("net_quantity"))
    )


def _issuer_book(valuation: DataFrame) -> DataFrame:
    """Value and units per (date, issuer), with the issuer's share of that day's total.

    The day's total is summed in parts and joined back; the valuation is stored already.
    """
    per_issuer = valuation.where(F.col("issuer_id").isNotNull()).groupBy("date", "issuer_id").agg(
        F.sum("mkt_value_usd").alias("value"), F.sum("position").alias("units")
    )
    totals = per_issuer.groupBy("date").agg(F.sum("value").alias("total"))
    return per_issuer.join(totals, "date").select(
        "date", "issuer_id", "value", "units", safe_div("value", "total").alias("weight")
    )


def overlap(t, accounts: Sequence[str], peers: Sequence[str], past, end) -> DataFrame:
    """Issuer weights now and at ``past``, trade status, and each peer's weight.

    Main-portfolio weights are taken over all its funds together; each peer
    account keeps its own AUM. Issuers held only by peers appear with null
    portfolio columns; a peer not holding an issuer has weight 0. The
    portfolio and its peers are valued in one plan, on the two days only.
    """
    valued = valuation_on(t, [past, end], [*accounts, *peers])
    book_days = _issuer_book(valued.where(F.col("account").isin(list(accounts))))
    now = book_days.where(F.col("date") == as_date(end))
    before = book_days.where(F.col("date") == as_date(past))
    trades = net_trades(t, accounts, past, end)
    book = (
        now.select("issuer_id", F.col("value").alias("v_end"), F.col("units").alias("u_end"),
                   F.col("weight").alias("w_end"), F.lit(True).alias("on_end"))
        .join(
            before.select("issuer_id", F.col("units").alias("u_past"),
                          F.col("weight").alias("w_past"), F.lit(True).alias("on_past")),
            "issuer_id",
            "full",
        )
        .join(trades, "issuer_id", "left")
    )
    status = (
        F.when(F.col("net_quantity") > 0, "Bought")
        .when(F.col("net_quantity") < 0, "Sold")
        .when(F.col("on_end") & F.col("on_past"), "Kept")
        .when(F.col("on_end"), "New")
        .otherwise("Out")
    )
    book = book.select(
        "issuer_id",
        F.col("v_end").alias("mkt_value_usd"),
        F.col("w_end").alias("weight"),
        status.alias("status"),
        (F.coalesce("w_end", F.lit(0.0)) - F.coalesce("w_past", F.lit(0.0))).alias("diff_weight"),
        (F.coalesce("u_end", F.lit(0.0)) - F.coalesce("u_past", F.lit(0.0))).alias("diff_position"),
    )
    peer_val = valued.where(
        F.col("account").isin(list(peers)) & (F.col("date") == as_date(end))
        & F.col("issuer_id").isNotNull()
    )
    peer_w = (
        peer_val.groupBy("issuer_id", "account", "fund_aum")
        .agg(F.sum("mkt_value_usd").alias("value"))
        .select("issuer_id", F.struct("account", safe_div("value", "fund_aum").alias("w")).alias("e"))
        .groupBy("issuer_id")
        .agg(F.map_from_entries(F.collect_list("e")).alias("held"))
    )
    keys = F.array(*[F.lit(p) for p in peers]) if peers else F.array().cast("array<string>")
    peer_map = F.map_from_arrays(
        keys,
        F.transform(
            keys,
            lambda k: F.coalesce(F.try_element_at(F.col("held"), k), F.lit(0.0)).cast("double"),
        ),
    )
    issuers = t.issuers.select("issuer_id", "issuer_name")
    return (
        book.join(peer_w, "issuer_id", "full")
        .join(issuers, "issuer_id", "left")
        .select(
            "issuer_id", "issuer_name", "mkt_value_usd", "weight", "status",
            "diff_weight", "diff_position", peer_map.alias("peer_weights"),
        )
    )


MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_label(d) -> F.Column:
    """'Mar-22' style label of a date, independent of the JVM locale."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.element_at(names, F.month(d)), F.lit("-"), F.date_format(d, "yy"))


def turnover(t, accounts: Sequence[str], start, end) -> DataFrame:
    """Monthly min(buys, sells) over the month's mean daily AUM."""
    val = valuation_of(t, start, end, accounts)
    daily = val.groupBy("date").agg(F.sum("mkt_value_usd").alias("aum")).where(
        F.col("aum").isNotNull()
    )
    monthly = daily.groupBy(F.last_day("date").alias("month")).agg(F.avg("aum").alias("mean_aum"))
    trades = (
        _portfolio_trades(t, accounts, start, end)
        .where(F.col("type_id").isin(config.TRADE_BUY, config.TRADE_SELL))
        .groupBy(F.last_day("trade_date").alias("month"))
        .agg(
            F.sum(F.when(F.col("type_id") == config.TRADE_BUY, F.col("net_amount_usd"))).alias("b"),
            F.sum(F.when(F.col("type_id") == config.TRADE_SELL, F.col("net_amount_usd"))).alias("s"),
        )
    )
    out = monthly.join(trades, "month", "left").select(
        "month",
        month_label(F.col("month")).alias("label"),
        "mean_aum",
        F.coalesce("b", F.lit(0.0)).alias("buys"),
        F.coalesce("s", F.lit(0.0)).alias("sells"),
    )
    return out.withColumn("turnover", safe_div(F.least("buys", "sells"), F.col("mean_aum")))


def review_triggers(
    t,
    accounts: Sequence[str],
    past,
    end,
    tol_bp: float = config.REVIEW_TOL_BP,
    z_threshold: float = config.REVIEW_Z_THRESHOLD,
) -> DataFrame:
    """Holdings whose contribution past..end is a large loss or an outlier in their fund."""
    cols = ["fund_id", "security_id", "position", "mkt_value_usd", "weight"]
    both_days = valuation_on(t, [past, end], accounts).where(F.col("mkt_value_usd").isNotNull())
    p = both_days.where(F.col("date") == as_date(past)).select(*cols)
    e = both_days.where(F.col("date") == as_date(end)).select(*cols)
    both = p.alias("p").join(e.alias("e"), ["fund_id", "security_id"])
    ret = safe_div(
        safe_div(F.col("e.mkt_value_usd"), F.col("e.position")),
        safe_div(F.col("p.mkt_value_usd"), F.col("p.position")),
    ) - 1
    rows = both.select(
        "fund_id",
        "security_id",
        F.col("e.weight").alias("end_weight"),
        ret.alias("ret"),
        (ret * F.col("p.weight")).alias("contribution"),
    )
    spread = rows.groupBy("fund_id").agg(
        F.avg("contribution").alias("mu"), F.stddev_samp("contribution").alias("sd")
    )
    stats = rows.join(spread, "fund_id")
    sd = F.when(F.col("sd") != 0, F.col("sd"))
    z = F.try_divide(F.col("contribution") - F.col("mu"), sd)
    flagged = stats.where(
        (F.col("contribution") <= -tol_bp / 10000.0) | (z < -z_threshold)
    )
    funds = t.funds.select("fund_id", F.col("fund_name").alias("account"))
    secs = t.securities.select("security_id", "issuer_id")
    iss = t.issuers.select("issuer_id", F.col("issuer_name").alias("issuer"))
    return (
        flagged.join(funds, "fund_id", "left")
        .join(secs, "security_id", "left")
        .join(iss, "issuer_id", "left")
        .select("fund_id", "security_id", "account", "issuer", "end_weight", "ret", "contribution")
    )


def upside_vs_quality(t, accounts: Sequence[str], on_date) -> DataFrame:
    """Upside of each holding to its analyst target, next to the issuer's g-score.

    A holding takes its own security's newest target, adjusted for a
    depositary receipt's ratio and underlying currency. Equities without one
    take the newest target among the issuer's other securities, unadjusted.
    Other holdings without a target drop.
    """
    val = valuation_of(t, on_date, on_date, accounts).select(
        "fund_id", "security_id", "issuer_id", "price"
    )
    latest = master.latest_targets(t).select("security_id", "row_id", "target_price", "date")
    secs = t.securities.select(
        "security_id", "issuer_id", "adr_per_share", "underlying_currency_id"
    )
    fx = fx_usd(t, on_date, on_date).select(
        F.col("currency_id").alias("underlying_currency_id"), F.col("rate").alias("u_rate")
    )
    own = (
        latest.join(secs, "security_id", "left")
        .join(fx, "underlying_currency_id", "left")
        .select(
            "security_id",
            F.when(
                F.col("adr_per_share").isNotNull(),
                F.try_divide(
                    F.col("target_price") * F.coalesce("u_rate", F.lit(1.0)),
                    F.col("adr_per_share"),
                ),
            ).otherwise(F.col("target_price")).alias("own_target"),
            F.lit(True).alias("has_own"),
        )
    )
    # Newest latest-target among each issuer's securities. A holding that
    # falls back has no target of its own, so this is never its own row.
    by_issuer = latest.join(secs.select("security_id", "issuer_id"), "security_id")
    fallback = latest_per_key(
        by_issuer.select("issuer_id", "security_id", "row_id", "target_price", "date"),
        ["issuer_id"],
        ["date", "row_id"],
    ).select("issuer_id", F.col("target_price").alias("issuer_target"), F.lit(True).alias("has_issuer"))
    joined = val.join(own, "security_id", "left").join(fallback, "issuer_id", "left")
    is_eq = asset_class("security_id") == config.CLASS_EQUITY
    target_source = (
        F.when(F.col("has_own"), F.lit("own"))
        .when(is_eq & F.col("has_issuer"), F.lit("issuer"))
    )
    target = F.when(F.col("has_own"), F.col("own_target")).when(
        is_eq & F.col("has_issuer"), F.col("issuer_target")
    )
    rows = joined.where(F.col("has_own").isNotNull() | is_eq).select(
        "fund_id", "security_id", "issuer_id", "price",
        target.alias("target_price"), target_source.alias("target_source"),
    )
    rows = rows.withColumn(
        "upside", F.try_divide(F.col("target_price"), F.when(F.col("price") != 0, F.col("price"))) - 1
    )
    gs = master.latest_gscores(t).select("issuer_id", "g_score")
    quadrant = F.when(
        F.col("g_score").isNotNull() & F.col("upside").isNotNull(),
        F.concat(
            F.when(F.col("g_score") >= config.GSCORE_HIGH, F.lit("high")).otherwise(F.lit("low")),
            F.when(F.col("upside") >= 0, F.lit("_up")).otherwise(F.lit("_down")),
        ),
    )
    return rows.join(gs, "issuer_id", "left").select(
        "fund_id", "security_id", "issuer_id", "price", "target_price", "target_source",
        "upside", "g_score", quadrant.alias("quadrant"),
    )


EXPOSURE_GROUPS = ("issuer_id", "sector_id", "country_id")


def exposure_trend(t, accounts: Sequence[str], start, end, by: str = "issuer_id") -> DataFrame:
    """Daily USD value and weight of a portfolio grouped by issuer, sector or country."""
    if by not in EXPOSURE_GROUPS:
        raise ValueError(f"by must be one of {EXPOSURE_GROUPS}, not {by!r}")
    val = valuation_of(t, start, end, accounts).select("date", "issuer_id", "mkt_value_usd")
    if by != "issuer_id":
        val = val.join(t.issuers.select("issuer_id", by), "issuer_id", "left")
    grouped = val.groupBy("date", F.col(by).cast("string").alias("group_value")).agg(
        F.sum("mkt_value_usd").alias("value")
    )
    totals = grouped.groupBy("date").agg(F.sum("value").alias("total"))
    return grouped.join(totals, "date", "left").select(
        "date", "group_value", "value", safe_div("value", "total").alias("weight")
    )
