"""Change detection: what a load should append to the stored tables.

Each operator compares incoming rows (research feed, vendor file, upload
file) with what is stored and returns the rows to append, already shaped as
the stored table. The compare side is always a join on keys — latest stored
row per key, or an anti-join on the stored key — so the work is one shuffle
per side whatever the size of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import as_date, asset_class, lookup, recommendation_label
from fundlens.functions.grouping import latest_per_key
from fundlens.functions.ranks import value_positions
from fundlens.operators import feeds, master

NOTCH_OF_SCORE = dict(zip(config.RATING_SCORES, config.RATING_NOTCHES))


def with_new_row_ids(rows: DataFrame, stored: DataFrame, name: str = "row_id",
                     order: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """``rows`` numbered above every stored id, in the order of ``order`` (default all
    columns, ascending, nulls first).

    The numbering is a distributed prefix count over the distinct keys (see
    :func:`fundlens.functions.ranks.value_positions`), so it is the same in
    every run and on every retry, and no task ever holds all the rows. Exact
    copies of a row take consecutive ids.
    """
    order = list(order or rows.columns)
    top = stored.agg(F.coalesce(F.max(name), F.lit(0)).alias("m")).scalar()
    keyed = rows.withColumn("_key", F.struct(*[F.col(c) for c in order]))
    pos = value_positions(keyed, "_key", partitions).select(
        "_key", (F.col("n") - F.col("above") - F.col("c")).alias("_before")
    )
    copy = F.row_number().over(Window.partitionBy("_key").orderBy(*[F.col(c) for c in rows.columns]))
    return keyed.join(pos, "_key").select(
        *[F.col(c) for c in rows.columns],
        (top + F.col("_before") + copy).cast("bigint").alias(name),
    )


# ---------------------------------------------------------------- internal ratings


def rating_changes(t) -> DataFrame:
    """Normalized internal ratings that are new or differ from the newest stored one."""
    new = feeds.normalize_ratings(t)
    stored = latest_per_key(
        t.ratings.where(F.col("source_id") == config.RATING_INTERNAL).select(
            "security_id", "row_id", "date", "grade_min"
        ),
        ["security_id"],
        ["date", "row_id"],
    ).select(
        "security_id",
        F.coalesce(F.col("grade_min").cast("int"), F.lit(-1)).alias("old_score"),
    )
    joined = new.join(stored, "security_id", "left")
    return joined.where(
        F.col("old_score").isNull() | (F.col("old_score") != F.col("score"))
    ).select(
        "security_id", "issuer_id", "forecast_date", "score", "notch", "old_score",
        lookup(NOTCH_OF_SCORE, "old_score").alias("old_notch"),
    )


RATING_ROW_COLUMNS = [
    "security_id", "source_id", "country_id", "grade_min", "grade_avg", "grade_max",
    "outlook_id", "date",
]


def rating_rows(changes: DataFrame, *more: Column | str) -> DataFrame:
    """Rating changes shaped as stored internal-rating rows (without row ids), with the
    columns of the change given in ``more``."""
    return changes.select(
        "security_id",
        F.lit(config.RATING_INTERNAL).cast("int").alias("source_id"),
        F.lit(config.INTERNAL_RATING_COUNTRY).cast("int").alias("country_id"),
        F.col("score").cast("double").alias("grade_min"),
        F.lit(None).cast("double").alias("grade_avg"),
        F.lit(None).cast("double").alias("grade_max"),
        F.lit(None).cast("int").alias("outlook_id"),
        F.col("forecast_date").alias("date"),
        *more,
    )


def not_stored(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with no stored row equal on ``keys`` (nulls equal), so a repeated load adds nothing."""
    st = stored.select(*keys).distinct()
    cond = [rows[k].eqNullSafe(st[k]) for k in keys]
    return rows.join(st, cond, "left_anti")


# ---------------------------------------------------------------- target prices


def target_changes(t, tol: float = config.TARGET_CHANGE_TOL, rated_only: bool = True) -> DataFrame:
    """Positive feed targets compared by issuer with the newest stored target.

    'new' when the issuer has no stored target, 'changed' when the relative
    move exceeds ``tol``; unchanged rows are absent. A recommendation-only
    change is not a change. With ``rated_only`` stored targets without a
    recommendation do not count as the newest.
    """
    feed = feeds.feed_targets(t).where(F.col("target_price") > 0)
    stored = master.latest_targets(t) if rated_only else t.targets
    latest = stored.join(
        t.securities.select("security_id", "issuer_id"), "security_id"
    )
    old = latest_per_key(
        latest.select("issuer_id", "security_id", "row_id", "target_price", "recommendation_id", "date"),
        ["issuer_id"],
        ["date", "row_id"],
    ).select(
        "issuer_id",
        F.col("security_id").alias("old_security_id"),
        F.col("target_price").alias("old_target_price"),
        F.col("recommendation_id").alias("old_recommendation_id"),
        F.col("date").alias("old_date"),
    )
    joined = feed.join(old, "issuer_id", "left")
    moved = F.abs(F.col("target_price") - F.col("old_target_price")) / F.col("target_price") > tol
    change_type = F.when(F.col("old_security_id").isNull(), F.lit("new")).when(moved, F.lit("changed"))
    code = F.when(F.col("recommendation").isin(-1.0, 0.0, 1.0), F.col("recommendation").cast("int"))
    return joined.select(
        "issuer_id", "issuer_alias", "forecast_date", change_type.alias("change_type"),
        "target_price", code.alias("recommendation_code"),
        recommendation_label(code).alias("recommendation"),
        "old_security_id", "old_target_price", "old_recommendation_id", "old_date",
    ).where(F.col("change_type").isNotNull())


def target_rows(t, changes: DataFrame) -> DataFrame:
    """Target changes as stored target rows, with the change's context kept alongside.

    A 'changed' row with no null among price, recommendation and date gives
    one row for the security of the old target; a 'new' row gives one row per
    equity of the issuer.
    """
    changed = changes.where(
        (F.col("change_type") == "changed")
        & F.col("target_price").isNotNull()
        & F.col("recommendation_code").isNotNull()
        & F.col("forecast_date").isNotNull()
    ).withColumn("security_id", F.col("old_security_id"))
    equities = t.securities.where(asset_class("security_id") == config.CLASS_EQUITY).select(
        "security_id", "issuer_id"
    )
    new = changes.where(F.col("change_type") == "new").join(equities, "issuer_id")
    both = changed.unionByName(new.select(*changed.columns))
    return both.select(
        "security_id",
        "issuer_id",
        "issuer_alias",
        "change_type",
        F.col("recommendation_code").alias("recommendation_id"),
        "target_price",
        F.col("forecast_date").alias("date"),
        "old_target_price",
        "old_recommendation_id",
        "old_date",
    )


TARGET_ROW_COLUMNS = ["security_id", "recommendation_id", "target_price", "date"]


# ---------------------------------------------------------------- vendor prices


def vendor_universe(t) -> DataFrame:
    """Securities priced from the local vendor's vector.

    Those with a local id whose security id contains MX, plus those whose id
    does not start with MX and whose local id starts 91_, 93_, 94_ or 95_.
    """
    sid, lid = F.col("security_id"), F.col("local_id")
    cond = lid.isNotNull() & (
        sid.contains("MX") | (~sid.startswith("MX") & lid.rlike(config.VENDOR_LOCAL_ID_PATTERN))
    )
    return t.securities.where(cond).select("security_id", "local_id")


def quotes_in_range(t, start, end) -> DataFrame:
    q = t.vendor_quotes
    if start is not None:
        q = q.where(F.col("date") >= as_date(start))
    if end is not None:
        q = q.where(F.col("date") <= as_date(end))
    return q


def price_rows(t, quotes: DataFrame) -> DataFrame:
    """One row for each price that a quote gives for a security of the vendor's.

    ``quotes`` has ``local_id``, ``type_code`` and the ``dirty`` and ``clean`` price; its
    other columns stay. Bond codes give a clean and a dirty price, equity codes a last price
    (the dirty one), unknown codes nothing. Missing prices are kept as null.
    """
    code = F.col("type_code")
    bond = code.isin(config.VENDOR_BOND_CODES)
    equity = code.isin(config.VENDOR_EQUITY_CODES)

    def price(price_type: int, value: str):
        return F.struct(F.lit(price_type).cast("int").alias("price_type_id"), F.col(value).alias("price"))

    kinds = F.when(bond, F.array(price(config.PRICE_CLEAN, "clean"), price(config.PRICE_DIRTY, "dirty")))
    kinds = kinds.when(equity, F.array(price(config.PRICE_LAST, "dirty")))
    return (
        quotes.where(bond | equity)
        .join(vendor_universe(t), "local_id")
        .withColumn("kind", F.explode(kinds))
        .select("*", "kind.*")
        .drop("kind", "clean", "dirty")
    )


def vendor_prices(t, start=None, end=None, source_id: int = config.SOURCE_VENDOR) -> DataFrame:
    """Vendor quotes turned into price rows by type code.

    Per (local id, date, type code) only the newest file counts, and within
    it the largest dirty and the largest clean price. Bond codes give a clean
    (type 1) and a dirty (type 2) row, equity codes a last-price row (type 6)
    at the dirty price; unknown codes and null prices give nothing. A local id
    quoted under several codes still gives one row per key, at the largest price.
    """
    newest = quotes_in_range(t, start, end).groupBy("local_id", "date", "type_code").agg(
        F.max(F.struct("file_date", "dirty_price")).getField("dirty_price").alias("dirty"),
        F.max(F.struct("file_date", "clean_price")).getField("clean_price").alias("clean"),
    )
    rows = price_rows(t, newest).where(F.col("price").isNotNull())
    return rows.groupBy(
        "security_id",
        "date",
        F.lit(source_id).cast("int").alias("source_id"),
        "price_type_id",
    ).agg(F.max("price").alias("price"))


PRICE_KEY = ["security_id", "date", "source_id", "price_type_id"]


def missing_prices(t, start=None, end=None, source_id: int = config.SOURCE_VENDOR) -> DataFrame:
    """Vendor price rows whose key is not stored yet, whatever the stored price."""
    stored = t.prices.where(F.col("source_id") == source_id)
    if start is not None and end is not None:
        stored = stored.where(F.col("date").between(as_date(start), as_date(end)))
    return vendor_prices(t, start, end, source_id).join(
        stored.select(*PRICE_KEY), PRICE_KEY, "left_anti"
    )


def vendor_rejects(t, start=None, end=None) -> DataFrame:
    """Distinct quotes that cannot be loaded, with the first failing reason."""
    quotes = quotes_in_range(t, start, end).select(
        "local_id", "date", "type_code", "file_date", "dirty_price", "clean_price"
    ).distinct()
    known = vendor_universe(t).select("local_id").distinct().withColumn("known", F.lit(True))
    q = quotes.join(known, "local_id", "left")
    code = F.col("type_code")
    bond = code.isin(config.VENDOR_BOND_CODES)
    equity = code.isin(config.VENDOR_EQUITY_CODES)
    d, c = F.col("dirty_price"), F.col("clean_price")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_local_id"))
        .when(~(bond | equity), F.lit("unknown_code"))
        .when(d.isNull() | (bond & c.isNull()), F.lit("null_price"))
        .when((d <= 0) | (bond & (c <= 0)), F.lit("non_positive_price"))
    )
    return q.select(
        "local_id", "date", "type_code", "file_date", "dirty_price", "clean_price",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- volumes


def volume_rows(equity_volumes: DataFrame, bond_volumes: DataFrame,
                equity_column: str = "volume_usd", bond_column: str = "volume_usd") -> DataFrame:
    """Equity and bond traded-volume files as source-1, type-7 price rows.

    A volume sent more than once for a security and date counts at its largest value;
    records without a volume are left out.
    """
    def shape(df: DataFrame, column: str) -> DataFrame:
        return df.select(
            "security_id",
            F.col("date").cast("date").alias("date"),
            F.lit(config.SOURCE_VOLUME).cast("int").alias("source_id"),
            F.lit(config.PRICE_VOLUME).cast("int").alias("price_type_id"),
            F.col(column).cast("double").alias("price"),
        )

    both = shape(equity_volumes, equity_column).unionByName(shape(bond_volumes, bond_column))
    return both.where("price is not null").groupBy(*PRICE_KEY).agg(F.max("price").alias("price"))


def missing_volumes(t, equity_volumes: DataFrame, bond_volumes: DataFrame, **columns) -> DataFrame:
    """Volume rows whose price key is not stored yet.

    Of the stored prices only volumes of the files' dates are read.
    """
    rows = volume_rows(equity_volumes, bond_volumes, **columns)
    stored = t.prices.where(
        (F.col("source_id") == config.SOURCE_VOLUME)
        & (F.col("price_type_id") == config.PRICE_VOLUME)
        & F.col("date").between(rows.agg(F.min("date")).scalar(), rows.agg(F.max("date")).scalar())
    )
    return rows.join(stored.select(*PRICE_KEY), PRICE_KEY, "left_anti")


# ---------------------------------------------------------------- governance scores


def gscore_file_changes(t, upload: DataFrame, tol: float = config.GSCORE_FILE_TOL) -> DataFrame:
    """Upload-file scores (0..100, scaled to 0..1) for unscored issuers or moved beyond ``tol``.

    Compared with each issuer's newest stored score; the upload's issuers
    must be known, and entries without a score are left out. Returns the rows to append
    with the issuer's name.
    """
    latest = master.latest_gscores(t).select(
        "issuer_id", "issuer_name", F.col("g_score").alias("old_g_score"),
        F.col("date").alias("old_date"),
    )
    up = upload.select(
        "issuer_id", (F.col("g_score") / 100.0).alias("g_score"), F.col("date").cast("date").alias("date")
    )
    joined = up.join(latest, "issuer_id")
    keep = F.col("old_g_score").isNull() | (F.abs(F.col("g_score") - F.col("old_g_score")) > tol)
    return joined.where(keep & F.col("g_score").isNotNull()).select(
        "issuer_id", "issuer_name", "g_score", "date", "old_g_score", "old_date"
    )


def gscore_feed_changes(t, esg_forms: DataFrame, tol: float | None = None) -> DataFrame:
    """Newest ESG form scores (scaled to 0..1) for known issuers that are unscored,
    or that have a strictly newer form date and at least one security.

    With ``tol`` the newer form must also move the score by more than ``tol``. Forms
    without a score change nothing.
    """
    newest = feeds.feed_gscores(esg_forms).select(
        "issuer_id", (F.col("original_score") / 100.0).alias("g_score"), "date"
    )
    latest = master.latest_gscores(t).select(
        "issuer_id", "issuer_name", F.col("g_score").alias("old_g_score"),
        F.col("date").alias("old_date"),
    )
    with_secs = t.securities.select("issuer_id").distinct().withColumn("has_security", F.lit(True))
    joined = newest.join(latest, "issuer_id").join(with_secs, "issuer_id", "left")
    unscored = F.col("old_g_score").isNull()
    newer = (F.col("date") > F.col("old_date")) & F.col("has_security").isNotNull()
    if tol is not None:
        newer = newer & (
            F.col("old_g_score").isNull() | (F.abs(F.col("g_score") - F.col("old_g_score")) > tol)
        )
    return joined.where((unscored | newer) & F.col("g_score").isNotNull()).select(
        "issuer_id", "issuer_name", "g_score", "date", "old_g_score", "old_date"
    )


GSCORE_ROW_COLUMNS = ["issuer_id", "g_score", "date"]


def direction(new: Column, old: Column, lower_is_up: bool = False) -> Column:
    """'up', 'down' or null (equal or either side null)."""
    up, down = (new < old, new > old) if lower_is_up else (new > old, new < old)
    return F.when(up, F.lit("up")).when(down, F.lit("down"))
