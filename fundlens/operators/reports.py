"""Change reports: targets, internal rating migrations, new securities and routing.

Each report is a table; the direction of each change is a column ('up',
'down' or null) so any renderer can colour it. Routing joins each report's
issuers to the analyst currently covering them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import issuer_of, recommendation_label
from fundlens.functions.grouping import latest_per_key
from fundlens.operators import changes, master


def target_report(t) -> DataFrame:
    """Changed and new targets per equity: old and new price, recommendation and date."""
    rows = changes.target_rows(t, changes.target_changes(t))
    return rows.select(
        "security_id",
        "issuer_alias",
        "change_type",
        "old_target_price",
        F.col("target_price").alias("new_target_price"),
        recommendation_label("old_recommendation_id").alias("old_recommendation"),
        recommendation_label("recommendation_id").alias("new_recommendation"),
        "old_date",
        F.col("date").alias("new_date"),
        F.col("old_recommendation_id").alias("_old_rec"),
        F.col("recommendation_id").alias("_new_rec"),
    )


def internal_migrations(t) -> DataFrame:
    """Internal rating changes with ticker, issuer, old and new score and notch."""
    found = changes.rating_changes(t)
    secs = t.securities.select("security_id", "ticker")
    iss = t.issuers.select("issuer_id", "issuer_name")
    return found.join(secs, "security_id", "left").join(iss, "issuer_id", "left").select(
        "security_id", "ticker", "issuer_id", "issuer_name",
        "old_score", "old_notch", F.col("score").alias("new_score"), F.col("notch").alias("new_notch"),
    )


def with_analyst(report: DataFrame, coverage: DataFrame, analysts: DataFrame) -> DataFrame:
    """Report lines with the name of the analyst covering their issuer now, else null."""
    current = master.current_coverage(coverage, analysts).select("issuer_id", "analyst_name")
    return report.join(current, "issuer_id", "left").select(*report.columns, "analyst_name")


def target_report_analyst(t, coverage: DataFrame, analysts: DataFrame) -> DataFrame:
    """The target report with each security's issuer and the analyst covering it."""
    lines = target_report(t).drop("_old_rec", "_new_rec")
    issuers = t.securities.select("security_id", "issuer_id")
    lines = lines.join(issuers, "security_id", "left").select(
        "security_id", "issuer_id", *[c for c in lines.columns if c != "security_id"]
    )
    return with_analyst(lines, coverage, analysts)


DIRECTION_COLUMNS = ("price_direction", "recommendation_direction", "rating_direction")


def with_target_directions(report: DataFrame) -> DataFrame:
    """Target report lines with their direction columns: a higher target or
    recommendation (−1 < 0 < 1) is up; no rating direction."""
    return report.withColumns({
        "price_direction": changes.direction(F.col("new_target_price"), F.col("old_target_price")),
        "recommendation_direction": changes.direction(F.col("_new_rec"), F.col("_old_rec")),
        "rating_direction": F.lit(None).cast("string"),
    })


def with_rating_directions(report: DataFrame) -> DataFrame:
    """Rating migration lines with their direction columns: a lower score is up
    (lower is better); an old score of −1 (not rated) or none gives null."""
    old = F.when(F.col("old_score") != -1, F.col("old_score"))
    return report.withColumns({
        "price_direction": F.lit(None).cast("string"),
        "recommendation_direction": F.lit(None).cast("string"),
        "rating_direction": changes.direction(F.col("new_score"), old, lower_is_up=True),
    })


def change_direction(t) -> DataFrame:
    """Up, down or neither for every row of the target and internal-rating reports."""
    tr = with_target_directions(target_report(t)).select(
        F.lit("target").alias("kind"), "security_id", *DIRECTION_COLUMNS
    )
    im = with_rating_directions(internal_migrations(t)).select(
        F.lit("rating").alias("kind"), "security_id", *DIRECTION_COLUMNS
    )
    return tr.unionByName(im)


def newest_coverage(coverage: DataFrame, analysts: DataFrame) -> DataFrame:
    """The newest coverage row of each issuer with its analyst's name and mail,
    whether or not the analyst is still active."""
    newest = latest_per_key(
        coverage.select("issuer_id", "row_id", "analyst_id", "date_in"), ["issuer_id"],
        ["date_in", "row_id"],
    )
    names = analysts.select("analyst_id", "analyst_name", "mail", "date_out")
    return newest.join(names, "analyst_id", "left").select(
        "issuer_id", "analyst_id", "analyst_name", "mail", "date_in", "date_out"
    )


def coverage_history(t, values, coverage: DataFrame, analysts: DataFrame,
                     by: str = "issuer_id") -> DataFrame:
    """Profiles of the securities matching ``values`` exactly (issuer ids, security
    ids or ISINs), each with every coverage row of its issuer: analyst, name, start
    and leave dates. A security of an uncovered issuer keeps one row with nulls."""
    profiles = master.security_lookup(t, values, by)
    rows = coverage.select("issuer_id", "row_id", "analyst_id", "date_in").join(
        analysts.select("analyst_id", "analyst_name", "date_out"), "analyst_id", "left"
    )
    return profiles.join(rows, "issuer_id", "left").select(
        *master.PROFILE_COLUMNS, "row_id", "analyst_id", "analyst_name", "date_in", "date_out"
    )


def new_securities(t, load_log: DataFrame, on_date, coverage: DataFrame,
                   analysts: DataFrame) -> DataFrame:
    """Profiles of the securities logged on ``on_date``, each with the newest
    coverage row of its issuer (analyst, start date, and end date if the analyst left)."""
    logged = load_log.where(F.col("date") == F.lit(on_date).cast("date")).select("security_id")
    profiles = master.security_lookup(t, logged, by="security_id")
    return profiles.join(newest_coverage(coverage, analysts), "issuer_id", "left").select(
        *master.PROFILE_COLUMNS, "analyst_id", "analyst_name", "date_in", "date_out"
    )


def external_migrations(migrations: DataFrame, coverage: DataFrame, analysts: DataFrame) -> DataFrame:
    """External rating migrations with the analyst covering the issuer (id characters 1-8)."""
    cover = master.current_coverage(coverage, analysts).select(
        "issuer_id", "analyst_name", "mail"
    )
    return migrations.withColumn("issuer_id", issuer_of("security_id")).join(
        cover, "issuer_id", "left"
    )


def report_recipients(reports: dict[str, DataFrame], coverage: DataFrame, analysts: DataFrame,
                      fixed: Iterable[str], analyst_routed: Iterable[str] | None = None) -> DataFrame:
    """Per non-empty report, the fixed recipients plus the active analysts covering
    its issuers, without repeats. Reports not in ``analyst_routed`` get the fixed list only.

    Each report frame needs an ``issuer_id`` or a ``security_id`` column.
    """
    spark = coverage.sparkSession
    routed = set(reports) if analyst_routed is None else set(analyst_routed)
    cover = master.current_coverage(coverage, analysts).where(F.col("mail").isNotNull())
    fixed_df = spark.createDataFrame([(m,) for m in fixed], "mail string")
    parts = []
    for name, df in reports.items():
        issuers = (
            df.select("issuer_id") if "issuer_id" in df.columns
            else df.select(issuer_of("security_id").alias("issuer_id"))
        ).distinct()
        nonempty = issuers.agg(F.count(F.lit(1))).scalar() > 0
        mails = fixed_df
        if name in routed:
            mails = mails.unionByName(cover.join(issuers, "issuer_id", "left_semi").select("mail"))
        parts.append(mails.where(nonempty).select(F.lit(name).alias("report"), "mail"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def daily_recipients(t, coverage: DataFrame, analysts: DataFrame, load_log: DataFrame,
                     on_date, fixed: Iterable[str]) -> DataFrame:
    """Recipients of the three daily reports: the target and rating reports go
    to the fixed list and the covering analysts, new securities to the fixed list."""
    tgt = target_report(t)
    mig = internal_migrations(t)
    new = new_securities(t, load_log, on_date, coverage, analysts)
    return report_recipients(
        {"target_report": tgt, "internal_migrations": mig, "new_securities": new},
        coverage, analysts, fixed, analyst_routed=["target_report", "internal_migrations"],
    )


def change_reports(t, coverage: DataFrame, analysts: DataFrame, load_log: DataFrame,
                   on_date, fixed: Iterable[str], keep=None) -> DataFrame:
    """The daily change reports as one long table with routing.

    One row per report line: the report name, the security, its issuer, a
    JSON rendering of the line and its direction columns, with the covering
    analyst's mail and the report's recipients. Each report is computed once;
    ``keep`` (such as a checkpoint) stores it for the lines and the routing.
    """
    keep = keep or (lambda df: df)
    tgt = keep(with_target_directions(target_report(t)))
    mig = keep(with_rating_directions(internal_migrations(t)))
    new = keep(new_securities(t, load_log, on_date, coverage, analysts))
    cover = master.current_coverage(coverage, analysts).select("issuer_id", "mail")

    def shaped(df: DataFrame, report: str, hidden=()) -> DataFrame:
        shown = [c for c in df.columns if c not in hidden and c not in DIRECTION_COLUMNS]
        directions = [
            F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
            for c in DIRECTION_COLUMNS
        ]
        return df.select(
            F.lit(report).alias("report"),
            "security_id",
            issuer_of("security_id").alias("issuer_id"),
            F.to_json(F.struct(*[F.col(c) for c in shown])).alias("line"),
            *directions,
        )

    out = (
        shaped(tgt, "target_report", hidden=("_old_rec", "_new_rec"))
        .unionByName(shaped(mig, "internal_migrations"))
        .unionByName(shaped(new, "new_securities"))
    )
    recipients = report_recipients(
        {"target_report": tgt, "internal_migrations": mig, "new_securities": new},
        coverage, analysts, fixed, analyst_routed=["target_report", "internal_migrations"],
    )
    routed = recipients.groupBy("report").agg(F.sort_array(F.collect_set("mail")).alias("recipients"))
    return out.join(cover, "issuer_id", "left").withColumnRenamed("mail", "analyst_mail").join(
        routed, "report", "left"
    )
