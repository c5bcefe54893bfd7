"""Writing: appends to stored tables, date-partitioned tables and exception exports.

Plain Parquet folders have no unique constraint, so a load assumes one writer
per table and guards against repeats by comparing with what is stored before
it appends (see :mod:`fundlens.operators.changes`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.columns import as_date
from fundlens.session import materialize


# Files that one date of a partitioned table is written to, at most.
FILES_PER_DATE = 8


def append(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Append ``df`` to the table folder at ``path``; returns the rows written.

    Pass rows that are stored already (see :func:`fundlens.session.materialize`), so that
    the count and the write see the same rows even when they derive from this table.
    """
    n = df.count()
    if n:
        df.write.mode("append").format(fmt).save(path)
    return n


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder at ``path``, or None if nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected rows, by ``reason`` and with the load time, unless they are there."""
    known = stored(rejects.sparkSession, path)
    if known is not None:
        same = [rejects[c].eqNullSafe(known[c]) for c in rejects.columns]
        rejects = rejects.join(known, same, "left_anti")
    rejects = materialize(rejects.withColumn("loaded_at", F.current_timestamp().cast("timestamp_ntz")))
    if not rejects.isEmpty():
        rejects.write.mode("append").partitionBy("reason").parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 300, **options) -> int:
    """Append ``df`` to a database table over JDBC in batches of ``batch_size`` rows."""
    rows = materialize(df)
    n = rows.count()
    if n:
        (
            rows.write.mode("append")
            .format("jdbc")
            .option("url", url)
            .option("dbtable", table)
            .option("batchsize", batch_size)
            .options(**options)
            .save()
        )
    return n


def export_exceptions(df: DataFrame, path: str, fmt: str = "parquet", by: str = "check",
                      mode: str = "errorifexists") -> None:
    """Save the rows that failed a check, one folder per value of ``by``.

    By default the folder must not exist yet; ``mode="append"`` adds to it.
    Existing exports are never replaced.
    """
    if mode not in ("errorifexists", "append"):
        raise ValueError("exports are written new or appended, never replaced")
    writer = df.write.mode(mode).partitionBy(by).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def written_dates(spark: SparkSession, out: str) -> set[dt.date]:
    """The ``date`` partitions already present in a date-partitioned table."""
    frame = stored(spark, out)
    if frame is None:
        return set()
    return {r[0] for r in frame.select(F.col("date").cast("date")).distinct().collect()}


def write_by_date(
    spark: SparkSession,
    build: Callable[[dt.date, dt.date], DataFrame],
    positions_dates: DataFrame,
    out: str,
    start,
    end,
    days_per_batch: int = 31,
    resume: bool = True,
) -> list[dt.date]:
    """Write ``build(lo, hi)`` partitioned by date, in batches of calendar days.

    The dates to write are the distinct dates of ``positions_dates`` in range
    (at most one per calendar day). Each batch is one job that replaces only
    the date partitions it writes (dynamic partition overwrite). With
    ``resume`` the dates already written are skipped, so a restarted run
    continues at the first unwritten date. Returns the dates written.
    """
    lo, hi = as_date(start), as_date(end)
    dates = sorted(
        r[0]
        for r in positions_dates.where(F.col("date").between(lo, hi))
        .select("date")
        .distinct()
        .collect()
    )
    if resume:
        done = written_dates(spark, out)
        dates = [d for d in dates if d not in done]
    written: list[dt.date] = []
    i = 0
    while i < len(dates):
        first = dates[i]
        last_allowed = first + dt.timedelta(days=days_per_batch - 1)
        batch = [d for d in dates[i:] if d <= last_allowed]
        frame = build(batch[0], batch[-1]).where(F.col("date").isin(batch))
        # A date's rows go to a few tasks, so that each writes a few files of few dates.
        share = F.pmod(F.xxhash64(*frame.columns), F.lit(FILES_PER_DATE))
        (
            frame.repartition("date", share).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(out)
        )
        written.extend(batch)
        i += len(batch)
    return written
