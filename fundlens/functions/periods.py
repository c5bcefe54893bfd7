"""Joins of events to the period they fall into."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_up_to(events: DataFrame, facts: DataFrame, keys: list[str], at: str, since: str) -> DataFrame:
    """Events with the newest fact of the same ``keys`` that is dated ``since`` <= ``at``.

    A fact holds from its date until the day before the next one, so facts must be unique by
    ``keys`` and ``since``. Events and facts meet by month, and not each event with the whole
    history of its key. Every event stays, with nulls where no fact applies; so does
    ``since``.
    """
    last = events.agg(F.max(at)).first()[0]
    ends = F.coalesce(F.date_sub(F.lead(since).over(Window.partitionBy(*keys).orderBy(since)), 1), F.lit(last))
    periods = facts.where(F.col(since) <= F.lit(last)).withColumn("_end", ends).where(F.col("_end") >= F.col(since)).withColumn(
        "_month", F.explode(F.expr(f"sequence(trunc({since}, 'month'), trunc(_end, 'month'), interval 1 month)"))
    )
    periods = periods.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.trunc(at, "month") == F.col("_month")
    for key in keys:
        same &= F.col(key) == F.col(f"_{key}")
    within = F.col(at).between(F.col(since), F.col("_end"))
    return events.join(periods, same & within, "left").drop("_month", "_end", *[f"_{k}" for k in keys])
