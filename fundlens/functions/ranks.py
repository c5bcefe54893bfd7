"""Ranks over a whole column without sending the column to one task.

``rank().over(Window.orderBy(x))`` has no partition key, so Spark moves every
row into a single partition. Here the column is first reduced to its distinct
values with their counts (a partial aggregate), the distinct values are range
partitioned, and the number of rows above each value is a distributed prefix
sum: a running total inside each range partition plus the totals of the
partitions before it. Only one row per range partition ever reaches a single
task.

The ranks follow the conventions of spreadsheet-style ranking:

* ``avg``: descending, ties share the mean of their positions, null stays null;
* ``min_rank``: descending, ties share the lowest position, null stays null;
* ``bottom``: as ``avg``, with nulls placed after all values and tied together;
* ``pct``: ascending minimum position divided by the number of non-null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize


def value_positions(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """Distinct non-null values of ``value`` with ``c`` (rows equal to it),
    ``above`` (rows greater than it) and ``n`` (non-null rows in all).

    The range-partitioned values are stored before they are read twice: a second
    evaluation would sample other boundaries, and its offsets would not fit. The number of
    ranges follows the session's shuffle partitions unless ``partitions`` is given.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    ranged = materialize(
        counts.repartitionByRange(partitions, F.col(value).desc()).withColumn("_part", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_before",
        F.coalesce(
            F.sum("c").over(
                Window.partitionBy("_part")
                .orderBy(F.col(value).desc())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    # One row per range partition: the rows in the partitions before it.
    totals = local.groupBy("_part").agg(F.sum("c").alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_total").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    )
    positioned = local.join(F.broadcast(offsets), "_part")
    return positioned.select(
        value, "c", (F.col("_offset") + F.col("_before")).alias("above"), "n"
    )


def add_ranks(
    df: DataFrame,
    value: str,
    partitions: int | None = None,
    avg: str | None = None,
    min_rank: str | None = None,
    bottom: str | None = None,
    pct: str | None = None,
) -> DataFrame:
    """``df`` with the requested rank columns of ``value`` added (see module doc)."""
    pos = value_positions(df, value, partitions)
    exprs = []
    if avg:
        exprs.append((F.col("above") + (F.col("c") + 1) / 2.0).alias(avg))
    if min_rank:
        exprs.append((F.col("above") + 1).cast("double").alias(min_rank))
    if bottom:
        exprs.append((F.col("above") + (F.col("c") + 1) / 2.0).alias("_bottom"))
    if pct:
        below = F.col("n") - F.col("above") - F.col("c")
        exprs.append(((below + 1) / F.col("n")).alias(pct))
    out = df.join(pos.select(value, *exprs), value, "left")
    if bottom:
        # Nulls share the mean of positions n_non_null + 1 .. n_all.
        null_rank = df.agg(
            ((F.count(value) + 1 + F.count(F.lit(1))) / 2.0).alias("r")
        ).scalar()
        out = out.withColumn(
            bottom, F.when(F.col(value).isNotNull(), F.col("_bottom")).otherwise(null_rank)
        ).drop("_bottom")
    return out
