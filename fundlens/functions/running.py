"""Running values within a key that may hold very many rows.

A window over ``partitionBy(key)`` sends all rows of a key to one task. Here the rows are
first sorted into parts over all tasks. A running value is then taken within each part, and
what the earlier parts of the key add to it comes from a table with one row for each part
and key. No task ever sees more of a key than one part of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

# How a value of the earlier parts and one of the own part become one, by aggregate.
_JOINED = {
    "sum": lambda before, own: F.coalesce(before, F.lit(0)) + F.coalesce(own, F.lit(0)),
    "min": lambda before, own: F.least(before, own),
    "last": lambda before, own: F.coalesce(own, before),
    "previous": lambda before, own: F.coalesce(own, before),
}


def in_parts(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` dealt into ``part``, in the order of ``keys`` and then of ``order``.

    The result is stored, because a second evaluation could draw other boundaries.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(tasks, *keys, *order)
    return materialize(dealt.withColumn("part", F.spark_partition_id()))


def add_running(
    parts: DataFrame, keys: list[str], order: list[str], values: dict[str, tuple[str, Column]], backwards: bool = False
) -> DataFrame:
    """Add running values to rows dealt by :func:`in_parts`, each up to and with its row.

    ``values`` maps a new column to ``sum``, ``min``, ``last`` (the latest that isn't null) or
    ``previous`` (that of the row before; no value may be null) and what it is taken of.
    ``order`` must tell all rows of a key apart. With ``backwards`` the rows are passed from
    the last to the first, so ``last`` finds the next value.
    """
    turned = [F.col(c).desc() if backwards else F.col(c) for c in order]
    part = F.col("part").desc() if backwards else F.col("part")
    in_part = Window.partitionBy("part", *keys).orderBy(*turned)
    up_to_row = in_part.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)

    def within(kind: str, value: Column) -> Column:
        if kind == "previous":
            return F.lag(value).over(in_part)
        return (F.last(value, ignorenulls=True) if kind == "last" else {"sum": F.sum, "min": F.min}[kind](value)).over(up_to_row)

    def of_part(kind: str, value: Column) -> Column:
        if kind in ("sum", "min"):
            return {"sum": F.sum, "min": F.min}[kind](value)
        pick = F.min_by if backwards else F.max_by
        return pick(value, F.when(value.isNotNull(), F.struct(*order)))

    def of_earlier(kind: str, name: str) -> Column:
        value = {"sum": F.sum, "min": F.min}.get(kind, lambda c: F.last(c, ignorenulls=True))(name)
        return value.over(earlier).alias(f"{name}_before")

    totals = parts.groupBy("part", *keys).agg(*[of_part(*v).alias(name) for name, v in values.items()])
    before = totals.select("part", *keys, *[of_earlier(kind, name) for name, (kind, _) in values.items()])
    joined = parts.withColumns({name: within(*v) for name, v in values.items()}).join(before, ["part", *keys])
    return joined.withColumns(
        {name: _JOINED[kind](F.col(f"{name}_before"), F.col(name)) for name, (kind, _) in values.items()}
    ).drop(*[f"{name}_before" for name in values])
