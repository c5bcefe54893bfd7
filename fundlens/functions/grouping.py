"""Per-key patterns written as aggregations rather than whole-group windows.

A window over ``partitionBy(key)`` sends every row of a key to one task. A key
can hold a large share of all rows (one fund, one currency, one issuer), so the
patterns here aggregate first — Spark combines partial aggregates on the map
side before the shuffle — and join the per-key result back. The per-key result
is one row per key; adaptive execution broadcasts it when it is small and
otherwise splits skewed partitions of the sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """The one row per key that is greatest by ``order`` (compared left to right).

    ``order`` should end with a unique column (such as a row id) so that ties
    are broken deterministically. Implemented with ``max_by`` on a struct,
    which Spark aggregates partially before the shuffle, so a key with many
    rows costs one small partial result per input partition.
    """
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order_cols)).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def duplicated(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Rows whose key occurs more than once, all copies kept (nulls count as equal)."""
    counts = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
    )
    cond = [df[k].eqNullSafe(counts[k]) for k in keys]
    return df.join(counts, cond, "inner").select(df["*"], counts[name])

