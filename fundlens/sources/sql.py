"""Ad-hoc SQL over the security master's tables.

The tables are registered as temporary views under their own names, and the
query text runs through ``spark.sql`` with named parameters, so values are
bound rather than pasted into the text. A failing query raises; it never
turns into an empty result that would look like "nothing found".
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fundlens.sources.tables import SCHEMAS, Tables


def register_views(t: Tables, names: Iterable[str] | None = None) -> list[str]:
    """Register the tables present under the root as temporary views; returns their names."""
    registered = []
    for name in names if names is not None else SCHEMAS:
        if t.has(name):
            t.read(name).createOrReplaceTempView(name)
            registered.append(name)
    return registered


def sql_query(spark: SparkSession, root: str, text: str,
              args: Mapping[str, object] | None = None) -> DataFrame:
    """Run a SELECT over the tables under ``root``; ``:name`` markers are bound from ``args``."""
    register_views(Tables(spark, root))
    return spark.sql(text, args=dict(args) if args else None)
