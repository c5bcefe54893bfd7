"""Incremental load of vendor price files as they arrive in a folder.

Structured Streaming lists the new files of the incoming folder and hands
each micro-batch to the same change detection as the batch load: newest file
per quote key, type codes turned into price rows, and an anti-join on the
stored price key (``security_id, date, source_id, price_type_id``), which
includes every row appended by earlier batches. A batch that is run again
after a failure therefore appends nothing twice, and a resent file adds only
keys that are not stored yet.

The stream's own progress is kept in ``checkpoint`` (by default a folder
beside the appended rows), so a restarted job resumes at the first file it
has not loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens import config
from fundlens.operators import changes
from fundlens.session import materialize
from fundlens.sources.sinks import append, append_rejects
from fundlens.sources.tables import SCHEMAS, Tables


class _Incoming:
    """The stored tables, with ``vendor_quotes`` replaced by one micro-batch."""

    def __init__(self, t: Tables, quotes: DataFrame):
        self._t = t
        self.vendor_quotes = quotes

    def __getattr__(self, name):
        return getattr(self._t, name)


def load_vendor_batch(spark: SparkSession, root: str, delta_root: str, quotes: DataFrame,
                      source_id: int = config.SOURCE_VENDOR) -> int:
    """Append the price rows of ``quotes`` whose key is not stored; returns the count.

    Rejected quotes (unknown local id or type code, missing or non-positive
    price) are appended to ``<delta_root>/vendor_rejects`` with their reason.
    """
    t = Tables(spark, root, delta_root)
    batch = _Incoming(t, materialize(quotes))
    # Stored prices are compared over the quoted dates only.
    first, last = batch.vendor_quotes.agg(F.min("date"), F.max("date")).first()
    rows = materialize(changes.missing_prices(batch, first, last, source_id))
    written = append(
        rows.select(*changes.PRICE_KEY, "price",
                    F.current_timestamp().cast("timestamp_ntz").alias("loaded_at")),
        t.delta_path("prices"),
    )
    append_rejects(changes.vendor_rejects(batch), f"{t.delta_root}/vendor_rejects")
    return written


def vendor_price_stream(
    spark: SparkSession,
    root: str,
    incoming: str,
    delta_root: str,
    checkpoint: str | None = None,
    source_id: int = config.SOURCE_VENDOR,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start loading the Parquet vendor files that arrive under ``incoming``.

    With ``available_now`` the query loads every file present and stops;
    otherwise it polls every ``processing_time`` (for example ``"10 minutes"``).
    """
    quotes = spark.readStream.schema(SCHEMAS["vendor_quotes"]).parquet(incoming)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_vendor_batch(spark, root, delta_root, batch, source_id)

    writer = (
        quotes.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint or f"{delta_root.rstrip('/')}/_vendor_stream")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
