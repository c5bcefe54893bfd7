"""The streaming vendor load appends the same price keys as the batch load, once."""

import os
import tempfile

from pyspark.sql import functions as F

from fundlens.operators import changes
from fundlens.sources.tables import Tables
from fundlens.streaming.vendor import vendor_price_stream

KEY = ["security_id", "date", "source_id", "price_type_id"]


def test_stream_of_files_matches_batch_keys(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    work = tempfile.mkdtemp(prefix="fundlens-stream-")
    incoming, delta = os.path.join(work, "incoming"), os.path.join(work, "delta")
    quotes = spark.read.parquet(os.path.join(root, "vendor_quotes.parquet"))
    days = sorted(r[0] for r in quotes.select("file_date").distinct().collect())
    # Two arrivals: the older files first, then the rest.
    half = days[len(days) // 2]
    quotes.where(F.col("file_date") < half).write.mode("append").parquet(incoming)
    first = vendor_price_stream(spark, root, incoming, delta)
    first.awaitTermination()
    quotes.where(F.col("file_date") >= half).write.mode("append").parquet(incoming)
    second = vendor_price_stream(spark, root, incoming, delta)
    second.awaitTermination()

    appended = spark.read.parquet(os.path.join(delta, "prices"))
    assert appended.select(*KEY).distinct().count() == appended.count()
    expected = changes.missing_prices(Tables(spark, root)).select(*KEY)
    got = appended.select(*KEY)
    assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0

    # A third run over the same files loads nothing.
    third = vendor_price_stream(spark, root, incoming, delta)
    third.awaitTermination()
    assert spark.read.parquet(os.path.join(delta, "prices")).count() == appended.count()
