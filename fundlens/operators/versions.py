"""What the vendor's prices were known to be on any day, corrections included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import as_date
from fundlens.operators.changes import price_rows, quotes_in_range

KEY = ["security_id", "date", "price_type_id"]


def price_versions(t, start=None, end=None) -> DataFrame:
    """Every vendor price with the days on which it was the known one.

    A file replaces what earlier files said about a quote (local id, date and type code),
    also by leaving the price empty. Several quotes can give the same security, date and
    price type; the largest price known at the time counts. ``known_from`` is the date of
    the file that brought the price, ``known_to`` the day before another one replaced or
    emptied it, null if it still holds. A file that repeats a price changes nothing.
    """
    quotes = quotes_in_range(t, start, end).withColumnsRenamed({"dirty_price": "dirty", "clean_price": "clean"})
    # Every step below needs the rows of a key together, so they are shuffled once, by that key.
    rows = price_rows(t, quotes).dropna(subset=KEY).repartition(*KEY)
    # The largest of several prices in one file comes last, replaces the others at once and stays.
    following = Window.partitionBy(*KEY, "local_id", "type_code").orderBy("file_date", "price")
    sent = rows.withColumn("replaced", F.lead("file_date").over(following))
    sent = sent.where("replaced is null or file_date < replaced")
    # A key has one date for each file that quotes it, so its list of files is short.
    files = F.collect_set("file_date").over(Window.partitionBy(*KEY))

    def holds(day):
        return (F.col("file_date") <= day) & (F.col("replaced").isNull() | (day < F.col("replaced")))

    known = (
        sent.withColumn("files", files).withColumn("known_from", F.explode(F.filter("files", holds)))
        .groupBy(*KEY, "known_from").agg(F.max("price").alias("price"))
    )
    in_turn = Window.partitionBy(*KEY).orderBy("known_from")
    earlier = F.lag("price").over(in_turn)
    changed = known.withColumn("same", earlier.eqNullSafe(F.col("price")) & (F.row_number().over(in_turn) > 1))
    return (
        changed.where("not same")
        .withColumn("known_to", F.date_sub(F.lead("known_from").over(in_turn), 1))
        .where("price is not null")
        .select(*KEY, "price", "known_from", "known_to")
    )


def prices_known_on(versions: DataFrame, day, quote_date=None) -> DataFrame:
    """The prices that were known on ``day``, of all quote dates or of one."""
    known = (F.col("known_from") <= as_date(day)) & (F.col("known_to").isNull() | (F.col("known_to") >= as_date(day)))
    if quote_date is not None:
        known = known & (F.col("date") == as_date(quote_date))
    return versions.where(known).select(*KEY, "price")
