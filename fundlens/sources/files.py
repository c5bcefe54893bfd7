"""Reading files and exports that feed the loads: CSV files, document-store
exports and database tables.

Every reader declares its schema, so nothing is inferred from the data and a
malformed value becomes null instead of changing a column's type. Files are
split by Spark across tasks like any other scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.sources.tables import SCHEMAS

# Day-first dates, as the desk's CSV files write them (31/12/2022).
DAY_FIRST = "dd/MM/yyyy"


def read_csv(spark: SparkSession, path: str, schema: str, date_format: str = DAY_FIRST,
             header: bool = True, sep: str = ",") -> DataFrame:
    """A CSV file or folder with a declared schema; dates parsed with ``date_format``."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("dateFormat", date_format)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_security_log(spark: SparkSession, path: str, date_format: str = DAY_FIRST) -> DataFrame:
    """The security load log: one line per security set up, with its day-first date."""
    return read_csv(spark, path, SCHEMAS["security_log"], date_format)


def read_gscore_upload(spark: SparkSession, path: str, date_format: str = DAY_FIRST) -> DataFrame:
    """A governance-score upload file (scores 0..100)."""
    return read_csv(spark, path, SCHEMAS["gscore_upload"], date_format)


def read_vendor_vector(spark: SparkSession, path: str, date_format: str = DAY_FIRST) -> DataFrame:
    """The vendor's daily price vector: local id, quote date, type code, dirty and
    clean price, file date."""
    return read_csv(spark, path, SCHEMAS["vendor_quotes"], date_format)


def read_volume_file(spark: SparkSession, path: str, volume_column: str,
                     date_format: str = DAY_FIRST) -> DataFrame:
    """A traded-volume file whose volume column has its own header name,
    returned as ``security_id, date, volume_usd``."""
    schema = f"security_id string, date date, `{volume_column}` double"
    return read_csv(spark, path, schema, date_format).withColumnRenamed(volume_column, "volume_usd")


def read_documents(spark: SparkSession, path: str, schema: str,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """A document collection exported as JSON lines, read with a nested schema."""
    return spark.read.schema(schema).option("dateFormat", date_format).json(path)


def read_estimates(spark: SparkSession, path: str) -> DataFrame:
    """Research-feed estimate documents (nested ``estimates`` array)."""
    return read_documents(spark, path, SCHEMAS["estimates"])


def read_esg_forms(spark: SparkSession, path: str) -> DataFrame:
    """ESG form documents: issuer, form date, score 0..100 and the answered items."""
    return read_documents(spark, path, SCHEMAS["esg_forms"])


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int = 1,
              **options) -> DataFrame:
    """A database table read over JDBC.

    With ``partition_column`` (a numeric, date or timestamp column) and its
    bounds, Spark issues ``num_partitions`` range queries in parallel instead
    of one query through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    return reader.options(**options).load()


def nan_to_null(df: DataFrame) -> DataFrame:
    """``df`` with NaN in every double column turned into null, as the operators expect."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.simpleString() == "double":
            c = F.col(field.name)
            cols.append(F.when(~F.isnan(c), c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
