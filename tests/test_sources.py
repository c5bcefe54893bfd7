"""Readers and writers: CSV with day-first dates, JSON document exports, SQL over the tables,
appends and exception exports, each checked by an exact round trip."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fundlens.sources import files, sinks
from fundlens.sources.sql import sql_query


def _folder():
    return tempfile.mkdtemp(prefix="fundlens-src-")


def test_csv_day_first_dates_and_bad_values(spark):
    path = os.path.join(_folder(), "log.csv")
    with open(path, "w") as f:
        f.write("security_id,date\nMX000001EQ00001,31/12/2021\nMX000002FI00003,01/02/2022\n"
                "MX000003EQ00001,not a date\n")
    rows = sorted(files.read_security_log(spark, path).collect())
    assert rows[0].date == dt.date(2021, 12, 31)
    assert rows[1].date == dt.date(2022, 2, 1)
    assert rows[2].date is None


def test_volume_file_header_is_renamed(spark):
    path = os.path.join(_folder(), "vol.csv")
    with open(path, "w") as f:
        f.write("security_id,date,Traded Value USD\nMX000001EQ00001,03/01/2022,1500.5\n")
    row = files.read_volume_file(spark, path, "Traded Value USD").collect()[0]
    assert (row.security_id, row.date, row.volume_usd) == ("MX000001EQ00001", dt.date(2022, 1, 3), 1500.5)


def test_document_export_round_trip(spark):
    path = os.path.join(_folder(), "estimates.json")
    # Made-up research documents, including an empty list and a null value.
    docs = [
        {"estimate_id": "e1", "issuer_id": "MX000001", "account_id": 39, "current": 1,
         "forecast_date": "2022-06-30", "estimates": [{"period": "2022", "value": " 12.5 "},
                                                      {"period": "2023", "value": None}]},
        {"estimate_id": "e2", "issuer_id": "MX000002", "account_id": 43, "current": 0,
         "forecast_date": "2022-06-29", "estimates": []},
    ]
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(d) for d in docs))
    rows = {r.estimate_id: r for r in files.read_estimates(spark, path).collect()}
    assert rows["e1"].forecast_date == dt.date(2022, 6, 30)
    assert [e.value for e in rows["e1"].estimates] == [" 12.5 ", None]
    assert rows["e2"].estimates == []


def test_sql_over_the_tables_binds_parameters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = sql_query(spark, root, "SELECT count(*) AS n FROM positions WHERE fund_id = :fund",
                    {"fund": 3}).first().n
    want = spark.read.parquet(os.path.join(root, "positions.parquet")).where("fund_id = 3").count()
    assert got == want


def test_append_and_exception_export_round_trip(spark):
    out = _folder()
    df = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "check string, v int")
    assert sinks.append(df, os.path.join(out, "t")) == 3
    assert sinks.append(df, os.path.join(out, "t")) == 3
    assert spark.read.parquet(os.path.join(out, "t")).count() == 6
    sinks.export_exceptions(df, os.path.join(out, "x"), fmt="csv")
    back = spark.read.option("header", True).csv(os.path.join(out, "x"))
    assert sorted((r.check, int(r.v)) for r in back.collect()) == [("a", 1), ("b", 2), ("b", 3)]
    assert {p for p in os.listdir(os.path.join(out, "x")) if p.startswith("check=")} == {
        "check=a", "check=b"}


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"), "x"), (1.0, "y")], "p double, s string")
    assert sorted(r.p for r in files.nan_to_null(df).collect() if r.p is not None) == [1.0]
    assert files.nan_to_null(df).where(F.col("p").isNull()).count() == 1


def test_command_line_writes_a_job_result(spark, data_dir):
    from fundlens.__main__ import main, resolve

    out = os.path.join(_folder(), "funds")
    main(["master.fund_directory", os.path.join(data_dir, "sf0.001"), out, "--format", "json"])
    assert spark.read.json(out).count() == 24
    with pytest.raises(SystemExit):
        resolve("os.system")


def test_vendor_vector_csv_round_trip(spark, data_dir):
    quotes = spark.read.parquet(os.path.join(data_dir, "sf0.001", "vendor_quotes.parquet"))
    out = os.path.join(_folder(), "vector")
    (quotes.write.option("header", True).option("dateFormat", files.DAY_FIRST)
     .csv(out))
    back = files.read_vendor_vector(spark, out)
    cols = quotes.columns
    assert back.columns == cols
    assert back.exceptAll(quotes.select(*cols)).count() == 0
    assert quotes.select(*cols).exceptAll(back).count() == 0
