"""Small cases with results worked out by hand, on made-up rows."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from fundlens.functions.ranks import add_ranks
from fundlens.operators import changes, checks, master, reports
from fundlens.plans import loads
from fundlens.plans.context import review

D1, D2 = dt.date(2022, 6, 1), dt.date(2022, 6, 2)


def _security(sid, local=None, ccy=13):
    return (sid, sid[:8], "TCK", None, local, None, None, ccy, None, None)


def _issuer(iid, name="Name"):
    return (iid, name, "AL", None, None, None)


def test_one_local_id_under_two_codes_gives_one_price_per_key(tables):
    t = tables(
        securities=[_security("MX000001FI00001", "M_BOND_1")],
        vendor_quotes=[("M_BOND_1", D1, "IQ", 101.0, 100.0, D1), ("M_BOND_1", D1, "94", 103.0, 99.0, D1)],
    )
    rows = {r.price_type_id: r.price for r in changes.missing_prices(t).collect()}
    assert changes.missing_prices(t).count() == 2
    assert rows == {1: 100.0, 2: 103.0}


def test_a_volume_sent_twice_counts_once(spark, tables):
    equity = spark.createDataFrame([("A", D1, 5.0), ("A", D1, 7.0)], "security_id string, date date, volume_usd double")
    got = changes.missing_volumes(tables(), equity, equity.limit(0)).collect()
    assert [(r.security_id, r.price) for r in got] == [("A", 7.0)]


def test_ranks_do_not_depend_on_shuffle_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        n = 1_000_000
        values = spark.range(n).select((F.xxhash64("id") / 3).alias("x"))
        ranks = add_ranks(values, "x", min_rank="r").agg(F.countDistinct("r"), F.min("r"), F.max("r")).first()
        distinct = values.distinct().count()
        assert ranks[0] == distinct and ranks[1] == 1 and ranks[2] <= n
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_accounts_without_value_come_last(tables):
    t = tables(
        funds=[(1, "One", "A1", "P"), (2, "Two", "A2", "P"), (3, "Three", "A3", "P")],
        securities=[_security("US000001EQ00001"), _security("US000001EQ00002")],
        positions=[(1, "US000001EQ00001", D1, 4, 10.0), (2, "US000001EQ00001", D1, 4, 30.0),
                   (3, "US000001EQ00002", D1, 4, 5.0)],
        prices=[("US000001EQ00001", D1, 9, 6, 2.0, None)],
        fx_rates=[(14, D1, 20.0)],
    )
    got = [(r.account, r.fund_aum, r.rank) for r in checks.aum_summary(t, D1).collect()]
    assert got == [("A2", 60.0, 1), ("A1", 20.0, 2), ("A3", None, 3)]


def test_unrated_stored_target_is_the_newest_for_the_price_load(tables):
    t = tables(
        issuers=[_issuer("US000001")],
        securities=[_security("US000001EQ00001")],
        targets=[(1, "US000001EQ00001", 1, 50.0, D1), (2, "US000001EQ00001", None, 60.0, D2)],
        estimates=[("e1", "US000001", 39, 1, D2, [("p", "60")]), ("e2", "US000001", 43, 1, D2, [("p", "BUY")])],
    )
    assert changes.target_changes(t, rated_only=False).count() == 0
    assert [r.old_target_price for r in changes.target_changes(t).collect()] == [50.0]


def test_a_null_stored_score_is_no_score(spark, tables):
    t = tables(issuers=[_issuer("US000001")], gscores=[(1, "US000001", None, D2)])
    forms = spark.createDataFrame(
        [("US000001", D1, 80.0, ["x"])], "issuer_id string, date date, original_score double, data array<string>"
    )
    assert [r.g_score for r in changes.gscore_feed_changes(t, forms).collect()] == [0.8]


@pytest.fixture
def folder(data_dir, tmp_path):
    """A copy of the smallest tables that a test may add files to."""
    source, target = os.path.join(data_dir, "sf0.001"), str(tmp_path / "tables")
    shutil.copytree(source, target, ignore=shutil.ignore_patterns("documents*", "pages*", "lineitem*", "events*"))
    # The copied positions become a folder, to which days can be appended.
    file = f"{target}/positions.parquet"
    os.chmod(target, 0o755)
    os.rename(file, f"{target}/base")
    os.mkdir(file)
    os.rename(f"{target}/base", f"{file}/base.parquet")
    return target


def test_default_dates_follow_a_newly_loaded_day(spark, folder):
    before = review(spark, folder).end
    later = before + dt.timedelta(days=1)
    row = spark.read.parquet(f"{folder}/positions.parquet").where("source_id = 4").limit(1)
    row = row.withColumn("date", F.lit(later)).toPandas()
    spark.createDataFrame(row, "fund_id int, security_id string, date date, source_id int, position double").write.mode(
        "append"
    ).parquet(f"{folder}/positions.parquet")
    assert review(spark, folder).end == later


def test_rerunning_the_vendor_load_adds_no_rejects(spark, data_dir, tmp_path):
    root, delta = os.path.join(data_dir, "sf0.001"), str(tmp_path / "delta")
    loads.vendor_price_load(spark, root, delta_root=delta)
    first = spark.read.parquet(f"{delta}/vendor_rejects").count()
    assert loads.vendor_price_load(spark, root, delta_root=delta).count() == 0
    assert spark.read.parquet(f"{delta}/vendor_rejects").count() == first > 0


def test_analyst_views(tables):
    t = tables(
        issuers=[_issuer("US000001", "One"), _issuer("US000002", "Two"), _issuer("US000003", "Three")],
        securities=[_security(f"US00000{i}EQ00001") for i in (1, 2, 3)],
        analysts=[(1, "María Peña", None, None), (2, "MARTIN ", D2, None)],
        coverage=[(1, "US000001", 1, D1), (2, "US000002", 1, D1), (3, "US000002", 2, D2)],
    )
    lines = t.issuers.select("issuer_id")
    names = {r.issuer_id: r.analyst_name for r in reports.with_analyst(lines, t.coverage, t.analysts).collect()}
    # The second issuer's newest analyst has left; the third has none.
    assert names == {"US000001": "María Peña", "US000002": None, "US000003": None}
    found = master.security_search_analyst(t, ["mar", "ÑA"], t.coverage, t.analysts).collect()
    assert [(r.issuer_id, r.analyst_name) for r in found][0] == ("US000002", "MARTIN ")
    assert len(found) == 3
    assert master.security_search_analyst(t, [], t.coverage, t.analysts).count() == 0
