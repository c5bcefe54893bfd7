"""Loads append their change set once: a second run over the same inputs adds nothing."""

import os
import tempfile

import pytest

from fundlens.plans import loads


def _count(spark, path):
    try:
        return spark.read.parquet(path).count()
    except Exception:  # nothing appended yet
        return 0


@pytest.mark.parametrize(
    "job, table",
    [
        (loads.target_price_load, "targets"),
        (loads.internal_rating_load, "ratings"),
        (loads.rating_load, "ratings"),
        (loads.vendor_price_load, "prices"),
    ],
    ids=lambda x: getattr(x, "__name__", x),
)
def test_second_run_appends_nothing(spark, data_dir, job, table):
    root = os.path.join(data_dir, "sf0.01")
    delta = tempfile.mkdtemp(prefix="fundlens-delta-")
    first = job(spark, root, delta_root=delta).count()
    appended = _count(spark, os.path.join(delta, table))
    assert appended > 0 and first > 0
    job(spark, root, delta_root=delta).collect()
    assert _count(spark, os.path.join(delta, table)) == appended


def test_target_dry_run_writes_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    delta = tempfile.mkdtemp(prefix="fundlens-delta-")
    rows = loads.target_price_load(spark, root, delta_root=delta, dry_run=True).count()
    assert rows > 0
    assert _count(spark, os.path.join(delta, "targets")) == 0


def test_appended_row_ids_are_new_and_unique(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    delta = tempfile.mkdtemp(prefix="fundlens-delta-")
    loads.target_price_load(spark, root, delta_root=delta).collect()
    stored = spark.read.parquet(os.path.join(root, "targets.parquet"))
    added = spark.read.parquet(os.path.join(delta, "targets"))
    top = stored.agg({"row_id": "max"}).first()[0]
    ids = [r.row_id for r in added.select("row_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > top


def test_gscore_loads_from_frames(spark, data_dir, tables):
    import datetime as dt

    root = os.path.join(data_dir, "sf0.001")
    issuers = spark.read.parquet(os.path.join(root, "issuers.parquet")).select("issuer_id").limit(3)
    ids = [r.issuer_id for r in issuers.collect()]
    # Made-up forms: one empty, two scored on the same day (the higher wins).
    forms = spark.createDataFrame(
        [(ids[0], dt.date(2030, 1, 1), 40.0, ["x"]), (ids[0], dt.date(2030, 1, 1), 60.0, ["y"]),
         (ids[1], dt.date(2030, 1, 1), 90.0, [])],
        "issuer_id string, date date, original_score double, data array<string>",
    )
    delta = tempfile.mkdtemp(prefix="fundlens-delta-")
    out = loads.gscore_feed_load(spark, root, esg_forms=forms, delta_root=delta).collect()
    got = {r.issuer_id: r.g_score for r in out}
    assert got.get(ids[0]) == pytest.approx(0.6)
    assert ids[1] not in got
    again = loads.gscore_feed_load(spark, root, esg_forms=forms, delta_root=delta).count()
    assert again == 0


def test_pending_targets_see_appended_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    delta = tempfile.mkdtemp(prefix="fundlens-delta-")
    before = loads.check_pending_targets(spark, root, delta_root=delta).first()
    assert before.pending > 0 and not before.passed
    loads.target_price_load(spark, root, delta_root=delta).collect()
    after = loads.check_pending_targets(spark, root, delta_root=delta).first()
    # Loaded changes stop being pending; a new target without a recommendation stays
    # pending, because stored targets without one are not part of the target history.
    assert after.pending <= before.pending
    assert spark.read.parquet(os.path.join(delta, "targets")).count() > 0
    base_only = loads.check_pending_targets(spark, root).first()
    assert base_only.pending == before.pending


def test_pending_targets_clear_after_the_load(spark):
    import datetime as dt

    from fundlens.sources.tables import SCHEMAS

    day = dt.date(2022, 6, 30)
    # A made-up master: one equity whose feed target moved from 100 to 120 with a buy.
    rows = {
        "issuers": [("US000001", "Name", "AL", None, None, None)],
        "securities": [("US000001EQ00001", "US000001", None, None, None, None, None, 13, None, None)],
        "funds": [(1, "Fund", "A1", "P")],
        "positions": [(1, "US000001EQ00001", day, 4, 10.0)],
        "targets": [(7, "US000001EQ00001", 0, 100.0, dt.date(2022, 1, 3))],
        "estimates": [("e1", "US000001", 39, 1, day, [("2023", "120")]),
                      ("e2", "US000001", 43, 1, day, [("2023", "BUY")])],
    }
    root = tempfile.mkdtemp(prefix="fundlens-master-")
    for name, schema in SCHEMAS.items():
        if name in rows or name in ("prices", "fx_rates", "transactions", "vendor_quotes",
                                    "ratings", "gscores"):
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(
                os.path.join(root, f"{name}.parquet"))
    delta = tempfile.mkdtemp(prefix="fundlens-delta-")
    before = loads.check_pending_targets(spark, root, delta_root=delta).first()
    assert (before.pending, before.passed) == (1, False)
    loaded = loads.target_price_load(spark, root, delta_root=delta).collect()
    assert [(r.security_id, r.change_type, r.recommendation_id) for r in loaded] == [
        ("US000001EQ00001", "changed", 1)]
    after = loads.check_pending_targets(spark, root, delta_root=delta).first()
    assert (after.pending, after.loaded_today, after.passed) == (0, 1, True)
