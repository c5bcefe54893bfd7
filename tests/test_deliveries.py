"""Delivered records as inputs of the jobs. All records are made up for the tests."""

import datetime as dt

import pytest

from fundlens.sources import deliveries
from fundlens.sources.tables import SCHEMAS

D1, D2 = dt.date(2022, 3, 31), dt.date(2022, 6, 30)


@pytest.fixture
def delivered(spark):
    def build(*rows):
        columns = ["subject_id", "kind", "date", "file_date", "score", "old_grade", "new_grade", "volume_usd", "data"]
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS["deliveries"])

    return build


def test_only_the_newest_upload_file_counts(delivered):
    upload = {"kind": "gscore_upload", "subject_id": "US000001", "date": D1}
    rows = delivered(
        {**upload, "file_date": D1, "score": 50.0},
        {**upload, "file_date": D2, "score": 60.0}, {**upload, "file_date": D2, "score": 60.0},
        {"kind": "esg_form", "subject_id": "US000001", "date": D2, "file_date": dt.date(2022, 7, 9), "score": 1.0},
    )
    assert [tuple(r) for r in deliveries.gscore_upload(rows).collect()] == [("US000001", 60.0, D1)]


def test_migrations_have_letters_and_keep_unrated_sides(delivered):
    rows = delivered(
        {"kind": "rating_migration", "subject_id": "A", "date": D1, "file_date": D1, "old_grade": 1.0, "new_grade": 22.0},
        {"kind": "rating_migration", "subject_id": "B", "date": D1, "file_date": D1, "new_grade": 1.0},
    )
    got = {r.security_id: (r.rating_old, r.rating_new, r.grade_old) for r in deliveries.rating_migrations(rows).collect()}
    assert got == {"A": ("AAA", "D", 1), "B": (None, "AAA", None)}


def test_each_input_has_its_declared_columns(delivered):
    for name, split in deliveries.INPUTS.items():
        frame = split(delivered())
        assert frame.collect() == []
        declared = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        assert frame.columns == declared, name
