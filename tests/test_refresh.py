"""Refreshing a stored valuation. All holdings and prices are made up for the tests."""

import datetime as dt
import os

from compare import differences

from fundlens.operators.valuation import market_value
from fundlens.plans.refresh import (
    TablesKnownAt,
    held_securities,
    input_digests,
    refresh_valuation,
    stored_valuation,
)
from fundlens.sources.tables import Tables

DAYS = [dt.date(2022, 6, d) for d in (1, 2, 3, 6)]
A, B = "US000001EQ00001", "MX000002EQ00001"


def _tables(tables, prices, positions=None, rate=20.0, days=DAYS):
    evening = dt.datetime(2022, 6, 1, 20)
    return tables(
        funds=[(1, "One", "F1", "P"), (2, "Two", "F2", "P")],
        securities=[(s, s[:8], None, None, None, None, None, c, None, None) for s, c in ((A, 13), (B, 7))],
        positions=positions or [(f, s, d, 4, 10.0 * f) for f in (1, 2) for s in (A, B) for d in days],
        fx_rates=[(14, d, rate if d == DAYS[1] else 20.0) for d in DAYS],
        prices=[(s, d, 9, 6, p, loaded or evening) for (s, d), (p, loaded) in prices.items()],
    )


def _files(out):
    return {os.path.join(folder, f) for folder, _, files in os.walk(out) for f in files if f.endswith(".parquet")}


def test_only_affected_dates_are_written(spark, tables, tmp_path):
    out = str(tmp_path / "valuation")
    late = dt.datetime(2022, 6, 7)
    prices = {(s, d): (5.0, None) for s in (A, B) for d in DAYS}
    prices[B, DAYS[2]] = (6.0, late)
    prices["US000009EQ00001", DAYS[0]] = (1.0, late)  # not held
    prices[A, DAYS[3]] = (None, late)  # tells nothing
    t = _tables(tables, prices)

    def holds(t):
        return differences(stored_valuation(spark, out).collect(), market_value(t, DAYS[0], DAYS[-1]).collect()) == []

    known = TablesKnownAt(t, dt.datetime(2022, 6, 6))
    assert refresh_valuation(spark, known, out, DAYS[0], DAYS[-1]) == DAYS and holds(known)
    before = _files(out)
    assert refresh_valuation(spark, t, out, DAYS[0], DAYS[-1]) == [DAYS[2]] and holds(t)
    untouched = {f for f in before if f"date={DAYS[2]}" not in f}
    assert untouched < _files(out)
    before = _files(out)
    assert refresh_valuation(spark, t, out, DAYS[0], DAYS[-1]) == [] and _files(out) == before

    changed = _tables(tables, prices, rate=25.0)
    assert refresh_valuation(spark, changed, out, DAYS[0], DAYS[-1]) == [DAYS[1]] and holds(changed)
    fewer = _tables(tables, prices, rate=25.0, days=DAYS[1:])
    assert refresh_valuation(spark, fewer, out, DAYS[0], DAYS[-1]) == [] and holds(fewer)
    more = _tables(tables, prices, rate=25.0)
    assert refresh_valuation(spark, more, out, DAYS[0], DAYS[-1]) == [DAYS[0]] and holds(more)


def _odd_tables(tables):
    """Repeated rows, missing values, prices that nobody holds, and a day with rates only."""
    first, second, third = DAYS[:3]
    loaded = dt.datetime(2022, 6, 1, 20)
    return tables(
        positions=[
            (1, A, first, 4, 10.0), (1, A, first, 4, 10.0), (1, A, first, 4, 11.0), (2, A, first, 4, 10.0),
            (1, A, first, 2, 7.0), (1, B, second, 4, None), (1, B, second, 4, None), (2, B, second, 4, 0.0),
            (2, B, second, 4, -0.0), (1, None, second, 4, 3.0), (None, B, second, 4, 3.0), (1, A, None, 4, 3.0),
        ],
        prices=[
            (A, first, 9, 6, 5.0, loaded), (A, first, 9, 6, 5.0, loaded), (B, first, 9, 6, 5.0, loaded),
            (B, second, 9, 6, None, loaded), (None, second, 9, 6, 5.0, loaded), (A, third, 9, 6, 5.0, loaded),
        ],
        fx_rates=[(14, first, 20.0), (14, first, 20.0), (14, second, None), (None, second, 1.0), (14, third, 20.0)],
    )


def test_digests_stay_comparable_with_stored_ones(tables):
    got = {r.date: r.digest for r in input_digests(_odd_tables(tables), DAYS[0], DAYS[-1]).collect()}
    assert got == {DAYS[0]: "17089879993291505426", DAYS[1]: "-250461427074498258"}
    assert input_digests(tables(), DAYS[0], DAYS[-1]).collect() == []


def test_later_digests_do_not_read_the_positions_again(tables, spark, tmp_path, capsys):
    given = _odd_tables(tables)
    for name in ("positions", "prices", "fx_rates"):
        getattr(given, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    t = Tables(spark, str(tmp_path))
    held = held_securities(t, DAYS[0], DAYS[-1])
    assert held.count() == 3  # a security and day each, one of them without an id
    digests = input_digests(t, DAYS[0], DAYS[-1], held)
    capsys.readouterr()
    digests.explain("formatted")
    plan = capsys.readouterr().out
    assert "prices.parquet" in plan and "positions.parquet" not in plan
    assert sorted(digests.collect()) == sorted(input_digests(given, DAYS[0], DAYS[-1]).collect())
