"""Target accuracy, stale prices and price outliers. All figures are made up for the tests."""

import datetime as dt
import random

from compare import same

from fundlens.operators.accuracy import target_accuracy
from fundlens.operators.price_quality import monthly_sketches, price_moves, price_outliers, quoted_prices, stale_prices
from fundlens.operators.valuation import holdings

D = dt.date(2021, 3, 1)
S = "US000001EQ00001"


def _day(n):
    return D + dt.timedelta(n)


def _security(sid, currency=13, adr=None, underlying=None):
    return (sid, sid[:8], None, None, None, None, None, currency, adr, underlying)


def _price(sid, day, price, source=9, kind=6):
    return (sid, day, source, kind, price, dt.datetime(2022, 1, 1))


def test_targets_are_judged_within_their_year_and_by_their_analyst(tables):
    receipt, bare = "MX000002EQ00001", "US000003EQ00001"
    prices = [_price(S, _day(n), p) for n, p in [(0, 100.0), (5, 90.0), (10, 120.0), (364, 130.0), (366, 200.0), (400, 100.0)]]
    prices += [_price(receipt, _day(0), 10.0), _price(receipt, _day(3), 8.0)]
    t = tables(
        securities=[_security(S), _security(receipt, 13, 4.0, 7), _security(bare)],
        fx_rates=[(14, _day(-1), 2.0), (14, _day(0), 0.0)], prices=prices,
        targets=[(1, S, 1, 120.0, _day(0)), (2, S, 1, 150.0, _day(0)), (3, S, -1, 90.0, _day(1)), (4, S, 1, 900.0, _day(300)),
                 (5, receipt, 1, 16.0, _day(1)), (6, bare, 1, 5.0, _day(1)), (7, "unknown", 1, 5.0, _day(1)), (8, S, 0, None, _day(1)),
                 (9, S, 1, 1.0, _day(-9))],
        coverage=[(1, "US000001", 11, _day(-5)), (2, "US000001", 12, _day(1)), (3, "US000001", 13, _day(1)), (4, "MX000002", 12, _day(2))],
    )
    got = {r.row_id: tuple(r)[3:] for r in target_accuracy(t).collect()}
    assert got == {
        1: (120.0, 100.0, True, _day(10), 11, 0.5),
        2: (150.0, 100.0, False, None, 11, 0.5),
        3: (90.0, 100.0, True, _day(5), 13, 1.0),
        4: (900.0, 120.0, None, None, 13, 1.0),
        5: (8.0, 10.0, True, _day(3), None, None),
        6: (5.0, None, None, None, None, None),
        9: (1.0, None, None, None, None, None),
    }
    assert target_accuracy(tables(prices=prices[:1])).collect() == []


def test_runs_of_missing_and_unmoved_prices(tables):
    days = [_day(n) for n in (0, 1, 2, 3, 4, 7, 8, 9)]  # a weekend lies between
    prices = {0: 10.0, 2: 10.0, 3: 10.0, 4: 11.0, 8: 0.0}
    positions = [(f, S, d, 4, 5.0) for f in (1, 2) for d in days if d != _day(3)] + [(1, S, _day(0), 4, 5.0)]
    positions += [(3, "US000009EQ00001", _day(3), 4, 1.0), (3, "US999999CA00001", _day(3), 4, 1.0)]
    t = tables(
        securities=[_security(S)], positions=positions, fx_rates=[(1, _day(n), 1.0) for n in range(10)],
        prices=[_price(S, _day(n), p) for n, p in prices.items()],
    )
    got = sorted(tuple(r) for r in stale_prices(t).collect())
    expected = [
        (S, "missing", _day(1), _day(1), 1, 100.0), (S, "missing", _day(7), _day(7), 1, 110.0),
        (S, "missing", _day(9), _day(9), 1, 110.0), (S, "unchanged", _day(2), _day(2), 1, 100.0),
        ("US000009EQ00001", "missing", _day(3), _day(3), 1, None),
    ]
    assert len(got) == len(expected) and all(map(same, got, sorted(expected)))


def test_outliers_keep_to_the_allowed_ranks(tables, spark):
    rng, rows = random.Random(1), []
    for i in range(60):
        price = 100.0
        for n in range(400):
            price *= 1 + rng.gauss(0, 0.01 * (1 + i % 3))
            if rng.random() < 0.9:
                rows.append(_price(f"US0000{i:02}EQ00001", _day(n), price if rng.random() < 0.99 else None))
    rows += [_price(S, _day(n), 5.0, 1, 7) for n in range(400)]
    t = tables(prices=rows)
    month, middle, after = dt.date(2022, 3, 1), dt.date(2021, 9, 1), dt.date(2022, 4, 1)
    # The history is built in two steps; the second goes on from the last prices of the first.
    first = monthly_sketches(price_moves(quoted_prices(t, None, middle)))
    second = monthly_sketches(price_moves(quoted_prices(t, middle, month), first))
    history = first.union(second)
    found = price_outliers(price_moves(quoted_prices(t, month, after), history), history).collect()

    moves, last = {}, {}
    for sid, day, source, kind, price, _ in rows:
        if price and kind != 7:
            if sid in last:
                moves.setdefault(day >= month, []).append((sid, day, price / last[sid] - 1))
            last[sid] = price
    for scope in ("source", "security"):
        limits = {r.security_id if scope == "security" else None: (r.low, r.high) for r in found if r.scope == scope}
        assert limits
        for owner, (low, high) in limits.items():
            past = [m for sid, _, m in moves[False] if owner in (None, sid)]
            error = 0.001 * len(past) + 1
            for limit, share in ((low, 0.005), (high, 0.995)):
                assert any(abs(m - limit) < 1e-12 for m in past)
                assert sum(m < limit - 1e-12 for m in past) <= share * len(past) + error
                assert sum(m <= limit + 1e-12 for m in past) >= share * len(past) - error
            outside = {(sid, day) for sid, day, m in moves[True] if day < after and owner in (None, sid) and not low <= m <= high}
            assert outside == {(r.security_id, r.date) for r in found if r.scope == scope and owner in (None, r.security_id)}


def test_parts_of_a_whole_history_are_never_merged(tables, capsys):
    t = tables(positions=[(1, S, _day(0), 4, 5.0)])
    holdings(t).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
