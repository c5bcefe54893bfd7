"""Realised gains against a queue of lots. All trades are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from compare import same

from fundlens.operators.gains import realised_gains

DAY = dt.date(2022, 1, 3)


def _by_queue(trades):
    """Sell from the front of each security's queue of lots."""
    lots, out = defaultdict(list), {}
    rows = sorted(set(trades), key=lambda r: (r[3], r[4], r[0]))
    for trade_id, fund, security, _, kind, quantity, amount in rows:
        queue = lots[fund, security]
        if quantity <= 0 or kind not in (1, 2):
            continue
        if kind == 1:
            queue.append([quantity, quantity, amount])
            continue
        left, cost = quantity, 0.0
        while left > 0 and queue:
            units = min(left, queue[0][0])
            paid = queue[0][2]
            cost = None if cost is None or paid is None else cost + paid * units / queue[0][1]
            left -= units
            queue[0][0] -= units
            if queue[0][0] == 0:
                queue.pop(0)
        matched = quantity - left
        proceeds = amount * matched / quantity if matched and amount is not None else None
        cost = cost if matched else None
        gain = proceeds - cost if proceeds is not None and cost is not None else None
        out[trade_id] = (quantity, matched, proceeds, cost, gain)
    return out


def _gains(t, **options):
    return {r.trade_id: tuple(r)[4:] for r in realised_gains(t, **options).collect()}


def test_oldest_units_are_sold_first(tables):
    trades = [
        (1, 1, "A", DAY, 2, 5.0, 50.0),  # held before the records begin
        (2, 1, "A", DAY + dt.timedelta(1), 1, 10.0, 100.0),
        (3, 1, "A", DAY + dt.timedelta(2), 1, 10.0, 200.0),
        (4, 1, "A", DAY + dt.timedelta(3), 2, 15.0, 450.0),
        (5, 1, "A", DAY + dt.timedelta(4), 2, 10.0, 400.0),
        (6, 1, "A", DAY + dt.timedelta(4), 1, 2.0, 10.0),  # bought before the sale of that day
    ]
    got = _gains(tables(transactions=[*trades, trades[1]]))
    assert got == {
        1: (5.0, 0.0, None, None, None),
        4: (15.0, 15.0, 450.0, 200.0, 250.0),
        5: (10.0, 7.0, 280.0, 110.0, 170.0),
    }
    assert set(_gains(tables(transactions=trades), end=DAY)) == {1}


@pytest.mark.parametrize("securities", [1, 9])
def test_gains_equal_a_queue_of_lots(tables, securities):
    """With one security, all its trades are spread over the tasks."""
    rng = random.Random(securities)
    trades = [
        (i, 1, f"S{rng.randrange(securities)}", DAY + dt.timedelta(rng.randrange(90)), rng.choice([1, 1, 2, 2, 3, 5]),
         float(rng.choice([0, 1, 2, 5, 40, 300])) / 4, None if rng.random() < 0.01 else rng.uniform(1, 900))
        for i in range(1500)
    ]
    got, expected = _gains(tables(transactions=trades + trades[:50])), _by_queue(trades)
    assert got.keys() == expected.keys()
    assert [k for k, row in got.items() if not same(row, expected[k])] == []


def test_no_trades_have_no_gains(tables):
    assert _gains(tables()) == {}
