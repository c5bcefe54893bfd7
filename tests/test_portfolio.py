import datetime as dt

import pytest

from fundlens.operators import portfolio

PAST, END = dt.date(2022, 5, 31), dt.date(2022, 6, 30)


def _sec(security_id):
    return (security_id, security_id[:8], None, None, None, None, None, 13, None, None)


def _iss(issuer_id):
    return (issuer_id, f"Name {issuer_id}", None, None, None, None)


def _fx():
    return [(14, PAST, 20.0), (14, END, 20.0)]


def test_overlap_status_and_peer_weights(tables):
    new, bought, out, kept, peer_only = (f"US00000{i}EQ00001" for i in range(1, 6))
    ids = [new, bought, out, kept, peer_only]
    positions = [
        (1, new, END, 4, 10.0),
        (1, bought, END, 4, 10.0),
        (1, out, PAST, 4, 10.0),
        (1, kept, PAST, 4, 10.0), (1, kept, END, 4, 10.0),
        (2, kept, END, 4, 30.0), (2, peer_only, END, 4, 10.0),
    ]
    prices = [(s, d, 9, 6, 1.0, None) for s in ids for d in (PAST, END)]
    t = tables(
        funds=[(1, "Main", "M1", "MAIN"), (2, "Peer", "P1", "PEER")],
        securities=[_sec(s) for s in ids], issuers=[_iss(s[:8]) for s in ids],
        positions=positions, prices=prices, fx_rates=_fx(),
        transactions=[(1, 1, bought, END, 1, 10.0, 10.0)],
    )
    rows = {r.issuer_id: r for r in portfolio.overlap(t, ["M1"], ["P1"], PAST, END).collect()}
    assert rows[new[:8]].status == "New"
    assert rows[bought[:8]].status == "Bought"
    assert rows[out[:8]].status == "Out"
    assert rows[kept[:8]].status == "Kept"
    assert rows[peer_only[:8]].status is None and rows[peer_only[:8]].weight is None
    assert rows[new[:8]].weight == pytest.approx(1 / 3)
    assert rows[out[:8]].diff_weight == pytest.approx(-0.5)
    assert rows[kept[:8]].peer_weights == {"P1": pytest.approx(0.75)}
    assert rows[new[:8]].peer_weights == {"P1": 0.0}
    assert rows[peer_only[:8]].peer_weights == {"P1": pytest.approx(0.25)}


def test_turnover_is_smaller_side_over_mean_aum(tables):
    s = "US000001EQ00001"
    t = tables(
        funds=[(1, "Main", "M1", "MAIN")], securities=[_sec(s)],
        positions=[(1, s, END, 4, 1000.0)], prices=[(s, END, 9, 6, 1.0, None)], fx_rates=_fx(),
        transactions=[(1, 1, s, END, 1, 1.0, 300.0), (2, 1, s, END, 2, 1.0, 100.0),
                      (3, 1, s, END, 3, 1.0, 50.0)],  # a coupon is neither side
    )
    row = portfolio.turnover(t, ["M1"], END, END).collect()[0]
    assert row.label == "Jun-22"
    assert row.turnover == pytest.approx(0.10)


def test_review_trigger_by_tolerance(tables):
    s, other = "US000001EQ00001", "US000002EQ00001"
    t = tables(
        funds=[(1, "Main", "M1", "MAIN")], securities=[_sec(s), _sec(other)],
        issuers=[_iss(s[:8]), _iss(other[:8])],
        positions=[(1, s, PAST, 4, 10.0), (1, s, END, 4, 10.0), (1, other, PAST, 4, 90.0)],
        prices=[(s, PAST, 9, 6, 1.0, None), (s, END, 9, 6, 0.95, None),
                (other, PAST, 9, 6, 1.0, None)],
        fx_rates=_fx(),
    )
    rows = portfolio.review_triggers(t, ["M1"], PAST, END).collect()
    assert len(rows) == 1
    assert rows[0].contribution == pytest.approx(-0.005)
    assert rows[0].ret == pytest.approx(-0.05)
    assert rows[0].account == "Main"
