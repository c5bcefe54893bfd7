import datetime as dt

import numpy as np
import pytest

from fundlens.operators import returns

D1, D2, D3 = dt.date(2022, 6, 28), dt.date(2022, 6, 29), dt.date(2022, 6, 30)


def _sec(security_id):
    return (security_id, security_id[:8], None, None, None, None, None, 13, None, None)


def _held(ids, day=D3):
    return [(1, s, day, 4, 1.0) for s in ids]


def test_returns_carry_price_forward_along_the_grid(tables):
    a, b = "US000001EQ00001", "US000002EQ00001"
    t = tables(
        funds=[(1, "F", "A1", "P")], securities=[_sec(a), _sec(b)], positions=_held([a, b]),
        prices=[(a, D1, 9, 6, 100.0, None), (a, D3, 9, 6, 110.0, None),
                (b, D1, 9, 6, 1.0, None), (b, D2, 9, 6, 1.0, None), (b, D3, 9, 6, 1.0, None)],
    )
    got = {r.date: r.ret for r in returns.returns(t, ["A1"], D3, D3).collect()
           if r.security_id == a}
    assert got[D1] is None
    assert got[D2] == pytest.approx(0.0)
    assert got[D3] == pytest.approx(0.10)


@pytest.mark.parametrize("block_size", [1, 2, 256])
def test_covariance_pairwise_complete(tables, block_size):
    # Returns a = 1, 2, 3 and b = 2, null, 6 on three shared dates (built from prices).
    a, b, c = "US000001EQ00001", "US000002EQ00001", "US000003EQ00001"
    d0 = dt.date(2022, 6, 27)
    pa = [1.0, 2.0, 6.0, 24.0]          # returns 1, 2, 3
    pb = [1.0, 3.0, None, 21.0]         # returns 2, null (carried: 0 -> no, gap), 6
    days = [d0, D1, D2, D3]
    prices = [(a, d, 9, 6, p, None) for d, p in zip(days, pa)]
    prices += [(b, d, 9, 6, p, None) for d, p in zip(days, pb) if p is not None]
    prices += [(c, D3, 9, 6, 5.0, None)]  # one price only: no return, null covariances
    t = tables(funds=[(1, "F", "A1", "P")], securities=[_sec(a), _sec(b), _sec(c)],
               positions=_held([a, b, c]), prices=prices)
    rets = {(r.security_id, r.date): r.ret for r in returns.returns(t, ["A1"], D3, D3).collect()}
    cov = {(r.security_a, r.security_b): r.covariance
           for r in returns.covariance(t, ["A1"], D3, D3, block_size=block_size).collect()}
    assert len(cov) == 9
    # Brute force over the dates where both returns exist.
    for x in (a, b):
        for y in (a, b):
            pairs = [(rets[(x, d)], rets[(y, d)]) for d in days
                     if rets.get((x, d)) is not None and rets.get((y, d)) is not None]
            xs, ys = np.array(pairs).T
            expected = float(np.cov(xs, ys, ddof=1)[0, 1])
            assert cov[(x, y)] == pytest.approx(expected)
    assert cov[(a, a)] == pytest.approx(1.0)
    assert cov[(a, c)] is None and cov[(c, c)] is None
    assert cov[(a, b)] == pytest.approx(cov[(b, a)])


def test_momentum_monthly_growth_formula(tables):
    # Month growth: G(M) = 1.10, G(M-1) = 1.00, G(M-13) = 0.80.
    a = "US000001EQ00001"
    p = [(dt.date(2021, 4, 30), 100.0), (dt.date(2021, 5, 3), 80.0),
         (dt.date(2022, 5, 31), 80.0), (dt.date(2022, 6, 30), 88.0)]
    t = tables(funds=[(1, "F", "A1", "P")], securities=[_sec(a)], positions=_held([a]),
               prices=[(a, d, 9, 6, x, None) for d, x in p])
    row = returns.momentum(t, ["A1"], D3, D3).collect()[0]
    assert row.one_month_ret == pytest.approx(0.10)
    assert row.last_year_ret == pytest.approx(0.25)
    assert row.diff == pytest.approx(-0.15)
    assert row.rank_avg == 1.0 and row.pct_rank == 1.0


def test_returns_in_usd_use_the_same_day_rate(tables):
    a = "MX000001EQ00001"
    t = tables(
        funds=[(1, "F", "A1", "P")],
        securities=[(a, a[:8], None, None, None, None, None, 7, None, None)],
        positions=_held([a]),
        prices=[(a, D1, 9, 6, 100.0, None), (a, D2, 9, 6, 110.0, None), (a, D3, 9, 6, 121.0, None)],
        fx_rates=[(14, D1, 20.0), (14, D2, 22.0)],  # no rate on the last day
    )
    local = {r.date: r.ret for r in returns.returns(t, ["A1"], D3, D3).collect()}
    usd = {r.date: r.ret for r in returns.returns(t, ["A1"], D3, D3, in_usd=True).collect()}
    assert local[D2] == pytest.approx(0.10) and local[D3] == pytest.approx(0.10)
    assert usd[D2] == pytest.approx(0.0)
    assert D3 not in usd  # without a rate there is no USD price, so no grid date
