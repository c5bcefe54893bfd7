"""Risk factors against numpy's decomposition. All prices are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from fundlens.operators.factors import risk_factors

D = dt.date(2022, 1, 3)


def _prices(values):
    """Price rows of a table with a column for each security; missing ones are nan."""
    return [
        (f"US0000{i:02}EQ00001", D + dt.timedelta(day), 9, 6, float(p), dt.datetime(2022, 6, 1))
        for day, row in enumerate(values) for i, p in enumerate(row) if not np.isnan(p)
    ]


def _securities(n):
    return [(f"US0000{i:02}EQ00001", f"US0000{i:02}", None, None, None, None, None, 13, None, None) for i in range(n)]


def _expected(values):
    """The covariance of returns with carried prices, in one piece."""
    carried = values.copy()
    for day in range(1, len(carried)):
        gaps = np.isnan(carried[day])
        carried[day, gaps] = carried[day - 1, gaps]
    returns = carried[1:] / carried[:-1] - 1
    x = np.where(np.isnan(returns), 0, returns - np.nanmean(returns, axis=0))
    return x.T @ x / (len(x) - 1)


def test_factors_equal_a_full_decomposition(tables):
    rng = np.random.default_rng(1)
    common = rng.normal(0, 0.02, (60, 2)) @ rng.normal(0, 1, (2, 25))
    values = 50 * np.cumprod(1 + common + rng.normal(0, 0.004, (60, 25)), axis=0)
    values[rng.random((60, 25)) < 0.05] = np.nan
    values[0] = 50  # every security has a price on the first day but the last one
    values[:20, -1] = np.nan
    rows = _prices(values)
    rows += [("US000000CA00001", D, 9, 6, 1.0, None), ("unknown0EQ00001", D, 9, 6, 1.0, None)]
    rows += [(rows[0][0], D + dt.timedelta(90), 9, 6, -1.0, None)]
    t = tables(prices=rows, securities=_securities(25))
    got = risk_factors(t, D + dt.timedelta(100), k=4).toPandas()
    covariance = _expected(values)
    own = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    vectors = got.pivot(index="security_id", columns="factor", values="loading").to_numpy()
    assert vectors.shape == (25, 4)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-9)
    for i, (variance, share) in enumerate(sorted(set(zip(got["variance"], got["variance_share"])), reverse=True)):
        assert variance == pytest.approx(own[i]) and share == pytest.approx(own[i] / np.trace(covariance))
        vector = vectors[:, i]
        assert np.allclose(covariance @ vector, variance * vector, atol=1e-9)
        assert vector[np.abs(vector).argmax()] > 0


def test_there_are_no_more_factors_than_directions(tables):
    values = np.array([[10.0, 20.0], [11.0, 20.0], [10.0, 20.0]])
    t = tables(prices=_prices(values), securities=_securities(2))
    got = risk_factors(t, D + dt.timedelta(9)).collect()
    assert [(r.factor, r.security_id[6:8], r.loading) for r in sorted(got)] == [(1, "00", 1.0), (1, "01", 0.0)]
    assert risk_factors(tables(), D).collect() == []
