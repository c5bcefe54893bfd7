import datetime as dt

import pytest

from fundlens.operators import valuation

D = dt.date(2022, 6, 30)


def _sec(security_id, currency_id):
    return (security_id, security_id[:8], None, None, None, None, None, currency_id, None, None)


def test_market_value_worked_example(tables):
    # A: 10 units at 20 USD; B: 100 units at 50 in a currency at 20 per USD; C: no price.
    t = tables(
        funds=[(1, "Fund", "ACC1", "P")],
        securities=[_sec("US000001EQ00001", 13), _sec("MX000002EQ00001", 7),
                    _sec("MX000003EQ00001", 7)],
        positions=[(1, "US000001EQ00001", D, 4, 10.0), (1, "MX000002EQ00001", D, 4, 100.0),
                   (1, "MX000002EQ00001", D, 4, 100.0),  # an exact repeat counts once
                   (1, "MX000003EQ00001", D, 4, 5.0)],
        prices=[("US000001EQ00001", D, 9, 6, 20.0, None), ("MX000002EQ00001", D, 9, 6, 50.0, None)],
        fx_rates=[(14, D, 20.0)],
    )
    rows = {r.security_id: r for r in valuation.market_value(t, D, D).collect()}
    assert rows["US000001EQ00001"].mkt_value_usd == pytest.approx(200.0)
    assert rows["MX000002EQ00001"].mkt_value_usd == pytest.approx(250.0)
    assert rows["MX000003EQ00001"].mkt_value_usd is None
    assert rows["MX000003EQ00001"].weight is None
    assert rows["US000001EQ00001"].fund_aum == pytest.approx(450.0)
    assert rows["US000001EQ00001"].weight == pytest.approx(4 / 9)
    assert rows["MX000002EQ00001"].weight == pytest.approx(5 / 9)
    assert rows["US000001EQ00001"].account == "ACC1"


def test_fx_usd_one_usd_row_per_date_and_conflicts_null(tables):
    t = tables(fx_rates=[(13, D, 1.0), (14, D, 20.0), (14, D, 20.0), (15, D, 5.0), (15, D, 5.1),
                         (99, D, 3.0)])
    rows = sorted((r.currency_id, r.rate) for r in valuation.fx_usd(t).collect())
    # 14 -> 7 and 15 -> 8; the feed's own USD id and unknown ids are dropped.
    assert rows == [(7, 20.0), (8, None), (13, 1.0)]


def test_price_waterfall_takes_first_source_in_priority(tables):
    s = "US000001EQ00001"
    t = tables(prices=[(s, D, 9, 6, 11.0, None), (s, D, 2, 6, 12.0, None),
                       (s, D, 10, 6, None, None),  # a null price does not win
                       ("US000002EQ00001", D, 2, 6, 7.0, None)])
    rows = {r.security_id: (r.price, r.source_id) for r in valuation.price_waterfall(t).collect()}
    assert rows == {s: (11.0, 9), "US000002EQ00001": (7.0, 2)}
