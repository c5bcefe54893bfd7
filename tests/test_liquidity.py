import datetime as dt

import pytest

from fundlens.operators import liquidity

END = dt.date(2022, 6, 30)  # a Thursday
DAY1 = dt.date(2022, 6, 29)


def _sec(security_id, currency_id=13):
    return (security_id, security_id[:8], None, None, None, None, None, currency_id, None, None)


def test_adtv_sums_trades_per_day_first(tables):
    s = "US000001EQ00001"
    t = tables(
        funds=[(1, "F", "A1", "P")],
        securities=[_sec(s)],
        positions=[(1, s, END, 4, 10.0)],
        prices=[(s, DAY1, 1, 7, 100.0, None), (s, END, 1, 7, 200.0, None)],
        transactions=[(1, 1, s, DAY1, 1, 1.0, 10.0), (2, 2, s, DAY1, 2, 1.0, 20.0),
                      (2, 2, s, DAY1, 2, 1.0, 20.0)],  # a trade delivered twice counts once
    )
    row = liquidity.adtv(t, ["A1"], END).collect()[0]
    assert row.adtv == pytest.approx(150.0)
    assert row.adtv_ex_own == pytest.approx(135.0)


def test_liquidation_curve_and_tail(tables):
    # Cash 250; A worth 1,000 with ADTV 400; B worth 750 with no volume; rate 0.25.
    cash, a, b = "CA999999CA00001", "US000001EQ00001", "US000002EQ00001"
    t = tables(
        funds=[(1, "F", "A1", "P")],
        securities=[_sec(cash), _sec(a), _sec(b)],
        positions=[(1, cash, END, 4, 250.0), (1, a, END, 4, 10.0), (1, b, END, 4, 75.0)],
        prices=[(cash, END, 9, 6, 1.0, None), (a, END, 9, 6, 100.0, None),
                (b, END, 9, 6, 10.0, None), (a, END, 1, 7, 400.0, None),
                (a, DAY1, 1, 7, 400.0, None)],
        fx_rates=[(14, END, 20.0)],  # any rate that day puts USD at 1
    )
    curve = {(r.variant, r.day): r.fund_perc_liquidated
             for r in liquidity.liquidation_curve(t, ["A1"], END).collect()}
    assert len(curve) == 2 * 126
    assert curve[("adtv", 1)] == pytest.approx(0.175)
    for day in (10, 50, 126):
        assert curve[("adtv", day)] == pytest.approx(0.625)
        assert curve[("adtv_ex_own", day)] == pytest.approx(0.625)
    assert liquidity.illiquid_tail(t, ["A1"], END).count() == 0
    summary = liquidity.liquidation_summary(t, ["A1"], END).collect()
    assert sorted({r.day for r in summary}) == [1, 126]


def test_rates_table_agrees_with_the_curve(spark, data_dir):
    import os

    from fundlens.operators import liquidity as liq
    from fundlens.plans.context import review
    from fundlens.sources.tables import Tables

    root = os.path.join(data_dir, "sf0.01")
    r = review(spark, root)
    t = Tables(spark, root)
    by_rate = {(row.participation, row.variant, row.day): row.fund_perc_liquidated
               for row in liq.liquidation_by_rate(t, r.accounts, r.end).collect()}
    assert len(by_rate) == 5 * 2 * 2
    for rate in (0.25, 0.05):
        curve = {(row.variant, row.day): row.fund_perc_liquidated
                 for row in liq.liquidation_curve(t, r.accounts, r.end, participation=rate).collect()}
        for variant in ("adtv", "adtv_ex_own"):
            for day in (1, 126):
                assert by_rate[(rate, variant, day)] == pytest.approx(curve[(variant, day)])
