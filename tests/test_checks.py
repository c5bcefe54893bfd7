import datetime as dt

from fundlens import config
from fundlens.operators import checks

D0, D1 = dt.date(2022, 6, 29), dt.date(2022, 6, 30)


def test_fx_move_of_ten_percent_fails(tables):
    rows = [(c, d, 20.0) for c in config.EXPECTED_FX_FEED_IDS for d in (D0, D1)]
    rows = [r for r in rows if not (r[0] == 14 and r[1] == D1)] + [(14, D1, 22.0)]
    t = tables(fx_rates=rows)
    moves = {r.currency_id: (r.pct_change, r.passed) for r in checks.check_fx_moves(t, D1).collect()}
    assert moves[14] == (10.0, False)
    assert moves[15] == (0.0, True)


def test_fx_moves_wait_for_clean_checks(tables):
    rows = [(c, d, 20.0) for c in config.EXPECTED_FX_FEED_IDS for d in (D0, D1)] + [(14, D1, 20.0)]
    t = tables(fx_rates=rows)
    assert checks.check_fx_duplicates(t, D1).count() == 2
    assert checks.check_fx_moves(t, D1).count() == 0


def test_price_count_check_bounds(tables):
    def prices(n, type_id, day):
        return [(f"US{i:06d}EQ00001", day, 9, type_id, 1.0, None) for i in range(n)]

    # Type 6: 100 -> 90 passes; type 1: 100 -> 110 fails (the ratio is 10.000000000000009 %).
    t = tables(prices=prices(100, 6, D0) + prices(90, 6, D1) + prices(100, 1, D0) + prices(110, 1, D1))
    got = {r.price_type_id: r.status for r in checks.check_price_counts(t, D1).collect()}
    assert got == {6: "pass", 1: "fail"}


def test_rating_runs_needs_exactly_one_entry(spark):
    log = spark.createDataFrame([(D0,), (D1,), (D1,)], "run_date date")
    assert checks.check_rating_runs(log, D0).collect()[0].passed is True
    assert checks.check_rating_runs(log, D1).collect()[0].passed is False


def test_previous_date_found_beyond_the_recent_window(tables):
    old = dt.date(2022, 1, 3)  # months before the check date
    rows = [(c, d, 20.0) for c in config.EXPECTED_FX_FEED_IDS for d in (old, D1)]
    fresh = checks.check_fx_fresh(tables(fx_rates=rows), D1).collect()[0]
    assert (fresh.newest, fresh.previous, fresh.passed) == (D1, old, True)
    only_one = checks.check_fx_fresh(tables(fx_rates=[(14, D0, 1.0)]), D1).collect()[0]
    assert (only_one.newest, only_one.previous, only_one.passed) == (D0, None, False)


def test_unknown_horizon_falls_back_with_a_warning():
    import pytest

    with pytest.warns(UserWarning):
        assert config.horizon_months("5Y") == 3
    with pytest.warns(UserWarning):
        assert config.periodicity_rows("3d") == 1
    assert config.horizon_months("1Y") == 12 and config.periodicity_rows("2w") == 10
