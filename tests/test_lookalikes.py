"""Similar funds and replayed losses, against brute force. All holdings and prices are made up."""

import datetime as dt
import random

import pytest
from fundlens.operators.lookalikes import fund_lookalikes

D = dt.date(2022, 6, 1)


def _security(i):
    return f"US{i:06}EQ00001"


def _book(tables, holdings, prices=None):
    """``holdings`` maps funds to units by security number; all cost 1 unless priced."""
    numbers = sorted({i for held in holdings.values() for i in held})
    prices = prices or [(i, D, 1.0) for i in numbers]
    return tables(
        funds=[(f, f"Fund {f}", f"A{f}", f"P{f}") for f in holdings],
        securities=[(_security(i), _security(i)[:8], None, None, None, None, None, 13, None, None) for i in numbers],
        positions=[(f, _security(i), D, 4, float(u)) for f, held in holdings.items() for i, u in held.items()],
        prices=[(_security(i), day, 9, 6, price, None) for i, day, price in prices],
        fx_rates=[(14, D, 20.0)],  # days with any rate have USD at 1
    )


def _all_pairs(holdings, k):
    weights = {f: {i: u / sum(h.values()) for i, u in h.items()} for f, h in holdings.items()}
    out = {}
    for a, wa in weights.items():
        found = []
        for b, wb in weights.items():
            shared = [min(wa[i], wb[i]) for i in wa if i in wb]
            if a != b and shared:
                found.append((-round(sum(shared), 12), b, len(shared)))
        for rank, (similarity, b, n) in enumerate(sorted(found)[:k], 1):
            out[a, rank] = (b, pytest.approx(-similarity), n)
    return out


@pytest.mark.parametrize("few_holders", [0, 4, 64])
def test_lookalikes_equal_a_comparison_of_all_pairs(tables, few_holders):
    rng = random.Random(3)
    popular, holdings = range(6), {}
    for fund in range(1, 31):
        own = range(10 + 8 * (fund // 3), 20 + 8 * (fund // 3))
        chosen = rng.sample(own, 5) + rng.sample(popular, 3)
        holdings[fund] = {i: rng.randint(1, 50) for i in chosen}
    holdings[31] = dict(holdings[30])
    holdings[32] = {999: 5}
    got = fund_lookalikes(_book(tables, holdings), D, k=3, few_holders=few_holders).collect()
    assert {(r.fund_id, r.rank): (r.other_fund_id, r.similarity, r.shared_securities) for r in got} == \
        _all_pairs(holdings, 3)
    assert len(got) == len(_all_pairs(holdings, 3))


def test_short_positions_do_not_count(tables):
    got = fund_lookalikes(_book(tables, {1: {1: 3, 2: -1}, 2: {1: 1, 2: 1}}), D).collect()
    assert [(r.fund_id, r.other_fund_id, r.similarity, r.shared_securities) for r in got] == \
        [(1, 2, 0.5, 1), (2, 1, 0.5, 1)]
