import datetime as dt

from fundlens.operators import changes, feeds

D = dt.date(2022, 6, 30)


def _est(eid, issuer, account, values, current=1, day=D):
    return (eid, issuer, account, current, day, [("2023", v) for v in values])


def _iss(issuer_id, alias="AL"):
    return (issuer_id, f"Name {issuer_id}", alias, None, None, None)


def _sec(security_id):
    return (security_id, security_id[:8], None, None, None, None, None, 13, None, None)


def test_feed_targets_mean_of_clean_values(tables):
    t = tables(
        issuers=[_iss("US000001")],
        estimates=[_est("e1", "US000001", 43, [" BUY ", "HOLD", "n/a"]),
                   _est("e2", "US000001", 39, ["\t12.5 ", "junk", None]),
                   _est("e3", "US000001", 39, ["99"], current=0)],
    )
    rows = feeds.feed_targets(t).collect()
    assert len(rows) == 1
    assert rows[0].recommendation == 0.5
    assert rows[0].target_price == 12.5


def test_internal_scores_map_to_the_scale(tables):
    values = ["7.9", "12", "BBB", "0", "A", " 7 ", None]
    expected = [11, 8, 9, None, None, 11, None]
    t = tables(issuers=[_iss(f"US00000{i}") for i in range(len(values))],
               securities=[_sec(f"US00000{i}FI00001") for i in range(len(values))],
               estimates=[_est(f"e{i}", f"US00000{i}", 44, [v]) for i, v in enumerate(values)])
    got = {r.issuer_id: r.score for r in feeds.normalize_ratings(t).collect()}
    want = {f"US00000{i}": s for i, s in enumerate(expected) if s is not None}
    assert got == want


def test_target_changes_tolerance(tables):
    ids = ["US000001", "US000002", "US000003", "US000004"]
    new_values = ["100.05", "101", "0", "50"]
    t = tables(
        issuers=[_iss(i) for i in ids],
        securities=[_sec(f"{i}EQ00001") for i in ids] + [_sec("US000004EQ00002")],
        targets=[(n, f"{i}EQ00001", 1, 100.0, dt.date(2022, 1, 3)) for n, i in enumerate(ids[:3])],
        estimates=[_est(f"e{n}", i, 39, [v]) for n, (i, v) in enumerate(zip(ids, new_values))]
        + [_est(f"r{n}", i, 43, ["BUY"]) for n, i in enumerate(ids)],
    )
    found = {r.issuer_id: r.change_type for r in changes.target_changes(t).collect()}
    assert found == {"US000002": "changed", "US000004": "new"}
    rows = changes.target_rows(t, changes.target_changes(t)).collect()
    # A new target is copied to every equity of its issuer.
    assert sorted(r.security_id for r in rows) == ["US000002EQ00001", "US000004EQ00001",
                                                   "US000004EQ00002"]


def test_vendor_codes_and_second_load_is_empty(tables):
    secs = [("MX000001FI00001", "MX000001", None, None, "M_A_1", None, None, 7, None, None),
            ("MX000002EQ00001", "MX000002", None, None, "CF_B_2", None, None, 7, None, None),
            ("MX000003EQ00001", "MX000003", None, None, "ZZ_C_3", None, None, 7, None, None)]
    quotes = [("M_A_1", D, "M", 101.0, 100.0, D), ("CF_B_2", D, "CF", 50.0, None, D),
              ("ZZ_C_3", D, "ZZ", 9.0, None, D),
              (" cf_b_2 ", D, "CF", 51.0, None, D)]  # local ids match exactly, so this is rejected
    t = tables(securities=secs, vendor_quotes=quotes)
    rows = sorted((r.security_id, r.price_type_id, r.price)
                  for r in changes.vendor_prices(t, D, D).collect())
    assert rows == [("MX000001FI00001", 1, 100.0), ("MX000001FI00001", 2, 101.0),
                    ("MX000002EQ00001", 6, 50.0)]
    rejects = {r.local_id: r.reason for r in changes.vendor_rejects(t, D, D).collect()}
    assert rejects == {"ZZ_C_3": "unknown_code", " cf_b_2 ": "unknown_local_id"}
    loaded = changes.missing_prices(t, D, D).collect()
    assert len(loaded) == 3
    stored = [(r.security_id, r.date, r.source_id, r.price_type_id, r.price, None) for r in loaded]
    again = tables(securities=secs, vendor_quotes=quotes, prices=stored)
    assert changes.missing_prices(again, D, D).count() == 0
