"""Price versions against the vendor prices of shortened histories. All quotes are made up."""

import datetime as dt
import random

from fundlens.operators.changes import vendor_prices
from fundlens.operators.versions import price_versions, prices_known_on
from fundlens.sources.tables import Tables

D = dt.date(2022, 3, 1)
SECURITIES = [
    (f"MX00000{i}{kind}00001", f"MX00000{i}", None, None, local, None, None, 7, None, None)
    for i, (kind, local) in enumerate([("FI", "M_BONO_1"), ("EQ", "1_ACME_2"), ("FI", "M_BONO_1")])
]


def _quote(local, code, dirty, clean, sent, date=D):
    return (local, date, code, dirty, clean, D + dt.timedelta(sent))


def test_corrections_end_a_version_and_repeats_do_not(tables):
    quotes = [
        _quote("1_ACME_2", "1", 10.0, None, 0), _quote("1_ACME_2", "1", 10.0, None, 2),
        _quote("1_ACME_2", "1", 11.0, None, 3), _quote("1_ACME_2", "1", None, None, 5),
        _quote("1_ACME_2", "1", 11.0, None, 8), _quote("1_ACME_2", "??", 99.0, None, 9),
        _quote("unknown", "1", 5.0, None, 0),
    ]
    got = sorted(tuple(r)[2:] for r in price_versions(tables(securities=SECURITIES, vendor_quotes=quotes)).collect())
    day = [D + dt.timedelta(n) for n in range(9)]
    assert got == [(6, 10.0, day[0], day[2]), (6, 11.0, day[3], day[4]), (6, 11.0, day[8], None)]


def test_any_past_view_can_be_rebuilt(tables, spark):
    rng = random.Random(3)
    quotes = [
        _quote(rng.choice(["M_BONO_1", "1_ACME_2"]), rng.choice(["M", "S", "1", "CF"]), rng.choice([None, 1.0, 2.0, 3.0]),
               rng.choice([None, 1.0, 2.0]), rng.randrange(6), D + dt.timedelta(rng.randrange(3)))
        for _ in range(120)
    ]
    versions = price_versions(tables(securities=SECURITIES, vendor_quotes=quotes)).cache()
    for n in range(-1, 7):
        day = D + dt.timedelta(n)
        known = tables(securities=SECURITIES, vendor_quotes=[q for q in quotes if q[5] <= day])
        expected = vendor_prices(known).select("security_id", "date", "price_type_id", "price").collect()
        assert sorted(prices_known_on(versions, day).collect()) == sorted(expected)
    one = prices_known_on(versions, D + dt.timedelta(6), quote_date=D)
    assert {r.date for r in one.collect()} == {D}
    versions.unpersist()


def test_odd_quotes(tables):
    quotes = [
        # One file with several prices: the largest counts, also before a later file that empties it.
        _quote("1_ACME_2", "1", 10.0, None, 0), _quote("1_ACME_2", "1", 12.0, None, 0),
        _quote("1_ACME_2", "1", None, None, 0), _quote("1_ACME_2", "1", 12.0, None, 0),
        _quote("1_ACME_2", "1", None, None, 4),
        # Quotes without a date, a local id, a code or a file date give nothing.
        _quote("1_ACME_2", "1", 50.0, None, 1, None), _quote(None, "1", 50.0, None, 1),
        _quote("1_ACME_2", None, 50.0, None, 1), ("1_ACME_2", D, "1", 50.0, None, None),
    ]
    # The security is stored twice, the second time with another local id, whose quotes count, too.
    again = (*SECURITIES[1][:4], "1_OTHER_2", *SECURITIES[1][5:])
    quotes += [_quote("1_OTHER_2", "CF", 11.0, None, 2)]
    known = tables(securities=[*SECURITIES, SECURITIES[1], again], vendor_quotes=quotes)
    got = sorted(tuple(r)[1:] for r in price_versions(known).collect())
    day = [D + dt.timedelta(n) for n in range(5)]
    assert got == [(D, 6, 11.0, day[4], None), (D, 6, 12.0, day[0], day[3])]
    assert price_versions(tables(securities=SECURITIES)).collect() == []


def test_quotes_are_read_and_shuffled_once(tables, spark, tmp_path, capsys):
    given = tables(securities=SECURITIES, vendor_quotes=[_quote("1_ACME_2", "1", 10.0, None, 0)])
    for name in ("securities", "vendor_quotes"):
        getattr(given, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    capsys.readouterr()
    price_versions(Tables(spark, str(tmp_path))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("FileScan") == 2  # the quotes and the securities
