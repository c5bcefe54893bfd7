"""Change reports: direction rules, current coverage and routing, on hand-built frames."""

import datetime as dt

from fundlens.operators import changes, master, reports

D = dt.date(2022, 6, 30)


def test_direction_rules(spark):
    df = spark.createDataFrame(
        [(2.0, 1.0), (1.0, 2.0), (1.0, 1.0), (None, 1.0), (1.0, None)], "new double, old double"
    )
    up = [r.d for r in df.select(changes.direction(df.new, df.old).alias("d")).collect()]
    assert up == ["up", "down", None, None, None]
    lower = [r.d for r in df.select(changes.direction(df.new, df.old, lower_is_up=True).alias("d")).collect()]
    assert lower == ["down", "up", None, None, None]


def _coverage(spark):
    # Made-up analysts: analyst 2 has left; issuer A's newest coverage is analyst 2.
    coverage = spark.createDataFrame(
        [(1, "A", 1, dt.date(2020, 1, 1)), (2, "A", 2, dt.date(2021, 1, 1)),
         (3, "B", 1, dt.date(2021, 1, 1)), (4, "B", 3, dt.date(2021, 1, 1))],
        "row_id bigint, issuer_id string, analyst_id int, date_in date",
    )
    analysts = spark.createDataFrame(
        [(1, "One", None, "one@example.com"), (2, "Two", dt.date(2022, 1, 1), "two@example.com"),
         (3, "Three", None, "three@example.com")],
        "analyst_id int, analyst_name string, date_out date, mail string",
    )
    return coverage, analysts


def test_current_coverage_has_no_fallback_to_an_earlier_analyst(spark):
    coverage, analysts = _coverage(spark)
    issuers = spark.createDataFrame([("A",), ("B",), ("C",)], "issuer_id string")
    got = {r.issuer_id: (r.analyst_id, r.analyst_name)
           for r in master.current_coverage(coverage, analysts, issuers).collect()}
    # A's analyst left: no name. B: same-day tie goes to the higher row id. C: uncovered.
    assert got == {"A": (2, None), "B": (3, "Three"), "C": (None, None)}


def test_recipients_per_non_empty_report(spark):
    coverage, analysts = _coverage(spark)
    rep = {
        "targets": spark.createDataFrame([("AAAAAAAAEQ00001",)], "security_id string"),
        "ratings": spark.createDataFrame([("B",)], "issuer_id string"),
        "empty": spark.createDataFrame([], "issuer_id string"),
        "new": spark.createDataFrame([("B",)], "issuer_id string"),
    }
    # Reports name issuers directly or through the first eight characters of a security id.
    coverage = coverage.union(spark.createDataFrame(
        [(5, "AAAAAAAA", 1, dt.date(2021, 1, 1))], coverage.schema))
    out = reports.report_recipients(rep, coverage, analysts, ["desk@example.com"],
                                    analyst_routed=["targets", "ratings"])
    got = {}
    for r in out.collect():
        got.setdefault(r.report, set()).add(r.mail)
    assert got == {
        "targets": {"desk@example.com", "one@example.com"},
        "ratings": {"desk@example.com", "three@example.com"},
        "new": {"desk@example.com"},
    }


def test_each_report_line_appears_once(spark, tables):
    # One issuer with two live forecast dates: two target lines for the same equity.
    est = [("e1", "US000001", 39, 1, dt.date(2022, 6, 29), [("2023", "110")]),
           ("e2", "US000001", 39, 1, D, [("2023", "120")]),
           ("r1", "US000001", 43, 1, dt.date(2022, 6, 29), [("2023", "BUY")]),
           ("r2", "US000001", 43, 1, D, [("2023", "SELL")])]
    t = tables(
        issuers=[("US000001", "Name", "AL", None, None, None)],
        securities=[("US000001EQ00001", "US000001", None, None, None, None, None, 13, None, None)],
        targets=[(1, "US000001EQ00001", 0, 100.0, dt.date(2022, 1, 3))],
        estimates=est,
    )
    coverage, analysts = _coverage(spark)
    log = spark.createDataFrame([], "security_id string, date date")
    lines = reports.change_reports(t, coverage, analysts, log, D, ["desk@example.com"]).collect()
    assert len(lines) == 2
    got = {(r.price_direction, r.recommendation_direction) for r in lines}
    assert got == {("up", "up"), ("up", "down")}
    assert all(r.recipients == ["desk@example.com"] for r in lines)


def test_coverage_history_keeps_every_coverage_row(spark, tables):
    coverage, analysts = _coverage(spark)
    t = tables(
        issuers=[("A", "Name A", None, None, None, None), ("C", "Name C", None, None, None, None)],
        securities=[("AEQ", "A", None, None, None, None, None, 13, None, None),
                    ("CEQ", "C", None, None, None, None, None, 13, None, None)],
    )
    rows = reports.coverage_history(t, ["A", "C"], coverage, analysts).collect()
    got = sorted((r.security_id, r.row_id, r.analyst_name) for r in rows)
    # A keeps both coverage rows, the departed analyst's name included; C has none.
    assert got == [("AEQ", 1, "One"), ("AEQ", 2, "Two"), ("CEQ", None, None)]
