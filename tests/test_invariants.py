"""Invariants: per-key patterns equal a brute-force computation, and results do
not depend on how the input is partitioned."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from fundlens.functions.grouping import duplicated, latest_per_key

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5), st.integers(0, 10_000),
              st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
    min_size=1, max_size=40, unique_by=lambda r: r[2],
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_latest_per_key_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, d int, row_id int, v double").repartition(3)
    got = {r.k: (r.d, r.row_id, r.v) for r in latest_per_key(df, ["k"], ["d", "row_id"]).collect()}
    want = {}
    for k, d, rid, v in rows:
        if k not in want or (d, rid) > want[k][:2]:
            want[k] = (d, rid, v)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_duplicated_keeps_all_copies_and_null_keys(spark, rows):
    df = spark.createDataFrame(rows, "k string, d int, row_id int, v double")
    got = sorted(r.row_id for r in duplicated(df, ["k", "v"]).collect())
    counts = {}
    for k, _, _, v in rows:
        counts[(k, v)] = counts.get((k, v), 0) + 1
    want = sorted(rid for k, _, rid, v in rows if counts[(k, v)] > 1)
    assert got == want


def test_new_row_ids_are_dense_ordered_and_repeatable(spark):
    from fundlens.operators.changes import with_new_row_ids

    stored = spark.createDataFrame([(5,), (17,)], "row_id bigint")
    rows = [("b", 2.0), ("a", None), ("a", 1.0), ("c", 3.0), ("a", 1.0)]  # one exact copy
    df = spark.createDataFrame(rows, "k string, v double")
    first = sorted(((r.row_id, r.k, r.v) for r in with_new_row_ids(df, stored).collect()))
    again = sorted(((r.row_id, r.k, r.v)
                    for r in with_new_row_ids(df.repartition(4), stored, partitions=3).collect()))
    assert first == again
    # Ordered by the columns, nulls first; the two copies take consecutive ids.
    assert first == [(18, "a", None), (19, "a", 1.0), (20, "a", 1.0), (21, "b", 2.0), (22, "c", 3.0)]
