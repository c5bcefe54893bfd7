import pytest

from fundlens.functions.ranks import add_ranks


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_four_rank_conventions(spark, partitions):
    df = spark.createDataFrame([("a", 3.0), ("b", 2.0), ("c", 2.0), ("d", 1.0), ("e", None)],
                               "k string, x double")
    out = add_ranks(df, "x", partitions, avg="avg", min_rank="mn", bottom="bot", pct="pct")
    got = {r.k: (r.avg, r.mn, r.bot, r.pct) for r in out.collect()}
    assert got == {
        "a": (1.0, 1.0, 1.0, 1.0),
        "b": (2.5, 2.0, 2.5, 0.5),
        "c": (2.5, 2.0, 2.5, 0.5),
        "d": (4.0, 4.0, 4.0, 0.25),
        "e": (None, None, 5.0, None),
    }


def test_ranks_do_not_depend_on_partitioning(spark):
    rows = [(str(i), float((i * 37) % 101)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, x double")
    one = {r.k: (r.a, r.p) for r in add_ranks(df, "x", 1, avg="a", pct="p").collect()}
    many = {r.k: (r.a, r.p) for r in add_ranks(df.repartition(7), "x", 16, avg="a", pct="p").collect()}
    assert one == many
    # Brute force: descending average rank.
    xs = sorted((x for _, x in rows), reverse=True)
    for k, x in rows[:50]:
        first = xs.index(x) + 1
        last = len(xs) - xs[::-1].index(x)
        assert one[k][0] == pytest.approx((first + last) / 2)
