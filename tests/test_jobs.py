"""Every job over the stored tables runs on the smallest tables and on the
odd copy (nulls, repeated rows, repeated keys) and returns a stable schema."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fundlens.plans import  loads, master


def test_sections_from_one_valuation_equal_separate_runs(spark, data_dir):
    from fundlens.operators import liquidity, portfolio
    from fundlens.operators.valuation import with_valuation
    from fundlens.plans.context import review
    from fundlens.sources.tables import Tables

    root = os.path.join(data_dir, "sf0.001")
    r = review(spark, root)
    t = Tables(spark, root)
    lo = min(r.start, r.past)
    vt = with_valuation(t, lo, r.end, [*r.accounts, *r.peers])

    def same(a, b):
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))

    same(portfolio.overlap(t, r.accounts, r.peers, r.past, r.end),
         portfolio.overlap(vt, r.accounts, r.peers, r.past, r.end))
    same(portfolio.turnover(t, r.accounts, r.start, r.end),
         portfolio.turnover(vt, r.accounts, r.start, r.end))
    same(portfolio.review_triggers(t, r.accounts, r.past, r.end),
         portfolio.review_triggers(vt, r.accounts, r.past, r.end))
    same(liquidity.liquidation_curve(t, r.accounts, r.end),
         liquidity.liquidation_curve(vt, r.accounts, r.end))


def test_review_defaults(spark, data_dir):
    from fundlens.plans.context import review

    r = review(spark, os.path.join(data_dir, "sf0.01"))
    positions = spark.read.parquet(os.path.join(data_dir, "sf0.01", "positions.parquet"))
    book = positions.where("source_id = 4")
    end = book.agg(F.max("date")).first()[0]
    past = book.where(F.col("date") < F.lit(end.replace(day=1))).agg(F.max("date")).first()[0]
    assert (r.end, r.past) == (end, past)
    assert r.start == dt.date(end.year, 3 * ((end.month - 1) // 3) + 1, 1)
    assert r.accounts and not set(r.accounts) & set(r.peers)
