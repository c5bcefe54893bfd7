"""The manifest against a tree built in Python. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fundlens.llm.manifest import prove_rows, row_digest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def _expected(rows):
    """(id, leaf, group's digest, root, proof, folded root, verified) of (group, id, leaf, current)."""
    groups = sorted({g for g, *_ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    order = {g: sorted((r[1:] for r in rows if r[0] == g), key=lambda r: (r[0] is not None, r)) for g in groups}
    trees = {g: _levels([r[1] for r in order[g]]) for g in groups}
    top = _levels([trees[g][-1][0] for g in groups])
    out = []
    for number, group in enumerate(groups):
        for place, (key, leaf, folded) in enumerate(order[group]):
            proof = ""
            for levels, at in ((trees[group], place), (top, number)):
                for level in levels[:-1]:
                    run, i = level[at // 8 * 8 : at // 8 * 8 + 8], at % 8
                    proof += "".join(run[:i] + run[i + 1 :])
                    folded = _hash("".join(run[:i] + [folded] + run[i + 1 :]))
                    at //= 8
            out.append((key, leaf, trees[group][-1][0], top[-1][0], _hash(proof), folded, folded == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 700, "dé": 65, None: 64, "": 1, "Z": 3}
                                   | {f"g{i}": 2 for i in range(9)}])
def test_proofs_equal_a_tree_built_in_one_piece(spark, sizes):
    rows = [
        (g, n if n else None, _hash(f"{g}{n}"), _hash(f"{g}{n}{'changed' * (n % 5 == 0)}"))
        for g, size in sizes.items() for n in range(size)
    ]
    if len(rows) > 700:
        rows += rows[5:9]  # repeated rows are leaves of their own
    frame = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, current string")
    frame = frame.withColumns({"family": F.lit(1), "index": F.lit(2), "size": F.lit("x"), "task": F.lit(0)})
    got = sorted(map(tuple, prove_rows(frame, "lang", "doc_id").collect()), key=str)
    assert got == _expected(rows)


def test_no_rows_need_no_proof(spark):
    frame = spark.createDataFrame([], "lang string, doc_id long, leaf string, current string")
    assert prove_rows(frame, "lang", "doc_id").collect() == []


def test_digests_tell_nulls_and_neighbouring_values_apart(spark):
    rows = [(None, "ab", 1), ("-", "ab", 1), ("a", "b", 1), ("", "ab", 1), ("ab", "", 1), ("é" * 50_000, None, None)]
    frame = spark.createDataFrame(rows, "a string, b string, n int")
    got = [r.d for r in frame.select(row_digest(F.col("a"), F.col("b"), F.col("n")).alias("d")).collect()]
    assert len(set(got)) == len(rows)
    assert got[0] == _hash("-2:ab1:1") and got[5] == _hash(f"100000:{'é' * 50_000}--")
