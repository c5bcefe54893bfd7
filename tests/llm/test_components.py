"""Connected components against a search in Python. All graphs are made up for the tests."""

import random

import pytest

from fundlens.llm import components as module
from fundlens.llm.components import connected_components


def _expected(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.mark.parametrize("chunk", [7, 2_000_000])
def test_components_equal_a_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(module, "CHUNK", chunk)
    rng = random.Random(chunk)
    edges = [(rng.randrange(-400, 400), rng.randrange(-400, 400)) for _ in range(300)]
    edges += [(i + 1000, i + 1001) for i in range(60)] + [(5000, i) for i in range(5001, 5100)] + edges[:9] + [(7000, 7000)]
    frame = spark.createDataFrame(edges, "a long, b long")
    rows = connected_components(frame).collect()
    assert len(rows) == len({r.id for r in rows})
    assert {r.id: r.component for r in rows} == _expected(edges)


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
