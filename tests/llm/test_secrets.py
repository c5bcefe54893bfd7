"""Secrets by pattern and by ownership. All credentials here are made up for the tests."""

import random
import re

from fundlens.llm.secrets import find_secrets

DOCS = "doc_id long, text string, source string, row string, kind string, hash int"


def _spans(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, s, "r", "k", 1) for i, t, s in rows], DOCS)
    return {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs, **options).collect()}


def _expected(text):
    """The spans that the patterns define, found one by one."""
    assign = re.compile(
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_spans_equal_the_patterns(spark):
    rng = random.Random(2)
    parts = ["password", "Secret", "TOKEN", "api_key", "apikey", '"', "'", " ", "  ", "=", ":", "abc", "x1", "é😀", "\n",
             "AKIA", "AKIA" * 4, "QWERTY12", "0123456789ab", "deadbeef" * 3, "-", "ſecret=", "toKen="]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40))), "s") for i in range(500)]
    got = _spans(spark, rows)
    for i, text, _ in rows:
        assert [s[:3] for s in got[i] if s[0] != "live"] == _expected(text), text


def test_only_values_of_one_owner_are_live(spark):
    own, copied, word = "token=k3yOnlyHere9", "token: 'exampleKey123'", "password = changeme"
    rows = [(1, f"{own} {copied}", "a"), (2, f"é {own}", "a"), (3, copied, "b"), (4, copied, None), (5, word, "c"),
            (6, None, "a"), (7, "", None), (8, "token=ab " * 20_000 + own, "a"), (None, copied, "b")]
    rows.append(rows[0])
    got = _spans(spark, rows)
    assert got[1] == [("assign", 0, 18, 3, 1), ("live", 6, 18, 3, 1), ("assign", 19, 40, 4, 3)]
    assert got[2] == [("assign", 2, 20, 3, 1), ("live", 8, 20, 3, 1)]
    assert got[3] == got[4] == got[None] == [("assign", 0, 21, 4, 3)]
    assert got[5] == [("assign", 0, 19, 1, 1)]
    assert got[6] == got[7] == []
    assert got[8] == [("assign", 180_000, 180_018, 3, 1), ("live", 180_006, 180_018, 3, 1)]
    assert [s[0] for s in _spans(spark, rows, max_owners=3)[3]] == ["assign", "live"]


def test_no_documents_have_no_secrets(spark):
    assert _spans(spark, []) == {}
