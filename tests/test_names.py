"""Issuer names against a comparison of all pairs. All names are made up for the tests."""

import random
import re
import unicodedata

import pytest

from fundlens.operators import names as matching
from fundlens.operators.names import issuer_name_matches


def _plain(name):
    text = "".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if unicodedata.category(c) != "Mn")
    return re.sub(r"\s+", " ", text).strip()


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _expected(issuers, threshold):
    plain = {i: (_plain(name), name) for i, name in issuers.items()}
    found = {}
    for a in plain:
        for b in plain:
            (x, name_a), (y, name_b) = plain[a], plain[b]
            if a < b and x and y:
                distance = _distance(x, y)
                if 1 - distance / max(len(x), len(y)) >= threshold - 1e-9:
                    found[a, b] = (name_a, name_b, distance)
    return found


@pytest.mark.parametrize("threshold", [0.85, 0.7])
def test_no_match_is_missed(tables, threshold):
    rng = random.Random(4)
    stems = ["Banco del Río", "Acme Industries", "Grupo México", "aaaa aaaa aaaa", "Ñandú", "Petróleo y Gas del Norte", "AB", "x"]
    names = {}
    for i in range(160):
        name = list(rng.choice(stems))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "e", "É", " ", ".", "aa"])
        names[f"US{i:06}"] = rng.choice(["", " "]) + "".join(name) + rng.choice(["", "\t ", " S.A."])
    names |= {"US900000": "", "US900001": None, "US900002": "  ", "US900003": "İstanbul", "US900004": "istanbul"}
    t = tables(issuers=[(i, name, None, None, None, None) for i, name in names.items()])
    rows = issuer_name_matches(t, threshold).collect()
    got = {(r.issuer_a, r.issuer_b): (r.issuer_name_a, r.issuer_name_b, r.distance) for r in rows}
    assert len(got) == len(rows)
    assert got == _expected(names, threshold)
    assert all(r.similarity >= threshold - 1e-9 for r in rows)


def test_low_thresholds_are_refused(tables):
    with pytest.raises(ValueError):
        issuer_name_matches(tables(), 0.5)


def test_meetings_are_dealt_to_many_tasks(tables, monkeypatch, capsys):
    monkeypatch.setattr(matching, "TASK_MEETINGS", 10)
    t = tables(issuers=[(f"US{i:06}", f"Acme Industries {i}", None, None, None, None) for i in range(30)])
    matches = issuer_name_matches(t)
    matches.explain()
    tasks = re.findall(r"hashpartitioning\(triple.*?(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert tasks and min(map(int, tasks)) > 10
    assert matches.count() == 30 * 29 // 2
