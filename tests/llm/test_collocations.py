"""Phrases against a count of every run of words. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundlens.llm import collocations as module
from fundlens.llm.collocations import collocations

DOCS = "text string, lang string, language string, a long, shard int"


def _docs(spark, rows):
    """Documents with further columns named like the operator's own."""
    return spark.createDataFrame([(t, lang, "x", 1, 2) for t, lang in rows], DOCS)


def _expected(rows, least, covered=80, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(piece)
            for n in range(1, 5):
                counts[lang or "und"].update(zip(*[piece[i:] for i in range(n)]))
    out = []
    for lang, f in counts.items():
        f = {p: a for p, a in f.items() if a >= least}
        found = []
        for p, a in f.items():
            longer = [b for q, b in f.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(4))]
            if len(p) > 1 and 100 * max(longer, default=0) < covered * a:
                cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_phrases_equal_a_full_count(spark):
    rng = random.Random(1)
    words = ["Ä", "b", "C", "dd", "e e", "f", "日本"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " \t", ", ", "\n", "."]) for _ in range(30))
        rows.append((text + " new york city" * (i % 3), ["en", "de", None][i % 3]))
    rows += rows[:40] + [(None, "en"), ("", None), (" .,;\n", "xx"), ("long tail " * 20_000, "de"), ("once", "it")]
    got = sorted(map(tuple, collocations(_docs(spark, rows), least=8).collect()))
    assert got == _expected(rows, 8)
    assert {r[0] for r in got} == {"en", "de", "und"}
    assert sorted(map(tuple, collocations(_docs(spark, rows), least=8, top=3).collect())) == _expected(rows, 8, top=3)


def test_runs_end_between_pieces_and_full_tables_change_no_count(spark, monkeypatch):
    # Small runs cut the batch often; with few places nearly all phrases share theirs.
    import pyarrow as pa

    monkeypatch.setattr(module, "RUN_BYTES", 40)
    texts = pa.array(["a b c. d e f, " * 9, None, "", "no break in this rather long text of many words", "x"])
    runs = [bytes(data) for data, _, _ in module._runs(texts)]
    assert b"".join(runs) == b"\n".join((t or "").encode() for t in texts.to_pylist()) + b"\n"
    assert all(r[-1:] in b".,\n" for r in runs)
    monkeypatch.setattr(module, "PLACES", 64)
    monkeypatch.setattr(module, "BLOCK", 16)
    rows = [("p q r s. " * 5 + f"w{i % 7} v{i % 5}", "en") for i in range(80)]
    assert sorted(map(tuple, collocations(_docs(spark, rows), least=10).collect())) == _expected(rows, 10)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_texts_without_words_have_no_phrases(spark, rows):
    assert collocations(_docs(spark, rows)).collect() == []


def test_phrases_with_shared_places_count_from_when_their_parts_do():
    words = np.array([11, 22, 33, 0], np.uint64)
    table = np.zeros(1 << 10, np.uint8)
    place = next(places for size, _, places, _ in module._phrases(words, table) if size == 1)[0]
    # The first word becomes frequent in step 2. Other phrases filled all other places in step 0.
    table[place] = 2
    begun = {size: steps.tolist() for size, _, _, steps in module._phrases(words, table)}
    assert begun[2] == [3, 1] and begun[3] == [3]


def test_table_grows_with_the_corpus():
    assert module._table_size(0) == module._table_size(module.PLACES) == module.PLACES
    for words in (16 * module.PLACES + 1, 10**10):
        places = module._table_size(words)
        assert places & (places - 1) == 0 and words / module.PLACE_WORDS <= places < words / 8 + 1
