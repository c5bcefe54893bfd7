"""Token counts of texts without building their token ids.

Word-level tokenizers never let a token cross white space. The pieces of each pre-token,
a stretch between white space, are therefore counted once, when a task first meets it, and
a text's count is the sum of piece counts over its pre-token frequencies.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm.words import text_slices

# Pre-tokens a worker collects before it forgets those not met since the last time.
REMEMBERED = 150_000

# Python splits at four control characters that Unicode does not class as white space.
_CONTROL = re.compile("[\x1c-\x1f]")
_STRETCH = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


# Byte-level models write a byte as its printable Latin-1 character; the other bytes take
# the characters from U+0100 on, in order.
_hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255) or b == 173]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_hidden)}


class PieceCounts(dict):
    """Token count of each pre-token seen so far.

    The tokenizer's model splits each distinct word of a pre-token once. Normalising and
    splitting by the definition's pattern happen here, on distinct pre-tokens only; those
    that hold a special string go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._words: dict[str, int] = {}
        self._before: dict[str, int] = {}
        self._pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = "|".join(re.escape(t["content"]) for t in parts["added_tokens"])
        self._special = re.compile(special or "(?!)")

    def learn(self, tokens: set[str]) -> None:
        if len(self) > REMEMBERED:
            self._before = dict(self)
            self.clear()
            self._words.clear()
        for token in tokens.difference(self):
            self[token] = self._before.get(token) or self._count(token)

    def _count(self, token: str) -> int:
        if self._special.search(token) or any(unicodedata.category(c) == "Cn" for c in token if c > "\x7f"):
            # A letter that Python doesn't know yet may still have a lower case in the library.
            return len(self._tokenizer.encode(token, add_special_tokens=False))
        # Lower case is taken letter by letter: a final sigma is a plain sigma.
        plain = unicodedata.normalize("NFC", token).replace("Σ", "σ").lower()
        total = 0
        for word in self._pattern.findall(plain):
            if word not in self._words:
                letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
                self._words[word] = len(self._model.tokenize(letters))
            total += self._words[word]
        return total


# Workers are reused between tasks, and so are the counts they have learnt.
@lru_cache(maxsize=1)
def _piece_counts(definition: str) -> PieceCounts:
    return PieceCounts(definition)


def pre_tokens(text: str) -> Counter:
    """Frequencies of the stretches between white space."""
    return Counter(_STRETCH.findall(text) if _CONTROL.search(text) else text.split())


def _check(definition: str) -> None:
    """Refuse a tokenizer that this module would not count exactly."""
    parts = json.loads(definition)
    steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
    splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (
        steps != ["NFC", "Replace", "Lowercase"]
        or [s["type"] for s in splits] != ["Split", "ByteLevel"]
        or (splits[0]["behavior"], splits[0]["invert"]) != ("Removed", True)
        or splits[1]["add_prefix_space"]
        or splits[1]["use_regex"]
        or parts["truncation"]
        or parts["padding"]
        or any(t["normalized"] or re.search(r"\s", t["content"]) for t in parts["added_tokens"])
    ):
        raise ValueError("not a lower-casing byte-level tokenizer that drops white space")


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each text; null and empty texts have none.

    ``tokenizer_file`` is a ``tokenizers`` definition that drops white space. The driver
    reads it, so executors need no copy. Special strings inside a text count as the
    library counts them by default; no begin or end token is added.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    _check(definition)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _piece_counts(definition)
        for texts in batches:
            for part in text_slices(texts):
                found = [pre_tokens(value or "") for value in texts[part].to_pylist()]
                pieces.learn(set().union(*found))
                yield pa.array([sum(pieces[t] * n for t, n in f.items()) for f in found], pa.int64())

    return count(text)
