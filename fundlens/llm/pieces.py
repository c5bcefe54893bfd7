"""SentencePiece encoding and decoding with the ``tokenizers`` library.

The model file is parsed into its pieces, scores and normaliser settings, from which an
equal ``tokenizers`` model is built: merges ranked by score for pair-merging models, a
scored vocabulary for unigram models, byte pieces as the fallback. Where no piece holds an
inner word marker, text splits at the markers and every distinct stretch is encoded once,
in batches that the library spreads over its threads. The ids are those that the
``sentencepiece`` library gives for the model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models, normalizers

from fundlens.llm.words import text_slices

MARK = "▁"
# Encoded stretches a worker collects before it forgets those not met since the last time.
REMEMBERED = 80_000

# Kinds of models and pieces, as the model format numbers them.
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6


def build_tokenizer(proto: ModelProto) -> Tokenizer:
    """A ``tokenizers`` model with the pieces and scores of a parsed model file."""
    ids = {p.piece: i for i, p in enumerate(proto.pieces)}
    fallback = proto.trainer_spec.byte_fallback
    unknown = next(p.piece for p in proto.pieces if p.type == _UNKNOWN)
    if proto.trainer_spec.model_type == _UNIGRAM:
        scored = [(p.piece, p.score) for p in proto.pieces]
        return Tokenizer(models.Unigram(scored, unk_id=ids[unknown], byte_fallback=fallback))
    if proto.trainer_spec.model_type != _BPE:
        raise ValueError("only unigram and pair-merging models are supported")
    ranked = []
    for i, p in enumerate(proto.pieces):
        if p.type in (_NORMAL, _USER_DEFINED):
            for cut in range(1, len(p.piece)):
                left, right = p.piece[:cut], p.piece[cut:]
                if left in ids and right in ids:
                    ranked.append((-p.score, i, ids[left], ids[right], left, right))
    merges = [(left, right) for *_, left, right in sorted(ranked)]
    return Tokenizer(
        models.BPE(ids, merges, unk_token=unknown, fuse_unk=True, byte_fallback=fallback)
    )


class PieceCodec:
    """Encodes and decodes whole texts with the contents of one model file."""

    def __init__(self, model: bytes):
        proto = ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("only models that mark the start of words are supported")
        self._prefix = MARK if rules.add_dummy_prefix else ""
        self._trims = rules.remove_extra_whitespaces
        charsmap = rules.precompiled_charsmap
        self._normalizer = normalizers.Precompiled(charsmap) if charsmap else None
        crossing = any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)
        self._stretches = re.compile("(?s).+" if crossing else f"{MARK}+[^{MARK}]*|[^{MARK}]+")
        self._backend = build_tokenizer(proto)
        texts = [_piece_bytes(p.type, p.piece) for p in proto.pieces]
        self._sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def normalize(self, text: str) -> str:
        """The text as the model sees it, with markers for spaces."""
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        if self._trims:
            text = re.sub(" +", " ", text).strip(" ")
        return self._prefix + text.replace(" ", MARK) if text else ""

    def _learn(self, stretches: set[str]) -> None:
        if len(self._known) > REMEMBERED:
            self._before, self._known = self._known, {}
        new = stretches.difference(self._known)
        met = new.intersection(self._before)
        self._known.update((s, self._before[s]) for s in met)
        new = list(new - met)
        for stretch, found in zip(new, self._backend.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self._known[stretch] = np.array(found.ids, dtype=np.int32).tobytes()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one row, and the offsets of each text's ids."""
        rows = [self._stretches.findall(self.normalize(text)) for text in texts]
        self._learn(set().union(*rows))
        encoded = [b"".join([self._known[s] for s in row]) for row in rows]
        offsets = np.zeros(len(texts) + 1, dtype=np.int32)
        np.cumsum([len(row) // 4 for row in encoded], out=offsets[1:])
        return np.frombuffer(b"".join(encoded), dtype=np.int32), offsets

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids; bytes that are no valid text become U+FFFD."""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self._starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())
        text = self._bytes[at].tobytes().decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text


def _piece_bytes(kind: int, piece: str) -> bytes:
    if kind == _BYTE:
        return bytes([int(piece[3:-1], 16)])
    if kind == _CONTROL:
        return b""
    return " ⁇ ".encode() if kind == _UNKNOWN else piece.replace(MARK, " ").encode()


# Workers are reused between tasks, and so are the stretches they have encoded.
@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(text: Column, model_file: str) -> Column:
    """Struct of ``ids``, the piece ids of the whole text, and ``round_trip``, whether
    decoding them gives the text back.

    Null and empty texts have no ids. The driver reads ``model_file``, so executors need no
    copy. No begin or end piece is added; control strings inside a text are plain text.
    """
    model = _model(model_file)

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for texts in batches:
            for part in text_slices(texts):
                plain = [value or "" for value in texts[part].to_pylist()]
                ids, offsets = codec.encode(plain)
                ends = zip(offsets, offsets[1:], plain, strict=False)
                same = [codec.decode(ids[a:b]) == text for a, b, text in ends]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of a column of piece ids; null or no ids give an empty text."""
    model = _model(model_file)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array(
            [codec.decode(np.array(row or [], dtype=np.int64)) for row in rows.to_pylist()],
            pa.string(),
        )

    return decode(ids)
