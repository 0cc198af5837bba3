"""Encode texts with a merge-type (BPE) SentencePiece model, and decode the ids again.

The encoder does not replay merges over a text. For every prefix of a word it stores the
one token that the encoding of that prefix ends with. An automaton finds the pieces that
end at each place; the right one is the piece that can follow the last token of what
precedes it, which a test of the two tokens alone decides. The ids are then read off
backwards. The work is linear in the length of a word, whatever its content.

Supported are models without a normalisation table whose pieces hold the space mark only
in front or alone, with byte fallback; ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.words import in_slices

MARK = "▁"
#: Words whose ids a Python worker remembers before it starts afresh, and the longest of them.
CACHED_WORDS = 300_000
CACHED_LENGTH = 48
#: Token pairs whose compatibility a worker remembers.
CACHED_PAIRS = 400_000
#: Characters of a text that are split into words at a time.
_SLICE = 1 << 20
#: Rows that are decoded at a time.
_ROWS = 256
_NEVER = float("inf")


class PieceModel:
    """Pieces of a model, ranked by merge priority, with the merge that makes each piece."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or spec.precompiled_charsmap
                or not spec.add_dummy_prefix or not spec.escape_whitespaces or spec.remove_extra_whitespaces
                or model.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError(f"{path}: not a merge-type model with byte fallback and plain normalisation")
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == 6}
        self.surface = [b"" if p.type != 1 else p.piece.replace(MARK, " ").encode() for p in model.pieces]
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        normal = {p.piece: (i, -p.score) for i, p in enumerate(model.pieces) if p.type == 1}
        runs = [p for p in normal if len(p) > 1 and not p.strip(MARK)]
        if any(MARK in p[1:] for p in normal if p not in runs) or len({normal[p][1] for p in runs}) > 1:
            raise ValueError(f"{path}: the space mark stands inside pieces")
        self.runs = {len(p): normal[p][0] for p in [*runs, MARK]}
        self.ids = {p: i for p, (i, _) in normal.items() if p not in runs}
        self.rank = {i: normal[p][1] if len(p) > 1 else -1.0 for p, i in self.ids.items()}
        self.text = {i: p for p, i in self.ids.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        for piece, i in self.ids.items():
            if len(piece) > 1 and (parts := self._last_merge(piece)):
                self.parts[i] = parts

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two tokens whose merge ends the encoding of a piece; None if it never becomes one token."""
        tokens = [self.ids.get(c) for c in piece]
        if None in tokens:
            return None
        while True:
            joined = [self.ids.get(self.text[a] + self.text[b]) for a, b in zip(tokens[:-1], tokens[1:], strict=True)]
            ranked = [(self.rank[t], k) for k, t in enumerate(joined) if t is not None]
            if not ranked:
                return None
            k = min(ranked)[1]
            if len(tokens) == 2:
                return tokens[0], tokens[1]
            tokens[k:k + 2] = [joined[k]]


class Encoder:
    """Encodes and decodes with one model inside a Python worker."""

    def __init__(self, model: PieceModel):
        import ahocorasick

        self.model = model
        self.pieces = ahocorasick.Automaton()
        for piece, i in model.ids.items():
            if len(piece) == 1 or i in model.parts:
                self.pieces.add_word(piece, (len(piece), i))
        self.pieces.make_automaton()
        self.words: dict[str, bytes] = {}
        self.follows: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        split_lines = "" if any("\n" in p for p in model.ids) else "\n"
        self.split = re.compile(f"  +[^ {split_lines}]*| ?[^ {split_lines}]+|[ {split_lines}]").findall

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one side of a piece while it is merged, each with the rank that absorbs it."""
        edge = self.edges.get((token, side))
        if edge is None:
            chain, absorbed, at = [], _NEVER, token
            while True:
                chain.append((at, absorbed))
                if at not in self.model.parts:
                    break
                absorbed, at = self.model.rank[at], self.model.parts[at][side]
            edge = self.edges[token, side] = chain[::-1]
        return edge

    def can_follow(self, first: int, second: int) -> bool:
        """Whether the encoding of the two pieces' joined text keeps them apart."""
        pair = first << 32 | second
        known = self.follows.get(pair)
        if known is None:
            if len(self.follows) >= CACHED_PAIRS:
                self.follows.clear()
            known = self.follows[pair] = self._stay_apart(self._edge(first, 1), self._edge(second, 0))
        return known

    def _stay_apart(self, left: list[tuple[int, float]], right: list[tuple[int, float]]) -> bool:
        model, i, j = self.model, 0, 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            joined = model.ids.get(model.text[a] + model.text[b])
            if joined is not None and model.rank[joined] < a_ends and model.rank[joined] <= b_ends:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> list[int]:
        """Ids of a text in which the space mark stands in front at most."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for end, (length, token) in self.pieces.iter(word):
            start = end + 1 - length
            if last[end + 1] is None:
                before = last[start]
                if before is None or self.can_follow(before[1], token):
                    last[end + 1] = (length, token)
        ids, at = [], len(word)
        while at:
            if last[at]:
                length, token = last[at]
                ids.append(token)
                at -= length
            else:
                ids.extend(self.model.bytes[b] for b in reversed(word[at - 1].encode()))
                at -= 1
        return ids[::-1]

    def _encode_part(self, part: str) -> bytes:
        word = part.lstrip(" ")
        spaces = len(part) - len(word)
        ids = self._encode_word((MARK if spaces else "") + word)
        runs = self.model.runs
        if spaces > 1:
            if ids[0] == runs[1]:
                ids = ids[1:]
            else:
                spaces -= 1
            longest = max(runs)
            front = [runs[longest]] * (spaces // longest)
            ids = [*front, *([runs[spaces % longest]] if spaces % longest else []), *ids]
        packed = np.array(ids, dtype=np.int32).tobytes()
        if len(part) <= CACHED_LENGTH:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            self.words[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of the text as packed 32-bit integers."""
        if not text:
            return b""
        text, out, at = " " + text.replace(MARK, " "), [], 0
        known, encode = self.words.get, self._encode_part
        while at < len(text):
            cut = at + _SLICE
            while (cut := text.find(" ", cut)) >= 0 and text[cut - 1] == " ":
                cut += 1
            cut = len(text) if cut < 0 else cut
            out.append(b"".join([known(p) or encode(p) for p in self.split(text[at:cut])]))
            at = cut
        return b"".join(out)


def decode_ids(ids: np.ndarray, surface: list[bytes]) -> str:
    """The text that ids stand for, without the space that encoding puts in front."""
    parts = [b"".join(map(surface.__getitem__, ids[at: at + _SLICE].tolist())) for at in range(0, len(ids), _SLICE)]
    return b"".join(parts).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(_model(path))


def _model_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _encode_batches(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(path)
    for batch in in_slices(batches):
        packed = [encoder.encode(t or "") for t in batch["text"].to_pylist()]
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(offsets, pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], ids], ["doc_id", "text", "ids"])


def _decode_batches(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    surface = _model(path).surface
    for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
        ids = [row.values.to_numpy() if row.is_valid else np.zeros(0, dtype=np.int32) for row in batch["ids"]]
        texts = pa.array([decode_ids(row, surface) for row in ids], pa.string())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "decoded"])


def encode_texts(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, text and ids (array of int) of every document, over its whole text.

    ``model_file`` must be readable on every executor; by default it is the 32k piece
    model in the folder that TOKENIZER_DIR names. NULL and empty texts give no ids. Other
    columns are dropped; repeated rows are encoded each.
    """
    path = _model_file(model_file)
    return _texts(documents).mapInArrow(lambda batches: _encode_batches(batches, path), "doc_id long, text string, ids array<int>")


def decode_texts(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add column decoded: the text that the ids stand for. NULL ids decode to an empty text."""
    path = _model_file(model_file)
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decode_batches(batches, path), "doc_id long, ids array<int>, decoded string")


def encode_and_decode_texts(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """What ``decode_texts`` returns for the result of ``encode_texts``, with one Python worker per task.

    One after the other, the two take a worker each, and both keep their memory while they wait for later tasks.
    """
    path = _model_file(model_file)
    return _texts(documents).mapInArrow(lambda batches: _decode_batches(_encode_batches(batches, path), path),
                                        "doc_id long, ids array<int>, decoded string")


def encoded_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text decoded from them."""
    decoded = encode_and_decode_texts(documents, model_file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Encode and decode every document with the 32k piece model."""
    return encoded_documents(spark.read.parquet(f"{location}/documents.parquet"))
