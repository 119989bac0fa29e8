"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks through a text once.  At each position it keeps the best way to
reach it and a pointer to where the last piece began.  No piece is longer than
``max_piece``, so only that many positions matter for what follows; as soon as
the paths from all of them run through one common boundary, everything before
it is final, its ids are handed out, and memory is freed.

Unigram models choose the path with the greatest score.  In models of merged
pairs, a path is valid only if each two neighbouring pieces are what merging
their joint text gives; exactly one path to every position is, and it is the
segmentation that merging the whole text would end in.
"""

from __future__ import annotations

import os
import struct
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import blocks
from cardwatch.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS = 700_000
CACHED_LENGTH = 64
SHARED_LENGTH = 6


class Codec:
    """Encoder and decoder of one SentencePiece model, given as its serialized bytes.

    Supports unigram and pair-merging models with identity normalisation, the
    kind whose pieces never contain a space mark after another character.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as formats
        proto = formats.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only models with identity normalisation are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.merging = proto.trainer_spec.model_type == formats.TrainerSpec.BPE
        piece = formats.ModelProto.SentencePiece
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (piece.NORMAL, piece.USER_DEFINED)}
        self.scores = [p.score for p in proto.pieces]
        self._merge_scores = {p: self.scores[i] for p, i in self.ids.items()}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == piece.UNKNOWN)
        self.byte_ids = [0] * 256
        self.byte_fallback = bool(proto.trainer_spec.byte_fallback)
        self.output: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            self.output.append(p.piece.replace(SPACE, " ").encode() if p.type in (piece.NORMAL, piece.USER_DEFINED)
                               else b" \xe2\x81\x87 " if p.type == piece.UNKNOWN else b"")
            if p.type == piece.BYTE:
                value = int(p.piece[3:5], 16)
                self.byte_ids[value], self.output[i] = i, bytes([value])
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that cross a word border are not supported")
        self.max_piece = max(map(len, self.ids))
        self.lowest = min(self.scores) - 10
        # Lengths of the pieces that end in the given three characters, longest first.
        ends: dict[str, set[int]] = {}
        for p in self.ids:
            if len(p) > 2:
                ends.setdefault(p[-3:], {1, 2}).add(len(p))
        self.lengths = {end: tuple(sorted(found, reverse=True)) for end, found in ends.items()}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}
        self._heads: dict[str, tuple[str, ...]] = {}
        # No piece crosses from a word into the space before the next, or over a line
        # break that no piece contains, so each such part can be encoded alone.
        self._line_break = "" if any("\n" in p for p in self.ids) else "\n"
        stop = re.escape(SPACE + self._line_break)
        self._parts = re.compile(f"{SPACE}*[^{stop}]+|{SPACE}+" + ("|\n" if self._line_break else ""))

    def merged(self, text: str) -> list[str]:
        """The pieces left after merging neighbours, best score first and leftmost among equals."""
        parts, value = list(text), self._merge_scores.get
        scores = [value(a + b, -np.inf) for a, b in zip(parts[:-1], parts[1:], strict=True)]
        while scores and (best := max(scores)) > -np.inf:
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = value(parts[k - 1] + parts[k], -np.inf)
            if k < len(scores):
                scores[k] = value(parts[k] + parts[k + 1], -np.inf)
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives these two; ``left`` is empty at the front."""
        key = (left, right)
        fits = self._pairs.get(key)
        if fits is None:
            if len(self._pairs) >= CACHED_WORDS:
                self._pairs.clear()
            fits = self._pairs[key] = self.merged(left + right) == ([left, right] if left else [right])
        return fits

    def _last_piece(self, window: str, last: list[str], best: list[float], end: int) -> str:
        """The piece that ends at ``end`` on the best way there; ``last`` and ``best`` describe earlier positions."""
        ids, pairs, merging = self.ids, self._pairs, self.merging
        choice, score = "", -np.inf
        for length in self.lengths.get(window[end - 3:end], (2, 1)) if end > 2 else (2, 1):
            start = end - length
            if start < 0:
                continue
            piece = window[start:end]
            if piece in ids or length == 1:
                if merging:
                    fits = pairs.get((last[start], piece))
                    if fits or (fits is None and self._fits(last[start], piece)):
                        return piece
                else:
                    value = best[start] + (self.scores[ids[piece]] if piece in ids else self.lowest)
                    if value > score:
                        choice, score = piece, value
        best.append(score)
        return choice

    def segment(self, text: Iterable[str]) -> Iterable[str]:
        """The pieces of a text given character by character, each as soon as it is certain."""
        last, best = [""], [0.0]
        if isinstance(text, str) and len(text) <= CACHED_LENGTH:
            if self.merging:
                return self._path(self._merged_word(text), len(text))
            for end in range(1, len(text) + 1):
                last.append(self._last_piece(text, last, best, end))
            return self._path(last, len(text))
        return self._stream(text)

    def _merged_word(self, text: str) -> list[str]:
        """The last piece of every front part of a short text, for models that merge pairs.

        A front part's pieces don't depend on what follows, so words that begin
        alike share the search through their first characters.
        """
        ids, pairs, lengths, short = self.ids, self._pairs, self.lengths, (2, 1)
        head = text[:SHARED_LENGTH]
        known = self._heads.get(head)
        last = list(known) if known else [""]
        for end in range(len(last), len(text) + 1):
            for length in lengths.get(text[end - 3:end], short) if end > 2 else short:
                if length > end:
                    continue
                piece = text[end - length:end]
                if length == 1:
                    break
                if piece in ids:
                    before = last[-length]
                    fits = pairs.get((before, piece))
                    if fits or (fits is None and self._fits(before, piece)):
                        break
            last.append(piece)
            if end == SHARED_LENGTH:
                if len(self._heads) >= CACHED_WORDS:
                    self._heads.clear()
                self._heads[head] = tuple(last)
        return last

    def _stream(self, text: Iterable[str]) -> Iterator[str]:
        window, last, best = "", [""], [0.0]
        for character in text:
            window += character
            end = len(window)
            last.append(self._last_piece(window, last, best, end))
            if end >= 4 * self.max_piece and (common := self._common_boundary(last, end)):
                yield from self._path(last, common)
                # Positions whose paths miss the boundary are too far back to matter any more.
                window, last, best = window[common:], last[common:], best[common:]
        yield from self._path(last, len(window))

    def _common_boundary(self, last: list[str], end: int) -> int:
        """The latest position that the paths to all positions in reach run through, or 0."""
        heads = set(range(end - self.max_piece + 1, end + 1))
        while len(heads) > 1:
            furthest = max(heads)
            heads.remove(furthest)
            heads.add(furthest - len(last[furthest]))
        return heads.pop()

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        pieces = []
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _encode_part(self, part: str) -> bytes:
        """The ids of one part as packed 32-bit integers."""
        found: list[int] = []
        for piece in self.segment(part):
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.byte_fallback:
                found += [self.byte_ids[b] for b in piece.encode()]
            else:
                found.append(self.unknown)
        return struct.pack(f"={len(found)}i", *found)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; an empty text has none."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        words, parts = self._words, self._parts.findall(self.prefix + text.replace(" ", SPACE))
        if len(words) > CACHED_WORDS:
            words.clear()
        found = list(map(words.get, parts))
        if None in found:
            for k, part in enumerate(parts):
                if found[k] is None:
                    found[k] = words.get(part) or self._encode_part(part)
                    if len(part) <= CACHED_LENGTH:
                        words[part] = found[k]
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding put in front."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_codecs: dict[bytes, Codec] = {}


def _codec(model: bytes) -> Codec:
    """This worker's codec, kept with its word cache between tasks."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = Codec(model)
    return _codecs[model]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids, round_trip) for every row of ``docs`` (doc_id, text).

    ``round_trip`` tells whether decoding the ids gives the text back.  Null and
    empty texts have no ids and do.  The search needs no shuffle.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for block in blocks(batches):
            texts = [t or "" for t in block.rows.column("text").to_pylist()]
            ids = [codec.encode(t) for t in texts]
            sizes = np.array([len(i) for i in ids], dtype=np.int64)
            same = [codec.decode(i) == t for i, t in zip(ids, texts, strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                                             pa.array(np.concatenate(ids), pa.int32()))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(sizes), lists, pa.array(same)],
                                             ["doc_id", "n_tokens", "ids", "round_trip"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, round_trip boolean"))


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) for every row of ``encoded`` (doc_id, ids); null ids decode to an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], dtype=np.int32)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return (encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids")
            .mapInArrow(decode, "doc_id long, text string"))


def load_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The serialized model from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and check that its ids decode to the same text."""
    return encode_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), load_model())
