"""Vectorised word and byte hashing over Arrow text columns.

Words are maximal runs of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return.  All of these are single bytes in
UTF-8, so words can be cut on the bytes of a whole block of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_U = np.uint64
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_STEP = _U(0x9E3779B97F4A7C15)
_STEP_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, dtype=_U)
_inverse_powers = np.ones(1, dtype=_U)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=_U) * _STEP)
_BYTE_CODE_LOWER = _BYTE_CODE.copy()
_BYTE_CODE_LOWER[65:91] = _BYTE_CODE[97:123]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash step and of its inverse."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, step in (("_powers", _STEP), ("_inverse_powers", _STEP_INVERSE)):
            values = np.full(size, step, dtype=_U)
            values[0] = 1
            globals()[name] = np.multiply.accumulate(values)
    return _powers[:n], _inverse_powers[:n]


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which the hash of any byte range follows (see ``range_hash``)."""
    powers, _ = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum((_BYTE_CODE_LOWER if lower else _BYTE_CODE)[data] * powers, out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent 64-bit hashes of the byte ranges [start, end)."""
    _, inverse = _powers_to(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(_U))


@dataclass
class Block:
    """Some consecutive texts of a batch as bytes.  ``offsets`` cut ``data`` into texts."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text the index of its first word."""
        n = len(self.data)
        if not n:
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(len(self.offsets), dtype=np.int64)
        word = _IS_WORD[self.data]
        edge = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        before = np.concatenate(([False], word[:-1]))
        before[edge] = False
        after = np.concatenate((word[1:], [False]))
        after[edge - 1] = False
        starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and for each text the index of its first word."""
        starts, ends, firsts = self.words()
        return range_hash(prefix_hashes(self.data, lower), starts, ends), firsts


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of whole texts of about ``size`` bytes; null texts become empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        if not len(texts):
            continue
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield Block(batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
            at = to


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, ignoring text borders."""
    n = max(0, len(words) - length + 1)
    h = np.zeros(n, dtype=_U)
    for k in range(length):
        h = (h ^ words[k:k + n]) * _STEP
        h ^= h >> _U(29)
    return mix(h)


def shingle_sets(block: Block, length: int = 5) -> list[np.ndarray]:
    """For each text its sorted distinct hashes of ``length``-word shingles, A-Z lower-cased.

    A text with fewer words has its whole word sequence as the only shingle;
    a text without words has none.
    """
    words, firsts = block.word_hashes(lower=True)
    windows = window_hashes(words, length)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= length:
            sets.append(np.unique(windows[a:b - length + 1]))
        elif b > a:
            sets.append(window_hashes(words[a:b], b - a) ^ _U(b - a))
        else:
            sets.append(np.zeros(0, dtype=_U))
    return sets


def as_long(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed integers, the form Spark's ``long`` carries."""
    return values.view(np.int64)
