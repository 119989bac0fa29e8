"""Static range asymmetric numeral system (rANS) over blocks of token ids.

One table of frequencies serves many blocks, and every block can be decoded on
its own.  A block deals its ids over interleaved lanes, each with a 64-bit
state, so that NumPy codes one id of every lane at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

TOTAL_BITS = 20
LANES = 4096
IDS_PER_LANE = 64

_U = np.uint64
_WORD = _U(32)
_LOW = _U(1 << 32)


class CodingError(ValueError):
    """Coded ids that don't lead back to the state they were coded from."""


@dataclass
class FrequencyTable:
    """How often each id occurs, scaled so that all frequencies add up to 2 ** TOTAL_BITS."""

    frequency: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        """The table of ``ids`` (at least one).  Every id that occurs keeps a frequency of 1 or more."""
        counts = np.bincount(ids)
        used = np.flatnonzero(counts)
        total = 1 << TOTAL_BITS
        if len(used) > total:
            raise CodingError(f"{len(used)} different ids don't fit a table of {total}")
        scaled = np.maximum(1, (counts[used] * (total / len(ids))).astype(np.int64))
        # Rounding leaves the sum a little off.  The most frequent ids make up for it, each by a share of what it has.
        order = np.argsort(-scaled, kind="stable")
        while gap := total - int(scaled.sum()):
            spare = np.abs(gap) if gap > 0 else scaled[order] - 1
            step = np.minimum(spare, -(-np.abs(gap) * scaled[order] // total))
            step = np.minimum(step, np.maximum(0, abs(gap) - (np.cumsum(step) - step)))
            scaled[order] += np.sign(gap) * step
        frequency = np.zeros(len(counts), dtype=np.uint32)
        frequency[used] = scaled
        return cls(frequency)

    @cached_property
    def start(self) -> np.ndarray:
        return np.cumsum(self.frequency, dtype=_U) - self.frequency

    @cached_property
    def symbol(self) -> np.ndarray:
        """The id at each of the 2 ** TOTAL_BITS places."""
        return np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency)


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """(final lane states, 32-bit words) of ``ids``, coded from back to front."""
    lanes = max(1, min(LANES, len(ids) // IDS_PER_LANE))
    states = np.full(lanes, _LOW, dtype=_U)
    frequency, start = table.frequency.astype(_U), table.start
    words = []
    for at in range((max(len(ids), 1) - 1) // lanes * lanes, -1, -lanes):
        now = ids[at:at + lanes]
        f, state = frequency[now], states[:len(now)]
        full = (state >> _U(64 - TOTAL_BITS)) >= f
        words.append(state[full].astype(np.uint32))
        state[full] >>= _WORD
        # (state // f) * total + state % f + start, with a single division.
        state += state // f * (_U(1 << TOTAL_BITS) - f) + start[now]
    return states, np.concatenate(words[::-1])


def decode(n: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable) -> np.ndarray:
    """The ``n`` ids behind ``states`` and ``words``."""
    ids, states, lanes, used = np.empty(n, dtype=np.uint32), states.copy(), len(states), 0
    frequency, start, symbol = table.frequency.astype(_U), table.start, table.symbol
    for at in range(0, n, lanes):
        state = states[:min(lanes, n - at)]
        place = state & _U((1 << TOTAL_BITS) - 1)
        now = symbol[place]
        ids[at:at + lanes] = now
        state[:] = frequency[now] * (state >> _U(TOTAL_BITS)) + place - start[now]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | words[used:used + len(low)]
        used += len(low)
    if used != len(words) or (states != _LOW).any():
        raise CodingError("coded ids don't lead back to the first state")
    return ids
