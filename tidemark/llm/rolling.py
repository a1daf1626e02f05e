"""Hashes of any stretch of a text, from one pass over the bytes of many texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes one after the other, and where each begins and the last ends."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Stretches:
    """``hashes(starts, ends)`` of byte stretches, as differences of a running polynomial."""

    def __init__(self, data: np.ndarray):
        power = self._powers(_BASE, len(data))
        self._back = self._powers(_INVERSE, len(data))
        self._sums = np.append(np.uint64(0), np.add.accumulate(
            (data.astype(np.uint64) + np.uint64(1)) * power[:-1]))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.multiply.accumulate(np.append(np.uint64(1), np.full(count, base, np.uint64)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])
