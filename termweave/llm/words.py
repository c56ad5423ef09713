"""Words of a UTF-8 text as numpy arrays: runs of bytes other than ASCII white space."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: As a pattern for Spark's regular expressions.
WORD, BETWEEN = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and of its inverse."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(
        np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)], dtype=np.uint64) for b in (_BASE, inverse)
    )


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that their order says nothing about their content."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any spans of a sequence, each in constant time from prefix sums."""

    def __init__(self, values: np.ndarray):
        self.powers, self.inverses = _powers(1 << int(len(values) + 1).bit_length())
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        return scramble(spans + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of ``data`` (uint8) start and end; ``between`` marks the bytes outside."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~between[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, between: np.ndarray = _SPACE) -> np.ndarray:
    """A 64-bit hash of each word."""
    return SpanHash(data.astype(np.uint64) + np.uint64(1))(*word_spans(data, between))


def text_bytes(text: pa.StringScalar) -> np.ndarray:
    """The UTF-8 bytes of an Arrow string without a copy; none for null."""
    buffer = text.as_buffer() if text.is_valid else None
    return np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
