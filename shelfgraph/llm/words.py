"""Word splitting and rolling hashes over UTF-8 bytes, vectorised with numpy.

These helpers work on one text at a time inside a Spark task. Hashes are
polynomials modulo 2**64 over random byte values, read off prefix sums, so all
windows of a text cost a few array operations whatever the window length.
"""

from __future__ import annotations

import numpy as np

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_WORD = np.ones(256, dtype=np.int8)
_IS_WORD[list(WHITE_SPACE)] = 0

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 4096)
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BYTES = _Powers(0x9E3779B97F4A7C15)
_WORDS = _Powers(0xD1B54A32D192ED03)
_CHECK = _Powers(0x8CB92BA72F3D8DD7)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words of ``data``, split at ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _IS_WORD[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word given by its byte offsets."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _BYTES.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _windows(words: np.ndarray, size: int, powers: _Powers) -> np.ndarray:
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers.upto(len(words))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up, out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, by start position."""
    return _windows(words, size, _WORDS)


def window_checks(words: np.ndarray, size: int) -> np.ndarray:
    """A second, independent 32-bit hash of every run of ``size`` words."""
    return (_windows(mix(words), size, _CHECK) >> np.uint64(33)).astype(np.int32)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of ``size`` values, by doubling run lengths."""
    if len(values) < size:
        return values[:0]
    span, out = 1, values
    while 2 * span <= size:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = size - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out
