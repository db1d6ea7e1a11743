"""64-bit hashes of the words of a text, computed with whole-array steps."""

from __future__ import annotations

import functools

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_BACK = pow(_ODD, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _kinds() -> np.ndarray:
    """By code point: 0 white space and controls, 1 letters, digits and underscore, 2 the rest."""
    kinds = np.full(0x110000, 2, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalnum() or char == "_":
            kinds[code] = 1
        elif char.isspace() or code < 32:
            kinds[code] = 0
    return kinds


@functools.cache
def _values() -> np.ndarray:
    """By code point: a random-looking 64-bit value."""
    return mix(np.arange(0x110000, dtype=np.uint64) + np.uint64(_ODD))


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _ODD, np.uint64), np.full(size, _BACK, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def token_spans(text: str, symbols: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, starts, ends) of the words, and of runs of symbols if asked for, in lower-case ``text``."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    kinds = _kinds()[codes]
    if not symbols:
        kinds = kinds & 1
    edges = np.concatenate(([0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, [len(codes)])).astype(np.int64)
    if not len(codes):
        return codes, edges[:0], edges[:0]
    taken = kinds[edges[:-1]] > 0
    return codes, edges[:-1][taken], edges[1:][taken]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch of ``codes``; stretches with equal codes have equal hashes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(max(1 << 17, 1 << (len(codes) - 1).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_values()[codes] * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def token_hashes(text: str, symbols: bool = False) -> np.ndarray:
    """One hash for each word of ``text`` (letters, digits, underscore; case ignored), in order."""
    return span_hashes(*token_spans(text, symbols))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole text if it has fewer words."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(_ODD) + words[k : k + len(out)]
    return mix(out)
