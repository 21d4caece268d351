"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of digits, letters and characters beyond ASCII; A-Z count as
a-z.  In UTF-8 that is a class of bytes, so finding, folding and hashing words
are a few array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
    for b in range(256)
)
_FOLD = np.frombuffer(FOLD, np.uint8).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_KEPT = 1 << 20  # powers kept between calls; a longer text computes its own
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) >= n:
        return _powers, _inverse

    def powers(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    found = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))
    if n <= _KEPT:
        _powers, _inverse = found
    return found


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values`` (64-bit, overwritten); spans must start after the first value."""
    power, inverse = _scales(len(values) + 1)
    values *= power[: len(values)]
    np.cumsum(values, out=values)
    return mix((values[ends - 1] - values[starts - 1]) * inverse[starts])


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more at the end)."""
    coded = [(t or "").encode() for t in texts]
    letters = _FOLD[np.frombuffer(b"\0" + b"\0".join(coded) + b"\0", np.uint8)]
    inside = letters != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2]
    begins = np.cumsum([1] + [len(c) + 1 for c in coded])
    return span_hashes(letters, starts, edges[1::2]), np.searchsorted(starts, begins)


def shingles(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``n`` words within a text, and where each text's begin.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    words = np.diff(bounds)
    counts = np.where(words >= n, words - n + 1, np.minimum(words, 1))
    begins = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(bounds[:-1] - begins[:-1], counts) + np.arange(begins[-1])
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    left = np.repeat(np.minimum(words, n), counts)
    for k in range(n):
        out = (out + np.where(k < left, padded[first + k], np.uint64(0))) * np.uint64(_BASE)
        out ^= out >> np.uint64(32)
    return mix(out), begins


def slices(texts: Sequence[str | None], chars: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``chars`` characters in all; a longer text stands alone."""
    begin = size = 0
    for at, text in enumerate(texts):
        n = len(text or "")
        if at > begin and size + n > chars:
            yield begin, at
            begin, size = at, 0
        size += n
    if begin < len(texts):
        yield begin, len(texts)
