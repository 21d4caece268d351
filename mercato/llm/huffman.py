"""Canonical Huffman codes of limited length, and bit streams decoded block by block."""

from __future__ import annotations

import numpy as np

LONGEST = 20  # bits; a decoding table has 2**LONGEST entries
BLOCK = 256  # ids from one bit-offset checkpoint to the next


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits per symbol, at most ``LONGEST`` and with the least total (package-merge); 0 where the count is 0."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights = counts[used].astype(np.float64)
    flags, row = [np.ones(len(used), bool)], weights
    for _ in range(LONGEST - 1):
        row = np.concatenate([weights, row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        order = np.argsort(row, kind="stable")
        row = row[order]
        flags.append(order < len(used))
    take = 2 * len(used) - 2
    # From the last merge back: the symbols among the cheapest items get one more bit.
    for own in reversed(flags):
        symbols = int(own[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol, each one more than the last."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.uint64(1) << (LONGEST - lengths[order]).astype(np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST - lengths[order]).astype(np.uint64)
    return codes


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every LONGEST bits that may come next: symbol * 32 + length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    entries = (order.astype(np.uint64) << np.uint64(5)) | lengths[order]
    table = np.ones(1 << LONGEST, np.uint64)
    filled = np.repeat(entries, 1 << (LONGEST - lengths[order].astype(np.int64)))
    table[: len(filled)] = filled
    return table


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits, highest first, and the bit offset of every ``BLOCK``-th id."""
    if not len(ids):
        return b"", np.zeros(0, np.uint64)
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    code = codes[ids]
    word = starts >> 6
    room = 64 - (starts & 63) - size
    first = np.concatenate([[0], np.flatnonzero(np.diff(word)) + 1])
    kept = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
    words = np.zeros(int(ends[-1] >> 6) + 1, np.uint64)
    words[word[first]] = np.bitwise_or.reduceat(kept, first)
    over = np.flatnonzero(room < 0)
    words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes()[: int(ends[-1] + 7) // 8], starts[::BLOCK].astype(np.uint64)


def unpack(bits: bytes, offsets: np.ndarray, count: int, table: np.ndarray) -> np.ndarray:
    """The ``count`` ids of a stream; all blocks advance together, one id a step."""
    padded = bits + bytes(8)
    windows = np.ndarray((len(padded) - 3,), ">u4", padded, strides=(1,))
    at = offsets.astype(np.int64)
    last = len(bits) * 8
    out = np.empty((BLOCK, len(at)), np.uint32)
    for k in range(min(BLOCK, count)):
        found = table[(windows[at >> 3] >> (32 - LONGEST - (at & 7))) & ((1 << LONGEST) - 1)].astype(np.int64)
        out[k] = found >> 5
        at = np.minimum(at + (found & 31), last)
    return out.T.reshape(-1)[:count]
