"""Static binary-fuse filters: about nine bits a key, no false negatives, one in 256 false positives.

Each key owns one slot in each of three neighbouring segments; the three stored bytes xor to
the key's fingerprint. Building peels keys off slots that only they use, all such slots at a
time, and then assigns bytes in the opposite order.
"""

from __future__ import annotations

import struct

import numpy as np

from barwise.llm.words import mix

HEADER = struct.Struct("<QII")
TRIES = 200


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots (3, n) and the fingerprint of each key."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inside, other, mask = h, mix(h), np.uint64(length - 1)
    at = np.stack([inside & mask, other & mask, (other >> np.uint64(24)) & mask])
    return (at + (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(length)).astype(np.int64), (other >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter of the distinct 64-bit ``keys``."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    length = 1 << max(2, min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, int(np.ceil(room / length)) - 2)
    for seed in range(TRIES):
        at, marks = _slots(keys, seed, length, segments)
        size = (segments + 2) * length
        count = np.bincount(at.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)
        for row in at:
            np.add.at(owner, row, np.arange(n))
        left, rounds = n, []
        while left:
            single = np.flatnonzero(count == 1)
            if not len(single):
                break
            peeled, first = np.unique(owner[single], return_index=True)
            rounds.append((peeled, single[first]))
            for row in at[:, peeled]:
                np.subtract.at(count, row, 1)
                np.subtract.at(owner, row, peeled)
            left -= len(peeled)
        if not left:
            table = np.zeros(size, np.uint8)
            for peeled, slot in reversed(rounds):
                a, b, c = at[:, peeled]
                table[slot] = marks[peeled] ^ table[a] ^ table[b] ^ table[c] ^ table[slot]
            return HEADER.pack(seed, length, segments) + table.tobytes()
    raise RuntimeError(f"no filter found for {n} keys")


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; always true for the keys it was built from."""
    seed, length, segments = HEADER.unpack_from(data)
    table = np.frombuffer(data, np.uint8, offset=HEADER.size)
    (a, b, c), marks = _slots(keys.astype(np.uint64), seed, length, segments)
    return (table[a] ^ table[b] ^ table[c]) == marks
