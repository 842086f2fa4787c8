"""Static binary fuse filters: about nine bits a key, no false negatives.

Each key has three places, one in each of three neighbouring segments; the XOR
of the bytes there is the key's fingerprint.  A filter is built once over a
fixed set of keys and never changed.
"""

from __future__ import annotations

import struct

import numpy as np

MAX_TRIES = 64


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return h ^ (h >> np.uint64(33))


def _places(h: np.ndarray, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three places and the fingerprint of each hashed key."""
    first = ((h >> np.uint64(40)) % np.uint64(segments)).astype(np.int64) * segment
    mask = np.uint64(segment - 1)
    within = [((h >> np.uint64(shift)) & mask).astype(np.int64) for shift in (0, 13, 26)]
    return np.stack([first + k * segment + w for k, w in enumerate(within)]), (h >> np.uint64(56) ^ h).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter of distinct unsigned 64-bit keys; of none: one that holds nothing."""
    n = len(keys)
    if not n:
        return b""
    segment = 1 << min(13, max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    size = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))) + 1
    segments = max(1, -(-size // segment) - 2)
    for seed in range(MAX_TRIES):
        places, prints = _places(_mix(keys, seed), segment, segments)
        table = _assign(places, prints, (segments + 2) * segment)
        if table is not None:
            return struct.pack("<III", seed, segment, segments) + table.tobytes()
        segments += segments // 16 + 1
    raise ValueError("the keys are not distinct")


def _assign(places: np.ndarray, prints: np.ndarray, size: int) -> np.ndarray | None:
    """Peel keys that have a place to themselves, then fill in reverse order."""
    n = places.shape[1]
    count = np.bincount(places.ravel(), minlength=size)
    owner = np.zeros(size, dtype=np.int64)
    for row in places:
        np.bitwise_xor.at(owner, row, np.arange(n))
    peeled, left = [], n
    alone = np.flatnonzero(count == 1)
    while len(alone):
        keys, first = np.unique(owner[alone], return_index=True)
        peeled.append((keys, alone[first]))
        left -= len(keys)
        touched = places[:, keys]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(owner, touched.ravel(), np.tile(keys, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    if left:
        return None
    table = np.zeros(size, dtype=np.uint8)
    for keys, own in reversed(peeled):
        table[own] = 0
        a, b, c = table[places[:, keys]]
        table[own] = prints[keys] ^ a ^ b ^ c
    return table


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about one other in 256."""
    if not filter_bytes:
        return np.zeros(len(keys), dtype=bool)
    seed, segment, segments = struct.unpack_from("<III", filter_bytes)
    table = np.frombuffer(filter_bytes, dtype=np.uint8, offset=12)
    places, prints = _places(_mix(keys, seed), segment, segments)
    a, b, c = table[places]
    return (a ^ b ^ c) == prints
