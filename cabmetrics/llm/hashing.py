"""Polynomial hashes of words and windows over whole byte arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

_RANDOM = np.random.default_rng(20240607)
BASE = int(_RANDOM.integers(2**62, dtype=np.uint64)) * 2 + 1
#: A random value per byte, so that sums over different strings differ in all bits.
BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
#: The same with A-Z as a-z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = LOWER_VALUES[97:123]
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Polynomials modulo a power of two can't tell some strings of 512 bytes and more apart, so long words get another hash.
LONG_WORD = 256
#: Bytes hashed at a time; some 40 bytes of memory go with each.
PIECE = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2 ** 64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Hasher:
    """Hashes strings inside a byte array by differences of prefix sums."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.up, self.down = powers(BASE, 0), powers(BASE, 0)

    def prefix_sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            size = max(len(data) + 1, PIECE + 1024)
            self.up, self.down = powers(BASE, size), powers(pow(BASE, -1, 2**64), size)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Hash of every window of ``width`` bytes, by its start."""
        count = len(sums) - width
        return mixed((sums[width:] - sums[:count]) * self.down[:count]) if count > 0 else np.zeros(0, np.uint64)


def pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut an array into ranges of about ``PIECE`` bytes that end at white space."""
    start = 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and not WHITE[data[end]]:
            step = WHITE[data[end : end + 4096]]
            end += int(step.argmax()) if step.any() else len(step)
        yield start, min(end, len(data))
        start = end


def word_hashes(hasher: Hasher, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word, words being what stands between white space."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end in pieces(data):
        piece = data[start:end]
        solid = np.zeros(len(piece) + 2, np.int8)
        solid[1:-1] = ~WHITE[piece]
        edges = np.flatnonzero(np.diff(solid))
        found = hasher.between(hasher.prefix_sums(piece), edges[::2], edges[1::2])
        for i in np.flatnonzero(edges[1::2] - edges[::2] >= LONG_WORD):
            word = hasher.values[piece[edges[2 * i] : edges[2 * i + 1]]].tobytes()
            found[i] = int.from_bytes(hashlib.sha256(word).digest()[:8], "little")
        hashes.append(found)
        places.append(edges[::2] + start)
    return np.concatenate(hashes), np.concatenate(places)
