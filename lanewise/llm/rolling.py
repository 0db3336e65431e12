"""Hashes of many substrings of one byte string, from running sums."""

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1


@functools.lru_cache(maxsize=32)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    pair = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        pair.append(np.cumprod(powers))
    return pair[0], pair[1]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits, one to one."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    return hashes


class Substrings:
    """Hashes of `data[start:end]`, equal for equal bytes wherever they stand."""

    def __init__(self, data: bytes):
        self.powers, self.inverse = _powers(1 << max(12, len(data).bit_length()))
        codes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * self.powers[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])
