"""Hashes of all words of a text at once, without a Python loop over the words."""

from __future__ import annotations

import numpy as np

_CHUNK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
# One random 64-bit value per byte, so that words differ in more than their byte sums.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

WHITE_SPACE = np.zeros(256, np.uint8)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = 1


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown to the longest text."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(_CHUNK, 1 << (n - 1).bit_length())
            self.up = _series(_BASE, size)
            self.down = _series(pow(_BASE, -1, 2**64), size)
        return self.up, self.down


def _series(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def run_hashes(data: bytes, classes: np.ndarray, skip: int) -> np.ndarray:
    """One hash per run of bytes of equal class, in order, leaving out class ``skip``.

    ``classes`` gives the class of each byte value. Equal runs have equal hashes wherever
    they stand: the hash is a polynomial in the bytes, taken from running sums and divided
    by the power at the run's start.
    """
    if not data:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(data, np.uint8)
    kinds = classes[raw]
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    starts = np.concatenate(([0], edges))
    ends = np.concatenate((edges, [len(raw)]))
    wanted = kinds[starts] != skip
    starts, ends = starts[wanted], ends[wanted]
    up, down = _POWERS.to(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])
