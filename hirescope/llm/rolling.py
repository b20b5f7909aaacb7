"""Hashes of all windows of a sequence at once, with numpy."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: One fixed random number for each byte value, so that similar texts have unrelated hashes.
BYTE_VALUES = np.random.default_rng(20_260_109).integers(0, 1 << 64, 256, np.uint64)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


class Powers:
    """Powers of the base and of its inverse modulo 2**64, made longer when a text needs it."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(self.up):
            steps = np.full((2, max(size, 1 << 16) - 1), [[BASE], [INVERSE]], np.uint64)
            self.up, self.down = (np.concatenate([np.ones(1, np.uint64), np.cumprod(s)]) for s in steps)
        return self.up[:size], self.down[:size]


POWERS = Powers()


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(29)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes`` gives the hash of any part of a sequence of 64-bit numbers."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * POWERS.of(len(values))[0], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``starts`` up to ``stops``; equal parts of any two sequences have equal hashes."""
    return mixed((sums[stops] - sums[starts]) * POWERS.of(len(sums))[1][starts])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and stop, in bytes; words end at ASCII white space."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], WHITE[data], [True]])))
    return edges[::2], edges[1::2]


def word_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums over the words of a text."""
    starts, stops = word_bounds(data)
    return prefix_sums(range_hashes(prefix_sums(BYTE_VALUES[data]), starts, stops) + (stops - starts).astype(np.uint64))


def merged(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching intervals as the fewest intervals, in order; returns starts and stops."""
    if not len(starts):
        return starts, starts
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(starts[order] + sizes[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > stops[:-1]]))
    return starts[new], stops[np.append(new[1:], len(stops)) - 1]


def positions(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Every position inside intervals that do not overlap."""
    sizes = stops - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
