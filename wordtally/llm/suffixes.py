"""Polynomial hashes of byte ranges, and suffix order by comparing hashes."""

from __future__ import annotations

import numpy as np

MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class _Powers:
    """Powers of an odd multiplier and of its inverse, modulo 2**64."""

    def __init__(self, multiplier: int):
        self.bases = np.array([multiplier, pow(multiplier, -1, 1 << 64)], "u8")
        self.table = np.ones((2, 1), "u8")

    def upto(self, n: int) -> np.ndarray:
        if n > self.table.shape[1]:
            steps = np.repeat(self.bases[:, None], 2 * n, axis=1)
            steps[:, 0] = 1
            self.table = np.multiply.accumulate(steps, axis=1)
        return self.table


_POWERS = {m: _Powers(m) for m in MULTIPLIERS}


class PrefixHashes:
    """Hashes of any range of ``text`` from one pass over it."""

    def __init__(self, text: bytes, multiplier: int = MULTIPLIERS[0]):
        powers, self.inverse = _POWERS[multiplier].upto(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, "u8")
        np.cumsum((np.frombuffer(text, "u1") + np.uint64(1)) * powers[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def every(self, width: int) -> np.ndarray:
        """Hashes of all ranges of ``width`` bytes, with their bits mixed."""
        n = len(self.sums) - width
        h = (self.sums[width:] - self.sums[:n]) * self.inverse[:n]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


class SuffixOrder:
    """Strings ``text[start : start + length]`` in order, with their common extensions.

    Two strings are compared by a binary search for the length up to which their hashes
    agree, then by the next byte; a merge sort does all comparisons of a step at once.
    ``order`` lists the strings, and ``common[i]`` is the length of the common start of
    ``order[i - 1]`` and ``order[i]``.  These lengths are verified on the bytes; should
    two different ranges have one hash, the sort is repeated with another multiplier.
    """

    def __init__(self, text: bytes, start: np.ndarray, length: np.ndarray):
        self.start, self.length, self.bytes = start, length, np.frombuffer(text + b"\0", "u1")
        for multiplier in MULTIPLIERS:
            self.hashes = PrefixHashes(text, multiplier)
            self.order = self._sorted()
            before, after = self.order[:-1], self.order[1:]
            self.common = np.r_[0, self._common(before, after)] if len(start) else np.zeros(0, "i8")
            ranges = zip(start[before].tolist(), start[after].tolist(), self.common[1:].tolist())
            if all(text[a : a + n] == text[b : b + n] for a, b, n in ranges):
                return
        raise RuntimeError("hashes collide under every multiplier")

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of strings ``a`` and ``b``, pair by pair."""
        sums, inverse = self.hashes.sums, self.hashes.inverse
        from_a, from_b = self.start[a], self.start[b]
        base_a, base_b, scale_a, scale_b = sums[from_a], sums[from_b], inverse[from_a], inverse[from_b]
        low, high = np.zeros(len(a), "i8"), np.minimum(self.length[a], self.length[b])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            same = (sums[from_a + middle] - base_a) * scale_a == (sums[from_b + middle] - base_b) * scale_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common = self._common(a, b)
        end_a, end_b = common == self.length[a], common == self.length[b]
        next_a, next_b = self.bytes[self.start[a] + common], self.bytes[self.start[b] + common]
        return ~end_b & (end_a | (next_a < next_b))

    def _sorted(self) -> np.ndarray:
        n = len(self.start)
        order, width, at = np.arange(n), 1, np.arange(n)
        while width < n:
            # Each string finds its place in the neighbouring run; on ties the left run goes first.
            run = at // width
            left = run % 2 == 0
            first = np.minimum((run + np.where(left, 1, -1)) * width, n)
            low, high = first.copy(), np.minimum(first + width, n)
            for _ in range(width.bit_length()):
                open_ = np.flatnonzero(low < high)
                middle = (low[open_] + high[open_]) >> 1
                mine, other, from_left = order[open_], order[middle], left[open_]
                before = self._less(np.where(from_left, other, mine), np.where(from_left, mine, other))
                after = before == from_left  # the other string goes before this one
                low[open_] = np.where(after, middle + 1, low[open_])
                high[open_] = np.where(after, high[open_], middle)
            place = run // 2 * 2 * width + at % width + low - first
            merged = np.empty_like(order)
            merged[place] = order
            order, width = merged, 2 * width
        return order
