"""Word shingles of texts as sorted 64-bit hashes, and slices of such sets."""

from __future__ import annotations

import numpy as np

_PRIME = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_POWERS = np.ones((2, 1), np.uint64)


def _byte_values() -> np.ndarray:
    """By byte: 0 for ASCII white space, else one more than the byte with A-Z lower-cased."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[ord("A") : ord("Z") + 1] += np.uint64(32)
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


_VALUES = _byte_values()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """Powers of an odd number and of its inverse modulo 2**64."""
    global _POWERS
    if _POWERS.shape[1] < n:
        size = max(n, 1 << 17)
        factors = np.ones((2, size), np.uint64)
        factors[0, 1:], factors[1, 1:] = np.uint64(_PRIME), np.uint64(pow(_PRIME, -1, 1 << 64))
        _POWERS = np.multiply.accumulate(factors, axis=1)
    return _POWERS[:, :n]


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word: A-Z lower-cased, words parted by ASCII white space."""
    values = _VALUES[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    word = values > 0
    starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(len(values))
    return mix(np.add.reduceat(values * powers, starts) * inverse[starts])


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` words in a row; of all words, if there are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(len(words) - width + 1, 1)
    total = np.full(n, len(words) if len(words) < width else width, np.uint64)
    for i in range(min(width, len(words))):
        total = mix(total * np.uint64(_PRIME) + words[i : i + n])
    return np.unique(total)


def set_digest(tokens: np.ndarray) -> int:
    """A hash of the whole set, as a signed 64-bit integer."""
    return int(np.add.reduce(mix(tokens ^ np.uint64(_PRIME))).astype(np.int64))


class Slices:
    """Keys such that two sets similar enough always share one.

    Two sets whose Jaccard similarity is at least ``percent`` / 100 differ in a
    bounded number of elements. Elements are dealt by hash to more slices than
    that bound, so at least one slice holds the same elements in both. The bound
    grows with the size of the sets; sizes are therefore cut into bands, each
    with its own number of slices, and a set has keys in every band in which a
    partner of at least its own size may lie.
    """

    def __init__(self, percent: int, growth: float = 1.5):
        self.percent, self.growth, self.first = percent, growth, [1]
        self.shared: dict[int, int] = {}

    def _band(self, size: int) -> int:
        """The band that holds ``size``: bands begin at ``first`` and end before the next."""
        while self.first[-1] <= size:
            self.first.append(max(self.first[-1] + 1, int(self.first[-1] * self.growth)))
        return int(np.searchsorted(self.first, size, side="right")) - 1

    def _counts(self, band: int) -> tuple[int, int]:
        """The most elements in which two similar sets of a band differ, and its number of slices."""
        largest = self.first[band + 1] - 1
        # |A ^ B| <= (1 - t) / (1 + t) * (|A| + |B|)
        differ = (100 - self.percent) * 2 * largest // (100 + self.percent)
        # With more slices than that, similar sets share several, unlike ones rarely more than one.
        return differ, differ + 1 + (2 + differ * 30 // 100 if differ else 0)

    def _least_shared(self, size: int) -> int:
        """Slices that a set of this size has in common with any similar one, empty ones included."""
        if size not in self.shared:
            other = np.arange(-(-size * self.percent // 100), size * 100 // self.percent + 1)
            differ = (100 - self.percent) * (size + other) // (100 + self.percent)
            # The highest band in which both have keys.
            highest = np.minimum(size, other) * 100 // self.percent
            self._band(int(highest.max()))
            bands = np.searchsorted(self.first, highest, side="right") - 1
            counts = {b: self._counts(b)[1] for b in set(bands.tolist())}
            self.shared[size] = int(min(np.array([counts[b] for b in bands.tolist()]) - differ))
        return self.shared[size]

    def keys(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """Keys of a non-empty sorted set, and how many of them any similar set shares at least."""
        found, empty, sparse = [], 0, False
        for band in range(self._band(len(tokens)), self._band(len(tokens) * 100 // self.percent) + 1):
            differ, count = self._counts(band)
            slot = ((tokens >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
            salt = mix(slot[starts] * np.uint64(1 << 20) + np.uint64(band + 1))
            found.append(mix(np.add.reduceat(mix(tokens + np.uint64(band)), starts) ^ salt))
            empty = max(empty, count - len(starts))
            if len(starts) <= differ:
                # So many are empty that the equal slices may all be among them.
                sparse = True
                gaps = np.setdiff1d(np.arange(count, dtype=np.uint64), slot[starts])
                found.append(mix(gaps * np.uint64(1 << 20) + np.uint64(band + 1)))
        return np.concatenate(found), 1 if sparse else max(1, self._least_shared(len(tokens)) - empty)
