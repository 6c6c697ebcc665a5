"""64-bit fingerprints of word shingles, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Seeded draws: one value per byte, the base of the position weights, one odd weight per place in a shingle.
_RNG = np.random.default_rng(20_240_607)
_BYTE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Texts are hashed together in groups of about this many bytes, to keep temporary arrays small.
GROUP_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Fingerprints of any parts of a buffer, each in constant time once it is loaded."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def load(self, buf: np.ndarray) -> None:
        if len(buf) > len(self.up):
            n = max(len(buf), 2 * GROUP_BYTES)
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        self.sums = np.zeros(len(buf) + 1, np.uint64)
        np.cumsum(_BYTE[buf] * self.up[: len(buf)], out=self.sums[1:])

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The fingerprints of the parts from each ``start`` to its ``end``."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


class ShingleHasher:
    """Sets of distinct ``size``-word shingles; words are runs of anything but white space
    (space, tab, line breaks), with A-Z lower-cased. A text of fewer words, but not none, has one
    shingle, its whole word sequence; null, empty and blank texts have none."""

    def __init__(self, size: int = 5):
        self.size = size
        self.places = _RNG_PLACES[:size]
        self.rolling = RollingHash()

    def _words(self, buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each word in a buffer that begins and ends with white space."""
        space = _SPACE[buf]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        start, end = edge[::2], edge[1::2]
        self.rolling.load(buf)
        return start, self.rolling.part(start, end)

    def _group(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        buf = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        start, words = self._words(buf)
        first = np.cumsum([1] + [len(t) + 1 for t in texts])
        at = np.searchsorted(start, first)
        k = self.size
        rolled = np.zeros(max(0, len(words) - k + 1), np.uint64)
        for j in range(k if len(rolled) else 0):
            rolled += words[j : j + len(rolled)] * self.places[j]
        rolled = mix(rolled)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= k:
                yield np.unique(rolled[a : b - k + 1])
            else:
                yield mix((words[a:b] * self.places[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0]

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The sorted distinct shingle fingerprints of each text, in order."""
        group: list[bytes] = []
        held = 0
        for text in texts:
            group.append((text or "").encode("utf-8", "surrogatepass").lower())
            held += len(group[-1])
            if held >= GROUP_BYTES:
                yield from self._group(group)
                group, held = [], 0
        if group:
            yield from self._group(group)


_RNG_PLACES = _RNG.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def set_fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a whole set, whatever the order of its members."""
    with np.errstate(over="ignore"):
        total = mix(shingles ^ _MIX).sum() + np.uint64(len(shingles))
    return int(np.int64(total.view(np.int64)))
