"""Word shingles of whole texts as 64-bit hashes, computed on a block of texts at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A
text's shingles are its runs of five words; a text with one to four words has
one shingle, the whole sequence.  Hashes are uniform, so two different shingles
of two texts are taken for equal about once in 10^13 comparisons of long texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WIDTH = 5
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self) -> None:
        self._grow(BLOCK_BYTES)

    def _grow(self, size: int) -> None:
        self.powers = _powers(_BASE, size)
        self.inverses = _powers(_INVERSE, size)

    def sets(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """One array per text, in order; empty for a text without words."""
        block: list[bytes] = []
        size = 0
        for text in texts:
            if block and size + len(text) > BLOCK_BYTES:
                yield from self._block(block)
                block, size = [], 0
            block.append(text)
            size += len(text)
        if block:
            yield from self._block(block)

    def _block(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        # One space before each text keeps the words of neighbouring texts apart.
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
        if len(data) > len(self.powers):
            self._grow(len(data))
        space = _SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2]
        sums = np.cumsum(_LETTER[data] * self.powers[: len(data)])
        words = mix((sums[ends] - sums[starts - 1]) * self.inverses[starts])
        text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
        first = np.searchsorted(starts, text_starts)
        runs = np.zeros(max(len(words) - WIDTH + 1, 0), dtype=np.uint64)
        for k in range(WIDTH):
            runs = runs * np.uint64(_BASE) + words[k : k + len(runs)]
        runs = mix(runs)
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - begin >= WIDTH:
                yield np.unique(runs[begin : end - WIDTH + 1])
            elif end > begin:
                whole = 0
                for word in words[begin:end].tolist():
                    whole = (whole * _BASE + word + 1) % (1 << 64)
                yield mix(np.array([whole], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
