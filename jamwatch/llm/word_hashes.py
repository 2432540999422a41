"""64-bit hashes of the words and word n-grams of Arrow text batches, whole batches at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes, which bounds the memory of a task.
GROUP_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class WordHasher:
    """Hashes words, runs of bytes that are not ``gaps``, after lowering A-Z."""

    def __init__(self, gaps: bytes = b"\x20\x09\x0a\x0b\x0c\x0d"):
        self.gap = np.zeros(256, bool)
        self.gap[list(gaps)] = True
        self.grow(GROUP_BYTES)

    def grow(self, count: int) -> None:
        self.power, self.inverse = _powers(_BASE, count), _powers(pow(_BASE, -1, 1 << 64), count)

    def groups(self, texts: pa.Array, beginning: int = 0) -> Iterator[tuple[np.ndarray, ...]]:
        """For groups of texts: first row, where each text's words begin (with a closing end), and the word hashes.

        With ``beginning``, also the hashes of at most so many first bytes of each word.
        """
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1)
            own = _LOWER[data[offsets[row]:offsets[end]]]
            bounds = offsets[row:end + 1] - offsets[row]
            yield (row, *self.hashes(own, bounds, beginning))
            row = end

    def hashes(self, own: np.ndarray, bounds: np.ndarray, beginning: int) -> tuple[np.ndarray, ...]:
        if len(own) >= len(self.power):
            self.grow(2 * len(own))
        solid = np.concatenate(([False], ~self.gap[own], [False]))
        starts, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        filled = bounds[:-1][np.diff(bounds) > 0]
        starts[filled] = solid[1:-1][filled]  # a word also ends where its text does
        ends[filled[1:] - 1] = solid[1:-1][filled[1:] - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum((own + np.uint64(1)) * self.power[:len(own)], out=sums[1:])
        first = np.searchsorted(starts, bounds)
        found = (first, mix((sums[ends] - sums[starts]) * self.inverse[starts]))
        if beginning:
            ends = np.minimum(ends, starts + beginning)
            found += (mix((sums[ends] - sums[starts]) * self.inverse[starts]),)
        return found


def ngram_sets(texts: pa.Array, size: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Every text's distinct word ``size``-grams as sorted hashes.

    A text of fewer words has its whole sequence as the only one; a text
    without words has none.
    """
    for _, first, words in hasher.groups(texts):
        grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            grams = mix(grams + words[i:i + len(grams)])
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - begin >= size:
                own = np.sort(grams[begin:end - size + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif end > begin:
                own = np.full(1, end - begin, np.uint64)
                for word in words[begin:end]:
                    own = mix(own + word)
                yield own
            else:
                yield grams[:0]
