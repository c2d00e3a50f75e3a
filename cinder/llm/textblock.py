"""Words, lines and their 64-bit fingerprints for many texts at once, as NumPy arrays.

The operators of this package read each text inside Arrow batches. A ``TextBlock`` holds a
few consecutive texts as one run of UTF-8 bytes, so that finding words and fingerprinting
spans costs a few array operations per block instead of a Python step per word. A null text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(b" \t\n\v\f\r")] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finisher); equal values stay equal."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_WORD_FACTORS = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


class _Powers:
    """Powers of the fingerprint base and of its inverse, extended when a longer block comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            cls.up, cls.down = (
                np.multiply.accumulate(np.concatenate(
                    [np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
                for base in (_BASE, _INVERSE))
        return cls.up, cls.down


class TextBlock:
    """Consecutive texts: ``data`` holds their bytes, text ``i`` is data[offsets[i]:offsets[i+1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int = 0):
        self.data, self.offsets, self.first_row = data, offsets, first_row
        self.size = len(offsets) - 1

    @cached_property
    def _word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_IS_SPACE[self.data]
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        joined = inner[inside[inner] & inside[inner + 1]]  # words that touch across two texts
        begins[joined] = ends[joined] = True
        return np.flatnonzero(begins), np.flatnonzero(ends)

    @property
    def word_starts(self) -> np.ndarray:
        return self._word_spans[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._word_spans[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Text ``i`` has the words word_bounds[i] to word_bounds[i+1]."""
        return np.searchsorted(self.word_starts, self.offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.size), np.diff(self.word_bounds))

    def _sums(self, folded: bool) -> np.ndarray:
        name = f"_sums_{folded}"
        if name not in self.__dict__:
            up, _ = _Powers.to(len(self.data) + 1)
            sums = np.zeros(len(self.data) + 1, np.uint64)
            table = _FOLDED_VALUE if folded else _BYTE_VALUE
            np.cumsum(table[self.data] * up[:len(self.data)], out=sums[1:])
            self.__dict__[name] = sums
        return self.__dict__[name]

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, folded: bool = False) -> np.ndarray:
        """Fingerprints of byte spans: equal spans have equal ones. ``folded`` ignores A-Z case."""
        sums, (_, down) = self._sums(folded), _Powers.to(len(self.data) + 1)
        return mix((sums[ends] - sums[starts]) * down[starts])

    def word_hashes(self, folded: bool = False) -> np.ndarray:
        return self.span_hashes(self.word_starts, self.word_ends, folded)

    def window_hashes(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Each run of ``width`` words inside one text: index of its first word, fingerprint."""
        count = len(words) - width + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = words[:count] * _WORD_FACTORS[0]
        for j in range(1, width):
            total += words[j:j + count] * _WORD_FACTORS[j]
        first = np.flatnonzero(self.text_of_word[:count] == self.text_of_word[width - 1:])
        return first, mix(total[first])

    def count(self, flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many bytes of each span are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[ends] - sums[starts]


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow column of texts into blocks of about ``limit`` bytes; a longer text is whole."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    buffer = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield TextBlock(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row)
        row = end


def first_in_text(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (text, fingerprint) pairs: is this the first of its kind, and how many are there."""
    keys = mix(hashes + texts.astype(np.uint64) * np.uint64(_BASE))
    _, first, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return is_first, counts[which]
