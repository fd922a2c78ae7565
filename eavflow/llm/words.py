"""Words of Arrow text columns as 64-bit hashes, computed for a whole block of texts at once.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. Hashes are the same in every process, so tasks can compare them with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every input bit affects every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_EXACT = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]
_powers = np.ones(1, _U), np.ones(1, _U)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        up, down = np.full(size, _BASE, _U), np.full(size, _BASE_INVERSE, _U)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


class Texts:
    """One block of texts: its bytes, its words and hashes of any of its spans.

    ``offsets`` are the byte bounds of the texts; ``start`` and ``end`` the byte bounds of all
    words; text i holds the words ``first[i]`` to ``first[i + 1]``. A null text counts as empty.
    ``between`` flags the byte values that separate words.
    """

    def __init__(self, column: pa.Array, between: np.ndarray = _GAP):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        o = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        self.offsets = o - o[0]
        self.data = np.frombuffer(data or b"", np.uint8)[o[0]:o[-1]]
        n = len(self.data)
        gap = between[self.data]
        before, after = np.ones(n + 1, bool), np.ones(n + 1, bool)
        before[1:], after[:n] = gap, gap
        before[self.offsets] = after[self.offsets] = True
        self.start = np.flatnonzero(~gap & before[:n])
        self.end = np.flatnonzero(~gap & after[1:]) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self._sums: dict[int, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def hashes(self, start: np.ndarray, end: np.ndarray, table: np.ndarray = _EXACT) -> np.ndarray:
        """A hash of each byte span; ``table`` gives the value of each byte, equal for equal letters."""
        up, down = _power_tables(len(self.data) + 1)
        if id(table) not in self._sums:
            sums = np.zeros(len(self.data) + 1, _U)
            np.cumsum(table[self.data] * up[:len(self.data)], out=sums[1:])
            self._sums[id(table)] = sums
        sums = self._sums[id(table)]
        return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(_U))

    def words(self, lower: bool = False) -> np.ndarray:
        """A hash of each word; with ``lower``, A-Z count as a-z."""
        return self.hashes(self.start, self.end, _LOWER if lower else _EXACT)

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """How many bytes of each text ``wanted`` (one flag a byte) marks."""
        sums = np.concatenate([[0], np.cumsum(wanted)])
        return np.diff(sums[self.offsets])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; the run that starts at word i stands at i."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    h = np.zeros(n, _U)
    for k in range(size):
        h = h * _U(0xD6E8FEB86659FD93) + words[k:k + n]
    return mix(h)


def whole_windows(texts: Texts, size: int) -> np.ndarray:
    """Positions of the runs of ``size`` words that lie within one text."""
    last = np.repeat(texts.first[1:], np.diff(texts.first))
    return np.flatnonzero(np.arange(len(last)) + size <= last)


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams, lower-cased, as sorted hashes. A text with fewer words
    than ``size`` has its whole word sequence as its only n-gram; one without words has none."""
    words = texts.words(lower=True)
    runs = windows(words, size)
    for a, b in zip(texts.first[:-1], texts.first[1:]):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        else:
            yield windows(words[a:b], b - a) if b > a else runs[:0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = BLOCK_BYTES, between: np.ndarray = _GAP) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            part = batch.slice(at, to - at)
            yield part, Texts(part.column(text), between)
            at = to
