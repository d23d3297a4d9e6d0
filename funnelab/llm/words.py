"""Words and substring hashes of many texts at once, on the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are worked on in blocks of about so many bytes, or one text if it is longer.
BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"
FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the weak low bits of a polynomial hash over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES * 2)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[:] = [np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, x, np.uint64)))) for x in (_BASE, inverse)]
    return _powers


class SubstringHash:
    """A 64-bit hash of any substring of ``data`` in constant time.

    Some strings of two letters and ``LONG`` bytes or more collide, however the
    letters are coded.  ``of_separate`` has no such gap.
    """

    LONG = 1024

    def __init__(self, data: np.ndarray, fold_case: bool):
        powers, self.inverse = _power_tables(len(data) + 1)
        self.data, self.fold_case = data, fold_case
        codes = _CODES[FOLD] if fold_case else _CODES
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def of_separate(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of substrings that don't overlap, such as words or lines; long ones are read once more."""
        hashes = self.of(start, end)
        for i in np.flatnonzero(end - start >= self.LONG):
            string = self.data[start[i] : end[i]]
            hashes[i] = xxhash.xxh3_64_intdigest(np.ascontiguousarray(FOLD[string] if self.fold_case else string))
        return hashes


@dataclass(frozen=True)
class TextBlock:
    """Some texts end to end: ``bounds[i]:bounds[i + 1]`` are the bytes of row ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sums a value per byte over each text."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, start, end) of each run of flagged bytes that doesn't cross into another text."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before, after = np.concatenate(([False], inside)), np.concatenate((inside, [False]))
        starts = np.flatnonzero(after & (edge | ~before))
        ends = np.flatnonzero(before & (edge | ~after))
        return np.searchsorted(self.bounds, starts, "right") - 1, starts, ends

    @cached_property
    def is_word(self) -> np.ndarray:
        table = np.ones(256, bool)
        table[list(SPACES)] = False
        return table[self.data]

    @cached_property
    def folded(self) -> SubstringHash:
        return SubstringHash(self.data, fold_case=True)


def short_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is built beside long texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """The blocks of a string or binary column without nulls."""
    offsets = np.frombuffer(texts.buffers()[1] or bytes(4), np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield TextBlock(at, data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        at = stop


def gram_hashes(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` successive words of one text, and the index of each one's first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    stop = len(words) - n + 1
    first = np.flatnonzero(text[:stop] == text[n - 1 :])
    grams = words[first]
    for k in range(1, n):
        grams = _mixed(grams * np.uint64(0xA0761D6478BD642F) + words[first + k])
    return grams, first
