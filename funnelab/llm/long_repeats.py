"""Removing long passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it starts anywhere else.

The index is a family of sparse suffix arrays.  Only suffixes at anchors enter
it: the start of the smallest hash in every stretch of text, which depends on
nothing but the text there, so equal strings have equal anchors.  A suffix is
known by hashes of its first bytes, and the arrays are sorted by them.  A new
batch of texts becomes a level of its own; levels of equal size merge, so each
suffix is merged a logarithmic number of times.  Texts are then merge-scanned
against all levels.

An anchor stands for the windows whose smallest hash it is.  Where two anchors
agree on all bytes of these windows, all are repeats.  Where they only agree on
the bytes that the windows share, the windows are compared in smaller pieces,
and at last one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.llm.exchange import LISTS, NOBODY, Lists, added_up, answers, by_part, cut_list, joined_answers, part_bits
from funnelab.llm.words import SubstringHash, TextBlock, short_batches, text_blocks
from funnelab.session import staged

GRAM = 32
PLACE_BITS = np.uint64(30)
#: Windows to a piece, where those of whole anchors differ.
PIECE = 16
#: Bytes of text to a chunk, about.
CHUNK_BYTES = 1 << 21
#: There are fewer hashes to compare in a round than one for so many bytes of text.
BYTES_PER_HASH = 24
CODEC = "zstd"


def stretch(length: int) -> int:
    """Positions among which an anchor is the smallest, for strings of ``length`` bytes."""
    return length * 3 // 4


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(grid, axis=1).ravel()
    to_right = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:n], from_left[width - 1 : width - 1 + n])


@dataclass(frozen=True)
class Pieces:
    """Runs of successive windows with one anchor: their text, first window (byte in the block), number, and two hashes.

    ``near`` covers the bytes that all windows of such a piece share, ``context`` all bytes that they cover.
    """

    text: np.ndarray
    first: np.ndarray
    n: np.ndarray
    near: np.ndarray
    context: np.ndarray


def anchored_windows(block: TextBlock, length: int, hashes: SubstringHash) -> tuple[np.ndarray, np.ndarray]:
    """Every window of ``length`` bytes inside a text, by its first byte, and its anchor."""
    starts, ends = block.bounds[:-1], block.bounds[1:]
    long = ends - starts >= length
    if not long.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram = min(GRAM, length // 4)
    place = np.arange(len(block.data) - gram + 1)
    grams = hashes.of(place, place + gram) >> PLACE_BITS << PLACE_BITS | place.astype(np.uint64)
    smallest = (_smallest(grams, stretch(length)) & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    open_close = np.zeros(len(block.data) + 1, np.int8)
    open_close[starts[long]] += 1
    open_close[ends[long] - length + 1] -= 1
    windows = np.flatnonzero(np.cumsum(open_close, dtype=np.int8))
    return windows, smallest[windows]


def pieces(block: TextBlock, length: int, size: int, hashes: SubstringHash, windows: np.ndarray, anchor: np.ndarray) -> Pieces:
    """Groups windows by their anchor and by ``size`` successive distances from it."""
    part = (anchor - windows) // size
    fresh = np.ones(len(windows), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1) | (part[1:] != part[:-1])
    at = np.flatnonzero(fresh)
    n = np.diff(np.concatenate((at, [len(windows)])))
    first, anchor, part = windows[at], anchor[at], part[at]
    last = anchor - part * size
    spread = np.uint64(0x9E3779B97F4A7C15)
    near = hashes.of(last, last - size + 1 + length) ^ part.astype(np.uint64) * spread
    context = hashes.of(first, first + n - 1 + length) ^ ((anchor - first) << 32 | n).astype(np.uint64) * spread
    return Pieces(np.searchsorted(block.bounds, first, "right") - 1, first, n, near, context)


def _chunks(texts: DataFrame) -> DataFrame:
    """(chunk, doc_ids, sizes, n_bytes, data): successive whole texts, compressed together."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def chunk(held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, sizes, data = pa.concat_arrays([x[0] for x in held]), *(np.concatenate([x[i] for x in held]) for i in (1, 2))
        whole = pa.array([0, len(ids)], pa.int32())
        lists = [pa.ListArray.from_arrays(whole, x) for x in (ids, pa.array(sizes, pa.int64()))]
        packed_data = pa.array([pa.compress(data.tobytes(), CODEC, asbytes=True)], pa.binary())
        return pa.RecordBatch.from_arrays([*lists, pa.array([len(data)], pa.int64()), packed_data], names=["doc_ids", "sizes", "n_bytes", "data"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in short_batches(batches):
            for block in text_blocks(batch.column("text")):
                held.append((batch.column("doc_id")[block.first : block.first + block.n_texts], np.diff(block.bounds), block.data))
                size += len(block.data)
                if size >= CHUNK_BYTES:
                    yield chunk(held)
                    held, size = [], 0
        if held:
            yield chunk(held)

    packed_texts = texts.mapInArrow(scan, f"doc_ids array<{kind}>, sizes array<bigint>, n_bytes long, data binary")
    return packed_texts.withColumn("chunk", F.monotonically_increasing_id())


def _blocks(chunk: pa.Table | pa.RecordBatch) -> list[TextBlock]:
    """The texts of one chunk."""
    sizes, n = chunk["sizes"][0].as_py(), chunk["n_bytes"][0].as_py()
    data = pa.decompress(chunk["data"][0].as_py(), n, CODEC) if n else pa.py_buffer(b"")
    offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))).astype(np.int32)
    return list(text_blocks(pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), data])))


class Comparison:
    """The windows of a chunk's texts, in ever smaller pieces.

    ``hashes`` are those of the current pieces, sorted, with their ``counts``;
    ``repeated`` marks the bytes found to be repeats so far.
    """

    def __init__(self, blocks: list[TextBlock], length: int):
        self.blocks, self.length = blocks, length
        self.prefix_sums = [SubstringHash(b.data, fold_case=False) for b in blocks]
        self.windows = [anchored_windows(b, length, h) for b, h in zip(blocks, self.prefix_sums, strict=True)]
        self.edges = [np.zeros(len(b.data) + 1, np.int64) for b in blocks]
        self.look(stretch(length))

    def look(self, size: int) -> None:
        """Splits the windows that are still open into pieces of ``size``."""
        self.found = [pieces(b, self.length, size, h, *w) for b, h, w in zip(self.blocks, self.prefix_sums, self.windows, strict=True)]
        sides = [x.context for x in self.found] + [x.near for x in self.found if size > 1]
        self.hashes, self.index, self.counts = np.unique(np.concatenate(sides or [np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)

    def settle(self, totals: np.ndarray) -> None:
        """Takes in how often each of ``hashes`` occurs in all texts.  Windows stay open if others agree with them in part."""
        every = totals[self.index]
        bounds = np.cumsum([0] + [len(x.n) for x in self.found])
        for i, found in enumerate(self.found):
            context, near = (every[start + bounds[i] : start + bounds[i + 1]] for start in (0, bounds[-1]))
            alike = context > 1
            np.add.at(self.edges[i], found.first[alike], 1)
            np.add.at(self.edges[i], (found.first + found.n - 1 + self.length)[alike], -1)
            if len(near):
                stays = np.repeat(near > context, found.n)
                self.windows[i] = self.windows[i][0][stays], self.windows[i][1][stays]

    @property
    def repeated(self) -> list[np.ndarray]:
        return [np.cumsum(x[:-1]) > 0 for x in self.edges]


def _compared(chunk: pa.Table | pa.RecordBatch, told: pa.Table | None, rounds: int, length: int) -> Comparison:
    """A chunk's comparison after so many rounds were answered."""
    state = Comparison(_blocks(chunk), length)
    for number in range(rounds):
        state.settle(joined_answers(told, number, np.uint32))
        if number < 2:
            state.look((PIECE, 1)[number])
    return state


@dataclass(frozen=True)
class Level:
    """A sorted suffix array, cut into parts: the hashes of some batches' suffixes and their counts."""

    lists: DataFrame
    batches: int


def _merged(part: int, kind: int, lists: Lists) -> pa.RecordBatch:
    hashes, counts = added_up(lists)
    return cut_list(NOBODY, kind, hashes, counts, 0).set_column(0, "part", pa.array([part] if len(hashes) else [], pa.int32()))


def add_batch(levels: list[Level], lists: DataFrame, bits: int) -> list[Level]:
    """The family after a batch, given its suffixes' hashes: levels of as many batches as the new one join it."""
    size, rest = 1, list(levels)
    while rest and rest[-1].batches == size:
        lists = lists.unionByName(rest.pop().lists)
        size *= 2
    return [*rest, Level(staged(by_part(lists, bits, _merged, LISTS), "suffix-level"), size)]


def _totals(part: int, kind: int, lists: Lists) -> pa.RecordBatch:
    """Merge-scans each chunk's list against the levels, or against all chunks' lists where there are no levels."""
    hashes, counts = added_up([x for x in lists if x[0] == NOBODY] or lists)
    asking = [(chunk, own) for chunk, own, _ in lists if chunk != NOBODY]
    told = [np.minimum(counts[np.searchsorted(hashes, own)], np.iinfo(np.uint32).max).astype(np.uint32) for _, own in asking]
    return pa.RecordBatch.from_pydict(answers(part, kind, [chunk for chunk, _ in asking], told))


ANSWERS = "part int, kind int, chunk long, answer binary"


def without_long_repeats(docs: DataFrame, length: int = 400, batches: int = 3) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept): whole texts as UTF-8 without bytes of repeated strings.

    All occurrences go, the first included.  n_spans counts the runs removed.
    A null text counts as empty; texts shorter than ``length`` stay whole.
    Repeated rows are repeats of each other.  Other columns are ignored.  The
    corpus enters the index in ``batches`` parts.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    chunks = staged(_chunks(texts), "text-chunks")
    bits = part_bits((chunks.agg(F.sum("n_bytes")).first()[0] or 0) // BYTES_PER_HASH)

    def suffixes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in short_batches(rows, 1):
            state = _compared(row, None, 0, length)
            yield cut_list(row["chunk"][0].as_py(), 0, state.hashes, state.counts, bits)

    asked = staged(chunks.mapInArrow(suffixes, LISTS), "suffixes")
    levels: list[Level] = []
    for number in range(batches):
        levels = add_batch(levels, asked.where(F.pmod("chunk", F.lit(batches)) == number), bits)
    scanned = asked
    for level in levels:
        scanned = scanned.unionByName(level.lists)
    told = staged(by_part(scanned, bits, _totals, ANSWERS), "repeats")

    def closer(rounds: int):
        def ask(chunk: pa.Table, rows: pa.Table) -> pa.Table:
            state = _compared(chunk, rows, rounds, length)
            return pa.Table.from_batches([cut_list(chunk["chunk"][0].as_py(), rounds, state.hashes, state.counts, bits)])

        return ask

    for rounds in (1, 2):
        asked = chunks.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(closer(rounds), LISTS)
        told = told.unionByName(staged(by_part(asked, bits, _totals, ANSWERS), "repeats"))

    def cut(chunk: pa.Table, rows: pa.Table) -> pa.Table:
        state, at, parts = _compared(chunk, rows, 3, length), 0, []
        ids = chunk["doc_ids"].combine_chunks().flatten()
        for block, gone in zip(state.blocks, state.repeated, strict=True):
            kept = np.concatenate(([0], np.cumsum(block.per_text(~gone)))).astype(np.int32)
            left = pa.Array.from_buffers(pa.binary(), block.n_texts, [None, pa.py_buffer(kept), pa.py_buffer(block.data[~gone])])
            columns = [ids[at : at + block.n_texts], pa.array(np.diff(block.bounds)), pa.array(np.bincount(block.runs(gone)[0], minlength=block.n_texts)), left]
            parts.append(pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_spans", "kept"]))
            at += block.n_texts
        return pa.Table.from_batches(parts)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_spans long, kept binary"
    return chunks.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(cut, schema)
