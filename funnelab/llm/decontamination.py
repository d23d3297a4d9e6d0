"""Finding benchmark items inside documents.

A document is compared with each item through windows of the item's own size,
or as a whole if it is shorter than the item.
Only windows made almost wholly of shingles that some item holds can be similar
enough, so only those get a SimHash.  Tables per 16-bit block of the hash list
the items near each block value: an item within the radius must be near in at
least one of the four blocks.  The items found are then compared shingle by
shingle, each weighted by how often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.llm.words import gram_hashes, text_blocks

SHINGLE_WORDS = 5
#: Four standard deviations above the distance expected of texts with a similarity of 0.8.
RADIUS = 21
BLOCKS, BLOCK_BITS = 4, 16
#: Documents are read once for every so many items.
ITEMS_PER_PASS = 2000
FOUND = "item: bigint, first_word: bigint, n_words: bigint, similarity: double"


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _prints(ones: np.ndarray, n: int) -> np.ndarray:
    """SimHashes from the number of ones among ``n`` shingles, per bit."""
    return np.packbits(ones * 2 > n, axis=1, bitorder="little").view(np.uint64).ravel()


class ItemIndex:
    """Items of one shingle width, ready to be sought in documents."""

    def __init__(self, width: int, numbers: list[int], shingles: list[np.ndarray], min_similarity: float):
        self.width, self.numbers, self.min_similarity = width, numbers, min_similarity
        self.known = np.unique(np.concatenate(shingles))
        self.sizes = np.array([len(x) for x in shingles])
        self.counts = [dict(zip(*np.unique(x, return_counts=True), strict=True)) for x in shingles]
        self.prints = np.concatenate([_prints(_bits(x).sum(axis=0, dtype=np.int64)[None], len(x)) for x in shingles])

    @cached_property
    def marks(self) -> np.ndarray:
        """A table by the low 20 bits that rules out most shingles of no item."""
        table = np.zeros(1 << 20, bool)
        table[self.known & np.uint64(0xFFFFF)] = True
        return table

    @cached_property
    def near(self) -> np.ndarray:
        """For each block and value a bit set of the items that differ there in at most RADIUS / BLOCKS bits."""
        moves = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]
        moves = np.array(moves, np.int64)
        tables = np.zeros((BLOCKS, 1 << BLOCK_BITS, -(-len(self.prints) // 8)), np.uint8)
        for item, own in enumerate(self.prints.tolist()):
            for block in range(BLOCKS):
                value = own >> block * BLOCK_BITS & ((1 << BLOCK_BITS) - 1)
                tables[block, moves ^ value, item // 8] |= np.uint8(1 << item % 8)
        return tables

    def _needed(self, window: int, size: int) -> int:
        """Shingles that a window and an item of these sizes share if they are similar enough."""
        return int(np.ceil(self.min_similarity * (window + size) / (1 + self.min_similarity) - 1e-9))

    def _shortest(self, size: int) -> int:
        """Shingles of the shortest text that is similar enough to an item of this size: it holds nothing else."""
        return int(np.ceil(self.min_similarity * size - 1e-9))

    @cached_property
    def fewest(self) -> int:
        return min(map(self._shortest, self.sizes.tolist()))

    def known_shingles(self, shingles: np.ndarray) -> np.ndarray:
        found = self.marks[shingles & np.uint64(0xFFFFF)]
        maybe = np.flatnonzero(found)
        at = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
        found[maybe] = self.known[at] == shingles[maybe]
        return found

    def search(self, shingles: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(item, first shingle, words, similarity) of the best window for each item that the text holds."""
        of_known = np.concatenate(([0], np.cumsum(known)))
        ones = np.concatenate((np.zeros((1, 64), np.int64), np.cumsum(_bits(shingles), axis=0, dtype=np.int64)))
        for size in np.unique(self.sizes).tolist():
            if self._shortest(size) > len(shingles):
                break
            window_size = min(size, len(shingles))
            starts = np.flatnonzero(of_known[window_size:] - of_known[:-window_size] >= self._needed(window_size, size))
            if not len(starts):
                continue
            prints = _prints(ones[starts + window_size] - ones[starts], window_size)
            near = np.zeros((len(prints), self.near.shape[2]), np.uint8)
            for block in range(BLOCKS):
                near |= self.near[block, (prints >> np.uint64(block * BLOCK_BITS) & np.uint64(0xFFFF)).astype(np.int64)]
            window, item = np.nonzero(np.unpackbits(near, axis=1, bitorder="little", count=len(self.prints)))
            fits = (self.sizes[item] == size) & (np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS)
            best: dict[int, tuple[float, int]] = {}
            for start, number in zip(starts[window[fits]].tolist(), item[fits].tolist(), strict=True):
                if (similarity := self._similarity(shingles[start : start + window_size], self.counts[number])) >= self.min_similarity:
                    best[number] = max(best.get(number, (0.0, 0)), (similarity, -start))
            for number, (similarity, start) in best.items():
                yield self.numbers[number], -start, window_size + self.width - 1, similarity

    @staticmethod
    def _similarity(window: np.ndarray, item: dict) -> float:
        values, counts = np.unique(window, return_counts=True)
        shared = sum(min(n, item.get(v, 0)) for v, n in zip(values, counts.tolist(), strict=True))
        return shared / (len(window) + sum(item.values()) - shared)


def item_indexes(texts: list[str], min_similarity: float) -> list[ItemIndex]:
    """Indexes of the items, by position in ``texts``.  An item under five words is one shingle; one without words is left out."""
    by_width: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for block in text_blocks(pa.array([x.encode() for x in texts], pa.binary())):
        text, start, end = block.runs(block.is_word)
        words = block.folded.of_separate(start, end)
        for row in range(block.n_texts):
            own = words[slice(*np.searchsorted(text, [row, row + 1]))]
            if width := min(SHINGLE_WORDS, len(own)):
                numbers, shingles = by_width.setdefault(width, ([], []))
                numbers.append(block.first + row)
                shingles.append(gram_hashes(own, np.zeros(len(own)), width)[0])
    return [ItemIndex(width, *items, min_similarity) for width, items in by_width.items()]


def _search(indexes: list[ItemIndex]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for block in text_blocks(batch.column("text")):
                text, start, end = block.runs(block.is_word)
                words = block.folded.of_separate(start, end)
                for index in indexes:
                    shingles, first = gram_hashes(words, text, index.width)
                    known, of = index.known_shingles(shingles), text[first]
                    for row in np.flatnonzero(np.bincount(of[known], minlength=block.n_texts) >= index.fewest):
                        own = slice(*np.searchsorted(of, [row, row + 1]))
                        hits = list(index.search(shingles[own], known[own]))
                        rows += [block.first + row] * len(hits)
                        found += hits
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *columns], names=["doc_id", "item", "first_word", "n_words", "similarity"])

    return scan


def _query_blocks(benchmark: DataFrame) -> Iterator[list]:
    """The items (item_id, text) in lists of at most ITEMS_PER_PASS."""
    block: list = []
    for item in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append(item)
        if len(block) == ITEMS_PER_PASS:
            yield block
            block = []
    yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) for each document and benchmark item that it holds.

    Words stand between ASCII white space, A-Z in lower case.  A document
    holds an item if a window as long as the item, or the whole document if it
    is shorter, reaches ``min_similarity`` in five-word shingles; the best
    window is told, the first of equals.
    Null or empty texts and items match nothing.  Items are the query set:
    documents are read once per ITEMS_PER_PASS of them.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    id_types = [x.schema[c].dataType.simpleString() for x, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {id_types[0]}, {FOUND.replace(':', '')}"

    def searched(items: list) -> DataFrame:
        names = docs.sparkSession.createDataFrame([(i, x.item_id) for i, x in enumerate(items)], f"item long, item_id {id_types[1]}")
        hits = texts.mapInArrow(_search(item_indexes([x.text for x in items], min_similarity)), schema)
        return hits.join(F.broadcast(names), "item").select("doc_id", "item_id", "first_word", "n_words", "similarity")

    return reduce(DataFrame.unionByName, map(searched, _query_blocks(benchmark)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, decided where each document lies."""
    for items in _query_blocks(benchmark):
        search = _search(item_indexes([x.text for x in items], min_similarity))

        def clean(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = pc.fill_null(batch.column(batch.schema.get_field_index("text")), "")
                numbers = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), texts], names=["doc_id", "text"])
                held = next(search(iter([numbers]))).column("doc_id")
                yield batch.filter(pc.invert(pc.is_in(numbers.column("doc_id"), value_set=held)))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
