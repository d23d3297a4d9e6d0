"""Counting hashes over all texts and telling each chunk of texts the totals of its own.

A chunk lists each of its hashes once, sorted, and cuts the list by the first
bits of the hash.  Spark brings the pieces of one range together; the task that
has them adds up the counts and answers every chunk in the order in which it
asked.  Lists travel as packed bytes, about six to a hash, and a hash that is
everywhere takes one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelab.llm.words import short_batches

#: Hashes to a part, about.
PART_SIZE = 1 << 20
#: Stands for the chunk in lists that only bring counts.
NOBODY = -1
LISTS = "part int, kind int, chunk long, grams binary, counts binary"


def part_bits(size: int) -> int:
    """How many first bits of the hash to deal ``size`` hashes by."""
    return (size // PART_SIZE).bit_length()


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones: sorted or small numbers compress well so."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def cut_list(chunk: int, kind: int, grams: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row for each part of the sorted ``grams`` that isn't empty."""
    first = np.array([i << 64 - bits for i in range(1 << bits)], np.uint64) if bits else np.zeros(1, np.uint64)
    cuts = [*np.searchsorted(grams, first).tolist(), len(grams)]
    parts = [i for i in range(1 << bits) if cuts[i] < cuts[i + 1]]
    columns = [pa.array(parts, pa.int32()), pa.array([kind] * len(parts), pa.int32()), pa.array([chunk] * len(parts), pa.int64())]
    columns += [pa.array([packed(x[cuts[i] : cuts[i + 1]]) for i in parts], pa.binary()) for x in (grams, counts.astype(np.uint32))]
    return pa.RecordBatch.from_arrays(columns, names=["part", "kind", "chunk", "grams", "counts"])


Lists = list[tuple[int, np.ndarray, np.ndarray]]


def by_part(lists: DataFrame, bits: int, act: Callable[[int, int, Lists], pa.RecordBatch], schema: str) -> DataFrame:
    """Calls ``act(part, kind, [(chunk, grams, counts), ...])`` for all lists of each part and kind."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of part and kind; one that goes on in the next batch waits for it."""
        key, held = None, []
        for batch in short_batches(batches, 100):
            for part, kind, chunk, grams, counts in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                if (part, kind) != key and held:
                    yield act(*key, held)
                    held = []
                key = part, kind
                held.append((chunk, unpacked(grams, np.uint64), unpacked(counts, np.uint32)))
        if held:
            yield act(*key, held)

    return lists.repartition(1 << bits, "part").sortWithinPartitions("part", "kind").mapInArrow(scan, schema)


def added_up(lists: Lists) -> tuple[np.ndarray, np.ndarray]:
    """All different hashes of some lists, sorted, and their total counts."""
    every, index = np.unique(np.concatenate([grams for _, grams, _ in lists]), return_inverse=True)
    return every, np.bincount(index, np.concatenate([counts for _, _, counts in lists]), len(every)).astype(np.uint64)


def answers(part: int, kind: int, chunks: list[int], told: list[np.ndarray]) -> dict[str, pa.Array]:
    """The columns (part, kind, chunk, answer) for some chunks."""
    same = [pa.array([x] * len(chunks), pa.int32()) for x in (part, kind)]
    return {"part": same[0], "kind": same[1], "chunk": pa.array(chunks, pa.int64()), "answer": pa.array([packed(x) for x in told], pa.binary())}


def joined_answers(rows: pa.Table, kind: int, number: type) -> np.ndarray:
    """What a chunk was told about one kind of its hashes, in the order of its own sorted list."""
    own = sorted((part, answer) for part, k, answer in zip(*(rows[c].to_pylist() for c in ("part", "kind", "answer")), strict=True) if k == kind)
    return np.concatenate([unpacked(x, number) for _, x in own]) if own else np.zeros(0, number)
