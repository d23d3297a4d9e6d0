"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints at most three bits apart meet if both move one bit and one
more bit is left out of the comparison.  Every fingerprint therefore emits its
variants of radius one, keyed by each half of its bits in turn; fingerprints
that share a key are linked where their other halves, moved likewise, still
differ by no more than the last bit.  Work in a key grows with its members,
not with their pairs, so large groups of near copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelab.llm.components import components
from funnelab.llm.words import short_batches
from funnelab.session import staged

SEED = 42
HALF = 32
#: Bits are counted for so many shingles at once.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words stand between ASCII white space, A-Z in lower case.  A text with
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at : min(n, at + BLOCK)].tolist(), last[at : at + BLOCK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_id, print): the SimHash of every whole text; null counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            prints = np.array([fingerprint(x or b"", shingle_words) for x in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_id"), pa.array(prints.view(np.int64))], names=["doc_id", "text_id", "print"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_id long, print long")


def _one_bit_neighbours(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sorted ``codes`` that are equal or differ in one of the lowest ``bits`` bits."""
    index = np.arange(len(codes))
    left, right = [index[:-1][codes[1:] == codes[:-1]]], [index[1:][codes[1:] == codes[:-1]]]
    for bit in range(bits):
        low = index[(codes >> np.uint64(bit)) & np.uint64(1) == 0]
        other = codes[low] | np.uint64(1 << bit)
        at = np.minimum(np.searchsorted(codes, other), len(codes) - 1)
        hit = codes[at] == other
        left.append(low[hit])
        right.append(at[hit])
    return np.concatenate(left), np.concatenate(right)


def _least_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the least node that the links lead to."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def _meet(key: np.ndarray, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a key; ``key``: sorted, its bit 32 tells which half it holds."""
    fresh = np.concatenate(([True], key[1:] != key[:-1]))
    group = np.cumsum(fresh) - 1
    shared = np.bincount(group)[group] > 1
    key, prints = key[shared], prints[shared]
    if not len(key):
        return prints, prints
    group = np.unique(group[shared], return_inverse=True)[1].astype(np.uint64)
    high_kept, mask = key >> HALF == 1, np.uint64((1 << HALF) - 1)
    high, low = prints >> np.uint64(HALF), prints & mask
    rest = group << np.uint64(HALF) | np.where(high_kept, low, high)
    owner = np.arange(len(prints))
    if reach == 3:
        # Fingerprints whose keyed halves are equal may differ in three bits of the other half.
        still = np.flatnonzero(np.where(high_kept, high, low) == (key.astype(np.uint64) & mask))
        alike = still[np.bincount(group[still].astype(np.int64))[group[still].astype(np.int64)] > 1]
        flips = np.uint64(1) << np.arange(HALF, dtype=np.uint64)
        rest = np.concatenate((rest, (rest[alike, None] ^ flips).ravel()))
        owner = np.concatenate((owner, np.repeat(alike, HALF)))
    order = np.argsort(rest, kind="stable")
    left, right = _one_bit_neighbours(rest[order], HALF)
    names, node = np.unique(prints, return_inverse=True)
    left, right = node[owner[order[left]]], node[owner[order[right]]]
    close = np.bitwise_count(names[left] ^ names[right]) <= reach
    root = _least_reachable(len(names), left[close], right[close])
    moved = root != np.arange(len(names))
    return names[moved], names[root[moved]]


def _links(reach: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads rows in order of their key; a key that goes on in the next batch waits for it."""
        keys, prints = [], []
        for batch in batches:
            key, own = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            keys.append(key[:cut])
            prints.append(own[:cut])
            if cut:
                yield _pairs(*_meet(np.concatenate(keys), np.concatenate(prints), reach))
                keys, prints = [], []
            keys.append(key[cut:])
            prints.append(own[cut:])
        if keys:
            yield _pairs(*_meet(np.concatenate(keys), np.concatenate(prints), reach))

    return scan


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all fingerprints reachable in steps of ``max_bits`` bits (2 or 3) or fewer.

    ``prints`` has one column of different fingerprints.  Not every pair is
    listed: close fingerprints may be linked through others as close.
    """
    if max_bits not in (2, 3):
        raise ValueError("max_bits must be 2 or 3: both sides move one bit, and one may be left out")
    own = F.col(prints.columns[0])
    moves = F.explode(F.array(F.lit(0), *(F.lit(1 << bit) for bit in range(HALF))).cast("array<bigint>"))
    high, low = F.shiftrightunsigned(own, HALF), own.bitwiseAND((1 << HALF) - 1)
    keyed = prints.select(own.alias("print"), moves.alias("move"), high.alias("high"), low.alias("low")).select(
        F.explode(F.array(F.col("high").bitwiseXOR(F.col("move")) + (1 << HALF), F.col("low").bitwiseXOR(F.col("move")))).alias("key"), "print"
    )
    met = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "a long, b long")
    return met.distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, text_id, print, root, component_id) for every document; each group has a root of its own."""
    measured = staged(fingerprints(docs, shingle_words), "fingerprints")
    firsts = measured.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    firsts = staged(firsts, "fingerprint-ids")
    rooted = components(links(firsts.select("print"), max_bits))
    tied = firsts.join(rooted, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    least = tied.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = tied.join(least, "root").select("print", "root", "component_id")
    return measured.join(named, "print", "left")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, print, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id that links lead to, the
    document's own included.  Null ids are passed over when the smallest is
    sought.  Texts without words share fingerprint 0.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "print", "component_id")


def hex_print(column: str = "print"):
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(column)), 16, "0")


#: Bits of the table of ids to look up; it is sent to every task, 64 bits to a row.
TABLE_BITS = 23


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Of rows with equal ids in a group one stays; rows without an id all stay.

    A bit table of fixed size tells which documents may have to go.  Only
    their texts are shuffled to find out; the others stay where they are.
    """
    found = _grouped(docs, shingle_words, max_bits).where("doc_id is not null").groupBy("doc_id", "root", "text_id")
    found = found.agg(F.count("*").alias("rows"), F.min("component_id").alias("least"))
    # Ids may repeat with other texts, so a row is known by its id and text.
    other = F.col("text_id") != F.min("text_id").over(Window.partitionBy("doc_id", "root"))
    found = staged(found.select("doc_id", "text_id", "rows", ((F.col("doc_id") != F.col("least")) | other).alias("goes")), "near-duplicates")
    goes, place = found.where("goes").select("doc_id", "text_id"), F.expr(f"xxhash64(doc_id) & {(1 << TABLE_BITS) - 1}")
    suspects = found.where("goes or rows > 1").select(place.alias("place"))
    table = suspects.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id").withColumn("place", place)
    marked = rows.join(F.broadcast(table), F.shiftright("place", 6) == F.col("word"), "left")
    marked = marked.withColumn("suspect", F.expr("doc_id is not null and coalesce(getbit(bits, cast(place & 63 as int)), 0) = 1"))
    checked = marked.where("suspect").withColumn("text_id", F.xxhash64("row.text")).join(goes, ["doc_id", "text_id"], "left_anti").dropDuplicates(["doc_id", "text_id"])
    return marked.where("not suspect").select("row.*").unionByName(checked.select("row.*"))
