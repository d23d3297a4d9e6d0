"""Reversible removal of lines that many documents share.

A line index keeps, for every line, the exact number of documents that hold it,
and for lines at or above the threshold a cuckoo filter per shard.  Documents
can be added and deleted later: the counts change, and only lines that cross
the threshold enter or leave their filter.  Lines are compared without white
space at their ends and in lower case (A-Z).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelab.llm.cuckoo import CuckooFilter
from funnelab.llm.words import short_batches
from funnelab.session import staged

KEY = ["key_high", "key_low"]
#: Frequent lines to a shard, at most about.
SHARD_LINES = 1 << 20
#: Filters up to this size are sent to every executor; larger ones give way to a join on the counts.
BROADCAST_BYTES = 64 << 20
LOW = (1 << 64) - 1


@dataclass(frozen=True)
class LineIndex:
    """``counts``: (key_high, key_low, n_docs, shard); ``filters``: (shard, marks), one row or more per shard."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int


def line_key(line: bytes) -> int:
    """A 128-bit hash of the line as it is compared; 0 for a blank line."""
    line = line.strip().lower()
    return xxhash.xxh3_128_intdigest(line) if line else 0


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def _document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different keys of each document."""
    for batch in short_batches(batches):
        keys = [key for text in batch.column(0).to_pylist() for key in {line_key(x) for x in (text or b"").split(b"\n")} if key]
        yield pa.RecordBatch.from_arrays([pa.array(_signed([k >> 64 for k in keys])), pa.array(_signed([k & LOW for k in keys]))], names=KEY)


def _line_documents(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.col("text").cast("binary")).mapInArrow(_document_lines, "key_high long, key_low long")
    return rows.groupBy(*KEY).agg(F.count("*").alias("n_docs"))


def empty_index(spark: SparkSession, min_docs: int, shards: int = 16) -> LineIndex:
    """An index without documents that drops lines found in ``min_docs`` documents or more.

    It gets more ``shards`` when it has too many frequent lines for them.
    """
    counts = spark.createDataFrame([], "key_high long, key_low long, n_docs long, shard int")
    return LineIndex(counts, spark.createDataFrame([], "shard int, marks binary"), min_docs, shards)


def _update_shard(filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """Applies the lines that crossed the threshold to one shard's filters."""
    parts = [CuckooFilter.from_bytes(x) for x in filters["marks"]]
    hashes, entered = changes["key_high"].to_numpy(np.int64).view(np.uint64), changes["entered"].to_numpy(bool)
    gone = hashes[~entered]
    for part in parts:
        found = part.contains(gone)
        part.remove(gone[found])
        gone = gone[~found]
    new = hashes[entered]
    if parts:
        new = np.array(parts[-1].add(new), np.uint64)
    while len(new):
        parts.append(CuckooFilter.sized_for(max(1024, len(new))))
        new = np.array(parts[-1].add(new), np.uint64)
    shard = (filters if len(filters) else changes)["shard"].iloc[0]
    return pd.DataFrame({"shard": np.int32(shard), "marks": [x.to_bytes() for x in parts]})


def _changed(index: LineIndex, docs: DataFrame, sign: int) -> LineIndex:
    was, change = F.col("was"), F.col("change")
    both = index.counts.select(*KEY, F.col("n_docs").alias("was"), F.lit(0).alias("change")).unionByName(
        _line_documents(docs).select(*KEY, F.lit(0).alias("was"), (F.col("n_docs") * sign).alias("change"))
    )
    merged = both.groupBy(*KEY).agg(F.sum(was).alias("was"), F.sum(was + change).alias("n_docs"))
    merged = staged(merged, "line-counts")
    before, now = F.col("was") >= index.min_docs, F.col("n_docs") >= index.min_docs
    shards, filters, crossed = index.shards, index.filters, merged.where(before != now)
    needed = merged.where(now).count() // SHARD_LINES
    if needed >= shards:
        # All frequent lines enter the filters of new shards, twice as many as needed for now.
        shards, filters, crossed = 2 * needed + 2, filters.where("false"), merged.where(now)
    shard = F.pmod("key_low", F.lit(shards)).cast("int").alias("shard")
    crossed = crossed.select(shard, "key_high", now.alias("entered"))
    filters = filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(_update_shard, "shard int, marks binary")
    counts = merged.where("n_docs > 0").select(*KEY, "n_docs", shard)
    return LineIndex(counts, staged(filters, "line-filters"), index.min_docs, shards)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after the documents' lines are counted.  Each row is a document, also if it repeats another."""
    return _changed(index, docs, 1)


def delete_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index as if these documents, added earlier, had never been there."""
    return _changed(index, docs, -1)


def _without_lines(shared: Callable[[np.ndarray, list[int]], np.ndarray] | None, listing: str = "") -> Callable:
    """Drops lines from ``text``: those that ``shared`` tells from their hashes, or the ones in a row's column ``listing``."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            at = batch.schema.get_field_index("text")
            listed = None if shared else batch.column(listing).to_pylist()
            texts, n_lines, n_dropped = [], [], []
            for row, text in enumerate(batch.column(at).cast(pa.binary()).to_pylist()):
                lines = (text or b"").split(b"\n")
                keys = [line_key(x) for x in lines]
                if shared:
                    drop = shared(np.array([k >> 64 for k in keys], np.uint64), keys)
                else:
                    here = {(x["key_high"] & LOW) << 64 | x["key_low"] & LOW for x in listed[row] or ()}
                    drop = [k in here for k in keys]
                stay = [x for x, gone in zip(lines, drop, strict=True) if not gone]
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(stay))
                texts.append(text if text is None or len(stay) == len(lines) else b"\n".join(stay))
            columns = {n: batch.column(n) for n in batch.schema.names if n not in (listing, "n_lines", "n_dropped")}
            columns |= {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return kept


def _probe(filters: dict[int, list[CuckooFilter]], shards: int, exceptions: frozenset[int]) -> Callable:
    def shared(high: np.ndarray, keys: list[int]) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        shard = np.array([k & LOW for k in keys], np.uint64).view(np.int64) % shards
        for number in np.unique(shard):
            here = np.flatnonzero(shard == number)
            for part in filters.get(int(number), ()):
                found[here] |= part.contains(high[here])
        for i in np.flatnonzero(found):
            found[i] = keys[i] != 0 and keys[i] not in exceptions
        return found

    return shared


def _false_hits(index: LineIndex, probe: Callable) -> frozenset[int]:
    """Lines below the threshold that the filters find by mistake: about 2 in 10**9 of the lines."""

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = (batch.column(c).to_numpy().view(np.uint64) for c in KEY)
            yield batch.filter(pa.array(probe(high, [h << 64 | x for h, x in zip(high.tolist(), low.tolist(), strict=True)])))

    rare = index.counts.where(F.col("n_docs") < index.min_docs).select(*KEY)
    return frozenset((r.key_high & LOW) << 64 | r.key_low & LOW for r in rare.mapInArrow(hits, rare.schema).toLocalIterator())


def drop_shared_lines(docs: DataFrame, index: LineIndex, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``docs`` without the lines that the index holds for enough documents.

    Adds n_lines (before) and n_dropped, in place of columns of these names.
    Blank lines stay.  A null text counts as one blank line and stays null; a
    text that loses all its lines becomes empty.

    The filters decide beside the text, which is not shuffled; their rare false
    hits are known from the counts, so the result is exact.  Filters larger
    than ``broadcast_bytes`` are not sent out: each document then gets its
    shared lines by a join with the counts.
    """
    extra = {"n_lines", "n_dropped"}
    schema = T.StructType([f for f in docs.schema if f.name not in extra] + [T.StructField(c, T.LongType()) for c in ("n_lines", "n_dropped")])
    size = index.filters.agg(F.coalesce(F.sum(F.octet_length("marks")), F.lit(0))).first()[0]
    if size <= broadcast_bytes:
        filters: dict[int, list[CuckooFilter]] = {}
        for row in index.filters.toLocalIterator():
            filters.setdefault(row.shard, []).append(CuckooFilter.from_bytes(row.marks))
        exceptions = _false_hits(index, _probe(filters, index.shards, frozenset()))
        return docs.mapInArrow(_without_lines(_probe(filters, index.shards, exceptions)), schema)
    text_id = F.xxhash64("text")
    lines = docs.select(text_id.alias("text_id"), F.col("text").cast("binary").alias("text")).mapInArrow(_lines_of_texts, "text_id long, key_high long, key_low long")
    frequent = index.counts.where(F.col("n_docs") >= index.min_docs).select(*KEY)
    listing = max(docs.columns, key=len) + "_lines"
    shared: Column = F.collect_set(F.struct(*KEY)).alias(listing)
    listed = lines.distinct().join(frequent, KEY, "left_semi").groupBy("text_id").agg(shared)
    rows = docs.select(F.struct("*").alias("row"), text_id.alias("text_id")).join(listed, "text_id", "left").select("row.*", F.col(f"`{listing}`"))
    return rows.mapInArrow(_without_lines(None, listing), schema)


def _lines_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in short_batches(batches):
        ids, keys = [], []
        for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = {line_key(x) for x in (text or b"").split(b"\n")} - {0}
            ids += [text_id] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(_signed([k >> 64 for k in keys])), pa.array(_signed([k & LOW for k in keys]))], names=["text_id", *KEY]
        )
