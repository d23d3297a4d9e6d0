"""Near-duplicate documents by the words that they share, found with fast similarity sketches.

A sketch has a fixed number of places.  In every round each shingle falls into
a place by a fresh hash, and each place keeps the least value of the first
round that reaches it.  Should places stay empty after as many rounds as there
are places, each further round fills one of them, so every place is filled
whatever the text's size, and long texts need a few rounds only.

Texts whose sketches agree on a whole band are compared by their full shingle
sets: first with one text of the band, then, where a band still holds several
groups, across these groups.  So no link is missed that shares a band, and no
group of copies is ever spelled out in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.llm.components import components
from funnelab.llm.words import TextBlock, gram_hashes, short_batches, text_blocks
from funnelab.session import staged

PLACES = 128
#: The highest rate of missed bands among texts that are just similar enough.
MISSED = 1e-6
#: Texts that one task compares with others at a time.
TOGETHER = 1024
VALUE_BITS = np.uint64(48)


def band_width(percent: int) -> int:
    """The most places to a band with which texts of this similarity still share a band."""
    widths = range(1, 17)
    return max([w for w in widths if (1 - (percent / 100) ** w) ** (PLACES // w) <= MISSED], default=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle), sorted and without repeats: hashes of ``size`` successive words, or of all words if there are fewer."""
    text, start, end = block.runs(block.is_word)
    words = block.folded.of_separate(start, end)
    shingles, first = gram_hashes(words, text, size)
    texts, found = [text[first]], [shingles]
    n_words = np.bincount(text, minlength=block.n_texts)[text]
    for fewer in range(1, size):
        own = n_words == fewer
        if own.any():
            shingles, first = gram_hashes(words[own], text[own], fewer)
            texts.append(text[own][first])
            found.append(_mixed(shingles + np.uint64(fewer)))
    text, shingles = np.concatenate(texts), np.concatenate(found)
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return text[fresh], shingles[fresh]


def sketches(text: np.ndarray, shingles: np.ndarray, n_texts: int) -> np.ndarray:
    """One row of PLACES values for each text; rows of texts without shingles stay at their start value."""
    empty = np.iinfo(np.uint64).max
    table = np.full(n_texts * PLACES, empty, np.uint64)
    for turn in range(2 * PLACES):
        if not len(text):
            break
        hashed = _mixed(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        place = (hashed >> np.uint64(57)).astype(np.int64) if turn < PLACES else turn - PLACES
        # Later rounds have larger values, so they only count where no earlier one got to.
        value = np.uint64(turn) << VALUE_BITS | hashed & np.uint64((1 << int(VALUE_BITS)) - 1)
        np.minimum.at(table, text * PLACES + place, value)
        open_texts = (table.reshape(n_texts, PLACES) == empty).any(axis=1)
        going_on = open_texts[text]
        text, shingles = text[going_on], shingles[going_on]
    return table.reshape(n_texts, PLACES)


def _bands(table: np.ndarray, width: int) -> np.ndarray:
    """A hash of each band of each row."""
    n = PLACES // width
    parts = table[:, : n * width].reshape(len(table), n, width)
    keys = np.broadcast_to(np.arange(n, dtype=np.uint64), parts.shape[:2])
    for i in range(width):
        keys = _mixed(keys * np.uint64(0x9FB21C651E98DF25) + parts[:, :, i])
    return keys


def measured(texts: DataFrame, shingle_words: int, width: int) -> DataFrame:
    """(doc_id, text_id, set_id, n_shingles, bands) for each row of (doc_id, text_id, text).

    Texts with the same shingles share a set_id; without shingles it is null.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            for block in text_blocks(batch.column("text")):
                text, shingles = shingle_sets(block, shingle_words)
                n, rows = np.bincount(text, minlength=block.n_texts), slice(block.first, block.first + block.n_texts)
                set_id = np.zeros(block.n_texts, np.uint64)
                np.add.at(set_id, text, _mixed(shingles))
                keys = _bands(sketches(text, shingles, block.n_texts), width)
                bounds = np.concatenate(([0], np.cumsum(np.where(n > 0, keys.shape[1], 0)))).astype(np.int32)
                columns = {
                    "doc_id": batch.column("doc_id")[rows], "text_id": batch.column("text_id")[rows],
                    "set_id": pa.array(set_id.view(np.int64), mask=n == 0), "n_shingles": pa.array(n),
                    "bands": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[n > 0].ravel().view(np.int64))),
                }
                yield pa.RecordBatch.from_pydict(columns)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {kind}, text_id long, set_id long, n_shingles long, bands array<long>")


def linked_sets(set_ids: np.ndarray, asks: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is similar among shingle sets; those that ask are compared with all."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    group, marked = np.arange(len(sets)), np.zeros(int(codes.max()) + 1, np.int64)
    for own in np.flatnonzero(asks).tolist():
        mine = codes[starts[own] : starts[own] + sizes[own]]
        marked[mine] = 1
        shared = np.add.reduceat(marked[codes], starts)
        marked[mine] = 0
        similar = 100 * shared >= percent * (sizes + sizes[own] - shared)
        joined = np.unique(group[similar])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    moved = group != np.arange(len(sets))
    return set_ids[moved], set_ids[group[moved]]


def _compared(work: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) among the sets of each (group, part) of ``work``: (group, part, asks, set_id, text)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of group and part; one that goes on in the next batch waits for it."""
        held: dict[int, tuple[bool, np.ndarray]] = {}
        key = None

        def links() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                asks, sets = zip(*held.values(), strict=True)
                a, b = linked_sets(np.array(list(held)), np.array(asks), list(sets), percent)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in short_batches(batches, 200):
            groups, parts, asks, set_ids = (batch.column(c).to_pylist() for c in ("group", "part", "asks", "set_id"))
            for block in text_blocks(batch.column("text")):
                text, shingles = shingle_sets(block, shingle_words)
                cuts = np.searchsorted(text, np.arange(block.n_texts + 1))
                for i in range(block.n_texts):
                    row = block.first + i
                    if (groups[row], parts[row]) != key:
                        yield from links()
                        held, key = {}, (groups[row], parts[row])
                    before = held.get(set_ids[row])
                    held[set_ids[row]] = (asks[row] or bool(before and before[0]), shingles[cuts[i] : cuts[i + 1]].copy())
        yield from links()

    dealt = work.select("group", "part", "asks", "set_id", "text").repartition("group", "part").sortWithinPartitions("group", "part")
    return dealt.mapInArrow(scan, "a long, b long")


def _with_first(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What to compare first: each set of a band with the band's first set.  Also returns the bands with three sets or more."""
    bands = keyed.groupBy("band").agg(F.min("set_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = staged(keyed.join(bands, "band").where("set_id <> first").select(F.col("first").alias("group"), "set_id").distinct(), "first-pairs")
    parts = pairs.groupBy("group").agg((1 + F.floor(F.count("*") / TOGETHER)).cast("int").alias("parts"))
    answers = pairs.join(parts, "group").select("group", F.expr("cast(pmod(xxhash64(set_id), parts) as int)").alias("part"), F.lit(False).alias("asks"), "set_id")
    askers = parts.select("group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"), F.col("group").alias("set_id"))
    return answers.unionByName(askers), bands.where("n > 2")


def _across_groups(keyed: DataFrame, bands: DataFrame, grouped: DataFrame) -> DataFrame:
    """What to compare then: in bands whose other sets fell into several groups, all but the largest group with everything.

    Bands with the same sets are compared once.  Large bands are dealt in
    squares, so that a task holds a bounded number of sets.
    """
    own = keyed.join(bands, "band").join(grouped.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
    own = own.select("band", "first", "set_id", F.coalesce("root", "set_id").alias("root"))
    others = F.when(F.col("set_id") != F.col("first"), F.col("root"))
    parted = own.groupBy("band").agg(
        F.min(others).alias("least"), F.max(others).alias("most"), F.count("*").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("sets")
    ).where("least <> most")
    parted = parted.groupBy("sets", "n").agg(F.min("band").alias("band")).select("band", (1 + F.floor(F.col("n") / TOGETHER)).cast("int").alias("parts"))
    open_bands = staged(own.join(parted, "band"), "open-bands")
    sizes = open_bands.groupBy("band", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    place = F.expr("cast(pmod(xxhash64(set_id), parts) as int)")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = open_bands.join(largest, "band").select("band", "set_id", "parts", place.alias("place"), every.alias("other"), (F.col("root") != F.col("largest")).alias("asks"))
    answers = placed.select(F.col("band").alias("group"), F.expr("other * parts + place").alias("part"), F.lit(False).alias("asks"), "set_id")
    askers = placed.where("asks").select(F.col("band").alias("group"), F.expr("place * parts + other").alias("part"), "asks", "set_id")
    return answers.unionByName(askers)


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked if the shingles they share make up ``percent`` or more of
    all that they have; component_id is the smallest doc_id that links lead to,
    the document's own included, and ``kept`` marks that document.  Shingles are
    ``shingle_words`` successive words, A-Z in lower case; a text with fewer
    words is one shingle.  Null texts and texts without words have none and are
    linked with nothing.  Null ids are passed over when the smallest is sought;
    a document without id is kept if its whole group has none.  Other columns
    are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sets = staged(measured(texts, shingle_words, band_width(percent)), "shingle-sets")
    keyed = staged(sets.select("set_id", F.explode("bands").alias("band")).distinct(), "bands")
    holders = sets.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_id")).alias("holder"))

    def links(work: DataFrame) -> DataFrame:
        work = staged(work, "comparisons")
        asked = holders.join(work.select("set_id").distinct(), "set_id", "left_semi").select("set_id", F.col("holder.doc_id").alias("held_by"), F.col("holder.text_id").alias("text_id"))
        found = texts.join(asked, "text_id").where(F.col("doc_id").eqNullSafe(F.col("held_by"))).select("set_id", "text")
        return staged(_compared(work.join(found, "set_id"), shingle_words, percent), "links")

    work, bands = _with_first(keyed)
    found = links(work)
    grouped = components(found)
    rest = links(_across_groups(keyed, bands, grouped))
    if not rest.isEmpty():
        grouped = components(found.unionByName(rest))
    named = sets.select("doc_id", "n_shingles", "set_id").join(grouped.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
    named = named.withColumn("root", F.coalesce("root", "set_id"))
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    result = named.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
