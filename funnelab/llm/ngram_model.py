"""A language model of words and word pairs, learned from all texts and asked by all texts.

Texts are worked on in chunks.  Each chunk lists its words and pairs once, with
their counts in training texts, and sends them to parts of the hash range.  A
part adds the counts up.  Counts of pairs are rounded down to powers of two and
enter a Bloom filter: a pair of level k is stored once for each level up to k,
so its count is read by asking for level 1, 2, ... until the filter says no.
The part then answers the chunks, and each chunk scores its own texts.

A part holds a bounded number of pairs and there are as many parts as the texts
need, so the model grows with the corpus, leaves no pair out, and nothing of it
has to fit into the driver or into every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.llm.exchange import LISTS, Lists, added_up, answers, by_part, cut_list, joined_answers, packed, part_bits, unpacked
from funnelab.llm.labelled import fold
from funnelab.llm.words import TextBlock, short_batches, text_blocks
from funnelab.session import staged

#: Tokens to a chunk, about.
CHUNK_TOKENS = 1 << 19
#: Filter entries that are set at once.
SLICE = 1 << 16
BITS_PER_ENTRY, PROBES = 24, 4
#: The part of a token's probability that comes from the token before it.
PAIR_SHARE = 0.1
END = np.uint64(1)
WORDS, PAIRS = 0, 1


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(text, token): the hashes of each text's words, followed by one end."""
    text, start, end = block.runs(block.is_word)
    ends = np.searchsorted(text, np.arange(block.n_texts), "right")
    return np.insert(text, ends, np.arange(block.n_texts)), np.insert(block.folded.of_separate(start, end), ends, END)


def pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    mixed = (before ^ before >> np.uint64(31)) * np.uint64(0x9FB21C651E98DF25) + token
    return (mixed ^ mixed >> np.uint64(28)) * np.uint64(0xD6E8FEB86659FD93)


class CountFilter:
    """A Bloom filter of n-grams with their count levels."""

    def __init__(self, entries: int):
        self.size = 1 << int(np.ceil(np.log2(max(1024, entries * BITS_PER_ENTRY))))
        self.bits = np.zeros(self.size // 8, np.uint8)

    def _places(self, grams: np.ndarray, level: int) -> Iterator[np.ndarray]:
        seed = pair(np.full(1, level, np.uint64), grams)
        step = seed >> np.uint64(32) | np.uint64(1)
        for probe in range(PROBES):
            yield (seed + np.uint64(probe) * step) & np.uint64(self.size - 1)

    def add(self, grams: np.ndarray, levels: np.ndarray) -> None:
        for level in range(1, int(levels.max(initial=0)) + 1):
            own = grams[levels >= level]
            for at in range(0, len(own), SLICE):
                for place in self._places(own[at : at + SLICE], level):
                    np.bitwise_or.at(self.bits, (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The stored level of each n-gram, 0 if it isn't stored; rarely too high by one."""
        found, asked, level = np.zeros(len(grams), np.uint8), np.arange(len(grams)), 0
        while len(asked):
            level += 1
            there = np.ones(len(asked), bool)
            for place in self._places(grams[asked], level):
                there &= (self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            asked = asked[there]
            found[asked] = level
        return found


def count_levels(n: np.ndarray) -> np.ndarray:
    """0 for 0, and one more than the power of two below each other count."""
    return np.frexp(n.astype(float))[1].astype(np.uint8)


def _chunks(texts: DataFrame) -> DataFrame:
    """(chunk, doc_ids, held_out, n_tokens, size, words, tokens): successive texts as places in a sorted list of their words."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def chunk(blocks: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, held_out = (pa.concat_arrays([b[i] for b in blocks]) for i in range(2))
        n, every = (np.concatenate([b[i] for b in blocks]) for i in (2, 3))
        words, place = np.unique(every, return_inverse=True)
        whole = pa.array([0, len(ids)], pa.int32())
        columns = {
            "doc_ids": pa.ListArray.from_arrays(whole, ids), "held_out": pa.ListArray.from_arrays(whole, held_out), "n_tokens": pa.ListArray.from_arrays(whole, pa.array(n)),
            "size": pa.array([len(every)]), "words": pa.array([packed(words)], pa.binary()), "tokens": pa.array([packed(place.astype(np.uint32))], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in short_batches(batches):
            for block in text_blocks(batch.column("text")):
                text, token = tokens(block)
                rows = slice(block.first, block.first + block.n_texts)
                held.append((batch.column("doc_id")[rows], batch.column("held_out")[rows], np.bincount(text, minlength=block.n_texts), token))
                size += len(token)
                if size >= CHUNK_TOKENS:
                    yield chunk(held)
                    held, size = [], 0
        if held:
            yield chunk(held)

    schema = f"doc_ids array<{kind}>, held_out array<boolean>, n_tokens array<bigint>, size long, words binary, tokens binary"
    return texts.select("doc_id", "text", "held_out").mapInArrow(scan, schema).withColumn("chunk", F.monotonically_increasing_id())


def _grams(words: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of a chunk, sorted, and where each token's pair stands among them.

    All texts close with an end, so one also stands before each text's first token.
    """
    return np.unique(pair(words[np.roll(place, 1)], words[place]), return_inverse=True)


def _asked(chunks: DataFrame, bits: int) -> DataFrame:
    """The words and pairs of each chunk with their counts in training texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches, 1):
            words, place = unpacked(batch.column("words")[0].as_py(), np.uint64), unpacked(batch.column("tokens")[0].as_py(), np.uint32)
            n, held_out = (np.array(batch.column(c)[0].as_py()) for c in ("n_tokens", "held_out"))
            training = np.repeat(~held_out, n)
            pairs, index = _grams(words, place)
            for kind, grams, own in ((WORDS, words, place), (PAIRS, pairs, index)):
                yield cut_list(batch.column("chunk")[0].as_py(), kind, grams, np.bincount(own[training], minlength=len(grams)), bits)

    return chunks.mapInArrow(scan, LISTS)


def _told(part: int, kind: int, lists: Lists) -> pa.RecordBatch:
    """Total counts of words, and count levels of pairs, for each list.

    The last three columns sum up the part's training words, in one row.
    """
    every, totals = added_up(lists)
    sums = [0, 0, 0]
    if kind == WORDS:
        told = [totals[np.searchsorted(every, grams)] for _, grams, _ in lists]
        sums = [int(totals.sum()), int((totals > 0).sum()), int((totals == 1).sum())]
    else:
        levels = count_levels(totals)
        model = CountFilter(int(levels.sum()))
        model.add(every, levels)
        told = [model.levels(grams) for _, grams, _ in lists]
    extra = {name: pa.array([x] + [0] * (len(lists) - 1), pa.int64()) for name, x in zip(("n", "types", "singles"), sums, strict=True)}
    return pa.RecordBatch.from_pydict(answers(part, kind, [chunk for chunk, _, _ in lists], told) | extra)


def language_scores(docs: DataFrame, held_out: int = 1) -> DataFrame:
    """Scores every whole text by a model of the texts outside the fold ``held_out``.

    Per row of ``docs``: doc_id, held_out, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (log10 probability by
    exact token counts with 0.5 added) and score (the same by the model).  A
    null text counts as empty: one end.  Rows without an id are used for
    training.  Repeated rows count as often as they occur; other columns are
    ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), (fold(F.col("doc_id")) == held_out).alias("held_out"))
    chunks = staged(_chunks(texts), "text-chunks")
    size = chunks.agg(F.sum("size")).first()[0] or 0
    bits = part_bits(size)
    told = staged(by_part(_asked(chunks, bits), bits, _told, "part int, kind int, chunk long, answer binary, n long, types long, singles long"), "ngram-counts")
    n, types, singles = (x or 0 for x in told.agg(F.sum("n"), F.sum("types"), F.sum("singles")).first())
    # Unseen words are taken to be as many, and each as likely, as words seen once.
    mass = n + max(singles, 1)

    def score(own: pa.Table, rows: pa.Table) -> pa.Table:
        words, place = unpacked(own["words"][0].as_py(), np.uint64), unpacked(own["tokens"][0].as_py(), np.uint32)
        counts = joined_answers(rows, WORDS, np.uint64).astype(float)[place]
        levels = joined_answers(rows, PAIRS, np.uint8)[_grams(words, place)[1]]
        joint, before = np.where(levels > 0, np.exp2(levels - 1.0), 0.0), np.roll(counts, 1)
        after = np.divide(joint, np.maximum(before, joint), out=np.zeros(len(joint)), where=joint > 0)
        base = np.log10(counts + 0.5) - np.log10(n + 0.5 * (types + 1))
        smooth = np.log10(PAIR_SHARE * after + (1 - PAIR_SHARE) * np.maximum(counts, 1) / mass)
        ids, sizes = own["doc_ids"].combine_chunks().flatten(), own["n_tokens"].combine_chunks().flatten()
        text = np.repeat(np.arange(len(ids)), sizes.to_numpy())
        known, base, smooth = (np.bincount(text, x, minlength=len(ids)) for x in (counts > 0, base, smooth))
        columns = [ids, own["held_out"].combine_chunks().flatten(), sizes, pa.array(known.astype(np.int64)), pa.array([n] * len(ids), pa.int64()), pa.array(base), pa.array(smooth)]
        return pa.Table.from_arrays(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunks.groupBy("chunk").cogroup(told.select("chunk", "kind", "part", "answer").groupBy("chunk")).applyInArrow(score, schema)
