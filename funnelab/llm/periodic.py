"""Finding and collapsing stretches of a text that repeat themselves word for word.

A run is a stretch of words with period q: words q apart are identical.  A word
inside a run of four periods or more occurs there four times at least, so a
word that is rarer in a segment can't be in a run, and splits the segment in
two.  Splitting goes on until every word left is frequent enough in its own
segment; ordinary prose falls apart at once.  What survives is scanned lag by
lag.  A lag q only looks at every q-th word, so all lags together take about
n log n steps, also for very long texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.llm.words import short_batches

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def surviving_segments(codes: np.ndarray, text: np.ndarray, periods: int, least: int) -> list[tuple[int, int]]:
    """(start, end) of the segments that may hold a run; ``text`` numbers the text of each word."""
    place = np.arange(len(codes))
    while len(place):
        fresh = np.ones(len(place), bool)
        fresh[1:] = (place[1:] != place[:-1] + 1) | (text[place[1:]] != text[place[:-1]])
        segment = np.cumsum(fresh) - 1
        own = segment * (int(codes.max()) + 1) + codes[place]
        _, index, times = np.unique(own, return_inverse=True, return_counts=True)
        stays = (times[index] >= periods) & (np.bincount(segment)[segment] >= least)
        if stays.all():
            starts = np.flatnonzero(fresh)
            ends = np.concatenate((starts[1:], [len(place)]))
            return list(zip(place[starts].tolist(), (place[ends - 1] + 1).tolist(), strict=True))
        place = place[stays]
    return []


def _first_difference(codes: np.ndarray, lag: int, at: int) -> int:
    """The first place from ``at`` on whose word differs from the one ``lag`` later, or has none."""
    size = 64
    while at + lag < len(codes):
        own = codes[at : min(at + size, len(codes) - lag)] != codes[at + lag : at + lag + size]
        if own.any():
            return at + int(own.argmax())
        at, size = at + len(own), size * 2
    return len(codes) - lag


def segment_runs(codes: np.ndarray, periods: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run in a segment, by period and start."""
    found, n = [], len(codes)
    backwards = codes[::-1]
    # The end of the runs found so far that hold each word.
    covered = np.zeros(n, np.int64)
    for lag in range(1, n // periods + 1):
        seen = codes[::lag]
        same = seen[1:] == seen[:-1]
        hits = same[: len(same) - periods + 2]
        for later in range(1, periods - 1):
            hits = hits & same[later : later + len(hits)]
        hits = np.flatnonzero(hits) * lag
        # Inside a run of a shorter period, this lag is a multiple of it.
        hits = hits[covered[hits] <= hits + (periods - 1) * lag]
        reached, known = 0, len(found)
        for at in hits.tolist():
            if at < reached:
                continue
            reached = _first_difference(codes, lag, at)
            start = n - lag - _first_difference(backwards, lag, n - lag - at)
            length = reached + lag - start
            # A run of enough periods holds all the words seen for one of its hits; others may be part of a shorter period.
            if length >= max(least, periods * lag) and reached + lag > at + (periods - 1) * lag:
                found.append((start, length, lag))
        for start, length, _ in found[known:]:
            covered[start : start + length] = np.maximum(covered[start : start + length], start + length)
    return found


def _runs_of(texts: list[list[bytes]], periods: int, least: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start and period."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    codes = np.array([numbers[word] for words in texts for word in words], np.int64)
    bounds = np.concatenate(([0], np.cumsum([len(words) for words in texts], dtype=np.int64)))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in surviving_segments(codes, text, periods, least):
        own = int(text[start])
        runs[own] += [(int(start + at - bounds[own]), length, period) for at, length, period in segment_runs(codes[start:end], periods, least)]
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a blank, without those that any run holds after its first period."""
    if runs:
        stays = np.ones(len(words), bool)
        for start, length, period in runs:
            stays[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(stays).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, periods: int = 4, least: int = 6) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs``.

    ``runs`` lists each maximal run of at least ``periods`` periods and
    ``least`` words as (start, length, period), words counted from 0; the period
    is the smallest one.  ``collapsed`` is the text with one period left of each
    run, its words joined by a blank.  Words stand between ASCII white space and
    are compared as they are.  A null text counts as empty; repeated rows and
    rows without an id are treated like any other, and other columns are ignored.
    """

    if periods < 3:
        raise ValueError("runs need three periods or more: in fewer, a shorter period could hide a longer one")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            texts = [text.split() for text in batch.column("text").to_pylist()]
            runs = _runs_of(texts, periods, least)
            listed = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
            collapsed = [without_repeats(words, own).decode() for words, own in zip(texts, runs, strict=True)]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            columns = [batch.column("doc_id"), pa.array([len(words) for words in texts], pa.int64()), pa.array(listed, kind), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string")
