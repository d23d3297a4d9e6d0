"""Finding licence notices by a positional index of rare words.

The words of a few notices are indexed with their positions.  Each notice's
rarest words, by how few documents hold them, vote for the places where it would
start.  They are so many that no place can hold enough of the notice without one
of them.  A notice with votes counts if its key phrase stands there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.llm.notices import LICENCE_TEXTS

#: Phrases that carry a label wherever they stand.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short forms of notices.
NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("all-rights-reserved", "all rights reserved", "copyright all rights reserved"),
]
#: A notice: its label, its key phrase and its text.
Notices = list[tuple[str, str, str]]
#: The least part of a notice's words that must stand in place.
MIN_SHARE = 0.5
#: Bytes that are neither ASCII digits or letters nor part of other characters become blanks; A-Z fold to lower case.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def split_words(text: bytes) -> list[bytes]:
    """Runs of digits, letters (A-Z in lower case) and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def phrase_places(padded: bytes, phrase: str) -> list[int]:
    """The word numbers at which a phrase starts in words that are joined and padded by blanks."""
    wanted, places, at = f" {phrase} ".encode(), [], -1
    word, counted = 0, 0
    while (at := padded.find(wanted, at + 1)) >= 0:
        word += padded.count(b" ", counted, at)
        counted = at
        places.append(word)
    return places


class NoticeIndex:
    """Postings of the words that vote for each notice, chosen by how rare they are in the corpus."""

    def __init__(self, rarity: dict[bytes, float], notices: Notices):
        self.notices = [(label, key.encode(), split_words(text.encode())) for label, key, text in notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, _, words) in enumerate(self.notices):
            silent = len(words)
            for word in sorted(set(words), key=lambda w: (-rarity.get(w, 0.0), w)):
                if silent < MIN_SHARE * len(words):
                    break
                places = [position for position, w in enumerate(words) if w == word]
                self.postings.setdefault(word, []).extend((number, position) for position in places)
                silent -= len(places)

    def matches(self, words: list[bytes], padded: bytes) -> dict[str, float]:
        """The notices' labels that the text carries, each with the share of the notice that stands in place."""
        possible = {n for n, (_, key, _) in enumerate(self.notices) if b" " + key + b" " in padded}
        if not possible:
            return {}
        voters = {word: own for word, places in self.postings.items() if (own := [x for x in places if x[0] in possible])}
        votes = {(number, at - position) for at, word in enumerate(words) if word in voters for number, position in voters[word]}
        found: dict[str, float] = {}
        for number, start in votes:
            label, key, notice = self.notices[number]
            share = sum(words[start + i] == w for i, w in enumerate(notice) if 0 <= start + i < len(words)) / len(notice)
            here = b" " + b" ".join(words[max(0, start) : start + len(notice)]) + b" "
            if share >= MIN_SHARE and b" " + key + b" " in here:
                found[label] = max(found.get(label, 0.0), share)
        return found


def word_rarity(texts: DataFrame, notices: Notices) -> dict[bytes, float]:
    """The inverse document frequency of every notice word over all texts (one binary column)."""
    known = frozenset(w for _, _, text in notices for w in split_words(text.encode()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                count.update(known.intersection(split_words(text)))
                count[b""] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(count.keys(), pa.binary()), "docs": pa.array(count.values(), pa.int64())})

    docs = {bytes(r.word): r.docs for r in texts.mapInArrow(scan, "word binary, docs long").groupBy("word").agg(F.sum("docs").alias("docs")).collect()}
    return {w: float(np.log(docs.get(b"", 0) + 1) - np.log(docs.get(w, 0) + 1)) for w in known}


def licence_report(docs: DataFrame, notices: Notices = NOTICES + LICENCE_TEXTS) -> DataFrame:
    """Licence labels of every whole text.

    ``notices`` may be any list of notices; extend the default for others.

    Per document: doc_id, n_words; n_base, first_word and last_word: number
    and smallest and largest start of the base phrases (null if none);
    base_labels; labels: those and the notices' labels; score: the largest
    share of a notice found in place.  A null text has no words.  Repeated
    rows are labelled alike, ids may be null, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    index = NoticeIndex(word_rarity(texts.select("text"), notices), notices)

    def label(text: bytes) -> tuple:
        words = split_words(text)
        padded = b" " + b" ".join(words) + b" "
        places = {phrase: phrase_places(padded, phrase) for phrase in BASE_PHRASES}
        every = [x for own in places.values() for x in own]
        base = {BASE_PHRASES[phrase] for phrase, own in places.items() if own}
        found = index.matches(words, padded)
        ends = (min(every), max(every)) if every else (None, None)
        return len(words), len(every), *ends, ",".join(sorted(base)), ",".join(sorted(base | found.keys())), max(found.values(), default=0.0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = ["doc_id", *(x.split()[0] for x in SCHEMA.split(", "))]
        for batch in batches:
            rows = [label(x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))], names=names)

    return texts.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")
