"""Whole jobs against plain Python definitions, on the smallest and the odd tables."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from conftest import data_root
from funnelab.llm import jobs, simhash
from funnelab.llm.words import SubstringHash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = " \t\n\x0b\x0c\r"


@pytest.fixture(params=["sf0.001", "odd"])
def corpus(request, spark):
    folder = os.path.join(data_root(), request.param)
    return folder, [(r.doc_id, r.text or "") for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_shared_lines(spark, corpus):
    folder, texts = corpus
    key = lambda line: line.strip(BLANKS).translate(UPPER)
    seen = Counter(k for _, text in texts for k in {key(line) for line in text.split("\n")} if k)
    wanted = []
    for doc_id, text in texts:
        lines = text.split("\n")
        kept = [line for line in lines if seen[key(line)] < 10]
        wanted.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert rows(jobs.shared_lines_job(spark, folder)) == sorted(wanted, key=str)


def test_near_duplicates(spark, corpus):
    folder, texts = corpus
    prints = [(doc_id, simhash.fingerprint(text.encode(), 3)) for doc_id, text in texts]
    different = sorted({p for _, p in prints})
    links = [(a, b) for i, a in enumerate(different) for b in different[i + 1 :] if (a ^ b).bit_count() <= 3]
    root = {p: p for p in different}
    for _ in different:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    least = {}
    for doc_id, p in prints:
        if doc_id is not None:
            least[root[p]] = min(least.get(root[p], doc_id), doc_id)
    assert rows(jobs.near_duplicates_job(spark, folder)) == sorted(((i, f"{p:016x}", least.get(root[p])) for i, p in prints), key=str)


def test_licence_phrases(spark, corpus):
    folder, texts = corpus
    phrases, wanted = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}, []
    for doc_id, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(UPPER))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        wanted.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    found = jobs.licences_job(spark, folder)
    assert rows(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")) == sorted(wanted, key=str)


def two_letters(n, swap=False):
    """Every letter tells whether its position has an odd number of binary ones: strings that defeat simple hashes."""
    return "".join("ab"[(i.bit_count() + swap) % 2] for i in range(n))


def test_statistics_of_very_long_texts_and_words(spark, scratch):
    """Texts of more than a megabyte, and lines of one long word that differ in all places."""
    a, b = two_letters(4096), two_letters(4096, swap=True)
    lines = [f"line {i} of a long text" for i in range(60_000)]
    made = [(1, "\n".join([*lines, *lines[:7]])), (2, "\n".join([a, b, a])), (3, f"{a} x y\n{b} x y"), (4, ""), (5, "z" * 3_000_000)]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    check_statistics(spark, (scratch, made))


def test_text_statistics(spark, corpus):
    check_statistics(spark, corpus)


def check_statistics(spark, corpus):
    folder, texts = corpus
    wanted = []
    for doc_id, text in texts:
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        wanted.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(again), failed))
    found = jobs.quality_rules_job(spark, folder)
    assert rows(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == sorted(wanted, key=str)
    assert found.where("base_failed and kept").count() == 0


@pytest.mark.parametrize("fold_case", [False, True])
def test_hashes_tell_long_words_apart(fold_case):
    a, b = two_letters(2048), two_letters(2048, swap=True)
    data = np.frombuffer((a + b + a.upper() + a).encode(), np.uint8)
    first, second, upper, again = SubstringHash(data, fold_case).of_separate(np.arange(4) * 2048, np.arange(1, 5) * 2048)
    assert first == again != second and (upper == first) == fold_case
