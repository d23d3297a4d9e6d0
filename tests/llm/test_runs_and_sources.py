"""Source divergence, similar documents and periodic runs against plain Python over small made-up documents."""

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from funnelab.llm import divergence, minhash, periodic
from funnelab.llm.words import text_blocks
from sqlcheck import assert_same, duckdb_result

WORDS = [a + b for a in ("ba", "ke", "mi", "no", "ru", "sé") for b in ("lo", "ta", "vi", "zu", "ne", "po", "x")]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_divergence_matches_sql(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    found = divergence.source_divergence(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
    assert_same(found, duckdb_result(tables_dir, divergence.SOURCE_DIVERGENCE_SQL))


def test_source_divergence_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(divergence, "LIST_TERMS", 3)
    rows = [("de", "s1", "Ab ab-cd é9é"), ("de", "s2", "AB xy"), ("de", "s3", None), (None, None, "ab"), (None, "s1", ""), ("fr", "s1", "ab"), ("de", "s1", "cd xy ab")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, id int")
    found = {(r.lang, r.source, r.part, r["item"]): (r.value, r["rank"]) for r in divergence.source_divergence(docs, min_docs=2, top=1).collect()}
    counts = {"s1": {"ab": 3, "cd": 2, "xy": 1}, "s2": {"ab": 1, "cd": 0, "xy": 1}, "s3": {"ab": 0, "cd": 0, "xy": 0}}
    share = {s: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 6) for t, n in c.items()} for s, c in counts.items()}
    for a, b in combinations(counts, 2):
        value = sum((share[a][t] - share[b][t]) ** 2 // (share[a][t] + share[b][t]) for t in ("ab", "cd", "xy"))
        assert found["de", a, "pair", b][0] == found["de", b, "pair", a][0] == value
    assert found["", "", "pair", "s1"] == (0, 1) and not any(k[0] == "fr" for k in found)
    assert {k[1:] for k in found if k[2] == "term"} == {("s1", "term", "cd"), ("s2", "term", "xy")}
    assert divergence.source_divergence(docs.where(F.lit(False))).count() == 0


def test_shares_are_exact_for_huge_counts(spark):
    row = spark.sql("select 1000000000000000L as c, 9000000000000000L as n, 77L as v").select(divergence.share("c", "n", "v").alias("p")).first()
    assert row.p == 1 + 10**9 * (10**15 + 2) // (9 * 10**15 + 154)


def shingle_set(text, size=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components_of(texts, percent):
    sets, root = [shingle_set(t) for _, t in texts], list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= percent * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    ids = {}
    for (doc_id, _), r in zip(texts, root, strict=True):
        ids.setdefault(r, []).append(doc_id)
    return [(doc_id, len(s), min(ids[r])) for (doc_id, _), s, r in zip(texts, sets, root, strict=True)]


@pytest.mark.parametrize("together", [1024, 4])
def test_similar_documents_match_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(minhash, "TOGETHER", together)
    rng, texts = np.random.default_rng(5), []
    for family in range(4):
        base = prose(family, 150).split()
        for _ in range(12):
            own = list(base)
            for place in rng.choice(150, rng.integers(0, 5), replace=False):
                own[place] = f"w{rng.integers(1000)}"
            texts.append((100 - len(texts), " ".join(own)))
    texts += [(200, None), (201, " \n"), (202, "one Two"), (203, "ONE\ttwo"), (204, "one"), (205, texts[0][1].upper()), (205, texts[0][1].upper()), (206, "é " * 2000)]
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, `set_id` string, part int")
    found = minhash.near_duplicates(docs, percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(components_of(texts, 85))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert minhash.near_duplicates(docs.where(F.lit(False))).count() == 0


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (None, "alone"), (None, None)], "doc_id long, text string")
    found = sorted((tuple(r) for r in minhash.near_duplicates(docs).select("doc_id", "component_id", "kept").collect()), key=str)
    assert found == [(7, 7, True), (None, 7, False), (None, None, True), (None, None, True)]


def test_sketches_estimate_similarity_and_fill_every_place():
    import pyarrow as pa

    common = prose(1, 4000).split()
    texts = [" ".join(f"{w}{i}" for i, w in enumerate(common[:n])) for n in (1, 3, 40, 3000, 4000)]
    block = next(text_blocks(pa.array([t.encode() for t in texts], pa.binary())))
    table = minhash.sketches(*minhash.shingle_sets(block, 1), block.n_texts)
    assert (table != np.iinfo(np.uint64).max).all()
    assert abs((table[3] == table[4]).mean() - 0.75) < 0.15


def brute_runs(words, periods=4, least=6):
    found = set()
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, periods * period):
                own = words[start : start + length]
                if not any(own[q:] == own[:-q] for q in range(1, period)):
                    found.add((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = np.random.default_rng(3)
    for case in range(400):
        words = []
        while len(words) < rng.integers(1, 60):
            part = rng.choice(["a", "b", "c", "A", "é"][: rng.integers(1, 6)], rng.integers(1, 6)).tolist()
            words += part * int(rng.integers(1, 8))
        yield words[: rng.integers(0, 70)]


def test_runs_match_brute_force(spark):
    texts = [*made_up_texts(), ["x"] * 5000, (["p", "q", "r"] * 900)[1:], prose(1, 20000).split() * 4]
    for periods, least in ((4, 6), (3, 3)):
        small = [[word.encode() for word in words] for words in texts[:-3]]
        assert periodic._runs_of(small, periods, least) == [brute_runs(words, periods, least) for words in small]
    large = periodic._runs_of([[word.encode() for word in words] for words in texts[-3:]], 4, 6)
    assert large[0] == [(0, 5000, 1)] and large[1] == [(0, 2699, 3)] and (0, 80000, 20000) in large[2]


def test_runs_of_a_table(spark):
    rows = [(1, "x\ta b\na  b a b a b a y"), (2, None), (None, "no no no no no no"), (3, "no no no no no"), (1, "")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, runs int")
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.periodic_runs(docs).collect()))
    assert found == [(0, 6, [(0, 6, 1)], "no"), (1, 0, [], ""), (1, 11, [(1, 9, 2)], "x a b y"), (2, 0, [], ""), (3, 5, [], "no no no no no")]
