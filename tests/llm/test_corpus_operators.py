"""Corpus operators against plain Python over small made-up documents, odd rows included."""

import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from funnelab.llm import decontamination, exchange, licences, lines, long_repeats, mixing, ngram_model, quality_net, quality_rules, simhash, toxicity
from funnelab.llm.components import components
from funnelab.llm.cuckoo import CuckooFilter
from funnelab.llm.labelled import first_by_hash

WORDS = [a + b for a in ("ba", "ke", "mi", "no", "ru", "sé") for b in ("lo", "ta", "vi", "zu", "ne", "po", "x")]
SCHEMA = "doc_id long, text string, source string, size int, `row` string"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(100, 120)
    rows = [(i, prose(i, 40 + 7 * i), f"s{i % 4}") for i in range(24)]
    rows += [(30, rows[3][1], "s1"), (31, rows[3][1] + " once more", None), (32, passage + "\n" + prose(32, 60), "s0")]
    rows += [(33, prose(33, 30) + " " + passage, ""), (34, None, "s0"), (35, "", "s0"), (36, " \t\n ", None), (37, "one", "s2")]
    rows += [(38, "aé " * 900, "s3"), (None, prose(5, 80), "s1"), (30, rows[3][1], "s1")]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_mix_reaches_targets_and_repeats_itself(docs):
    rows = mixing.mix_report(docs).collect()
    assert sorted(r.size for r in rows) == sorted(len(t.split()) for _, t in texts(docs))
    total = sum(r.size for r in rows)
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * total)
    for r in rows:
        assert r.target <= 2 * r.source_size + 1e-6 and r.taken <= 2 * r.size
        largest = max(x.size for x in rows if x.source == r.source)
        assert abs(sum(x.taken for x in rows if x.source == r.source) - r.target) <= 2 * largest
    assert sorted(map(str, mixing.mix_report(docs).collect())) == sorted(map(str, rows))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)


def test_source_targets_share_out_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == pytest.approx({"a": 20, "b": 2995 / 3, "c": 2995 * 2 / 3, None: 0})


def test_lines_are_dropped_and_deletion_restores_them(spark):
    own = [(i, f"Shared LINE {i % 2}  \n\nown {i}\nshared line {i % 2}") for i in range(7)] + [(8, None), (9, ""), (9, "\t SHARED line 0")]
    table = spark.createDataFrame([(*r, 5) for r in own], "doc_id long, text string, n_lines int")
    index = lines.add_documents(lines.empty_index(spark, min_docs=4), table)
    for limit in (lines.BROADCAST_BYTES, -1):
        found = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(table, index, limit).collect()}
        assert (0, "\nown 0", 4, 2) in found and (1, own[1][1], 4, 0) in found
        assert (8, None, 1, 0) in found and (9, "", 1, 0) in found and (9, "", 1, 1) in found
    less = lines.delete_documents(index, table.where("doc_id in (0, 2)"))
    assert lines.drop_shared_lines(table, less).agg(F.sum("n_dropped")).first()[0] == 0
    again = lines.add_documents(less, table.where("doc_id in (0, 2)"))
    assert lines.drop_shared_lines(table, again).agg(F.sum("n_dropped")).first()[0] == 9


def test_line_index_grows_by_shards(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", 8)
    table = spark.createDataFrame([(i, "\n".join(f"line {j}" for j in range(50 * (1 + i // 3)))) for i in range(6)], "doc_id long, text string")
    index = lines.add_documents(lines.empty_index(spark, min_docs=3, shards=2), table.where("doc_id < 3"))
    assert index.shards > 2 and lines.drop_shared_lines(table, index).agg(F.sum("n_dropped")).first()[0] == 6 * 50
    index = lines.add_documents(index, table.where("doc_id >= 3"))
    assert index.filters.count() > 8 and lines.drop_shared_lines(table, index).agg(F.sum("n_dropped")).first()[0] == 3 * 50 + 3 * 100


def test_first_rows_by_hash_are_a_stable_sample(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    wanted = [r.doc_id for r in rows.orderBy(F.xxhash64("doc_id")).limit(300).collect()]
    assert [r.doc_id for r in first_by_hash(rows, 300).collect()] == wanted
    assert first_by_hash(rows.limit(5), 300).count() == 5


def test_cuckoo_filter_forgets_only_what_is_removed():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 3000, np.uint64)
    filled = CuckooFilter.sized_for(3000)
    assert filled.add(hashes) == [] and filled.contains(hashes).all()
    filled.remove(hashes[:1000])
    assert not filled.contains(hashes[:1000]).any() and filled.contains(hashes[1000:]).all()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(7, 7), (200, None)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_fingerprints_follow_their_definition():
    words = "one two three two three two".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(4)]
    wanted = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(b" ONE two\nthree two three  two", 3) == wanted
    assert simhash.fingerprint(b" \n", 3) == 0 and simhash.fingerprint(b"A b", 3) == xxhash.xxh64_intdigest("a b", 42)


@pytest.mark.parametrize("reach", [2, 3])
def test_links_join_all_close_fingerprints(spark, reach):
    rng = np.random.default_rng(reach)
    prints = {int(x) for x in rng.integers(0, 1 << 63, 20)}
    for start in list(prints):
        for _ in range(8):
            start ^= sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 6), replace=False))
            prints.add(start)
    prints |= {0b111 << 40, 0}
    own = sorted(prints)
    root = {x: x for x in own}
    for _ in own:
        for a in own:
            root[a] = min(root[b] for b in own if (a ^ b).bit_count() <= reach)
    found = dict(components(simhash.links(spark.createDataFrame([(x,) for x in own], "print long"), reach)).collect())
    assert {x: found.get(x, x) for x in own} == root


def test_one_document_of_each_group_stays(docs):
    kept = sorted((r.doc_id is not None, r.doc_id or 0) for r in simhash.one_of_each_group(docs).collect())
    ids = [i for known, i in kept if known]
    assert len(ids) == len(set(ids)) and 3 in ids and 30 not in ids and (False, 0) in kept
    assert 34 in ids and 35 not in ids and 36 not in ids


def test_texts_that_share_an_id_are_judged_by_their_own_groups(spark):
    a, b, c = (prose(i, 80) for i in (1, 2, 3))
    rows = [(1, a), (5, a), (5, b), (5, c), (5, c.upper().replace("É", "é")), (7, c), (8, b)]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text.lower()) for r in kept) == sorted([(1, a), (5, b), (5, c)])


def test_benchmark_items_are_found_whole_and_edited(spark):
    item, short = prose(1, 60).split(), "zz yy xx"
    edited = item[:30] + ["changed"] + item[31:]
    table = [(1, prose(2, 50) + " " + " ".join(item).upper().replace("É", "é") + " " + prose(3, 40)), (2, " ".join(edited)), (3, prose(4, 300)), (4, "ww ZZ yy\nxx"), (5, None), (6, " ".join(item[:30]))]
    frame = spark.createDataFrame(table, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, short), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, round(r.similarity, 3)) for r in decontamination.benchmark_passages(frame, bench).collect()}
    assert found == {(1, 7): (50, 1.0), (2, 7): (0, round(51 / 61, 3)), (4, 8): (1, 1.0)}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(frame, bench).collect()) == [3, 5, 6]


def test_documents_shorter_than_an_item_are_compared_whole(spark):
    item = prose(1, 60).split()
    frame = spark.createDataFrame([(n, " ".join(item[:n])) for n in (60, 57, 49, 48, 4)] + [(0, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.n_words, round(r.similarity, 3)) for r in decontamination.benchmark_passages(frame, bench).collect()}
    assert found == {60: (0, 60, 1.0), 57: (0, 57, round(53 / 56, 3)), 49: (0, 49, round(45 / 56, 3))}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(frame, bench).collect()) == [0, 4, 48]


def test_text_counts(docs):
    found = Counter(tuple(r.counts)[:5] for r in quality_rules.with_counts(docs).collect())
    wanted = Counter()
    for _, text in texts(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        wanted[len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(again)] += 1
    assert found == wanted


def test_rules_separate_what_thresholds_can():
    rng = np.random.default_rng(2)
    values = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (values["a"] > 0.7) & (values["b"] <= 0.5) | (values["b"] > 0.95)
    caught = np.zeros(3000, bool)
    for rule in quality_rules.learn_rules(values, bad):
        caught |= quality_rules._covered(rule, values, np.ones(3000, bool))
    assert (caught == bad).mean() > 0.95
    assert quality_rules.learn_rules(values, np.zeros(3000, bool)) == []


def test_segments_are_maximal():
    assert toxicity.segments(np.array([2, 4, 400]), np.array([3.0, 2.0, 4.0]), -0.05) == [(2, 4, pytest.approx(4.95)), (400, 400, pytest.approx(4.0))]


def labelled(spark, bad):
    """Made-up texts; ``bad`` turns the words of every third one into what its label marks."""
    rows = [(i, " ".join(bad(prose(i, 60).split())) if i % 3 == 0 else prose(i, 60)) for i in range(600)]
    return spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")


def test_toxic_words_are_learned(spark):
    frame = labelled(spark, lambda w: w[:30] + ["vile", "wretch", "vile"] + w[30:])
    labels = frame.where("doc_id < 600").selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) toxic")
    rows = toxicity.toxicity_report(frame, labels).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in rows if r.held_out and r.doc_id < 600]) > 0.95


def test_quality_is_learned(spark):
    frame = labelled(spark, lambda w: [x + "###" for x in w])
    labels = frame.where("doc_id < 600").selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) quality")
    rows = quality_net.quality_scores(frame, labels).collect()
    assert len(rows) == 602
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in rows if r.held_out and r.doc_id < 600]) > 0.95


def test_word_vectors_come_from_unlabelled_texts_too(spark):
    frame = spark.createDataFrame([(i, prose(i, 60)) for i in range(300)], "doc_id long, text string")
    few = frame.where("doc_id < 100")
    labels = few.selectExpr("doc_id", "cast(crc32(encode(text, 'utf-8')) % 2 as int) quality")
    alone, among = ({r.doc_id: r.score for r in quality_net.quality_scores(x, labels).collect()} for x in (few, frame))
    assert any(abs(alone[i] - among[i]) > 1e-9 for i in alone)


def test_language_scores_have_an_exact_base(docs):
    own = [(i, [*t.encode().lower().split(), b"\n"]) for i, t in texts(docs)]
    train = Counter(w for i, ws in own if i is None or crc32(str(i).encode()) % 5 != 1 for w in ws)
    n, v = sum(train.values()), len(train)
    wanted = sorted((len(ws), sum(train[w] > 0 for w in ws), round(sum(log10((train[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws), 6)) for _, ws in own)
    rows = ngram_model.language_scores(docs).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == wanted
    assert all(r.train_tokens == n and r.score < 0 for r in rows)


@pytest.mark.parametrize("size", [1 << 20, 50])
def test_every_pair_counts_for_the_score(docs, monkeypatch, size):
    """Counts of pairs are rounded down to powers of two; chunks and parts of any size give the same."""
    monkeypatch.setattr(ngram_model, "CHUNK_TOKENS", size)
    monkeypatch.setattr(exchange, "PART_SIZE", size * 4)
    own = [(i, [*t.encode().lower().split(), b"\n"]) for i, t in texts(docs)]
    train = Counter(w for i, ws in own if i is None or crc32(str(i).encode()) % 5 != 1 for w in ws)
    mass = sum(train.values()) + max(1, sum(n == 1 for n in train.values()))
    pairs = Counter(p for i, ws in own if i is None or crc32(str(i).encode()) % 5 != 1 for p in zip([b"\n", *ws], ws))
    rounded = {p: 2 ** (n.bit_length() - 1) for p, n in pairs.items()}
    wanted = sorted(sum(log10(0.1 * rounded.get((b, w), 0) / max(train[b], 1) + 0.9 * max(train[w], 1) / mass) for b, w in zip([b"\n", *ws], ws)) / len(ws) for _, ws in own)
    found = sorted(r.score / r.n_tokens for r in ngram_model.language_scores(docs).collect())
    # A filter may take an unseen pair for one seen once, at a rate of about 1 in 2,000.
    assert found == pytest.approx(wanted, abs=0.02) and sum(abs(a - b) < 1e-9 for a, b in zip(found, wanted, strict=True)) > 0.9 * len(wanted)


def test_a_model_likes_held_out_texts_better_than_word_counts_do(spark):
    rng = np.random.default_rng(9)
    phrases = [" ".join(rng.choice(WORDS, 4)) for _ in range(60)]
    table = spark.createDataFrame([(i, " ".join(rng.choice(phrases, 50))) for i in range(300)], "doc_id long, text string")
    rows = ngram_model.language_scores(table).where("held_out").collect()
    assert len(rows) > 30 and all(r.score > r.base_score for r in rows)


def test_licence_labels(spark):
    table = [(1, "Released under the MIT License. MIT license"), (2, "x\nLicensed under the Apache License, Version 2.0."), (3, "licensed under CC BY-NC 4.0"), (4, "the licence of the mit"), (5, None)]
    found = {r.doc_id: r for r in licences.licence_report(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:7] == (7, 2, 3, 5, "mit", "mit") and found[2].labels == "apache" and found[2].first_word == 4
    assert (found[3].base_labels, found[3].labels, found[3].score) == ("", "cc-by-nc", 1.0)
    assert found[4].labels == "" and found[5].n_words == 0 and found[5].first_word is None


def test_whole_notices_are_found_with_a_tenth_of_their_words_changed(spark):
    rng, rows, wanted = np.random.default_rng(4), [], {}
    for number, (label, key, text) in enumerate(licences.LICENCE_TEXTS):
        words = licences.split_words(text.encode())
        first = (b" " + b" ".join(words) + b" ").index(b" " + key.encode() + b" ")
        phrase = range(len((b" ".join(words))[:first].split()), len((b" ".join(words))[:first].split()) + len(key.split()))
        free = [i for i in range(len(words)) if i not in phrase]
        for i in rng.choice(free, len(words) // 10, replace=False):
            words[i] = b"other"
        rows += [(number, f"{prose(number, 30)}\n{b' '.join(words).decode()}\n{prose(number, 30)}"), (100 + number, f"{prose(number, 50)} {key} {prose(number + 50, 50)}")]
        wanted[number] = label
    found = {r.doc_id: r for r in licences.licence_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(label in found[i].labels.split(",") and found[i].score >= 0.85 for i, label in wanted.items())
    assert all(found[100 + i].labels == found[100 + i].base_labels for i in wanted)
    own = licences.licence_report(spark.createDataFrame([(1, "You may eat this text, but not sell it.")], "doc_id long, text string"), [("edible", "may eat", "you may eat this text")])
    assert own.first().labels == "edible"


def test_every_notice_in_a_text_is_found():
    notices = [(label, key.split(), words.split()) for label, key, words in licences.NOTICES]
    vocabulary = sorted({w for _, _, words in notices for w in words})
    rng = np.random.default_rng(3)
    for _ in range(200):
        words = []
        for number in rng.choice(len(notices), 4):
            own = [w if rng.random() > 0.3 else str(rng.choice(vocabulary)) for w in notices[number][2]]
            words += [*own, *map(str, rng.choice(vocabulary, 5))]
        wanted = {}
        for label, key, notice in notices:
            for start in range(-len(notice), len(words)):
                share = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(notice)) / len(notice)
                here = f" {' '.join(words[max(0, start) : max(0, start + len(notice))])} "
                if share >= licences.MIN_SHARE and f" {' '.join(key)} " in here:
                    wanted[label] = max(wanted.get(label, 0), share)
        text = " ".join(words).encode()
        index = licences.NoticeIndex({w.encode(): float(rng.random()) for w in vocabulary}, licences.NOTICES)
        assert index.matches(text.split(), b" " + text + b" ") == wanted


@pytest.mark.parametrize("size", [1 << 21, 3000])
def test_long_repeats_match_brute_force(docs, monkeypatch, size):
    monkeypatch.setattr(long_repeats, "CHUNK_BYTES", size)
    monkeypatch.setattr(exchange, "PART_SIZE", size // 8)
    length, own = 100, [(i, t.encode()) for i, t in texts(docs)]
    seen = Counter(t[s : s + length] for _, t in own for s in range(len(t) - length + 1))
    wanted = []
    for i, text in own:
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - length + 1):
            if seen[text[s : s + length]] > 1:
                gone[s : s + length] = True
        runs = int(np.sum(np.diff(np.concatenate(([0], gone.astype(int)))) == 1))
        wanted.append((i or 0, len(text), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    for batches in (1, 3):
        rows = long_repeats.without_long_repeats(docs, length, batches).collect()
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_spans, bytes(r.kept)) for r in rows) == sorted(wanted)


def test_a_new_batch_leaves_larger_levels_alone(docs):
    lists = docs.sparkSession.createDataFrame([], exchange.LISTS)
    levels = []
    for sizes in ([1], [2], [2, 1], [4], [4, 1]):
        before, levels = levels, long_repeats.add_batch(levels, lists, 0)
        assert [x.batches for x in levels] == sizes
        assert levels[0] is before[0] if len(levels) > 1 else True


@pytest.mark.parametrize("run", [
    mixing.mix_report, mixing.mix_sources, simhash.one_of_each_group, ngram_model.language_scores, licences.licence_report, long_repeats.without_long_repeats,
    lambda d: lines.drop_shared_lines(d, lines.add_documents(lines.empty_index(d.sparkSession, 10), d)),
    lambda d: toxicity.toxicity_report(d, d.selectExpr("doc_id", "size toxic")),
    lambda d: quality_net.quality_scores(d, d.selectExpr("doc_id", "size quality")),
    lambda d: quality_rules.keep_good(d, d.selectExpr("doc_id", "size quality")),
    lambda d: decontamination.without_benchmark(d, d.selectExpr("doc_id item_id", "text")),
])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.where("false")).count() == 0
