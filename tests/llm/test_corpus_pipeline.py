"""The corpus pipeline's result on a small made-up corpus whose columns have awkward names."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from funnelab.llm.mixing import word_count

WORDS = [a + b + c for a in ("ba", "ke", "mi", "no", "ru") for b in ("lo", "ta", "vi", "zu") for c in ("ne", "po", "x", "r")]
SHARED = "share this page with your friends"


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_each_stage_takes_effect(spark, scratch):
    item = prose(900, 60)
    good = {i: prose(i, 120) for i in range(30)}
    rows = [(i, f"{text}\n{SHARED}" if i < 12 else text) for i, text in good.items()]
    rows += [(100, good[3] + " again"), (101, good[20]), (102, prose(102, 80) + " " + item + " " + prose(103, 80)), (103, "too short"), (104, None), (105, "word " * 200)]
    docs = spark.createDataFrame([(i, t, f"s{i % 2}", "en", 1, 2, 3, 4) for i, t in rows], "doc_id long, text string, source string, lang string, `n-chars` int, shared_lines int, `row` int, counts int")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in good], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == docs.columns
    rows = found.select("doc_id", "text").collect()
    assert {r.doc_id for r in rows} <= set(good) and len({r.doc_id for r in rows}) > 20
    assert all(r.text.strip() == good[r.doc_id] for r in rows)
    words = found.agg(F.sum(word_count(F.col("text")))).first()[0]
    assert abs(words - 1.5 * 30 * 120) <= 4 * 120


def test_no_documents(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string, source string"), ("benchmark", "item_id long, text string"), ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
