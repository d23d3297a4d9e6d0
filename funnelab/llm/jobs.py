"""Jobs of (spark, tables_dir) that run the corpus operators over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelab.llm import decontamination, divergence, licences, lines, long_repeats, minhash, mixing, ngram_model, quality_net, quality_rules, simhash, toxicity
from funnelab.sources.store import read_table


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def shared_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document because ten documents or more hold them, and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = lines.add_documents(lines.empty_index(spark, min_docs=10), docs)
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return lines.drop_shared_lines(docs, index).select("doc_id", "n_lines", "n_dropped", kept)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near duplicates that it belongs to."""
    docs = read_table(spark, tables_dir, "documents")
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    return found.select("doc_id", simhash.hex_print().alias("fingerprint"), "component_id")


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds, whole or nearly so."""
    return decontamination.benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether the base rules and the learned rules keep it."""
    report = quality_rules.quality_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    counts = (F.col(f"counts.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return report.select("doc_id", *counts, "base_failed", "kept", "rule")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, judged by its significant passages."""
    return toxicity.toxicity_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, judged by its words and their shapes."""
    return quality_net.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence phrases and notices in each document."""
    return licences.licence_report(read_table(spark, tables_dir, "documents"))


def long_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that occur more than once go, and a digest of what stays."""
    found = long_repeats.without_long_repeats(read_table(spark, tables_dir, "documents"), length=400)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a language model of four fifths of the corpus."""
    return ngram_model.language_scores(read_table(spark, tables_dir, "documents"))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that tell each one."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"), min_docs=10, top=10)


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent or more of their five-word shingles."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85, shingle_words=5)
