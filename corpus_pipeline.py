"""The corpus pipeline: from raw documents to a training mix.

Low-quality documents go first, then lines that many documents share, near
duplicates and documents that hold benchmark items.  What is left is mixed by
source.  Each stage works on all that the one before it kept.

Every stage keeps all columns, whatever their names.  Documents with a null or
empty text go in the first stage.  Repeated rows are near duplicates of each
other, so one of them stays; rows without an id are never taken for duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelab.llm import decontamination, lines, mixing, quality_rules, simhash
from funnelab.session import staged
from funnelab.sources.store import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from the quality labels."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def lines_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten documents or more share."""
    index = lines.add_documents(lines.empty_index(spark, min_docs=10), docs)
    return lines.drop_shared_lines(docs, index).select(docs.columns)


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=3)


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("shared lines", lines_stage),
    ("near duplicates", near_duplicates_stage),
    ("benchmark passages", benchmark_stage),
    ("source mix", mix_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
