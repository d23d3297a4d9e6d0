"""Labelled training samples of bounded size, and folds by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The document's fold, from 0: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def first_by_hash(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows whose ids have the smallest hashes; all, if there are fewer.

    A threshold that leaves about as many rows goes first, so that partitions
    don't each pass on ``most`` rows to be sorted.
    """
    n, wanted, place = rows.count(), int(most + 10 * most**0.5 + 10), F.xxhash64("doc_id")
    if n > wanted:
        rows = rows.where(place <= -(1 << 63) + (1 << 64) * wanted // n)
    return rows.orderBy(place, "doc_id").limit(most)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: int, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents outside the fold ``held_out``, chosen by a hash."""
    known = labels.where(F.col(label).isin(0, 1) & (fold(F.col("doc_id")) != held_out)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
