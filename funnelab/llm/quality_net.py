"""A quality classifier on random-indexing vectors.

Every token has a fixed sparse random vector; its word vector adds up those of
its neighbours in all documents.  Documents are the mean vectors of their words and of their
words' shapes (runs of letters in lower or upper case, digits and marks).  A
small two-layer network reads them, and a temperature fitted on documents that
it did not learn from makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.llm.labelled import fold, labelled_sample
from funnelab.llm.words import SubstringHash, TextBlock, text_blocks
from funnelab.session import staged

#: The most labelled documents that the model learns from.
MAX_LABELLED = 10_000
#: Tokens share so many vectors by hash, which bounds the model's size.
VECTORS, WIDTH, HIDDEN = 8192, 32, 32
KINDS = np.array([1 if b > 127 or chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else b for b in range(256)], np.uint8)


def index_vectors() -> np.ndarray:
    """One sparse vector of -1, 0 and 1 per hash value."""
    return np.random.default_rng(11).choice(np.array([-1, 0, 1], np.float32), (VECTORS, WIDTH), p=[0.1, 0.8, 0.1])


def token_numbers(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word number, shape number) of each word; a word that repeats one of the two before it has a shape of its own."""
    text, start, end = block.runs(block.is_word)
    words = block.folded.of_separate(start, end)
    kinds = KINDS[block.data]
    turn = np.ones(len(kinds), bool)
    turn[1:] = kinds[1:] != kinds[:-1]
    turn[start] = True
    at = np.concatenate(([0], np.cumsum(turn)))
    shapes = SubstringHash(kinds[turn], fold_case=False).of_separate(at[start], at[end])
    again = np.zeros(len(words), bool)
    for back in (1, 2):
        again[back:] |= (words[back:] == words[:-back]) & (text[back:] == text[:-back])
    number = lambda x: (x % np.uint64(VECTORS)).astype(np.int64)
    return text, number(words), number(shapes + again.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _means(text: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    sums = np.zeros((n, vectors.shape[1]), np.float32)
    rows, first = np.unique(text, return_index=True)
    if len(rows):
        sums[rows] = np.add.reduceat(vectors, first, axis=0)
    return sums / np.maximum(np.bincount(text, minlength=n), 1)[:, None]


def pooled(block: TextBlock, word_vectors: np.ndarray, shape_vectors: np.ndarray) -> np.ndarray:
    text, words, shapes = token_numbers(block)
    return np.concatenate([_means(text, v[i], block.n_texts) for v, i in ((word_vectors, words), (shape_vectors, shapes))], axis=1)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Sums the index vectors of each word's neighbours over ``texts``, and scales the sums to length 1."""
    names = [f"v{i}" for i in range(WIDTH)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums = index_vectors(), np.zeros((VECTORS, WIDTH))
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                text, words, _ = token_numbers(block)
                for back in (1, 2):
                    near = np.flatnonzero(text[back:] == text[:-back])
                    for own, other in ((near, near + back), (near + back, near)):
                        pairs, count = np.unique(words[own] * VECTORS + words[other], return_counts=True)
                        by_word, first = np.unique(pairs // VECTORS, return_index=True)
                        if len(by_word):
                            sums[by_word] += np.add.reduceat(index[pairs % VECTORS] * count[:, None], first, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(VECTORS)), *map(pa.array, sums.T)], names=["word", *names])

    schema = "word long, " + ", ".join(f"{x} double" for x in names)
    rows = texts.mapInArrow(scan, schema).groupBy("word").agg(*(F.sum(x).alias(x) for x in names)).orderBy("word").toPandas()
    sums = rows[names].to_numpy() if len(rows) else np.zeros((VECTORS, WIDTH))
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class Network:
    """Standardised input, one hidden layer of rectified units, one output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.mean) / self.scale @ self.layers[0] + self.layers[1], 0)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.hidden(x) @ self.layers[2] + self.layers[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, steps: int = 600, speed: float = 0.01) -> Network:
    """Fits the network on four fifths of the rows by Adam, and its temperature on the rest."""
    rng, aside = np.random.default_rng(5), np.arange(len(y)) % 5 == 4
    own, wanted = x[~aside], y[~aside].astype(float)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    net = Network(own.mean(axis=0), own.std(axis=0) + 1e-3, layers)
    standard = (own - net.mean) / net.scale
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        hidden = net.hidden(own)
        wrong = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - wanted) / len(wanted)
        back = np.outer(wrong, layers[2]) * (hidden > 0)
        for i, slope in enumerate((standard.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ wrong, wrong.sum(keepdims=True))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            layers[i] -= speed * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if aside.any():
        logits, sign = net.logits(x[aside]), np.where(y[aside] == 1, 1, -1)
        choices = np.geomspace(0.5, 20, 60)
        net.temperature = float(choices[np.argmin([np.logaddexp(0, -sign * logits / t).mean() for t in choices])])
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: int = 0, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every whole text; score is the probability of a good label.

    A null text counts as empty.  Without labels all scores are 0.5.
    """
    sample = staged(labelled_sample(docs, labels, "quality", held_out, MAX_LABELLED), "quality-sample")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words, shapes = word_vectors(texts.select("text")), index_vectors()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = pooled(block, words, shapes).astype(float)
                yield pa.RecordBatch.from_arrays([batch.column("label")[block.first : block.first + len(rows)], pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "vector"])

    seen = sample.select("doc_id", "label", "text").mapInArrow(vectors, "label int, vector array<double>").orderBy(F.xxhash64("vector")).toPandas()
    net = train(np.stack(seen["vector"]), seen["label"].to_numpy()) if len(seen) else None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = text_blocks(batch.column("text"))
            scores = [net.probability(pooled(b, words, shapes)) if net else np.full(b.n_texts, 0.5) for b in blocks]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=["doc_id", "score"])

    scored = texts.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", (fold(F.col("doc_id")) == held_out).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
