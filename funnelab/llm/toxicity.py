"""Toxic passages as maximum-scoring segments of token log-odds.

Labelled documents give each token a log-odds score, from the numbers of toxic
and other documents that hold it, smoothed by a Dirichlet prior that follows
how common the token is overall.  Tokens without a clear lean cost a
little.  A linear scan finds all maximal segments of a text; extreme-value
statistics tell how unlikely a segment's score is in clean text of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelab.llm.labelled import fold, labelled_sample
from funnelab.llm.words import TextBlock, text_blocks
from funnelab.session import staged

#: The most labelled documents that the model learns from.
MAX_LABELLED = 20_000
#: Weight of the prior against the counts themselves.
PRIOR_SHARE = 0.1
MIN_DOCUMENTS, MIN_Z = 5, 4.0
NEUTRAL = -0.05
LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    text, start, end = block.runs(LETTERS[block.data])
    return text, block.folded.of_separate(start, end)


def segments(at: np.ndarray, scores: np.ndarray, neutral: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a text.

    ``at`` and ``scores`` give the tokens that lean to the toxic side; every
    token between them adds ``neutral``, which is below 0.
    """
    found: list[tuple[int, int, float, float]] = []
    total, before = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist(), strict=True):
        total += neutral * (place - before - 1)
        first, low, total, before = place, total, total + score, place
        while True:
            # Joins the last segment that starts lower, if it also ends lower.
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= total:
                found.append((first, place, low, total))
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, high - low) for a, b, low, high in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of toxic tokens (sorted by hash), extreme-value rate and size, and the final logistic curve."""

    tokens: np.ndarray
    scores: np.ndarray
    rate: float
    size: float
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """For each text the summed surprise of its significant segments, and their number."""
        text, tokens = _tokens(block)
        place = np.minimum(np.searchsorted(self.tokens, tokens), max(0, len(self.tokens) - 1))
        toxic = np.flatnonzero(self.tokens[place] == tokens) if len(self.tokens) else np.zeros(0, np.int64)
        surprise, count = np.zeros(block.n_texts), np.zeros(block.n_texts, np.int64)
        bounds = np.searchsorted(text, np.arange(block.n_texts + 1))
        rows, first = np.unique(text[toxic], return_index=True)
        for row, own in zip(rows.tolist(), np.split(toxic, first[1:]), strict=False):
            n = bounds[row + 1] - bounds[row]
            for _, _, score in segments(own - bounds[row], self.scores[place[own]], NEUTRAL):
                above = self.rate * score - np.log(self.size * n)
                if above > 0:
                    surprise[row] += above
                    count[row] += 1
        return surprise, count

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(surprise) + self.offset, -30, 30)))


def _extreme_values(scores: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Rate and size of the extreme-value law for clean text, where each token has its score with probability ``share``."""
    low, high = 1e-6, 50.0
    for _ in range(100):
        rate = (low + high) / 2
        expected = (share * np.exp(np.minimum(rate * scores, 700))).sum() + (1 - share.sum()) * np.exp(rate * NEUTRAL)
        low, high = (rate, high) if expected < 1 else (low, rate)
    return low, max(float((share * np.exp(np.minimum(low * scores, 700))).sum()), 1e-9)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak prior on the slope."""
    design, weights = np.stack((x, np.ones_like(x)), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 1e-3 * weights
        weights += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, held_out: int = 0) -> ToxicityModel:
    """Learns from at most MAX_LABELLED labelled documents outside the fold ``held_out``."""
    sample = labelled_sample(docs, labels, "toxic", held_out, MAX_LABELLED)
    sample = staged(sample.dropDuplicates(["text", "label"]), "toxic-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy()
            for block in text_blocks(batch.column("text")):
                text, tokens = np.unique(np.stack([x.astype(np.uint64) for x in _tokens(block)]), axis=1)
                found, index = np.unique(tokens, return_inverse=True)
                toxic = np.bincount(index, label[block.first + text.astype(np.int64)], minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(toxic), pa.array(np.bincount(index, minlength=len(found)))], names=["token", "toxic", "n"])

    counted = sample.mapInArrow(count, "token long, toxic long, n long").groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    counted = staged(counted, "toxic-tokens")
    n_toxic, n = counted.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    rows = counted.where((F.col("n") >= MIN_DOCUMENTS) & (F.col("toxic") > 0)).orderBy("token").toPandas()
    a, b = rows["toxic"].to_numpy(float), (rows["n"] - rows["toxic"]).to_numpy(float)
    prior = PRIOR_SHARE * (a + b)
    odds = lambda count, size: np.log(count + prior) - np.log(size + PRIOR_SHARE * n - count - prior)
    lean = odds(a, n_toxic) - odds(b, n - n_toxic)
    clear = lean / np.sqrt(1 / (a + prior) + 1 / (b + prior)) >= MIN_Z
    tokens, scores = rows["token"].to_numpy(np.int64).view(np.uint64)[clear], lean[clear]
    order = np.argsort(tokens)
    rate, size = _extreme_values(scores, b[clear] / max(n - n_toxic, 1))
    model = ToxicityModel(tokens[order], scores[order], rate, size)
    seen = _scored(sample, model, ["label"]).select("label", "surprise").toPandas()
    if seen["label"].nunique() < 2:
        return ToxicityModel(tokens[:0], scores[:0], rate, size, 0.0, -30.0 if not seen["label"].any() else 30.0)
    return ToxicityModel(tokens[order], scores[order], rate, size, *_logistic(np.log1p(seen["surprise"].to_numpy()), seen["label"].to_numpy(float)))


def _scored(texts: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(block) for block in text_blocks(batch.column("text"))] or [(np.zeros(0), np.zeros(0, np.int64))]
            surprise, count = (np.concatenate(x) for x in zip(*found, strict=True))
            columns = [*(batch.column(c) for c in keep), pa.array(surprise), pa.array(count), pa.array(model.probability(surprise))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "surprise", "n_passages", "score"])

    kept = "".join(f"{c} {texts.schema[c].dataType.simpleString()}, " for c in keep)
    return texts.mapInArrow(scan, f"{kept}surprise double, n_passages long, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, held_out: int = 0) -> DataFrame:
    """(doc_id, held_out, score, predicted, n_passages) for every whole text.

    score is the probability of a toxic label; a null text counts as empty.
    Repeated rows get the same score each, rows without an id are scored by
    their text like any other, and other columns are ignored.
    Without labels of both kinds every text gets the one label seen, or 0.
    """
    model = learn_toxicity(docs, labels, held_out)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    scored = _scored(texts, model, ["doc_id"])
    return scored.select("doc_id", (fold(F.col("doc_id")) == held_out).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_passages")
