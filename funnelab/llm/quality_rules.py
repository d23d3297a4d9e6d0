"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering learns one rule at a time.  A rule is a conjunction of
thresholds on statistics; it grows on two thirds of the labelled documents and
is pruned on the rest.  The list becomes an ordered Spark conditional, so that
it can be read, reviewed and applied without this module.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelab.llm.labelled import first_by_hash
from funnelab.llm.words import SubstringHash, TextBlock, gram_hashes, short_batches, text_blocks
from funnelab.session import staged

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters", "n_marks", "n_lines")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
#: What conditions may test, as (numerator, denominator) of the counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "upper_case": ("n_upper", "n_letters"),
    "marks_per_word": ("n_marks", "n_words"),
}
#: The most labelled documents that rules are learned from.
MAX_LABELLED = 20_000


def _is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table[data]


def _repeats(block: TextBlock, keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each key how often it stands in its text."""
    _, index, count = np.unique(keys ^ (text.astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB)), return_inverse=True, return_counts=True)
    return count[index]


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """The counts of each text of a block."""
    data, n = block.data, block.n_texts
    text, start, end = block.runs(block.is_word)
    grams, first = gram_hashes(SubstringHash(data, fold_case=False).of_separate(start, end), text, 3)
    again = np.zeros(len(text) + 3, np.int64)
    repeated = first[_repeats(block, grams, text[first]) > 1]
    for k in range(3):
        again[repeated + k] = 1
    line_text, line_start, line_end = block.runs(data != ord("\n"))
    words_before = np.concatenate(([0], np.cumsum(block.is_word)))
    worded = words_before[line_end] > words_before[line_start]
    line_text, lines = line_text[worded], SubstringHash(data, fold_case=False).of_separate(line_start[worded], line_end[worded])
    distinct = np.unique(np.stack((line_text.astype(np.uint64), lines)), axis=1)[0].astype(np.int64)
    upper = (data >= ord("A")) & (data <= ord("Z"))
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": block.per_text(block.is_word & (data & 0xC0 != 0x80)),
        "n_symbols": block.per_text(_is_one_of(data, SYMBOLS)),
        "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(distinct, minlength=n),
        "n_repeat_words": np.bincount(text, again[: len(text)], minlength=n).astype(np.int64),
        "n_upper": block.per_text(upper),
        "n_letters": block.per_text(upper | (data >= ord("a")) & (data <= ord("z"))),
        "n_marks": block.per_text(_is_one_of(data, MARKS)),
        "n_lines": np.bincount(line_text, minlength=n),
    }


def with_counts(docs: DataFrame) -> DataFrame:
    """(row, counts): each document as a struct, and the counts of its whole text.  A null text has no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            texts = batch.column("row").field("text").fill_null("")
            found = [text_counts(block) for block in text_blocks(texts)]
            columns = [pa.array(np.concatenate([x[c] for x in found]) if found else [], pa.int64()) for c in COUNTS]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.StructArray.from_arrays(columns, names=list(COUNTS))], names=["row", "counts"])

    rows = docs.select(F.struct("*").alias("row"))
    counts = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
    return rows.mapInArrow(scan, T.StructType([*rows.schema.fields, T.StructField("counts", counts)]))


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.ratio] > self.threshold if self.above else values[self.ratio] <= self.threshold

    def column(self, counts: str) -> Column:
        top, bottom = (F.col(f"{counts}.{c}") for c in RATIOS[self.ratio])
        value = F.coalesce(F.try_divide(top.cast("double"), bottom.cast("double")), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for condition in rule:
        among = among & condition.holds(values)
    return among


def _between(condition: Condition, own: np.ndarray, among: np.ndarray, bad: np.ndarray) -> Condition:
    """Moves the threshold halfway from the bad documents that it covers to the documents beyond it."""
    above = own > condition.threshold
    if condition.above:
        low, high = own[among & ~above], own[among & above & bad]
    else:
        low, high = own[among & ~above & bad], own[among & above]
    if not len(low) or not len(high):
        return condition
    return Condition(condition.ratio, condition.above, float(low.max() + high.min()) / 2)


def _grown(values: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray, max_conditions: int) -> Rule:
    """Adds the condition with the largest information gain until only bad documents are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions and (among & ~bad).any() and (among & bad).any():
        p, n = (among & bad).sum(), among.sum()
        best, gain = None, 0.0
        for ratio, own in values.items():
            cuts = np.unique(np.quantile(own[among & bad], np.linspace(0, 1, 33)))
            cuts = np.unique(np.concatenate((cuts, np.quantile(own[among], np.linspace(0, 1, 33)))))
            for condition in (Condition(ratio, above, float(cut)) for cut in cuts for above in (True, False)):
                covered = among & condition.holds(values)
                hits, size = (covered & bad).sum(), covered.sum()
                if hits and (value := hits * (np.log2(hits / size) - np.log2(p / n))) > gain:
                    best, gain = condition, value
        if best is None:
            break
        best = _between(best, values[best.ratio], among, bad)
        rule, among = (*rule, best), among & best.holds(values)
    return rule


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_share: float = 0.001, max_rules: int = 20, max_conditions: int = 4
) -> list[Rule]:
    """Rules that cover bad documents, most useful first.

    Every third document serves for pruning.  Learning stops at the first rule
    that is right for less than ``min_precision`` of the documents that it
    covers there, or that covers less than ``min_share`` of all.
    """
    prune = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules and (left & bad).any():
        rule = _grown(values, bad, left & ~prune, max_conditions)
        worth = []
        for size in range(1, len(rule) + 1):
            covered = _covered(rule[:size], values, left & prune)
            worth.append(((2 * (covered & bad).sum() - covered.sum()) / max(1, covered.sum()), -size))
        if not worth:
            break
        rule = rule[: -max(worth)[1]]
        covered, tested = _covered(rule, values, left), _covered(rule, values, left & prune)
        if covered.sum() < max(3, min_share * len(bad)) or (tested & bad).sum() < min_precision * max(1, tested.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def rules_column(rules: list[Rule], counts: str = "counts") -> Column:
    """The number of the first rule that rejects a document, from 1, or null if none does."""
    found = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        holds = F.lit(True)
        for condition in rules[number - 1]:
            holds &= condition.column(counts)
        found = F.when(holds, number).otherwise(found)
    return found


def base_failed(counts: str = "counts") -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    words, again = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (words < 50) | (again * 100 > words * 50)


def learned_rejection(counted: DataFrame, labels: DataFrame) -> Column:
    """Learns rules from ``counted`` (doc_id, counts) and ``labels`` (doc_id, quality 0 or 1).

    At most MAX_LABELLED documents that pass the base rules serve, chosen by a
    hash of their ids.  Without labels of both kinds there are no rules.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    sample = first_by_hash(counted.where(~base_failed()).join(known, "doc_id"), MAX_LABELLED)
    rows = sample.select("quality", *(F.col(f"counts.{c}").alias(c) for c in COUNTS)).toPandas()
    values = {name: np.nan_to_num(rows[a].to_numpy(float) / np.maximum(rows[b].to_numpy(float), 1)) for name, (a, b) in RATIOS.items()}
    return rules_column(learn_rules(values, rows["quality"].to_numpy() == 0))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, rule, kept) for each row of ``docs``; rule: the number of the rule that rejects it.

    A null or empty text has no words and fails the base rules.  Repeated rows
    are judged alike, rows without an id by their text as well; other columns
    are ignored.
    """
    counted = staged(with_counts(docs.select("doc_id", "text")).select("row.doc_id", "counts"), "text-counts")
    rule = learned_rejection(counted, labels)
    judged = counted.withColumns({"base_failed": base_failed(), "rule": rule})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the base rules nor the learned rules reject, with all their columns, whatever their names.

    Null and empty texts go.  Repeated rows all stay or all go; ids may be null.
    """
    counted = staged(with_counts(docs.select("doc_id", "text")).select("row.doc_id", "counts"), "text-counts")
    rule = learned_rejection(counted, labels)
    return with_counts(docs).where(~base_failed() & rule.isNull()).select("row.*")
