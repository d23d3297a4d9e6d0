"""Mixing sources to target weights.

Every document draws a ticket, a hash of its id.  A source that should give a
share of its words takes the documents whose ticket lies below a threshold.
The threshold comes from sums of words by ticket range: the range in which the
budget runs out is the only one that is divided further, so no documents are
sorted.  Budgets above a source's own words take whole copies of it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelab.session import staged

WORD = r"[^\x20\x09-\x0D]+"
#: A ticket has LEVELS * LEVEL_BITS bits; each level splits one range into 2**LEVEL_BITS.
LEVELS, LEVEL_BITS = 3, 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ticket(key: Column) -> Column:
    """The same pseudo-random number below 2**(LEVELS * LEVEL_BITS) for the same key."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - LEVELS * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Target words of each source.

    ``sizes`` has (source, source_size), one row per source.  Sources in code
    point order, null last, take ``weights`` in turn.  Together they get
    ``share`` times all words, each at most ``most`` times its own; what a
    source cannot use goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(ordered) - 1) % len(weights)]
    weighed = sizes.withColumns({"weight": turn.cast("double"), "ceiling": F.col("source_size") * float(most)})
    # Sources reach their ceilings in this order as the level (words per unit of weight) rises.
    filling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("ceiling").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - full) / open_weight
    levels = weighed.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.coalesce(F.least(reached * F.col("weight"), F.col("ceiling")), "ceiling")).select(
        "source", "source_size", "target"
    )


def ticket_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to each source its whole ``copies`` and the ticket ``below`` which one more is taken.

    ``sized`` has (source, size, ticket), a row per document.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("copies", copies.cast("long"))
    cut = plan.select(
        F.col("source").alias("of"), F.lit(0).cast("long").alias("range"), (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget")
    )
    by_range = Window.partitionBy("of").orderBy("range")
    for level in range(LEVELS):
        shift = LEVEL_BITS * (LEVELS - 1 - level)
        in_range = sized["source"].eqNullSafe(cut["of"]) & (F.shiftright(sized["ticket"], shift + LEVEL_BITS) == cut["range"])
        words = (
            sized.join(cut, in_range)
            .groupBy("of", F.shiftright("ticket", shift).alias("range"))
            .agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
            .withColumn("before", F.sum("words").over(by_range) - F.col("words"))
        )
        runs_out = (F.col("before") <= F.col("budget")) & (F.col("before") + F.col("words") > F.col("budget"))
        cut = words.where(runs_out).select("of", "range", "words", (F.col("budget") - F.col("before")).alias("budget"))
    # The last range holds one ticket: its documents come along if that brings the sum nearer to the budget.
    below = cut.select("of", (F.col("range") + (F.col("budget") * 2 >= F.col("words")).cast("long")).alias("below"))
    return plan.join(below, plan["source"].eqNullSafe(below["of"]), "left").select(
        *targets.columns, "copies", F.coalesce("below", F.lit(0)).alias("below")
    )


def mix_plan(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """Measures ``docs`` (doc_id, text, source) and decides what the mix takes.

    Returns the measured documents (doc_id, source, size, ticket) and one row
    per source (source, source_size, target, copies, below).  Null texts have
    no words, null sources form one source, and rows with equal ids share a
    ticket.  An empty table gives two empty tables.
    """
    measured = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), ticket(F.col("doc_id")).alias("ticket"))
    measured = staged(measured, "mix-sizes")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    return measured, staged(ticket_thresholds(measured, source_targets(sizes, weights, share, most)), "mix-plan")


def copies_taken(plan: DataFrame, drawn: Column) -> Column:
    """How often the mix takes a document with the ticket ``drawn``."""
    return plan["copies"] + (drawn < plan["below"]).cast("long")


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The documents that the mix takes, with all their columns, repeated as often as it takes them."""
    _, plan = mix_plan(docs, **settings)
    rows = docs.select(F.struct("*").alias("row"))
    taken = rows.join(plan, rows["row.source"].eqNullSafe(plan["source"])).select(
        "row", F.explode(F.array_repeat(F.lit(0), copies_taken(plan, ticket(F.col("row.doc_id"))).cast("int")))
    )
    return taken.select("row.*")


def mix_report(docs: DataFrame, **settings) -> DataFrame:
    """For each document its size, its source's size and target, and the words that the mix takes of it."""
    measured, plan = mix_plan(docs, **settings)
    joined = measured.join(plan, measured["source"].eqNullSafe(plan["source"]))
    return joined.select(
        "doc_id", measured["source"], "size", "source_size", "target", (F.col("size") * copies_taken(plan, measured["ticket"])).alias("taken")
    )
