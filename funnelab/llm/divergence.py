"""How the sources of each language differ in the words that they use.

Every source gives each of its language's common terms a smoothed share, a
whole number of billionths.  Two sources are compared by merging their sorted
lists of (term, share): terms of both, terms of one, and terms of neither, for
which each source has one share that only its size decides.  All arithmetic is
exact, so results don't depend on how the work was dealt.

Lists are cut by a hash of the term, so that one holds a bounded number of
terms however large the vocabulary grows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelab.llm.words import short_batches
from funnelab.session import staged

#: Bytes that stand in terms: letters, in lower case, and all of other alphabets.
TERM_BYTES = bytes(ord(chr(x).lower()) if x > 127 or chr(x).isalpha() else 32 for x in range(128)) + bytes(range(128, 256))
#: Terms that a task counts before it passes them on.
HELD_TERMS = 200_000
#: Terms to a list, about.
LIST_TERMS = 100_000
BILLION = 1_000_000_000
GROUP = ("lang", "source")


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often each source has each term, and in how many documents."""

    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in held.items():
            terms = pa.array([x.decode() for x in n], pa.string())
            same = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
            counts = [pa.array(list(n.values()), pa.int64()), pa.array([documents[x] for x in n], pa.int64())]
            yield pa.RecordBatch.from_arrays([*same, terms, *counts], names=["lang", "source", "term", "n", "docs"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in short_batches(batches):
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                n, documents = held.setdefault((lang, source), (Counter(), Counter()))
                own = Counter(text.translate(TERM_BYTES).split())
                n.update(own)
                documents.update(own.keys())
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from rows(held)
                held = {}
        yield from rows(held)

    counted = docs.select(*GROUP, F.col("text").cast("binary")).mapInArrow(scan, "lang string, source string, term string, n long, docs long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, at least 1; exact for any count."""
    return F.expr(f"1 + ({BILLION} * cast({count} + 2 as decimal(28, 0))) div cast({total} + 2 * {terms} as decimal(28, 0))")


def gap(p: str, q: str) -> Column:
    """How far two shares are apart: the squared difference by the sum, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _gaps(p: np.ndarray, q: np.ndarray) -> int:
    return int(((p - q) ** 2 // (p + q)).sum())


def merged_gap(ids: tuple[np.ndarray, np.ndarray], shares: tuple[np.ndarray, np.ndarray], absent: tuple[int, int], terms: int) -> int:
    """The summed gap of two sources over ``terms`` terms, from their sorted lists.

    The shorter list's terms are sought in the longer one; each search starts
    where the last one ended.  ``absent`` are the shares of terms not listed.
    """
    short, long = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
    at = np.searchsorted(ids[long], ids[short])
    there = at < len(ids[long])
    there[there] = ids[long][at[there]] == ids[short][there]
    alone = np.ones(len(ids[long]), bool)
    alone[at[there]] = False
    neither = terms - len(ids[short]) - int(alone.sum())
    none = np.array([absent[0]], np.int64), np.array([absent[1]], np.int64)
    return (
        _gaps(shares[short][there], shares[long][at[there]])
        + _gaps(shares[short][~there], none[long])
        + _gaps(shares[long][alone], none[short])
        + neither * _gaps(*none)
    )


def _merge_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts(column: pa.ListArray, row: int) -> tuple[np.ndarray, np.ndarray]:
        if not column[row].is_valid:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        own = column[row].values
        return own.field("id").to_numpy(), own.field("p").to_numpy()

    for batch in batches:
        values = []
        for row in range(batch.num_rows):
            (ids_a, p_a), (ids_b, p_b) = (parts(batch.column(c), row) for c in ("terms_a", "terms_b"))
            absent = batch.column("absent_a")[row].as_py(), batch.column("absent_b")[row].as_py()
            values.append(merged_gap((ids_a, ids_b), (p_a, p_b), absent, batch.column("terms")[row].as_py()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("lang", "a", "b")), pa.array(values, pa.int64())], names=["lang", "a", "b", "value"])


def _source_gaps(sources: DataFrame, used: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, a, b, value) for each two sources of a language, a before b.

    ``sources``: (lang, source, absent); ``used``: (lang, source, id, part, p); ``kept``: (lang, part) per common term.
    """
    a, b = (sources.select("lang", F.col("source").alias(x), F.col("absent").alias(f"absent_{x}")) for x in "ab")
    lists = used.groupBy(*GROUP, "part").agg(F.sort_array(F.collect_list(F.struct("id", "p"))).alias("terms"))
    work = a.join(b, "lang").where("a < b").join(kept.groupBy("lang", "part").agg(F.count("*").alias("terms")), "lang")
    for x in "ab":
        work = work.join(lists.select("lang", F.col("source").alias(x), "part", F.col("terms").alias(f"terms_{x}")), ["lang", x, "part"], "left")
    columns = ["lang", "a", "b", "terms", "absent_a", "absent_b", "terms_a", "terms_b"]
    return work.select(columns).mapInArrow(_merge_lists, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others and from its language.

    Part ``pair`` ranks the other sources of the language by their summed gap.
    Part ``term`` ranks the ``top`` terms that the source uses more than its
    language does.  Terms are runs of letters, A-Z in lower case; those in fewer
    than ``min_docs`` documents of the language don't count.  Ties rank by item.
    Null text, language and source are empty; a source without terms is still
    compared, and a language without common terms gives gaps of 0.  Repeated
    rows count as often as they occur; other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")))
    counts = staged(term_counts(docs), "term-counts")
    common = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_docs)
    common = staged(common.select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")), "common-terms")
    langs = common.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    parts = 1 + (langs.agg(F.max("n_terms")).first()[0] or 0) // LIST_TERMS
    part = F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part")

    used = staged(counts.drop("docs").join(common, ["lang", "term"]).select(*GROUP, "term", "n", "lang_n", "id", part), "source-terms")
    totals = used.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    sources = docs.select(*GROUP).distinct().join(totals, [*GROUP], "left").join(langs, "lang", "left")
    absent = F.when(F.col("n_terms") > 0, share("0", "coalesce(total, 0)", "n_terms")).alias("absent")
    sources = staged(sources.select(*GROUP, F.coalesce("total", F.lit(0)).alias("total"), "n_terms", "lang_total", absent), "source-totals")
    priced = used.join(sources, [*GROUP]).select(*GROUP, "term", "id", "part", share("n", "total", "n_terms").alias("p"), share("lang_n", "lang_total", "n_terms").alias("q"))

    gaps = _source_gaps(sources.where("n_terms > 0"), priced, common.select("lang", part))
    names = sources.select(*GROUP)
    every = names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    both = gaps.select("lang", F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), "value"), F.struct(F.col("b").alias("source"), F.col("a").alias("item"), "value"))))
    pairs = every.join(both, [*GROUP, "item"], "left").select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    terms = priced.where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), gap("p", "q").alias("value"))
    ranked = F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", ranked).unionByName(terms.select("*", ranked).where(F.col("rank") <= top))


#: The same in DuckDB, over ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words FROM documents),
c AS (SELECT lang, source, term, count(*) AS n, count(DISTINCT row) AS docs
    FROM (SELECT lang, source, unnest(words) AS term, row FROM (SELECT *, row_number() OVER () AS row FROM d)) GROUP BY ALL),
k AS (SELECT lang, term, sum(n)::HUGEINT AS lang_n FROM c GROUP BY ALL HAVING sum(docs) >= 10),
g AS (SELECT DISTINCT lang, source FROM d),
t AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n, k.lang_n FROM g JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (SELECT lang, source, term, n, 1 + 1000000000 * (n + 2) // (sum(n) OVER s + 2 * count(*) OVER s)::HUGEINT AS p,
    1 + 1000000000 * (lang_n + 2) // (sum(lang_n) OVER s + 2 * count(*) OVER s)::HUGEINT AS q FROM t WINDOW s AS (PARTITION BY lang, source)),
v AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v.value, 0) AS value
    FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN v ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM r) WHERE part = 'pair' OR rank <= 10
"""
