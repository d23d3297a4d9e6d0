"""Parsing one exported CSV line with column expressions (no Python per row).

A line is split on commas outside double quotes.  It is well formed when it
has exactly the expected number of fields and no unclosed quote; both are
decided by one anchored regular expression whose field pattern cannot
backtrack (plain characters and quoted runs are disjoint).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field: characters other than comma and quote, or a quoted run.
FIELD_PATTERN = r'(?:[^,"]++|"[^"]*+")*+'
# A field at the start of the line or right after a comma, as capture group 1.
FIELD_AFTER_COMMA = r"(?<=^|,)(" + FIELD_PATTERN + ")"


def line_pattern(n_fields: int) -> str:
    """Anchored pattern of a line of ``n_fields`` fields, each one a capture group."""
    return "^" + ",".join([f"({FIELD_PATTERN})"] * n_fields) + r"\z"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return (the rest of a CRLF end)."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    return strip_line_end(line) == F.lit("")


def is_well_formed(line: Column, n_fields: int) -> Column:
    return strip_line_end(line).rlike(line_pattern(n_fields))


def split_line_fields(lines: DataFrame, names, line_col: str = "line", keep=(), checked: bool = False) -> DataFrame:
    """``keep`` columns plus the fields of each well-formed line, as STRING ``names``.

    Values keep their blanks and case; a value wrapped in double quotes loses
    them; an empty field is NULL.  Lines that are not well formed are dropped.

    The work is staged in projections so that the line-end strip, the
    validity test and each field's extraction run once per line: Catalyst
    does not merge a projection into the next when that would repeat a
    costly expression.
    """
    pattern = line_pattern(len(names))
    if checked:
        valid = lines.select(*keep, F.col(line_col).alias("_clean"))
    else:
        clean = lines.select(*keep, strip_line_end(F.col(line_col)).alias("_clean"))
        valid = clean.where(F.col("_clean").rlike(pattern))
    # Every field of a valid line in one pass: each match starts after a comma.
    fields = valid.select(*keep, F.regexp_extract_all("_clean", F.lit(FIELD_AFTER_COMMA), F.lit(1)).alias("_f"))
    raw = fields.select(
        *keep,
        *[F.regexp_replace(F.col("_f")[i], r'(?s)^"(.*)"\z', "$1").alias(f"_v{i}") for i in range(len(names))],
    )
    return raw.select(*keep, *[F.nullif(F.col(f"_v{i}"), F.lit("")).alias(n) for i, n in enumerate(names)])
