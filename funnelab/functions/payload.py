"""Parsing JSON event payloads with column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelab.spec import EVENT_COLUMNS

CORRUPT = "_corrupt_record"
# In text files a payload takes one line.  The escape character, which JSON never holds as it is, stands before a
# letter: n for a line end, e for itself, 0 for a payload that is NULL.
ESCAPE = "\x1b"
EVENT_FIELDS = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])
PAYLOAD_SCHEMA = T.StructType([*EVENT_FIELDS.fields, T.StructField(CORRUPT, T.StringType(), True)])


def parse_payload(text: Column) -> Column:
    """The six event fields of a JSON object, by exact key name, as STRING.

    Absent keys and JSON nulls give NULL; other keys, nested or not, are
    ignored.  Malformed text is captured in ``_corrupt_record``.
    """
    return F.from_json(text, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_json_object(text: Column, parsed: Column | None = None) -> Column:
    """True when the text is one valid JSON object (and nothing after it)."""
    parsed = parse_payload(text) if parsed is None else parsed
    # As the only element of an array, the text can't be followed by anything else.
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(EVENT_FIELDS), {"allowSingleQuotes": "false"})
    return (
        text.isNotNull()
        & F.json_object_keys(text).isNotNull()
        & parsed.isNotNull()
        & parsed.getField(CORRUPT).isNull()
        & text.rlike(r"^\s*\{")
        & F.coalesce((F.size(alone) == 1) & alone[0].isNotNull(), F.lit(False))
    )


def line_of_payload(text: Column) -> Column:
    """The payload as one line of text; most payloads stay as they are."""
    escaped = F.replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "e")), F.lit("\n"), F.lit(ESCAPE + "n"))
    return F.coalesce(escaped, F.lit(ESCAPE + "0"))


def payload_of_line(line: Column) -> Column:
    """The payload that ``line_of_payload`` made a line of."""
    plain = F.replace(F.replace(line, F.lit(ESCAPE + "n"), F.lit("\n")), F.lit(ESCAPE + "e"), F.lit(ESCAPE))
    return F.when(line != ESCAPE + "0", plain)
