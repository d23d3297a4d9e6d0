"""A short stand-in for a row, to compare rows without moving them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelab.spec import EVENT_COLUMNS


def row_digest(*values: Column) -> Column:
    """The first 16 bytes of the SHA-256 of all text ``values``: equal for equal ones only, NULL being equal to NULL.

    Each value is preceded by its length, so no two rows give the same text.
    """
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def event_digest() -> Column:
    """The digest of all six event columns."""
    return row_digest(*[F.unix_micros(c).cast("string") if c == "event_ts" else F.col(c) for c in EVENT_COLUMNS])
