"""Event-time conversions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as exported: date, a blank or 'T', time, an optional
# fraction of 1-6 digits and an optional zone ('Z' or +HH:MM / -HH:MM).
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"
EPOCH_DIGITS_PATTERN = r"^-?\d{1,18}\z"

_UNITS = (None, "seconds", "milliseconds")


def parse_event_time(text: Column | str, unit: str | None = None) -> Column:
    """Text to TIMESTAMP without a fixed format; bad text gives NULL, never an error.

    ISO-8601 text is read as the instant it names; text without a zone is UTC
    whatever the session time zone.  With ``unit`` set to ``"seconds"`` or
    ``"milliseconds"``, a string of digits is read as an epoch count in that unit.
    """
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {_UNITS}, got {unit!r}")
    raw = F.col(text) if isinstance(text, str) else text
    zoned = F.when(raw.rlike(ZONE_SUFFIX_PATTERN), raw).otherwise(F.concat(raw, F.lit("Z")))
    parsed = F.when(raw.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(zoned))
    if unit is None:
        return parsed
    count = F.when(raw.rlike(EPOCH_DIGITS_PATTERN), raw.try_cast("bigint"))
    from_count = F.timestamp_seconds(count) if unit == "seconds" else F.timestamp_millis(count)
    return F.when(raw.rlike(EPOCH_DIGITS_PATTERN), from_count).otherwise(parsed)


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch, rounded toward minus infinity."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(col)


def format_epoch_millis(millis: Column | str) -> Column:
    """Epoch milliseconds as 'yyyy-MM-dd HH:mm:ss' in UTC, seconds truncated.

    The value is real milliseconds.  The arithmetic runs on TIMESTAMP_NTZ so the
    text is UTC whatever the session time zone.
    """
    col = F.col(millis) if isinstance(millis, str) else millis
    seconds = F.floor(col / F.lit(1000))
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
