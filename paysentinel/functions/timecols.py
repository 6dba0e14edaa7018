"""Zone-less time helpers.

Payment times are ``timestamp_ntz``.  Every helper here works on the wall-clock
value as written, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp.

    A numeric order key for range frames, built from the calendar day and the
    wall-clock fields, none of which passes through the session time zone
    (``timestampdiff`` does, and shifts times inside a daylight-saving gap).
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    day = F.unix_date(F.to_date(col)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), col)
    return (
        day * F.lit(MICROS_PER_DAY)
        + F.hour(col).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(col).cast("long") * F.lit(MICROS_PER_MINUTE)
        + (seconds * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def hour_of_day(ts: Column | str) -> Column:
    """Wall-clock hour 0-23 of a zone-less timestamp; null for null."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(col)


def calendar_day(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)
