"""Event-time expressions that never depend on the session time zone.

Event times travel as epoch milliseconds.  Timestamps handed to users are
TIMESTAMP_NTZ values holding the UTC wall-clock time, the same kind the
message log stores for `kafka_ts`; all truncation happens on the epoch
number, so a session in Europe/Madrid or Asia/Kolkata gives the same hours
and days as one in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest accepted event time: 9999-12-31 23:59:59.999 UTC in epoch ms.
MAX_EVENT_MS = 253402300799999

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def epoch_ms_from_text(text: Column) -> Column:
    """Epoch milliseconds from decimal text, null unless digits within range."""
    value = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    return F.when((value >= 0) & (value <= MAX_EVENT_MS), value)


def utc_from_ms(ms: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ for epoch milliseconds."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ))


def utc_string_from_ms(ms: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` of an epoch-ms instant in UTC, truncated to seconds."""
    return F.substring(utc_from_ms(ms).cast("string"), 1, 19)


def ms_from_utc(ts_ntz: Column) -> Column:
    """Epoch milliseconds of a UTC wall-clock TIMESTAMP_NTZ (floor)."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts_ntz)
    return F.floor(micros / F.lit(1000)).cast("bigint")


def truncate_ms(ms: Column, unit_ms: int) -> Column:
    """Start of the fixed-size epoch bucket holding `ms`."""
    return ms - F.pmod(ms, F.lit(unit_ms))


def utc_day(ms: Column) -> Column:
    """UTC calendar day (`yyyy-MM-dd`) of an epoch-ms instant."""
    return F.substring(utc_string_from_ms(ms), 1, 10)
