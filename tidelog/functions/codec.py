"""Value codecs of the change envelope.

Source timestamps have no zone and travel as epoch microseconds read as UTC;
commit times are epoch milliseconds; decimals travel as exact strings.  All
conversions are arithmetic on the values, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def ntz_to_micros(ts: Column) -> Column:
    """timestamp_ntz -> epoch microseconds, reading the wall clock as UTC."""
    since = ts - F.expr(_EPOCH_NTZ)
    return (since.cast("decimal(20,6)") * F.lit(1000000)).cast("bigint")


def micros_to_ntz(us: Column) -> Column:
    """Epoch microseconds -> timestamp_ntz (UTC wall clock)."""
    seconds = (us.cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(18,6)")
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(secs=seconds)


def ntz_to_millis(ts: Column) -> Column:
    """timestamp_ntz -> epoch milliseconds, truncated toward the past."""
    return F.floor(ntz_to_micros(ts) / F.lit(1000)).cast("bigint")


def millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds -> timestamp_ntz (UTC wall clock)."""
    return micros_to_ntz(ms * F.lit(1000))


def millis_to_instant(ms: Column) -> Column:
    """Epoch milliseconds -> timestamp (an instant)."""
    return F.timestamp_millis(ms)


def instant_to_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86400000)).cast("int"))


def utc_hour_of_millis(ms: Column) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3600000)))


def decimal_to_text(d: Column) -> Column:
    """A decimal as plain text with its scale: '100.50', '0.05', '-3.00'."""
    return d.cast("string")


def text_to_decimal(s: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal text back to a decimal; null when it does not fit exactly."""
    value = s.try_cast(f"decimal({precision},{scale})")
    return F.when(value == s.try_cast(f"decimal(38,{38 - precision})"), value)
