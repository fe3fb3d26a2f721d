"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000


def day_of_ts(ts: Column, tz: str = "UTC") -> Column:
    """yyyy-MM-dd date of a timestamp in time zone `tz`."""
    local = ts if tz.upper() == "UTC" else F.from_utc_timestamp(ts, tz)
    days = F.floor(F.unix_micros(local) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def day_of_ms(ms: Column) -> Column:
    """yyyy-MM-dd UTC date of epoch milliseconds; null for null."""
    days = F.floor(ms / F.lit(_MS_PER_DAY))
    in_range = days.between(-719_162, 2_932_896)
    return F.when(in_range, F.date_from_unix_date(days.cast("int")).cast("string"))


def hour_of_ms(ms: Column) -> Column:
    """Timestamp of the UTC hour that contains epoch milliseconds `ms`."""
    return timestamp_of_ms(F.try_subtract(ms, F.pmod(ms, F.lit(_MS_PER_HOUR))))


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def timestamp_of_ms(ms: Column) -> Column:
    """Timestamp of epoch milliseconds; null outside years 1 to 9999 instead of
    an overflow error."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))
