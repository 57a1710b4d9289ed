"""Day windows in UTC, computed with integer arithmetic so the session time zone never matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (fractions of a second ignored)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def previous_utc_day(ts: Column | str) -> Column:
    """The UTC day before the one holding the instant: the day a run at that instant asks for."""
    return F.date_sub(utc_date(ts), 1)


def day_start_epoch(day: Column | str) -> Column:
    """Epoch second of 00:00:00 UTC of a date."""
    return F.unix_date(_c(day)).cast("long") * F.lit(SECONDS_PER_DAY)


def day_end_epoch(day: Column | str) -> Column:
    """Epoch second of 23:59:59 UTC of a date."""
    return day_start_epoch(day) + F.lit(SECONDS_PER_DAY - 1)


def day_start_iso(day: Column | str) -> Column:
    """`YYYY-MM-DDT00:00:00Z` for a date."""
    return F.concat(F.date_format(_c(day), "yyyy-MM-dd"), F.lit("T00:00:00Z"))


def day_end_iso(day: Column | str) -> Column:
    """`YYYY-MM-DDT23:59:59Z` for a date."""
    return F.concat(F.date_format(_c(day), "yyyy-MM-dd"), F.lit("T23:59:59Z"))


def epoch_iso(seconds: Column | str) -> Column:
    """`YYYY-MM-DDThh:mm:ssZ` for an epoch second."""
    s = _c(seconds)
    day = F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))
    time = F.pmod(s, F.lit(SECONDS_PER_DAY))
    parts = [F.lpad(F.floor(x).cast("string"), 2, "0") for x in (time / 3600, F.pmod(time / 60, F.lit(60)), F.pmod(time, F.lit(60)))]
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), F.concat_ws(":", *parts), F.lit("Z"))


def day_start_ts(day: Column | str) -> Column:
    """00:00:00 UTC of a date as a timestamp."""
    return F.timestamp_seconds(day_start_epoch(day))


def parse_iso_instant(text: Column | str) -> Column:
    """An ISO-8601 text with an offset (`Z` or `+hh:mm`) and an optional fraction, as an instant.

    Text without an offset, or that is not a valid instant, gives null.
    """
    t = _c(text)
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(t.rlike(pattern), parsed)
