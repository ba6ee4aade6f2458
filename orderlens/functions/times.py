"""Parsing of raw wall-clock strings and zone conversion, as Spark column expressions.

Every function here returns a ``Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation and never depends
on the session time zone: local times are ``timestamp_ntz`` values and zone
arithmetic goes through ``convert_timezone`` on those.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.util import as_col

# Characters stripped from both ends of a raw value before it is parsed.
WHITESPACE = " \t\n\r\f\x0b"

# A date string: a calendar date (one-digit month or day allowed) that ends
# the value or is followed by a space or a 'T'.
DATE_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2})(?:$|[ T])"

# A timestamp string: a date alone, or a date, a space or 'T', and HH:mm:ss
# with an optional fraction.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?)?$"

# A date and a time of day with a space between them.
CLOCK_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:"

DEFAULT_ZONE = "America/Sao_Paulo"


def stripped(value) -> Column:
    """The value with leading and trailing white space removed."""
    return F.trim(as_col(value), F.lit(WHITESPACE))


def local_date(value) -> Column:
    """Calendar date of a raw string, or null when it does not start with a valid date.

    The time of day, if any, is ignored, so ``2017-05-01 25:00:00`` still has a date.
    """
    return F.regexp_extract(stripped(value), DATE_PREFIX, 1).try_cast("date")


def local_timestamp(value) -> Column:
    """Wall-clock ``timestamp_ntz`` of a raw string, or null when it is not well formed.

    Accepts ``yyyy-MM-dd`` (midnight) and ``yyyy-MM-dd HH:mm:ss[.fraction]`` with a
    space or 'T'; impossible dates and hours give null.
    """
    text = stripped(value)
    return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def clock_timestamp(value) -> Column:
    """Like :func:`local_timestamp`, but only ``yyyy-MM-dd HH:mm:ss[.fraction]``: no date alone and no 'T'."""
    return F.when(stripped(value).rlike(CLOCK_SHAPE), local_timestamp(value))


def is_malformed_timestamp(value) -> Column:
    """True for a non-null raw value that is not a timestamp (an empty string included)."""
    raw = as_col(value)
    return raw.isNotNull() & local_timestamp(raw).isNull()


def day_delay(start_date, end_date) -> Column:
    """Calendar days from one date to another (negative when the end is earlier)."""
    return F.datediff(as_col(end_date), as_col(start_date))


def local_to_utc(local_ts, zone=DEFAULT_ZONE) -> Column:
    """Convert a wall-clock time in ``zone`` to UTC by the zone's historical rules.

    ``zone`` is a zone name or a column of names. In a repeated hour the earlier
    instant wins; in a skipped hour the offset before the change applies.
    """
    return F.convert_timezone(as_col(zone, literal=True), F.lit("UTC"), as_col(local_ts))


def utc_to_local(utc_ts, zone=DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), as_col(zone, literal=True), as_col(utc_ts))


def ntz_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, from its wall-clock fields.

    ``timestamp_diff`` and casts to ``timestamp`` would read the value in the
    session zone and shift by an hour around that zone's clock changes.
    """
    t = as_col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return days * F.lit(86_400_000_000) + clock * F.lit(1_000_000) + seconds


def zone_offset_minutes(utc_ts, zone=DEFAULT_ZONE) -> Column:
    """Offset from UTC, in minutes, that ``zone`` had at a UTC instant (e.g. -180)."""
    utc = as_col(utc_ts)
    return ((ntz_micros(utc_to_local(utc, zone)) - ntz_micros(utc)) / F.lit(60_000_000)).cast("int")


def instant_to_utc_ntz(instant) -> Column:
    """UTC wall clock of a ``timestamp`` instant, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_col(instant)), epoch)


def utc_date_of_instant(instant) -> Column:
    """UTC calendar date of a ``timestamp`` instant, independent of the session zone."""
    return F.to_date(instant_to_utc_ntz(instant))


def format_seconds(ts) -> Column:
    """Render a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, dropping any fraction.

    Casting to string keeps the session zone out; ``date_format`` would not.
    """
    return F.substring(as_col(ts).cast("string"), 1, 19)


def hours_between(start_ts, end_ts) -> Column:
    """Hours from one ``timestamp_ntz`` to another, as a double."""
    return (ntz_micros(end_ts) - ntz_micros(start_ts)) / F.lit(3_600_000_000.0)


def year_month(date_col) -> Column:
    """``yyyy-MM`` of a date, built without the session zone."""
    d = as_col(date_col)
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))
