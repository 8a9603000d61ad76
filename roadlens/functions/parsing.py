"""Lenient reads of text fields.

Raw exports and feeds carry numbers and times as text, with junk mixed in.
These helpers turn unreadable text into NULL instead of failing the job, and
stay JVM-side (no Python UDF) so they fuse into whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crash times in the history export, e.g. 04/26/2022 03:08:00 PM.
HISTORY_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
# Crash times as written to the cleaned table and to reports.
REPORT_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"
# Crash times in the live feed, e.g. 2024-09-13T21:29:25.000.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
# Congestion-feed update times, e.g. 2024-10-14 00:46:58.0.
CONGESTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(c) -> Column:
    """Text read as a double: decimal digits with an optional sign, point and exponent; all else gives NULL.

    Surrounding white space is ignored. Names such as NaN and Infinity, and
    type suffixes as in 30d, are not numbers here, nor are values too large for
    a double.
    """
    plain = F.regexp_like(_col(c), F.lit(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"))
    value = _col(c).try_cast("double")
    return F.when(plain & (F.abs(value) < F.lit(float("inf"))), value)


def read_int(c) -> Column:
    """Text read as a whole number (int); surrounding white space is ignored, anything else gives NULL."""
    return _col(c).try_cast("int")


def read_long(c) -> Column:
    """Text read as a whole number (bigint); anything else gives NULL."""
    return _col(c).try_cast("bigint")


def parse_time(c, fmt: str) -> Column:
    """Text parsed with a datetime pattern into a wall-clock timestamp (no zone); junk gives NULL.

    The pattern is strict: two-digit fields must be padded and the date must
    exist in the calendar.
    """
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def parse_history_time(c) -> Column:
    """A history crash date (MM/dd/yyyy hh:mm:ss AM|PM) as a wall-clock timestamp."""
    return parse_time(c, HISTORY_TIME_FORMAT)


def parse_feed_time(c) -> Column:
    """A feed crash date (yyyy-MM-dd'T'HH:mm:ss.SSS) as a wall-clock timestamp."""
    return parse_time(c, FEED_TIME_FORMAT)


def format_report_time(c) -> Column:
    """A timestamp written as MM/dd/yyyy HH:mm:ss."""
    return F.date_format(_col(c), REPORT_TIME_FORMAT)


def is_blank(c) -> Column:
    """True for text that is empty or only white space (NULL stays NULL)."""
    return F.regexp_like(_col(c), F.lit(r"^\s*$"))


def join_address(number, direction, street) -> Column:
    """Street number, direction and name joined by single spaces, skipping NULLs."""
    return F.concat_ws(" ", _col(number), _col(direction), _col(street))


def crash_uuid(crash_record_id) -> Column:
    """Store key: the lower-case hex MD5 of the crash id's UTF-8 bytes, laid out 8-4-4-4-12.

    Derived from the crash id, so every delivery of a crash lands on the same
    key and a replayed batch overwrites instead of adding rows.
    """
    h = F.md5(F.encode(_col(crash_record_id), "UTF-8"))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
