"""Byte-level decoding of stored cell values and stream messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c) -> Column:
    """Bytes decoded as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def decode_counter(c) -> Column:
    """The first four bytes as a signed 32-bit big-endian integer; NULL if shorter than four bytes.

    Trailing bytes are ignored, so FFFFFFFF01 reads as -1.
    """
    b = _col(c)
    unsigned = F.conv(F.hex(F.substring(b, 1, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(b) >= 4, signed.cast("int"))


def encode_counter(c) -> Column:
    """An int written as four big-endian bytes (two's complement), the inverse of decode_counter."""
    x = _col(c).cast("bigint")
    return F.unhex(F.substring(F.lpad(F.hex(x), 16, "0"), 9, 8))


def strip_prefix(c, prefix) -> Column:
    """Text without as many leading characters as ``prefix`` has (not checked against it)."""
    return F.substr(_col(c), F.length(_col(prefix)) + F.lit(1))
