"""Display forms for report pages: a dash stands for a missing or zero reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def speed_shown(c) -> Column:
    """'-' when the current speed is 0 or NULL (a zero speed means no data), else its decimal text."""
    x = _col(c)
    return F.when(x.isNull() | (x == 0), F.lit("-")).otherwise(x.cast("string"))


def count_shown(c) -> Column:
    """'-' when a count is absent; any present count, 0 included, as its decimal text."""
    return F.coalesce(_col(c).cast("string"), F.lit("-"))
