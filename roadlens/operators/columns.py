"""Add expensive per-row columns that are evaluated exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given columns, each evaluated once per row.

    The optimizer moves later filters below plain projections by copying the
    projected expressions into them, so a parse used by a filter and by the
    output would run twice or more per row. Columns produced by a one-row
    generator are a boundary filters are not pushed across, so each
    expression runs once.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
