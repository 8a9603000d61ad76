"""The raw crash-history export and the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import CLEANED_SCHEMA
from roadlens.sources.quoted import read_quoted


def read_history(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a raw crash-history export: every column as text, named from the header.

    Quoted text may hold commas, doubled quotes and line breaks, and a backslash
    is a character like any other. A CSV file of any size is read by many tasks.

    Every CSV file's header is checked against the first one: a file whose
    columns come in another order is an error instead of silently shifted
    values. Parquet binds by name.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "csv":
        first = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)
        return read_quoted(spark, path, first.columns) if first.columns else first
    return spark.read.format(fmt).load(path)


def write_cleaned(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the cleaned table to a folder, replacing what was there.

    Parquet keeps the column types; CSV gets a header and is read back with
    ``read_cleaned``'s declared schema.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)


def read_cleaned(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a saved cleaned table with its declared column types."""
    reader = spark.read.schema(CLEANED_SCHEMA)
    if fmt == "csv":
        return reader.option("header", "true").option("enforceSchema", "false").option("mode", "FAILFAST").csv(path)
    return reader.format(fmt).load(path)
