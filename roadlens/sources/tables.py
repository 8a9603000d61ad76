"""Landed tables: one Parquet dataset per name inside a tables folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``; none where the folder does not exist yet. Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_files(spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files_per_trigger: int | None = None):
    """A file stream over a landing location.

    ``path`` may be a folder that new files land in, a glob, or one landed
    file; a single file is streamed through its folder with a file-name
    filter, since a stream source watches folders.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
