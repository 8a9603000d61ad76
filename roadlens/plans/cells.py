"""Wide-column report store jobs: fold stored cells into report rows, decode counters, display forms, and build cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import cells as cl
from roadlens.operators import reports as rep
from roadlens.plans import history as hist
from roadlens.plans import streets as st
from roadlens.session import configure
from roadlens.sources.tables import read_table


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "report_cells")


def segment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.segment_records(_cells(spark, tables_dir))


def camera_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.camera_records(_cells(spark, tables_dir))


def crash_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.crash_records(_cells(spark, tables_dir))


def decode_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.decode_counters(_cells(spark, tables_dir))


def segment_speed_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.segment_speed_display(segment_records(spark, tables_dir))


def camera_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.camera_display(camera_records(spark, tables_dir))


def build_street_cells(spark: SparkSession, tables_dir: str, as_of: str = st.DEFAULT_AS_OF,
                       first_seq: int | None = None) -> DataFrame:
    """Cells for every street's segment speeds, camera totals and recent crashes as of one instant.

    Without ``first_seq`` they are numbered after the greatest stored cell, so
    they win over all cells that the store holds.
    """
    if first_seq is None:
        first_seq = (_cells(spark, tables_dir).agg(F.max("cell_seq")).first()[0] or 0) + 1
    segments = st.segment_speeds(spark, tables_dir, as_of)
    cameras = rep.camera_totals(read_table(spark, tables_dir, "camera_violations"), as_of)
    crashes = rep.recent_crashes(hist.history(spark, tables_dir), as_of)
    return cl.build_cells(segments, cameras, crashes, first_seq)
