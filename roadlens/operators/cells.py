"""Wide-column report cells: fold them into report rows, and build them from reports.

A cell is (report, street, row_key, column = 'stats:' + field, value bytes,
cell_seq = write order). Folding keeps, for every (street, row_key, field),
the cell with the greatest ``cell_seq``, so overwrites and repeats collapse,
and pivots the fixed field list into columns. It is one grouped aggregate
with one ``max_by`` per field (rows of other fields have a NULL ordering and
are skipped), so no pivot-value discovery job and no self-join is needed.
Grouping carries the street explicitly, so a street whose name starts with
another street's name never captures its cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.binary import decode_counter, encode_counter, strip_prefix
from roadlens.functions.display import count_shown, speed_shown
from roadlens.functions.parsing import read_long, read_number
from roadlens.schemas import CAMERA_FIELDS, CRASH_REPORT_FIELDS, SEGMENT_SPEED_FIELDS, SEGMENT_TEXT_FIELDS

COLUMN_PREFIX = "stats:"


def fold(cells: DataFrame, report: str, fields: list[str], keys: list[str]) -> DataFrame:
    """Latest value bytes per field for each group of ``keys`` (NULL where a field's cell is missing)."""
    rows = cells.where(F.col("report") == F.lit(report)).select(
        *keys, F.substr(F.col("column"), F.lit(len(COLUMN_PREFIX) + 1)).alias("field"), "value", "cell_seq")
    return rows.groupBy(*keys).agg(*[
        F.max_by("value", F.when(F.col("field") == F.lit(f), F.col("cell_seq"))).alias(f) for f in fields
    ])


def _text(c: str):
    return F.col(c).cast("string")


def segment_records(cells: DataFrame) -> DataFrame:
    """One row per segment: cross streets, direction, four period speeds and the decoded current speed."""
    folded = fold(cells, "segment_speeds", SEGMENT_TEXT_FIELDS + SEGMENT_SPEED_FIELDS + ["speed_now"],
                  ["street", "row_key"])
    return folded.select(
        "street", read_long(strip_prefix("row_key", "street")).alias("segment_id"),
        *[_text(f).alias(f) for f in SEGMENT_TEXT_FIELDS],
        *[read_number(_text(f)).alias(f) for f in SEGMENT_SPEED_FIELDS],
        decode_counter("speed_now").alias("speed_now"))


def camera_records(cells: DataFrame) -> DataFrame:
    """One row per street (the row key) with its four violation counts read as integers."""
    folded = fold(cells, "camera_totals", CAMERA_FIELDS, ["row_key"])
    return folded.select(F.col("row_key").alias("street"),
                         *[read_long(_text(f)).alias(f) for f in CAMERA_FIELDS])


def crash_records(cells: DataFrame) -> DataFrame:
    """One row per recent crash: the id after the street in the row key, and its report fields as text."""
    folded = fold(cells, "recent_crashes", CRASH_REPORT_FIELDS, ["street", "row_key"])
    return folded.select("street", strip_prefix("row_key", "street").alias("crash_record_id"),
                         *[_text(f).alias(f) for f in CRASH_REPORT_FIELDS])


def decode_counters(cells: DataFrame) -> DataFrame:
    """Every current-speed counter cell, overwritten versions included, decoded to an int."""
    return cells.where(F.col("column") == F.lit(COLUMN_PREFIX + "speed_now")).select(
        "cell_seq", "street", "row_key", F.octet_length("value").cast("int").alias("byte_length"),
        decode_counter("value").alias("speed_now"))


def segment_speed_display(segments: DataFrame) -> DataFrame:
    return segments.select("street", "segment_id", speed_shown("speed_now").alias("speed_now_shown"))


def camera_display(cameras: DataFrame) -> DataFrame:
    return cameras.select("street", *[count_shown(f).alias(f) for f in CAMERA_FIELDS])


def _utf8(c: str):
    return F.encode(F.col(c).cast("string"), "UTF-8")


def _unpivot(df: DataFrame, report: str, key_cols: list[str], fields: dict) -> DataFrame:
    """Rows to cells: one (report, street, row_key, column, value) per present field."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(COLUMN_PREFIX + name).alias("column"), value.alias("value")) for name, value in fields.items()
    ]))
    row_key = F.concat(*[F.col(c).cast("string") for c in key_cols])
    return (df.select(F.lit(report).alias("report"), F.col("street"), row_key.alias("row_key"), cells.alias("c"))
            .select("report", "street", "row_key", "c.column", "c.value")
            .where(F.col("value").isNotNull()))


def build_cells(segment_report: DataFrame, camera_report: DataFrame, crash_report: DataFrame,
                first_seq: int = 0) -> DataFrame:
    """Cells for every street's segment speeds, camera totals and recent crashes.

    Text is stored as UTF-8 bytes and the current speed as a 4-byte
    big-endian counter. Absent values write no cell. ``cell_seq`` is
    ``first_seq`` plus a per-write unique id, so a later build's cells win.
    """
    seg = _unpivot(segment_report, "segment_speeds", ["street", "segment_id"], {
        **{f: _utf8(f) for f in SEGMENT_TEXT_FIELDS + SEGMENT_SPEED_FIELDS},
        "speed_now": encode_counter("speed_now"),
    })
    cam = _unpivot(camera_report, "camera_totals", ["street"], {f: _utf8(f) for f in CAMERA_FIELDS})
    crash = _unpivot(crash_report.where(F.col("street").isNotNull()), "recent_crashes", ["street", "crash_record_id"],
                     {f: _utf8(f) for f in CRASH_REPORT_FIELDS})
    cells = seg.unionByName(cam).unionByName(crash)
    return cells.withColumn("cell_seq", F.lit(int(first_seq)) + F.monotonically_increasing_id()).select(
        "cell_seq", "report", "street", "row_key", "column", "value")
