"""Street report jobs: segment speeds, camera totals, speed series and quantiles, and the report page."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import exposure, proximity
from roadlens.operators import reports as rep
from roadlens.operators.messages import current_crashes
from roadlens.plans import history as hist
from roadlens.session import configure
from roadlens.sources.tables import read_table

DEFAULT_AS_OF = "2024-12-20 12:00:00"
DEFAULT_CAMERA_AS_OF = "2024-11-30 00:00:00"
DEFAULT_STREET = "HARROWGATE AVE"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def segment_speeds(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rep.segment_speeds(_table(spark, tables_dir, "segment_readings"),
                              _table(spark, tables_dir, "road_segments"), as_of)


def street_segment_report(spark: SparkSession, tables_dir: str, street: str = DEFAULT_STREET,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The segment speed rows of one street, matched exactly; an unknown street gives no rows."""
    return _street_speeds(spark, tables_dir, street, as_of)


def _street_speeds(spark: SparkSession, tables_dir: str, street: str, as_of: str) -> DataFrame:
    """Segment speeds from the readings of one street's segments."""
    segments = rep.street_lookup(_table(spark, tables_dir, "road_segments"), street)
    readings = _table(spark, tables_dir, "segment_readings").join(segments.select("segment_id"), "segment_id", "left_semi")
    return rep.segment_speeds(readings, segments, as_of)


def camera_totals(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_CAMERA_AS_OF) -> DataFrame:
    return rep.camera_totals(_table(spark, tables_dir, "camera_violations"), as_of)


def segment_hourly_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.segment_hourly_speeds(_table(spark, tables_dir, "segment_readings"))


def segment_speed_quantiles(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rep.segment_speed_quantiles(_table(spark, tables_dir, "segment_readings"), as_of)


def segment_speed_trend(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rep.segment_speed_trend(_table(spark, tables_dir, "segment_readings"), as_of)


def crash_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.crash_hotspots(hist.history(spark, tables_dir))


def street_risk_profile(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rep.street_risk_profile(_table(spark, tables_dir, "street_directory"), hist.history(spark, tables_dir),
                                   _table(spark, tables_dir, "segment_readings"),
                                   _table(spark, tables_dir, "road_segments"),
                                   _table(spark, tables_dir, "camera_violations"), as_of)


def secondary_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes within 2 hours and 1 mile of an earlier one."""
    return proximity.secondary_crashes(hist.history(spark, tables_dir))


def crash_speed_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per street: mean speed in the hour before and the hour after its live crashes."""
    return proximity.crash_speed_impact(current_crashes(_table(spark, tables_dir, "feed_messages")), _table(spark, tables_dir, "segment_readings"),
                                        _table(spark, tables_dir, "road_segments"))


def segment_crash_exposure(spark: SparkSession, tables_dir: str, start: str = "2015-01-01", end: str = "2025-01-01") -> DataFrame:
    """Crashes per million vehicle-miles on each road segment, from ``start`` until before ``end``."""
    return exposure.segment_crash_exposure(hist.history(spark, tables_dir), *(_table(spark, tables_dir, t) for t in ("road_segments", "segment_addresses", "vehicle_counts")),
                                           date.fromisoformat(start), date.fromisoformat(end))


@dataclass
class StreetReportPage:
    """The three tables of one street's report page."""

    street: str
    segments: DataFrame
    cameras: DataFrame
    crashes: DataFrame


def street_report(spark: SparkSession, tables_dir: str, street: str = DEFAULT_STREET, as_of: str = DEFAULT_AS_OF,
                  camera_as_of: str | None = None) -> StreetReportPage:
    """Segment speeds, camera violations and last month's crashes for one street.

    Each table filters its source on the street before aggregating, so the
    page reads only that street's rows (pushed down to the scans).
    """
    seg = _street_speeds(spark, tables_dir, street, as_of)
    cams = rep.camera_totals(rep.street_lookup(_table(spark, tables_dir, "camera_violations"), street),
                             camera_as_of or as_of)
    crashes = rep.recent_crashes(rep.street_lookup(hist.history(spark, tables_dir), street, "street_name"), as_of)
    return StreetReportPage(street, seg, cams, crashes)


def street_report_page(spark: SparkSession, tables_dir: str, street: str = DEFAULT_STREET,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One street's report page as a single table: one row per page line, tagged by section.

    Segment lines carry the segment's speeds, the camera line the four
    violation counts, and crash lines the crash's date, address, type, cause
    and damage; columns a section does not use are NULL.
    """
    page = street_report(spark, tables_dir, street, as_of)
    seg = page.segments.selectExpr(
        "'segment_speeds' AS section", "street", "CAST(segment_id AS STRING) AS item", "from_street", "to_street",
        "traffic_direction", "speed_month", "speed_week", "speed_day", "speed_hour", "speed_now",
        "CAST(NULL AS BIGINT) AS redlight_year", "CAST(NULL AS BIGINT) AS redlight_months",
        "CAST(NULL AS BIGINT) AS speed_year", "CAST(NULL AS BIGINT) AS speed_months",
        "CAST(NULL AS STRING) AS crash_date", "CAST(NULL AS STRING) AS address",
        "CAST(NULL AS STRING) AS first_crash_type", "CAST(NULL AS STRING) AS crash_type",
        "CAST(NULL AS STRING) AS prim_cause", "CAST(NULL AS STRING) AS damage")
    cam = page.cameras.selectExpr(
        "'camera_totals' AS section", "street", "street AS item", "CAST(NULL AS STRING) AS from_street",
        "CAST(NULL AS STRING) AS to_street", "CAST(NULL AS STRING) AS traffic_direction",
        "CAST(NULL AS DOUBLE) AS speed_month", "CAST(NULL AS DOUBLE) AS speed_week", "CAST(NULL AS DOUBLE) AS speed_day",
        "CAST(NULL AS DOUBLE) AS speed_hour", "CAST(NULL AS INT) AS speed_now",
        "redlight_year", "redlight_months", "speed_year", "speed_months",
        "CAST(NULL AS STRING) AS crash_date", "CAST(NULL AS STRING) AS address",
        "CAST(NULL AS STRING) AS first_crash_type", "CAST(NULL AS STRING) AS crash_type",
        "CAST(NULL AS STRING) AS prim_cause", "CAST(NULL AS STRING) AS damage")
    crash = page.crashes.selectExpr(
        "'recent_crashes' AS section", "street", "crash_record_id AS item", "CAST(NULL AS STRING) AS from_street",
        "CAST(NULL AS STRING) AS to_street", "CAST(NULL AS STRING) AS traffic_direction",
        "CAST(NULL AS DOUBLE) AS speed_month", "CAST(NULL AS DOUBLE) AS speed_week", "CAST(NULL AS DOUBLE) AS speed_day",
        "CAST(NULL AS DOUBLE) AS speed_hour", "CAST(NULL AS INT) AS speed_now",
        "CAST(NULL AS BIGINT) AS redlight_year", "CAST(NULL AS BIGINT) AS redlight_months",
        "CAST(NULL AS BIGINT) AS speed_year", "CAST(NULL AS BIGINT) AS speed_months",
        "crash_date", "address", "first_crash_type", "crash_type", "prim_cause", "damage")
    return seg.unionByName(cam).unionByName(crash)
