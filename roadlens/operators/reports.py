"""Per-street and per-segment reports as of a given instant.

Shape of every report plan: filter early on literal time bounds (pushed to
the scan), remove copied rows only among the rows a period needs, reduce to
one partial row per key inside each task, and join the per-key results,
which are as small as the number of streets or segments.

Copied rows (equal id) are equal in every column, so they are removed with
``distinct()`` over the columns a report needs: a hash aggregate on those
columns, where ``dropDuplicates`` on an id would carry string buffers and fall
back to a sort-based aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.encoding import injury_label
from roadlens.functions.parsing import format_report_time, join_address, parse_history_time
from roadlens.functions.periods import date_in_period, in_period, instant, period_start
from roadlens.operators.columns import with_computed

# Segment-speed periods: output column -> horizon.
SPEED_PERIODS = {"speed_month": "1 MONTH", "speed_week": "7 DAYS", "speed_day": "1 DAY", "speed_hour": "1 HOUR"}


def segment_speeds(readings: DataFrame, segments: DataFrame, as_of: str) -> DataFrame:
    """Mean moving speed per segment over the last month, week, day and hour, plus the current speed.

    The current speed is the latest reading at or before ``as_of`` (greater
    reading id on ties), kept as is. It does not care about copied rows, so
    it is a plain two-phase ``max_by`` over all readings up to ``as_of``. The
    means do care, so copies are removed, but only among the month's readings.
    """
    upto = readings.where(F.col("speed").isNotNull() & (F.col("observed_at") <= instant(as_of)))
    current = upto.groupBy("segment_id").agg(
        F.max_by("speed", F.struct("observed_at", "reading_id")).alias("speed_now"))
    month = (upto.where((F.col("observed_at") > period_start(as_of, "1 MONTH")) & (F.col("speed") > 0))
             .select("reading_id", "segment_id", "observed_at", "speed")
             .distinct())
    means = month.groupBy("segment_id").agg(*[
        F.avg(F.when(in_period(F.col("observed_at"), as_of, horizon), F.col("speed"))).alias(name)
        for name, horizon in SPEED_PERIODS.items()
    ])
    seg = segments.select("segment_id", "street", "from_street", "to_street", "traffic_direction")
    return (current.join(seg, "segment_id").join(means, "segment_id", "left")
            .select("segment_id", "street", "from_street", "to_street", "traffic_direction",
                    *SPEED_PERIODS.keys(), F.col("speed_now").cast("int").alias("speed_now")))


def street_lookup(report: DataFrame, street: str, column: str = "street") -> DataFrame:
    """The rows of a per-street report for one street, matched exactly (no prefix match)."""
    return report.where(F.col(column) == F.lit(street))


# Camera periods: output column -> (camera kind, horizon).
CAMERA_PERIODS = {
    "redlight_year": ("redlight", "1 YEAR"),
    "redlight_months": ("redlight", "3 MONTHS"),
    "speed_year": ("speed", "1 YEAR"),
    "speed_months": ("speed", "3 MONTHS"),
}


def camera_totals(violations: DataFrame, as_of: str) -> DataFrame:
    """Red-light and speed-camera violations per street over the last year and three months.

    Every street in the table gets a row; a count is NULL when the street has
    no row of that camera kind in the period. Copied rows are removed only
    among the year's rows, the widest period.
    """
    streets = violations.select("street").distinct()
    year = (violations.where(date_in_period(F.col("violation_date"), as_of, "1 YEAR"))
            .select("violation_row_id", "street", "camera_kind", "violation_date", "violations")
            .distinct())
    sums = year.groupBy("street").agg(*[
        F.sum(F.when((F.col("camera_kind") == kind) & date_in_period(F.col("violation_date"), as_of, horizon),
                     F.coalesce(F.col("violations"), F.lit(0)))).cast("bigint").alias(name)
        for name, (kind, horizon) in CAMERA_PERIODS.items()
    ])
    return streets.join(sums, "street", "left").select("street", *CAMERA_PERIODS.keys())


def recent_crashes(history: DataFrame, as_of: str) -> DataFrame:
    """Every street's crashes in the month before ``as_of``; identical output rows appear once."""
    t = F.col("_t")
    return (with_computed(history, _t=parse_history_time("crash_date")).where(in_period(t, as_of, "1 MONTH"))
            .select("crash_record_id",
                    format_report_time(t).alias("crash_date"),
                    F.col("street_name").alias("street"),
                    join_address("street_no", "street_direction", "street_name").alias("address"),
                    "first_crash_type", "crash_type",
                    F.col("prim_contributory_cause").alias("prim_cause"),
                    "damage")
            .distinct())


def street_crash_totals(history: DataFrame, as_of: str) -> DataFrame:
    """Per street: crashes in the last month, three months and year, and injury crashes in the year."""
    t = F.col("_t")
    rows = with_computed(history.select("street_name", "injuries_total", "crash_date"),
                         _t=parse_history_time("crash_date")).where(F.col("street_name").isNotNull() & (t <= instant(as_of)))
    return rows.groupBy(F.col("street_name").alias("street")).agg(
        F.count_if(in_period(t, as_of, "1 MONTH")).alias("crashes_month"),
        F.count_if(in_period(t, as_of, "3 MONTHS")).alias("crashes_quarter"),
        F.count_if(in_period(t, as_of, "1 YEAR")).alias("crashes_year"),
        F.count_if(in_period(t, as_of, "1 YEAR") & (injury_label("injuries_total") == 1)).alias("injury_crashes_year"),
    )


def segment_hourly_speeds(readings: DataFrame) -> DataFrame:
    """Readings and mean moving speed (speeds above 0) per segment and clock hour."""
    rows = (readings.where(F.col("speed").isNotNull())
            .select("reading_id", "segment_id", "observed_at", "speed")
            .distinct())
    return rows.groupBy("segment_id", F.date_trunc("HOUR", "observed_at").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(F.col("speed") > 0, F.col("speed"))).alias("mean_speed"),
    )


def segment_speed_quantiles(readings: DataFrame, as_of: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile moving speed per segment over the week before ``as_of``.

    ``percentile_approx`` keeps a mergeable sketch per segment, so a busy
    segment is summarised inside each task before the shuffle; the rank
    error is at most n / ``accuracy``.
    """
    week = (readings.where(in_period(F.col("observed_at"), as_of, "7 DAYS") & (F.col("speed") > 0))
            .select("reading_id", "segment_id", "speed")
            .distinct())
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return (week.groupBy("segment_id")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("segment_id", "readings", F.col("q")[0].cast("double").alias("median_speed"),
                    F.col("q")[1].cast("double").alias("p90_speed")))


def crash_hotspots(history: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Crashes, injury crashes and injury rate per latitude/longitude grid cell over the whole history.

    A cell is ``floor(coordinate * cells_per_degree)`` on each axis (about
    1.1 km north-south at 100 per degree). Rows without readable coordinates
    are left out. One two-phase aggregate: a cell holding a third of all
    crashes still reaches the shuffle as one partial row per task.
    """
    from roadlens.functions.parsing import read_number
    lat = read_number("latitude")
    lon = read_number("longitude")
    rows = history.where(lat.isNotNull() & lon.isNotNull())
    scale = F.lit(float(cells_per_degree))
    counts = rows.groupBy(F.floor(lat * scale).alias("lat_cell"), F.floor(lon * scale).alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count_if(injury_label("injuries_total") == 1).alias("injury_crashes"))
    return counts.withColumn("injury_rate", F.col("injury_crashes") / F.col("crashes"))


def segment_speed_trend(readings: DataFrame, as_of: str) -> DataFrame:
    """Per segment: mean moving speed in the last 7 days, in the 7 days before, and the change.

    Copies are removed among the two weeks' readings only. A segment needs a
    moving reading in either week; a week without one gives NULL.
    """
    weeks = (readings.where(in_period(F.col("observed_at"), as_of, "14 DAYS") & (F.col("speed") > 0))
             .select("reading_id", "segment_id", "observed_at", "speed")
             .distinct())
    this_week = in_period(F.col("observed_at"), as_of, "7 DAYS")
    out = weeks.groupBy("segment_id").agg(
        F.avg(F.when(this_week, F.col("speed"))).alias("speed_this_week"),
        F.avg(F.when(~this_week, F.col("speed"))).alias("speed_prior_week"),
        F.count_if(this_week).alias("readings_this_week"),
        F.count_if(~this_week).alias("readings_prior_week"))
    return out.withColumn("speed_change", F.col("speed_this_week") - F.col("speed_prior_week"))


def street_risk_profile(streets: DataFrame, history: DataFrame, readings: DataFrame, segments: DataFrame,
                        violations: DataFrame, as_of: str) -> DataFrame:
    """One row per listed street: last year's crashes and injury crashes, last month's mean moving speed,
    and last year's camera violations.

    Each source is reduced to one row per street before any join, so the
    joins combine a few thousand rows however skewed the sources are.
    """
    t = F.col("_t")
    crashes = (with_computed(history.select("street_name", "injuries_total", "crash_date"),
                             _t=parse_history_time("crash_date"))
               .where(in_period(t, as_of, "1 YEAR") & F.col("street_name").isNotNull())
               .groupBy(F.col("street_name").alias("street"))
               .agg(F.count(F.lit(1)).alias("crashes_year"),
                    F.count_if(injury_label("injuries_total") == 1).alias("injury_crashes_year")))
    month = (readings.where(in_period(F.col("observed_at"), as_of, "1 MONTH") & (F.col("speed") > 0))
             .select("reading_id", "segment_id", "speed").distinct())
    per_segment = month.groupBy("segment_id").agg(F.sum("speed").alias("s"), F.count(F.lit(1)).alias("n"))
    speeds = (per_segment.join(segments.select("segment_id", "street"), "segment_id")
              .groupBy("street").agg((F.sum("s") / F.sum("n")).alias("mean_speed_month")))
    cams = (violations.where(date_in_period(F.col("violation_date"), as_of, "1 YEAR"))
            .select("violation_row_id", "street", "violations").distinct()
            .groupBy("street").agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations_year")))
    base = streets.where(F.col("street").isNotNull()).select("street").distinct()
    out = base.join(crashes, "street", "left").join(speeds, "street", "left").join(cams, "street", "left")
    return out.select("street",
                      F.coalesce("crashes_year", F.lit(0)).cast("bigint").alias("crashes_year"),
                      F.coalesce("injury_crashes_year", F.lit(0)).cast("bigint").alias("injury_crashes_year"),
                      "mean_speed_month", "violations_year")
