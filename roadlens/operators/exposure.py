"""Crashes on each road segment set against the traffic it carries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.parsing import parse_history_time, read_int

# House numbers are looked up in blocks of this many.
BLOCK = 100


def plain_street(name: Column) -> Column:
    """A street name without regard to case and to leading, trailing or repeated white space."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def segment_crashes(history: DataFrame, segments: DataFrame, addresses: DataFrame, start: date, end: date) -> DataFrame:
    """``segment_id`` and its ``crashes``: distinct crashes from ``start`` until before ``end`` whose house number lies on the segment.

    Street and block of house numbers together are the join key, so a street
    with very many crashes is spread over its blocks.
    """
    block = lambda no: F.floor(no / BLOCK)
    time = parse_history_time("crash_date")
    crashes = (history.where((time >= F.lit(start).cast("timestamp_ntz")) & (time < F.lit(end).cast("timestamp_ntz")))
               .select("crash_record_id", plain_street(F.col("street_name")).alias("street"), read_int("street_no").alias("no")).dropna().distinct()
               .withColumn("block", block(F.col("no"))))
    blocks = (segments.select("segment_id", plain_street(F.col("street")).alias("street")).join(addresses, "segment_id").where("first_no <= last_no")
              .select("segment_id", "street", "first_no", "last_no", F.explode(F.sequence(block(F.col("first_no")), block(F.col("last_no")))).alias("block")))
    return (crashes.join(blocks, ["street", "block"]).where(F.col("no").between(F.col("first_no"), F.col("last_no")))
            .select("segment_id", "crash_record_id").distinct().groupBy("segment_id").agg(F.count("*").alias("crashes")))


def segment_crash_exposure(history: DataFrame, segments: DataFrame, addresses: DataFrame, counts: DataFrame, start: date, end: date) -> DataFrame:
    """Per road segment: crashes, mean daily vehicles, million vehicle-miles and crashes per million of them, from ``start`` until before ``end``.

    A segment without crashes has 0 of them; one that was never counted has no
    vehicles, and one without traffic no rate.
    """
    daily = (counts.where(F.col("count_date").between(F.lit(start), F.date_sub(F.lit(end), 1)) & (F.col("vehicles") >= 0))
             .select("count_id", "segment_id", "count_date", "vehicles").distinct()
             .groupBy("segment_id").agg(F.avg("vehicles").alias("daily_vehicles")))
    travelled = F.col("daily_vehicles") * F.col("length_mi") * (end - start).days / 1e6
    return (segments.select("segment_id", "street", "length_mi").join(segment_crashes(history, segments, addresses, start, end), "segment_id", "left")
            .join(daily, "segment_id", "left")
            .select("segment_id", "street", F.coalesce("crashes", F.lit(0)).cast("long").alias("crashes"), "daily_vehicles", travelled.alias("million_vehicle_miles"))
            .withColumn("crash_rate", F.when(F.col("million_vehicle_miles") > 0, F.col("crashes") / F.col("million_vehicle_miles"))))
