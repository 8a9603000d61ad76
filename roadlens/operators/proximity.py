"""Crashes near other crashes, and crashes near speed readings, without comparing everything with everything."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.parsing import parse_feed_time, parse_history_time, read_number

EARTH_RADIUS_MILES = 3958.8


def miles_between(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _followed(batches: Iterator[pa.RecordBatch], seconds: int, miles: float, crowded: int) -> Iterator[pa.RecordBatch]:
    """The crashes that follow others, from rows in order of ``clock`` and id; only those of the last ``seconds`` are held."""
    held = None
    for batch in batches:
        for start in range(0, len(batch), crowded):
            rows = pa.Table.from_batches([batch.slice(start, crowded)])
            first = 0
            if held is not None:
                held = held.slice(int(np.searchsorted(held["clock"].to_numpy(), rows["clock"][0].as_py() - seconds)))
                first, rows = len(held), pa.concat_tables([held, rows])
            held = rows.combine_chunks()
            yield from _follow(held, first, seconds, miles, crowded).to_batches()


def _follow(rows: pa.Table, first: int, seconds: int, miles: float, crowded: int) -> pa.Table:
    """What the rows from ``first`` on follow; earlier ones are compared ``crowded`` at a time."""
    at, own = rows["clock"].to_numpy(), rows["own"].to_numpy()
    lat, lon = np.radians(rows["lat"].to_numpy()), np.radians(rows["lon"].to_numpy())
    ids = rows["crash_record_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    later = np.arange(first, len(at))[own[first:]]
    # Straight lines are shorter than great circles, so a strip of latitudes misses nothing.
    height, reach = EARTH_RADIUS_MILES * np.sin(lat), miles * (1 + 1e-9) + 1e-6
    pairs = [np.zeros((2, 0), np.int64)]
    before = int(np.searchsorted(at, at[-1]))
    for start in range(0, before, crowded):
        some = np.arange(start, min(start + crowded, before))
        some = some[np.argsort(height[some])]
        low, high = (np.searchsorted(height[some], height[later] + side) for side in (-reach, reach))
        count = high - low
        a = np.repeat(later, count)
        b = some[np.arange(len(a)) - np.repeat(np.cumsum(count) - count - low, count)]
        near = (at[b] < at[a]) & (at[b] >= at[a] - seconds) & (ids[a] != ids[b])
        a, b = a[near], b[near]
        half = np.sin((lat[a] - lat[b]) / 2) ** 2 + np.cos(lat[b]) * np.cos(lat[a]) * np.sin((lon[a] - lon[b]) / 2) ** 2
        near = 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.minimum(half, 1))) <= miles
        pairs.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(pairs, axis=1)
    crashes, counts = np.unique(np.unique(np.stack([a, ids[b]]), axis=1)[0], return_counts=True)
    # Of each crash's pairs, the one with the latest time comes first, then the smallest id.
    order = np.lexsort((b, -at[b], a))
    previous = b[order][np.searchsorted(a[order], crashes)]
    names = rows["crash_record_id"]
    return pa.table({"crash_record_id": names.take(crashes), "at": rows["at"].take(crashes), "earlier_crashes": counts.astype(np.int64),
                     "previous_crash_id": names.take(previous), "seconds_after": at[crashes] - at[previous]})


def secondary_crashes(history: DataFrame, hours: float = 2, miles: float = 1, crowded: int = 2000) -> DataFrame:
    """Crashes that happened at most ``hours`` after and ``miles`` away from another one, with the latest such crash.

    Time is cut into blocks four times as long as the reach, and a crash late in
    its block is looked up in the next one too. So the crashes are shuffled once,
    little more than a row for each, and no pair of them is ever stored. A task
    goes through its blocks in order of time, holds the crashes within reach and
    compares ``crowded`` with ``crowded`` of them at once.

    Rows without a readable time and place are left out, copies of a crash
    count once, and crashes of the same moment do not follow each other.
    """
    seconds = int(hours * 3600)
    block = lambda at: F.floor(at / (4 * seconds))
    crashes = (history.select("crash_record_id", F.unix_seconds(parse_history_time("crash_date").cast("timestamp")).alias("at"),
                              read_number("latitude").alias("lat"), read_number("longitude").alias("lon")).dropna()
               .withColumn("block", F.explode(F.array_distinct(F.array(block(F.col("at")), block(F.col("at") + seconds))))))
    # On this clock two blocks are further apart than the reach, so a task may compare across their border.
    clock = F.col("at") + 2 * seconds * F.col("block")
    placed = (crashes.repartition("block").distinct().withColumns({"own": F.col("block") == block(F.col("at")), "clock": clock})
              .sortWithinPartitions("clock", "crash_record_id"))
    followed = placed.mapInArrow(lambda batches: _followed(batches, seconds, miles, crowded),
                                 "crash_record_id string, at long, earlier_crashes long, previous_crash_id string, seconds_after long")
    return followed.select("crash_record_id", F.timestamp_seconds("at").cast("timestamp_ntz").alias("crash_time"), "earlier_crashes", "previous_crash_id", "seconds_after")


def crash_speed_impact(current: DataFrame, readings: DataFrame, segments: DataFrame, minutes: int = 60) -> DataFrame:
    """Per street: the mean speed in the ``minutes`` before its crashes and in those after, a reading near several crashes counting for each.

    No pair of a crash and a reading is ever made. Time is cut into blocks as
    long as the period, and the readings of a street and block are summed up in
    order of time. The period before a crash at t is then the block's sum at t,
    plus the sum of the block before, less that block's sum one period earlier;
    the period after is found likewise. A busy street is spread over its blocks.
    """
    span = minutes * 60_000_000
    micros = lambda t: F.unix_micros(t.cast("timestamp"))
    streets = segments.select("segment_id", "street")
    moving = (readings.where("speed > 0").select("reading_id", "segment_id", "observed_at", "speed").distinct().join(streets, "segment_id")
              .select("street", micros(F.col("observed_at")).alias("at"), F.col("speed").cast("long").alias("speed"), F.lit(1).cast("long").alias("n"),
                      *(F.lit(0).cast("long").alias(c) for c in ("before", "after", "crashes"))))
    crashes = (current.select(F.col("street_name").alias("street"), micros(parse_feed_time("crash_date")).alias("t")).dropna()
               .join(streets.select("street").distinct(), "street", "left_semi").groupBy("street", "t").count())
    t, n, none = F.col("t"), F.col("count"), F.lit(0).cast("long")
    start = F.floor(t / span) * span
    marks = [(t - span, -n, none, none), (start - 1, n, none, none), (t, n, -n, n), (start + span - 1, none, n, none), (t + span, none, n, none)]
    marks = F.inline(F.array(*(F.struct(*(c.alias(name) for c, name in zip(mark, ("at", "before", "after", "crashes")))) for mark in marks)))
    asked = crashes.select("street", marks).select("street", "at", none.alias("speed"), none.alias("n"), "before", "after", "crashes")
    # Rows of the same moment count as being before each other.
    so_far = Window.partitionBy("street", F.floor(F.col("at") / span)).orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    summed = (moving.unionByName(asked).withColumns({"speeds": F.sum("speed").over(so_far), "readings": F.sum("n").over(so_far)})
              .where("before <> 0 or after <> 0").groupBy("street")
              .agg(F.sum("crashes").alias("crashes"), *(F.sum(F.col(side) * F.col(c)).alias(f"{c}_{side}") for side in ("before", "after") for c in ("readings", "speeds"))))
    mean = lambda side: F.when(F.col(f"readings_{side}") > 0, F.col(f"speeds_{side}") / F.col(f"readings_{side}")).alias(f"speed_{side}")
    return summed.select("street", "crashes", "readings_before", mean("before"), "readings_after", mean("after"))
