"""Live crash counts per crash hour, kept up to date from the message stream.

Each crash counts once, under the hour of its newest delivery. A micro-batch
leaves the newest delivery of each of its crashes; the counts are taken over
the newest of those, so a retried batch or a re-landed message changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.parsing import read_int
from roadlens.operators.messages import accepted, decode, newest_per_crash, newest_per_partition
from roadlens.streaming.live import start_summaries

HOUR = ["crash_record_id", "crash_hour"]


def newest_hours(messages: DataFrame, batch_id: int) -> DataFrame:
    """The hour of each crash's newest delivery on each topic partition."""
    hours = accepted(decode(messages)).withColumn("crash_hour", read_int("crash_hour"))
    return newest_per_partition(hours, HOUR)


def latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current crashes per crash hour, from all micro-batches so far."""
    newest = newest_per_crash(spark.read.parquet(path), HOUR)
    return newest.groupBy("crash_hour").agg(F.count(F.lit(1)).alias("crashes"))


def start_hourly_counts(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return start_summaries(messages, newest_hours, path, checkpoint, trigger)
