"""Monitors over the live message stream: distinct crashes per day, and incident alerts.

Both keep a summary of each micro-batch instead of state in the stream, so a
message counts however late it arrives. A day's summary is a few kilobytes of
sketch and one bit per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.parsing import join_address
from roadlens.operators.messages import accepted, decode
from roadlens.sources.loads import stream_source
from roadlens.sources.tables import read_written
from roadlens.streaming.live import start_summaries

# Log2 of a sketch's registers; its relative error is about 0.8%.
SKETCH_SIZE = 14


def daily_summary(messages: DataFrame, batch_id: int) -> DataFrame:
    """Per load day, topic partition and range of offsets: a bit for each accepted message and a sketch of its crashes."""
    events = accepted(decode(messages))
    return (events.groupBy(F.to_date("loaded_at").alias("load_date"), "msg_partition",
                           F.bitmap_bucket_number("msg_offset").alias("offsets"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("msg_offset")).alias("seen"),
                 F.hll_sketch_agg("crash_record_id", SKETCH_SIZE).alias("crashes")))


def daily_distinct_crashes(spark: SparkSession, path: str) -> DataFrame:
    """Per load day: exact accepted messages, a re-landed one once, and an estimate of distinct crashes."""
    ranges = (spark.read.parquet(path).groupBy("load_date", "msg_partition", "offsets")
              .agg(F.bitmap_count(F.bitmap_or_agg("seen")).alias("messages"), F.hll_union_agg("crashes").alias("crashes")))
    return ranges.groupBy("load_date").agg(
        F.sum("messages").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("crashes")).cast("double").alias("approx_crashes"))


def start_daily_monitor(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return start_summaries(messages, daily_summary, path, checkpoint, trigger)


# Alert rules: reason -> (message field, values that raise it). Crashes that
# involve a pedestrian or cyclist, or that the reporting officer marked as an
# injury or tow-away crash, need an emergency response.
ALERT_RULES = {
    "pedestrian": ("first_crash_type", ("PEDESTRIAN",)),
    "cyclist": ("first_crash_type", ("PEDALCYCLIST",)),
    "injury_or_tow": ("crash_type", ("INJURY AND / OR TOW DUE TO CRASH",)),
}


def alert_reasons() -> F.Column:
    reasons = [F.when(F.col(field).isin(*values), F.lit(name)) for name, (field, values) in ALERT_RULES.items()]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def first_alerts(messages: DataFrame) -> DataFrame:
    """Per crash: its earliest qualifying delivery among ``messages`` (load time, then partition, offset)."""
    events = accepted(decode(messages)).withColumn("reasons", alert_reasons()).where(F.size("reasons") > 0)
    payload = F.struct(F.col("loaded_at").alias("alerted_at"), "crash_date", "street_name",
                       join_address("street_number", "street_direction", "street_name").alias("address"),
                       "first_crash_type", "crash_type", "reasons")
    return (events.groupBy("crash_record_id")
            .agg(F.min_by(payload, F.struct("loaded_at", "msg_partition", "msg_offset")).alias("a"))
            .select("crash_record_id", "a.*"))


def start_alerts(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the incident-alert stream over landed or Kafka messages: one alert per crash, ever.

    A micro-batch's alerts leave out the crashes that earlier batches alerted,
    or any other stream that keeps its alerts under ``path``; of those only the
    ids are read. A retried batch raises the same alerts.
    """
    def new_alerts(batch: DataFrame, batch_id: int) -> DataFrame:
        own = F.col("stream") == stream_source(batch.sparkSession)
        earlier = read_written(batch.sparkSession, path, "crash_record_id string, stream string, batch bigint").where(~own | (F.col("batch") < batch_id))
        return first_alerts(batch).join(earlier, "crash_record_id", "left_anti")
    return start_summaries(messages, new_alerts, path, checkpoint, trigger)
