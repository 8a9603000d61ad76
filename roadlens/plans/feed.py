"""Jobs over the live crash feed: landed responses, stream messages, the crash store and its live views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import changes as chg
from roadlens.operators import feed as fd
from roadlens.operators import messages as msg
from roadlens.operators.live import live_features, recent_live_crashes
from roadlens.plans.model import train
from roadlens.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA, STORE_COLUMNS
from roadlens.session import configure, scratch_path, stream_session
from roadlens.sources.keyed import Upsert, send_changes, to_files
from roadlens.sources.store import CrashStore
from roadlens.sources.tables import read_table, stream_files, table_path
from roadlens.sources.topic import read_message_stream, to_folder
from roadlens.streaming.congestion import read_congestion_readings, start_congestion_ingest
from roadlens.streaming.ingest import start_ingest
from roadlens.streaming.hourly import latest_counts, start_hourly_counts
from roadlens.streaming.monitor import daily_distinct_crashes, start_alerts, start_daily_monitor
from roadlens.streaming.poll import start_poll

DEFAULT_AS_OF = "2024-12-20 12:00:00"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "feed_messages")


def _responses(spark: SparkSession, tables_dir: str, name: str = "feed_responses") -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


# ---- stream messages (batch reads of the landed topic) ----

def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.decode_messages(_messages(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.message_rejects(_messages(spark, tables_dir))


def current_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.current_crashes(_messages(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.reject_summary(_messages(spark, tables_dir))


def message_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.message_lateness(_messages(spark, tables_dir))


def redelivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.redelivery_profile(_messages(spark, tables_dir))


# ---- landed feed responses ----

def read_crash_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.typed_records(_responses(spark, tables_dir))


def landed_crash_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record with all 39 top-level fields kept as text."""
    return fd.landed_records(_responses(spark, tables_dir))


def read_congestion_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.congestion_records(_responses(spark, tables_dir, "congestion_responses"))


def congestion_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.latest_congestion(read_congestion_feed(spark, tables_dir))


def feed_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.field_coverage(_responses(spark, tables_dir))


def poll_feed(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the poll stream over the fetched responses and return what it published.

    The stream (checkpointed, ``availableNow``) writes keyed messages to a
    topic folder; the published rows are read back with their response id and
    position, and each message's JSON gives the 22 fields again.
    """
    spark = stream_session(spark)
    work = work_dir or scratch_path(spark, "poll_feed")
    responses = stream_files(spark, table_path(tables_dir, "feed_responses"), _responses(spark, tables_dir).schema)
    start_poll(responses, to_folder(f"{work}/topic"), f"{work}/checkpoint", {"availableNow": True}).awaitTermination()
    published = spark.read.parquet(f"{work}/topic").select(
        F.col("msg_partition").alias("response_id"), F.col("msg_offset").cast("int").alias("position"),
        F.col("msg_value").cast("string").alias("message"))
    return published.select("response_id", "position",
                            F.from_json("message", MESSAGE_SCHEMA).alias("m"), "message").select(
        "response_id", "position", *[F.col(f"m.{f}").alias(f) for f in MESSAGE_FIELDS], "message")


def backfill_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Insert the newest version of every crash in the landed responses into a crash store.

    The backfill is one load: a second run writes the same versions again, so
    the store's current rows do not change.
    """
    configure(spark)
    store = CrashStore(spark, store_path or scratch_path(spark, "crash_store"), table=_fresh_table("backfill")).ensure()
    # Newest published version per crash: latest fetch, then response id, then position.
    store.insert_records(fd.messages(_responses(spark, tables_dir)), load_id=0, loaded_at="fetched_at",
                         newest_by=["fetched_at", "response_id", "position"])
    return store.current()


def store_changes(spark: SparkSession, tables_dir: str, upsert: Upsert | None = None, since: str | None = None) -> DataFrame:
    """Send each day's new and changed crashes to a keyed store and return them.

    ``upsert`` is ``to_store`` or ``to_files`` of ``sources.keyed``; without it
    the rows go to files in a new folder under the shared one. The changes are saved before
    the first one is sent, partitioned by day.
    """
    work = scratch_path(spark, "store_changes")
    chg.store_changes(_messages(spark, tables_dir)).hint("rebalance", "load_date").write.partitionBy("load_date").parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes").select("load_date", "change", *STORE_COLUMNS)
    send_changes(changes, upsert or to_files(f"{work}/target"), since)
    return changes


# ---- streams ----

def ingest_congestion(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed congestion responses into a table of speed readings and return its rows."""
    spark = stream_session(spark)
    work = work_dir or scratch_path(spark, "ingest_congestion")
    responses = stream_files(spark, table_path(tables_dir, "congestion_responses"), _responses(spark, tables_dir, "congestion_responses").schema)
    start_congestion_ingest(responses, f"{work}/readings", f"{work}/checkpoint").awaitTermination()
    return read_congestion_readings(spark, f"{work}/readings")


def _fresh_table(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def ingest_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed messages into a new crash store (checkpointed) and return its current rows."""
    return _ingested_store(spark, tables_dir, "ingest", work_dir).current()


def feed_to_store(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole live path: responses -> keyed messages on the topic -> ingest stream -> crash store."""
    spark = stream_session(spark)
    work = work_dir or scratch_path(spark, "feed_to_store")
    responses = stream_files(spark, table_path(tables_dir, "feed_responses"), _responses(spark, tables_dir).schema)
    poll = start_poll(responses, to_folder(f"{work}/topic"), f"{work}/poll_checkpoint", {"availableNow": True})
    poll.awaitTermination()
    store = CrashStore(spark, f"{work}/store", table=_fresh_table("crashes"))
    ingest = start_ingest(read_message_stream(spark, f"{work}/topic"), store, f"{work}/quarantine",
                          f"{work}/ingest_checkpoint")
    ingest.awaitTermination()
    return store.current()


def _ingested_store(spark: SparkSession, tables_dir: str, name: str, work_dir: str | None = None) -> CrashStore:
    """Stream the landed messages into a new crash store and return it once they are all stored."""
    spark = stream_session(spark)
    work = work_dir or scratch_path(spark, name)
    store = CrashStore(spark, f"{work}/store", table=_fresh_table("crashes"))
    start_ingest(read_message_stream(spark, table_path(tables_dir, "feed_messages")), store,
                 f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    return store


def live_crash_features(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Features of every current crash: a view over the stream-maintained store, so a newer version rewrites the row."""
    return live_features(_ingested_store(spark, tables_dir, "live_crash_features", work_dir).current())


def stream_crashes_by_hour(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current crashes per crash hour, kept up to date incrementally as messages stream in."""
    spark = stream_session(spark)
    work = work_dir or scratch_path(spark, "stream_crashes_by_hour")
    start_hourly_counts(read_message_stream(spark, table_path(tables_dir, "feed_messages")),
                        f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return latest_counts(spark, f"{work}/counts")


def live_recent_crashes(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return recent_live_crashes(current_crashes(spark, tables_dir), as_of)


def distinct_crashes_per_day(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the messages through the daily distinct-crash monitor and return its final rows."""
    spark = stream_session(spark)
    work = work_dir or scratch_path(spark, "distinct_crashes_per_day")
    start_daily_monitor(read_message_stream(spark, table_path(tables_dir, "feed_messages")), f"{work}/daily",
                        f"{work}/checkpoint").awaitTermination()
    return daily_distinct_crashes(spark, f"{work}/daily")


def live_incident_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the messages through the incident alert rules and return the alerts raised."""
    spark = stream_session(spark)
    work = work_dir or scratch_path(spark, "live_incident_alerts")
    start_alerts(read_message_stream(spark, table_path(tables_dir, "feed_messages")), f"{work}/alerts",
                 f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/alerts").drop("stream", "batch")


def score_live_crashes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Score every current crash from the live stream with the injury model trained on the history."""
    trained = train(spark, tables_dir)

    current = _ingested_store(spark, tables_dir, "score_live_crashes", work_dir).current()
    feats = live_features(current).where(F.col("posted_speed_limit_int").isNotNull())
    return feats.select("crash_record_id", trained.model.probability().alias("probability")).withColumn(
        "prediction", (F.col("probability") > F.lit(0.5)).cast("int"))
