"""Poll the crash feed: fetch its pages on schedule, and turn newly fetched responses into keyed messages on the topic.

Two checkpointed streams share the folder that fetched responses land in, so
a page is saved before anything is published from it. With the default
``processingTime='5 minutes'`` trigger a run that is missed (because the
previous one ran long) is not replayed: the next run simply takes every
response that landed since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.feed import messages as feed_messages
from roadlens.sources.http import RESPONSE_SCHEMA, poll_responses

EVERY_FIVE_MINUTES = {"processingTime": "5 minutes"}


def keyed_messages(responses: DataFrame) -> DataFrame:
    """One message per record, keyed by crash id.

    In a folder of messages every response is a partition of its own, and a
    record's place in it is the offset. The store's order of versions (offset
    within a partition, else load time, then partition) is then that of fetch
    time, response id and position, even if an older response lands later.
    """
    return feed_messages(responses).select(
        F.col("position").cast("bigint").alias("msg_offset"), F.col("response_id").cast("bigint").alias("msg_partition"),
        F.col("fetched_at").alias("loaded_at"), F.encode("message", "UTF-8").alias("msg_value"),
        F.col("crash_record_id").alias("key"))


def start_fetch(spark: SparkSession, urls: list[str], landing: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start fetching every URL once per trigger; the responses land as Parquet files in ``landing``."""
    return (poll_responses(spark, urls).writeStream.format("parquet").option("path", landing)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_FIVE_MINUTES)).start())


def poll_once(spark: SparkSession, urls: list[str], publish: Callable[[DataFrame, int], None], work: str) -> None:
    """Fetch every URL once, then publish all that has landed and is not published yet.

    Progress is kept under ``work``, pages under ``work``/responses. If a run
    stops after it fetched, the next one publishes those pages too.
    """
    start_fetch(spark, urls, f"{work}/responses", f"{work}/fetch", {"availableNow": True}).awaitTermination()
    landed = spark.readStream.schema(RESPONSE_SCHEMA).parquet(f"{work}/responses")
    start_poll(landed, publish, f"{work}/publish", {"availableNow": True}).awaitTermination()


def start_fetch_and_publish(spark: SparkSession, urls: list[str], publish: Callable[[DataFrame, int], None], work: str,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """The standing job: poll now and then every five minutes, publishing as pages land. Goes on where ``poll_once`` or itself stopped."""
    poll_once(spark, urls, publish, work)
    landed = spark.readStream.schema(RESPONSE_SCHEMA).parquet(f"{work}/responses")
    return [start_fetch(spark, urls, f"{work}/responses", f"{work}/fetch", trigger), start_poll(landed, publish, f"{work}/publish", trigger)]


def start_poll(responses: DataFrame, publish: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Start publishing messages for every response that lands; ``publish`` is ``to_folder`` or ``to_kafka`` of ``sources.topic``."""
    return (responses.writeStream.foreachBatch(lambda batch, batch_id: publish(keyed_messages(batch), batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or EVERY_FIVE_MINUTES)).start())
