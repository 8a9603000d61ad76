"""Crash stream messages: decode, set bad messages aside, and reduce deliveries to the newest version.

A message is identified by its position (partition, offset); a re-landed
copy of a position counts once. It is accepted when its bytes, read as UTF-8
(invalid bytes replaced), form a JSON object whose ``crash_record_id`` is a
non-empty string. Every other message is rejected with exactly one reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.binary import utf8_text
from roadlens.functions.parsing import crash_uuid, is_blank, parse_feed_time
from roadlens.operators.columns import with_computed
from roadlens.schemas import MESSAGE_FIELDS, STORE_COLUMNS

POSITION = ["msg_partition", "msg_offset"]

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["null_value", "empty", "malformed", "missing_id"]


# Parse schema: the corrupt-record column catches text that is not one JSON
# object (unparsable, arrays, scalars, null); the id stays a VARIANT so its
# JSON type can be checked; the other 21 fields read as text (numbers by
# their text, nested values as JSON text).
_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(
    [T.StructField(_CORRUPT, T.StringType()), T.StructField("crash_record_id", T.VariantType())]
    + [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS[1:]])


def decode(messages: DataFrame) -> DataFrame:
    """Parse every message once and attach its reject ``reason`` (NULL when accepted) and 22 fields.

    One JSON pass per message: values are text (a JSON string as is, a
    number by its text), an absent key or JSON null gives NULL, and unknown
    keys are ignored.
    """
    text = utf8_text("msg_value")
    parse = F.from_json("_text", _PARSE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    # Parsed once per message even though the accepted/rejected filters
    # downstream use the result several times.
    parsed = with_computed(messages.select(*POSITION, "loaded_at", "msg_value", text.alias("_text")), _j=parse)
    # A parser stops at the end of the first value; the text is one value only if an element after it is the second.
    one_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), "_text", F.lit(",0]"))) == 2, F.lit(False))
    raw_id = F.col("_j.crash_record_id")
    id_text = F.try_variant_get(raw_id, "$", "string")
    id_is_string = F.coalesce(F.schema_of_variant(raw_id) == F.lit("STRING"), F.lit(False))
    reason = (F.when(F.col("msg_value").isNull(), F.lit("null_value"))
              .when(is_blank("_text"), F.lit("empty"))
              .when(F.col("_j").isNull() | F.col(f"_j.{_CORRUPT}").isNotNull() | ~one_value, F.lit("malformed"))
              .when(~id_is_string | (F.length(id_text) == 0), F.lit("missing_id")))
    return parsed.select(*POSITION, "loaded_at", reason.alias("reason"), id_text.alias("crash_record_id"),
                         *[F.col(f"_j.{f}").alias(f) for f in MESSAGE_FIELDS[1:]])


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(*POSITION, "loaded_at", "reason")


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): re-landed copies of a position collapse.

    Copies of a position are equal in every column, so a plain ``distinct``
    (a hash aggregate on the row) removes them exactly. On raw messages the
    row is three small columns and one binary value, cheaper to hash than
    the 22 decoded fields.
    """
    return messages.distinct()


def with_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id", crash_uuid("crash_record_id"))


def store_rows(df: DataFrame) -> DataFrame:
    """The 23 store columns: the UUID-shaped key, then the 22 message fields."""
    return with_id(df).select(*STORE_COLUMNS)


def _row(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def newest_per_partition(records: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """The newest delivery of each crash on each topic partition, by offset."""
    carried = _row(list(dict.fromkeys((payload or MESSAGE_FIELDS) + ["loaded_at", *POSITION])))
    return (records.groupBy("crash_record_id", "msg_partition")
            .agg(F.max_by(carried, F.col("msg_offset")).alias("r")).select("r.*"))


def newest_per_crash(records: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """The newest delivery of each crash.

    Within one partition the greater offset is newer; across partitions the
    later ``loaded_at`` wins, then the greater partition. Both steps are
    two-phase ``max_by`` aggregates: repeated deliveries of a crash collapse
    inside each task before any shuffle, so a crash delivered millions of
    times never lands whole in one task. Copies of a position give the same
    answer, so no de-duplication pass is needed.
    """
    per_partition = newest_per_partition(records, payload)
    return (per_partition.groupBy("crash_record_id")
            .agg(F.max_by(_row(per_partition.columns), F.struct("loaded_at", "msg_partition")).alias("r"))
            .select("r.*"))


def current_crashes(messages: DataFrame) -> DataFrame:
    """The crash store as of now: one row per accepted crash id, from its newest message."""
    return store_rows(newest_per_crash(accepted(decode(messages))))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every accepted message (copies of a position once) as a 23-column record with position and load time."""
    rows = accepted(decode(distinct_positions(messages)))
    return with_id(rows).select(*POSITION, "loaded_at", *STORE_COLUMNS)


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a record, with the reason; copies of a position once."""
    return distinct_positions(rejected(decode(messages)))


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejects per load day and reason, with their share of all messages loaded that day."""
    positions = distinct_positions(decode(messages).select(*POSITION, "loaded_at", "reason"))
    per_kind = (positions.groupBy(F.to_date("loaded_at").alias("load_date"),
                                  F.coalesce("reason", F.lit("")).alias("reason"))
                .agg(F.count(F.lit(1)).alias("n")))
    day = Window.partitionBy("load_date")
    return (per_kind.withColumn("total", F.sum("n").over(day))
            .where(F.col("reason") != "")
            .select("load_date", "reason", F.col("n").alias("rejects"), (F.col("n") / F.col("total")).alias("share")))


def message_lateness(messages: DataFrame) -> DataFrame:
    """Crashes per whole day between the crash time and its first accepted delivery."""
    acc = accepted(decode(messages))
    first = (acc.groupBy("crash_record_id")
             .agg(F.min_by(F.struct("loaded_at", "crash_date"), F.struct("loaded_at", "msg_offset")).alias("f"))
             .select("f.loaded_at", "f.crash_date"))
    micros = F.timestamp_diff("MICROSECOND", parse_feed_time("crash_date"), F.col("loaded_at"))
    days = F.floor(micros / F.lit(86400000000.0)).cast("int")
    return first.groupBy(days.alias("lateness_days")).agg(F.count(F.lit(1)).alias("crashes"))


def redelivery_profile(messages: DataFrame) -> DataFrame:
    """Crashes per delivery count, and how many of them changed between deliveries.

    A crash changed when its deliveries do not all carry the same 22 values;
    comparing the smallest and largest value row (NULL equal to NULL) tells
    that in a two-phase aggregate.
    """
    acc = accepted(decode(distinct_positions(messages)))
    row = _row(MESSAGE_FIELDS)
    per_crash = acc.groupBy("crash_record_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min(row).alias("lo"), F.max(row).alias("hi"))
    return per_crash.groupBy("deliveries").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count_if(~F.col("lo").eqNullSafe(F.col("hi"))).alias("changed_crashes"))
