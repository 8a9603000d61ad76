"""Jobs that set crashes against what their conditions explain, and the history against the live store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.parsing import parse_feed_time, parse_history_time
from roadlens.operators import circumstances, cleaning, model, posts
from roadlens.operators.messages import current_crashes
from roadlens.plans.history import history
from roadlens.schemas import FEATURES, FEED_TO_MESSAGE_RENAMES, MESSAGE_FIELDS
from roadlens.session import ensure_checkpoint_dir
from roadlens.sources.tables import read_table


def street_excess_injuries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per street: injury crashes against those that the conditions of its crashes let expect.

    The injury model is fitted on all modelling rows, without a training split.
    Rows are first counted by street, features and label, so the fit and the sums
    read those counts. An empty history, or one with a single label, is an error.
    """
    raw = history(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    rows = cleaning.model_input(cleaning.clean(raw, keep=["street_name"]), keep=["street_name"])
    counted = model.patterns(rows, extra_keys=["street_name"]).checkpoint()
    fitted = model.fit(counted.groupBy(*FEATURES, "label").agg(F.sum("crashes").alias("crashes")))
    return (counted.groupBy(F.col("street_name").alias("street"))
            .agg(F.sum("crashes").alias("crashes"), F.sum(F.col("crashes") * F.col("label")).alias("injury_crashes"),
                 F.sum(F.col("crashes") * fitted.probability()).alias("expected_injury_crashes"))
            .withColumn("injury_ratio", F.col("injury_crashes") / F.col("expected_injury_crashes")))


def unified_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All history rows, repeated ones included, and the live crashes that the history lacks, under the live names."""
    past = history(spark, tables_dir)
    fields = [f for f in MESSAGE_FIELDS if f not in ("crash_record_id", "crash_date")]
    only_past = ["device_condition", "injuries_total"]
    live = current_crashes(read_table(spark, tables_dir, "feed_messages")).join(past.select("crash_record_id"), "crash_record_id", "left_anti")
    return (past.select(F.lit("history").alias("source"), "crash_record_id", parse_history_time("crash_date").alias("crash_time"),
                        *(F.col(FEED_TO_MESSAGE_RENAMES.get(f, f)).alias(f) for f in fields), *only_past)
            .unionByName(live.select(F.lit("live").alias("source"), "crash_record_id", parse_feed_time("crash_date").alias("crash_time"), *fields,
                                     *(F.lit(None).cast("string").alias(f) for f in only_past))))


def risk_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent combination of two or three circumstances, with its injury rate."""
    return circumstances.risk_patterns(history(spark, tables_dir))


def emergency_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty places for emergency crews, each with the most injury crashes within 1.5 miles that no earlier one reaches."""
    return posts.emergency_posts(history(spark, tables_dir))
