"""Plan shapes that keep the jobs efficient at scale, read from ``explain`` output."""

import contextlib
import io
import re

import pytest

from roadlens.jobs import JOBS
from roadlens.plans import feed as feed_jobs
from roadlens.plans import history as hist
from roadlens.plans import streets as st

from .conftest import tables

# Jobs that start streams (or write tables) when called; their batch plans are covered elsewhere.
STARTS_STREAMS_OR_WRITES = {"ingest_stream", "feed_to_store", "live_crash_features", "stream_crashes_by_hour",
                            "score_live_crashes", "distinct_crashes_per_day", "live_incident_alerts",
                            "backfill_store", "clean_history", "analyse_cleaned", "poll_feed"}


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_profile_reads_only_the_columns_it_uses(spark):
    text = plan_text(hist.crashes_by_hour(spark, tables("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<injuries_total:string,crash_hour:string>"]


def test_report_time_bounds_reach_the_scan(spark):
    text = plan_text(st.segment_speeds(spark, tables("sf0.01")))
    assert "LessThanOrEqual(observed_at,2024-12-20T12:00)" in text
    assert "GreaterThan(observed_at,2024-11-20T12:00)" in text
    text = plan_text(st.camera_totals(spark, tables("sf0.01")))
    assert "GreaterThan(violation_date,2023-11-30)" in text


def test_each_message_is_parsed_once(spark):
    text = plan_text(feed_jobs.current_crashes(spark, tables("sf0.01")), mode="simple")
    physical = text.split("== Physical Plan ==")[-1]
    assert physical.count("from_json(") == 1


@pytest.mark.parametrize("name", sorted(set(JOBS) - STARTS_STREAMS_OR_WRITES))
def test_no_cartesian_products_or_python_udfs(spark, name):
    text = plan_text(JOBS[name](spark, tables("sf0.001")), mode="simple")
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in text, bad


def test_computed_columns_are_not_copied_into_filters(spark):
    from pyspark.sql import functions as F

    from roadlens.functions.parsing import parse_history_time
    from roadlens.operators.columns import with_computed
    df = spark.createDataFrame([("01/02/2024 12:05:00 PM",), ("junk",)], "crash_date string")
    out = with_computed(df, t=parse_history_time("crash_date")).where(F.col("t").isNotNull()).select("t")
    physical = plan_text(out, mode="simple").split("== Physical Plan ==")[-1]
    assert physical.count("try_to_timestamp") == 1
    assert out.count() == 1
