"""Message decoding, quarantine, the keyed store and the streams, on small made-up messages and the landed tables."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from roadlens.operators import messages as msg
from roadlens.plans import feed as feed_jobs
from roadlens.schemas import MESSAGE_FIELDS, MESSAGE_TABLE_SCHEMA

from .conftest import tables

T0 = datetime.datetime(2024, 10, 1)


def messages_df(spark, values, partition=0, start=0):
    """Landed topic rows (made up for the test) holding the given message bytes in offset order."""
    rows = [(start + i, partition, T0 + datetime.timedelta(minutes=start + i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_TABLE_SCHEMA)


def record(cid, **fields):
    import json
    body = {f: None for f in MESSAGE_FIELDS}
    body.update(crash_record_id=cid, **fields)
    return json.dumps(body).encode()


def test_reject_reasons(spark):
    values = [b"{bad", b"", b"   ", None, b"{}", b"[]", b"null", b'{"crash_record_id": 12}',
              b'{"crash_record_id": ""}', b"\xff\xfe", record("a")]
    got = {r.msg_offset: r.reason for r in msg.message_rejects(messages_df(spark, values)).collect()}
    assert got == {0: "malformed", 1: "empty", 2: "empty", 3: "null_value", 4: "missing_id", 5: "malformed",
                   6: "malformed", 7: "missing_id", 8: "missing_id", 9: "malformed"}


def test_numbers_read_as_text_and_unknown_keys_ignored(spark):
    values = [b'{"crash_record_id": "a", "posted_speed_limit": 30, "extra": "x"}']
    row = msg.decode_messages(messages_df(spark, values)).first()
    assert row.posted_speed_limit == "30" and row.latitude is None
    assert row.id == "0cc175b9-c0f1-b6a8-31c3-99e269772661"


def test_newest_delivery_wins(spark):
    first = messages_df(spark, [record("a", damage="LOW"), record("b", damage="X")])
    later = messages_df(spark, [record("a", damage="HIGH")], start=5)
    other_partition = messages_df(spark, [record("b", damage="Y")], partition=1, start=0)
    cur = {r.crash_record_id: r.damage for r in
           msg.current_crashes(first.unionByName(later).unionByName(other_partition)).collect()}
    # 'b' on partition 1 was loaded at T0, before partition 0's copy (T0 + 1 minute).
    assert cur == {"a": "HIGH", "b": "X"}


def test_ingest_stream_equals_batch_current_rows(spark):
    d = tables("sf0.01")
    streamed = feed_jobs.ingest_stream(spark, d)
    batch = feed_jobs.current_crashes(spark, d)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_feed_to_store_equals_backfill(spark):
    d = tables("sf0.01")
    a = feed_jobs.feed_to_store(spark, d)
    b = feed_jobs.backfill_store(spark, d)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_backfill_twice_leaves_the_same_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "store")
    once = feed_jobs.backfill_store(spark, tables("sf0.01"), path).collect()
    twice = feed_jobs.backfill_store(spark, tables("sf0.01"), path).collect()
    assert sorted(once) == sorted(twice)


def test_poll_message_parses_back_to_its_fields(spark):
    msgs = feed_jobs.poll_feed(spark, tables("sf0.01"))
    parsed = msgs.select(*MESSAGE_FIELDS, F.from_json("message", ", ".join(f"{f} string" for f in MESSAGE_FIELDS))
                         .alias("p"))
    mismatch = parsed.where(~F.struct(*MESSAGE_FIELDS).eqNullSafe(F.col("p")))
    assert mismatch.count() == 0
    assert msgs.where(F.col("message").contains('":null')).count() > 0


def test_distinct_crashes_per_day_is_close_and_exact_on_messages(spark):
    d = tables("sf0.1")
    got = {r.load_date: (r.messages, r.approx_crashes) for r in feed_jobs.distinct_crashes_per_day(spark, d).collect()}
    acc = msg.accepted(msg.decode(msg.distinct_positions(spark.read.parquet(f"{d}/feed_messages.parquet"))))
    exact = {r.load_date: (r.messages, r.crashes) for r in acc.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("crash_record_id").alias("crashes")).collect()}
    assert got.keys() == exact.keys()
    for day, (n, crashes) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - crashes) <= 0.05 * crashes, day


def test_stream_crashes_by_hour_counts_each_crash_once(spark):
    d = tables("sf0.01")
    counts = feed_jobs.stream_crashes_by_hour(spark, d)
    assert counts.agg(F.sum("crashes")).first()[0] == feed_jobs.current_crashes(spark, d).count()


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_live_features_and_scores_cover_current_crashes(spark, sf):
    d = tables(sf)
    feats = feed_jobs.live_crash_features(spark, d)
    assert feats.where("device_faulty <> -1").count() == 0
    scores = feed_jobs.score_live_crashes(spark, d)
    assert scores.count() == feats.where("posted_speed_limit_int IS NOT NULL").count()
    assert scores.where("probability <= 0 OR probability >= 1").count() == 0


def test_many_pages_share_tasks(spark, tmp_path):
    """Made-up pages; tasks are given their own URLs only."""
    import json
    import pickle
    from roadlens.sources.http import HttpFeedSource, fetch_responses
    pages = [tmp_path / f"{k}.json" for k in range(300)]
    for k, page in enumerate(pages):
        page.write_text(f"[{k}]")
    urls = [p.as_uri() for p in pages]
    fetched = fetch_responses(spark, urls, first_response_id=7)
    assert fetched.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert sorted((r.response_id, r.url, r.body) for r in fetched.collect()) == [(7 + k, url, f"[{k}]") for k, url in enumerate(urls)]
    for reader in (HttpFeedSource({"urls": json.dumps(urls)}).reader(None), HttpFeedSource({"urls": json.dumps(urls)}).streamReader(None)):
        assert len(pickle.dumps(reader.__getstate__())) < 1000


def test_only_one_json_value_is_a_message(spark):
    # Made-up messages: trailing text, two objects and single quotes are not one JSON object.
    good, bad = ['{"crash_record_id":"a"}', ' {"crash_record_id":"a"}\n'], ['{"crash_record_id":"a"} junk', '{"crash_record_id":"a"}{}', "{'crash_record_id':'a'}"]
    rows = [(0, k, None, bytearray(t.encode())) for k, t in enumerate(good + bad)]
    messages = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, loaded_at timestamp_ntz, msg_value binary")
    got = {r.msg_offset: r.reason for r in msg.decode(messages).collect()}
    assert got == {0: None, 1: None, 2: "malformed", 3: "malformed", 4: "malformed"}


def test_upper_case_csv_export(spark, tmp_path):
    from roadlens.plans.history import clean_history
    from roadlens.schemas import HISTORY_COLUMNS
    path = tmp_path / "export.csv"
    path.write_text(",".join(c.upper() for c in HISTORY_COLUMNS) + "\n" + ",".join("30" if c == "posted_speed_limit" else "x" for c in HISTORY_COLUMNS) + "\n")
    assert [r.posted_speed_limit_int for r in clean_history(spark, str(path)).collect()] == [3]
