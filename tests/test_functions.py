"""Edge cases of the column functions and row-level operators, on small hand-made rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from roadlens.functions import encoding as enc
from roadlens.functions.binary import decode_counter, encode_counter, strip_prefix
from roadlens.functions.display import count_shown, speed_shown
from roadlens.functions.parsing import crash_uuid, format_report_time, parse_history_time, read_int
from roadlens.operators import cleaning, profiles
from roadlens.schemas import CLEANED_COLUMNS, HISTORY_COLUMNS


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_crash_time_round_trip(spark):
    df = one_col(spark, ["01/02/2024 12:05:00 AM", "01/02/2024 12:05:00 PM", "03/10/2024 02:30:00 AM",
                         "junk", "02/30/2024 01:00:00 AM", "1/2/2024 1:05:00 PM", "", None,
                         "2019-01-02 13:05:00"])
    got = [r[0] for r in df.select(format_report_time(parse_history_time("v"))).collect()]
    # The daylight-saving gap time survives: times are wall clock with no zone.
    assert got == ["01/02/2024 00:05:00", "01/02/2024 12:05:00", "03/10/2024 02:30:00",
                   None, None, None, None, None, None]


def test_three_way_codes(spark):
    df = one_col(spark, ["FUNCTIONING PROPERLY", "UNKNOWN", "OTHER", None, "functioning properly"])
    assert [r[0] for r in df.select(enc.code("device_faulty", F.col("v"))).collect()] == [1, 0, -1, -1, -1]
    df = one_col(spark, ["NO DEFECTS", "UNKNOWN", "OTHER", None])
    assert [r[0] for r in df.select(enc.code("road_defect_int", F.col("v"))).collect()] == [-1, 0, 1, 1]


def test_injury_label(spark):
    df = one_col(spark, ["2", "1.0", "0.5", "0", "x", None, "2 ", " 3", "", "-1"])
    assert [r[0] for r in df.select(enc.injury_label("v")).collect()] == [1, 1, 0, 0, 0, 0, 1, 1, 0, 0]


def test_flags_are_exact_matches(spark):
    df = one_col(spark, ["dry", "UNKNOWN", None, "DRY", " DRY"])
    assert [r[0] for r in df.select(enc.flag("roadway_dry", F.col("v"))).collect()] == [0, 0, 0, 1, 0]
    df = one_col(spark, ["CLEAR", "UNKNOWN", "RAIN", None])
    assert [r[0] for r in df.select(enc.flag("weather_clear", F.col("v"))).collect()] == [1, 1, 0, 0]


def test_lighting_flags_for_lighted_darkness(spark):
    df = one_col(spark, ["DARKNESS, LIGHTED ROAD"])
    feats = enc.condition_features({"lighting_condition": F.col("v")})
    row = df.select(*[feats[n] for n in ["daylight", "dusk", "dawn", "dark_with_light", "dark_no_light"]]).first()
    assert tuple(row) == (0, 0, 0, 1, 0)


def test_speed_bucket(spark):
    df = one_col(spark, ["35", "35.5", "-5", "x", None, "", "99", "0"])
    assert [r[0] for r in df.select(enc.speed_bucket("v")).collect()] == [3, 3, -1, None, None, None, 9, 0]


def test_read_int_is_strict(spark):
    df = one_col(spark, ["7", " 7 ", "7.0", "x", "", None, "24"])
    assert [r[0] for r in df.select(read_int("v")).collect()] == [7, 7, None, None, None, None, 24]


def test_decode_counter(spark):
    vals = [bytes.fromhex(h) for h in ["0000001E", "FFFFFFFF", "FFFFFFFF01", "001E", "80000000"]] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v binary")
    assert [r[0] for r in df.select(decode_counter("v")).collect()] == [30, -1, -1, None, -2147483648, None]


def test_encode_counter_round_trip(spark):
    df = one_col(spark, [0, 30, -1, 2147483647, -2147483648, None], "v int")
    got = df.select(encode_counter("v").alias("b")).select(decode_counter("b")).collect()
    assert [r[0] for r in got] == [0, 30, -1, 2147483647, -2147483648, None]


def test_display_placeholders(spark):
    df = one_col(spark, [0, None, 25, -1], "v int")
    assert [r[0] for r in df.select(speed_shown("v")).collect()] == ["-", "-", "25", "-1"]
    df = one_col(spark, [None, 0, 12], "v bigint")
    assert [r[0] for r in df.select(count_shown("v")).collect()] == ["-", "0", "12"]


def test_strip_prefix_does_not_check_the_prefix(spark):
    df = spark.createDataFrame([("STREET 10123", "STREET 1"), ("ABC", "XY")], "k string, p string")
    assert [r[0] for r in df.select(strip_prefix("k", "p")).collect()] == ["0123", "C"]


def test_crash_uuid_layout(spark):
    df = one_col(spark, ["abc"])
    assert df.select(crash_uuid("v")).first()[0] == "90015098-3cd2-4fb0-d696-3f7d28e17f72"


def history_rows(spark, rows):
    """Raw history rows (made up for the test) with every used column as text."""
    base = {c: None for c in HISTORY_COLUMNS}
    data = [tuple({**base, **r}[c] for c in HISTORY_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in HISTORY_COLUMNS))


def test_clean_keeps_every_row_and_column_order(spark):
    df = history_rows(spark, [{"crash_record_id": "a", "posted_speed_limit": "x"},
                              {"crash_record_id": "a", "posted_speed_limit": "x"}])
    out = cleaning.clean(df)
    assert out.columns == CLEANED_COLUMNS
    assert out.count() == 2
    row = out.first()
    assert row["device_faulty"] == -1 and row["road_defect_int"] == 1 and row["posted_speed_limit_int"] is None


def test_missing_history_column_is_an_error(spark):
    df = history_rows(spark, [{"crash_record_id": "a"}]).drop("road_defect")
    try:
        cleaning.clean(df)
    except ValueError as e:
        assert "road_defect" in str(e)
    else:
        raise AssertionError("expected an error for a missing column")


def test_model_input_leaves_out_null_speed_and_counts_it(spark):
    df = history_rows(spark, [{"crash_record_id": "a", "posted_speed_limit": "30"},
                              {"crash_record_id": "b", "posted_speed_limit": None},
                              {"crash_record_id": "c", "posted_speed_limit": "fast"}])
    cleaned = cleaning.clean(df)
    assert [r[0] for r in cleaning.model_input(cleaned).select("crash_record_id").collect()] == ["a"]
    assert cleaning.count_excluded(cleaned).first()[0] == 2


def test_hours_order_numerically_with_null_last(spark):
    df = history_rows(spark, [{"crash_hour": h} for h in ["10", "2", "0", "x", "10"]])
    got = [tuple(r) for r in profiles.counts_by_calendar_field(df, "crash_hour").collect()]
    assert got == [(0, 1, 0), (2, 1, 0), (10, 2, 0), (None, 1, 0)]


def test_top_places_tie_break_and_rank(spark):
    rows = [{"crash_record_id": str(i), "injuries_total": inj} for i, inj in enumerate(["1", "1", "0", "1"])]
    df = history_rows(spark, rows).withColumn("street_name", F.expr(
        "CASE WHEN crash_record_id IN ('0', '1') THEN 'B ST' WHEN crash_record_id = '2' THEN 'A ST' ELSE 'C ST' END"))
    got = [tuple(r) for r in profiles.top_injury_places(df, "street_name", "street", 2).collect()]
    assert got == [(1, "B ST", 2, 2), (2, "C ST", 1, 1)]


@pytest.mark.parametrize("text,bucket,injury", [("30", 3, 1), ("3e1", 3, 1), (" 35.5 ", 3, 1), ("NaN", None, 0), ("30d", None, 0),
                                                ("Infinity", None, 0), ("0x1F", None, 0), ("1e400", None, 0)])
def test_only_plain_numbers_are_read(spark, text, bucket, injury):
    row = spark.createDataFrame([(text,)], "t string").select(enc.speed_bucket("t").alias("b"), enc.injury_label("t").alias("i")).first()
    assert tuple(row) == (bucket, injury)
