"""Crashes near crashes and readings, on small made-up rows against comparing every pair."""

import datetime
import math
import random

import pytest

from roadlens.operators import exposure, proximity

HISTORY = "crash_record_id string, crash_date string, latitude string, longitude string, street_name string, street_no string"
T0 = datetime.datetime(2024, 3, 9, 23, 0)


def miles(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 3958.8 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("crowded", [3, 2000])
@pytest.mark.parametrize("centre", [(41.8, -87.6), (0.0, 180.0), (89.99, 0.0)])
def test_secondary_crashes_against_all_pairs(spark, crowded, centre):
    rnd = random.Random(5)
    made = [(f"c{k % 70}", T0 + datetime.timedelta(minutes=rnd.choice([0, 30, rnd.randint(0, 700)])),
             (centre[0] + rnd.choice([0, rnd.uniform(-0.04, 0.04)]), centre[1] + rnd.choice([0, rnd.uniform(-0.04, 0.04)]))) for k in range(90)]
    rows = [(i, t.strftime("%m/%d/%Y %I:%M:%S %p"), repr(la), repr(lo), "X", "1") for i, t, (la, lo) in made]
    rows += rows[:5] + [("bad", "junk", "41.8", "-87.6", "X", "1"), ("far", rows[0][1], None, "-87.6", "X", "1"), ("nan", rows[0][1], "NaN", "1", "X", "1")]
    expected = []
    for i, t, place in made:
        before = {}
        for j, u, other in made:
            after = (t - u).total_seconds()
            if i != j and 0 < after <= 7200 and miles(place, other) <= 1:
                before[j] = min(before.get(j, 9999), int(after))
        if before:
            after, last = min((s, j) for j, s in before.items())
            expected.append((i, t, len(before), last, after))
    got = proximity.secondary_crashes(spark.createDataFrame(rows, HISTORY), crowded=crowded)
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)


def test_crashes_are_shuffled_once_and_pairs_never(spark):
    rows = [(f"c{k:03}", (T0 + datetime.timedelta(seconds=k)).strftime("%m/%d/%Y %I:%M:%S %p"), "41.8", "-87.6", "X", "1") for k in range(300)]
    got = proximity.secondary_crashes(spark.createDataFrame(rows, HISTORY), crowded=50)
    assert got._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.crash_record_id, r.earlier_crashes, r.previous_crash_id, r.seconds_after) for r in got.collect()) == [
        (f"c{k:03}", k, f"c{k - 1:03}", 1) for k in range(1, 300)]


def test_speed_impact_against_all_pairs(spark):
    rnd = random.Random(6)
    moment = lambda: T0 + datetime.timedelta(minutes=rnd.choice([0, 60, 120, rnd.randint(0, 600)]), microseconds=rnd.choice([0, 0, 1]))
    crashes = [(f"c{k}", rnd.choice(["A", "B", "C", "elsewhere"]), moment().replace(microsecond=0)) for k in range(60)]
    readings = [(k, rnd.randint(1, 4), moment(), rnd.choice([None, -1, 0, 10, 20, 35])) for k in range(300)]
    segments = {1: "A", 2: "A", 3: "B", 4: "D"}
    current = spark.createDataFrame([(i, s, t.isoformat() + ".000") for i, s, t in crashes] + [("x", "A", "junk"), ("y", None, None)], "crash_record_id string, street_name string, crash_date string")
    got = proximity.crash_speed_impact(current, spark.createDataFrame(readings + readings[:20], "reading_id long, segment_id long, observed_at timestamp_ntz, speed int"),
                                       spark.createDataFrame(list(segments.items()), "segment_id long, street string"))
    expected, hour = {}, datetime.timedelta(hours=1)
    for street in "AB":
        times = [t for _, s, t in crashes if s == street]
        own = [(t, v) for _, s, t, v in readings if segments[s] == street and (v or 0) > 0]
        before = [v for t in times for u, v in own if t - hour < u <= t]
        after = [v for t in times for u, v in own if t < u <= t + hour]
        expected[street] = (len(times), len(before), pytest.approx(sum(before) / len(before)), len(after), pytest.approx(sum(after) / len(after)))
    rows = {r.street: tuple(r)[1:] for r in got.collect()}
    assert rows == expected


def test_a_crash_without_readings_has_no_speed(spark):
    current = spark.createDataFrame([("a", "A", "2024-03-09T23:00:00.000")], "crash_record_id string, street_name string, crash_date string")
    readings = spark.createDataFrame([], "reading_id long, segment_id long, observed_at timestamp_ntz, speed int")
    got = proximity.crash_speed_impact(current, readings, spark.createDataFrame([(1, "A")], "segment_id long, street string"))
    assert [tuple(r) for r in got.collect()] == [("A", 1, 0, None, 0, None)]


def test_house_numbers_belong_to_their_segment(spark):
    crash = lambda i, name, no, day="01/01/2024": (i, f"{day} 12:00:00 AM", None, None, name, no)
    history = spark.createDataFrame([crash("a", "MAIN ST", "1"), crash("a", "MAIN ST", "1"), crash("b", "  main   st ", " 250 "), crash("c", "MAIN ST", "251"), crash("d", "MAIN ST", "x"),
                                     crash("e", "MAIN ST", "100", "12/31/2023"), crash("f", "MAIN ST", "100", "01/03/2024"), crash("g", None, "100"), crash("h", "Élan", "300")], HISTORY)
    segments = spark.createDataFrame([(1, "MAIN ST", 0.5), (2, "MAIN ST", 2.0), (3, "ÉLAN", 1.0), (4, "ELAN", 1.0)], "segment_id long, street string, length_mi double")
    addresses = spark.createDataFrame([(1, 1, 250), (2, 251, 12999), (3, 1, 999), (4, 1, 999)], "segment_id long, first_no int, last_no int")
    day = datetime.date(2024, 1, 1)
    counts = spark.createDataFrame([(1, 1, day, 1000), (1, 1, day, 1000), (2, 1, day, 0), (3, 1, day, -1), (4, 1, datetime.date(2024, 1, 3), 9), (5, 2, day, None), (6, 3, day, 0)],
                                   "count_id long, segment_id long, count_date date, vehicles long")
    got = exposure.segment_crash_exposure(history, segments, addresses, counts, day, datetime.date(2024, 1, 3))
    assert sorted(map(tuple, got.collect())) == [(1, "MAIN ST", 2, 500.0, pytest.approx(0.0005), pytest.approx(4000.0)), (2, "MAIN ST", 1, None, None, None),
                                                 (3, "ÉLAN", 1, 0.0, 0.0, None), (4, "ELAN", 0, None, None, None)]
