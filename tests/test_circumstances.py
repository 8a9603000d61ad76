"""Combinations of circumstances on a few made-up rows."""

import pytest

from roadlens.operators.circumstances import CIRCUMSTANCES, risk_patterns

SCHEMA = ", ".join(f"{c} string" for c in (*CIRCUMSTANCES, "injuries_total"))


def rows_of(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in (*CIRCUMSTANCES, "injuries_total")) for r in rows], SCHEMA)


def test_frequent_combinations(spark):
    wet = {"weather_condition": "RAIN", "roadway_surface_cond": "WET", "alignment": "", "injuries_total": "1"}
    history = rows_of(spark, wet, wet, wet | {"alignment": None, "injuries_total": " 0.5"}, {"weather_condition": "CLEAR", "road_defect": "RAIN"})
    got = {tuple(r.circumstances): tuple(r)[1:] for r in risk_patterns(history, one_in=2).collect()}
    rain, wet, plain = "weather_condition=RAIN", "roadway_surface_cond=WET", "alignment="
    assert got == {(rain, wet): (3, 2, pytest.approx(2 / 3), pytest.approx(4 / 3)), (rain, plain): (2, 2, 1.0, 2.0),
                   (plain, wet): (2, 2, 1.0, 2.0), (rain, plain, wet): (2, 2, 1.0, 2.0)}


def test_no_injuries_and_no_rows(spark):
    calm = rows_of(spark, {"weather_condition": "CLEAR", "road_defect": "NONE"})
    assert [(r.injury_rate, r.lift) for r in risk_patterns(calm).collect()] == [(0.0, None)]
    assert risk_patterns(calm.limit(0)).count() == 0
