"""Jobs without a SQL statement, checked against brute-force Python over the same tables."""

import json

import numpy as np
import pandas as pd
import pytest

from roadlens.operators import messages as msg
from roadlens.plans import feed as feed_jobs
from roadlens.plans import history as hist
from roadlens.plans import model as model_jobs
from roadlens.plans import streets as st
from roadlens.schemas import FEATURES

from .conftest import tables


def accepted_messages(spark, d):
    """Accepted messages decoded in plain Python: position, load time and the parsed object."""
    rows = spark.read.parquet(f"{d}/feed_messages.parquet").toPandas().drop_duplicates(["msg_partition", "msg_offset"])
    out = []
    for r in rows.itertuples():
        if r.msg_value is None:
            continue
        try:
            obj = json.loads(bytes(r.msg_value).decode("utf-8", errors="replace"))
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("crash_record_id"), str) and obj["crash_record_id"]:
            out.append((r.msg_partition, r.msg_offset, r.loaded_at, obj))
    return out


def test_incident_alerts_match_brute_force(spark):
    d = tables("sf0.01")
    first = {}
    for part, off, loaded, obj in sorted(accepted_messages(spark, d), key=lambda x: (x[2], x[0], x[1])):
        reasons = [name for name, field, values in [("pedestrian", "first_crash_type", {"PEDESTRIAN"}),
                                                    ("cyclist", "first_crash_type", {"PEDALCYCLIST"}),
                                                    ("injury_or_tow", "crash_type", {"INJURY AND / OR TOW DUE TO CRASH"})]
                   if obj.get(field) in values]
        if reasons and obj["crash_record_id"] not in first:
            first[obj["crash_record_id"]] = (loaded, reasons)
    got = {r.crash_record_id: (r.alerted_at, list(r.reasons)) for r in feed_jobs.live_incident_alerts(spark, d).collect()}
    assert got.keys() == first.keys()
    assert all(got[k][1] == first[k][1] for k in first)


def test_live_scores_match_brute_force(spark):
    d = tables("sf0.01")
    trained = model_jobs.train(spark, d)
    beta = np.array(trained.model.coefficients)
    current = msg.current_crashes(spark.read.parquet(f"{d}/feed_messages.parquet")).toPandas()

    def feats(r):
        limit = pd.to_numeric(r.posted_speed_limit, errors="coerce") if r.posted_speed_limit is not None else np.nan
        if pd.isna(limit):
            return None
        light = r.lighting_condition
        surf = r.roadway_surface_cond
        return [-1, {"NO DEFECTS": -1, "UNKNOWN": 0}.get(r.road_defect, 1),
                int(surf == "DRY"), int(surf == "WET"), int(surf == "ICE"), int(surf == "SNOW OR SLUSH"),
                int(light == "DAYLIGHT"), int(light == "DUSK"), int(light == "DAWN"),
                int(light == "DARKNESS, LIGHTED ROAD"), int(light == "DARKNESS"),
                int(r.weather_condition in ("CLEAR", "UNKNOWN")), int(np.floor(limit / 10))]

    expected = {}
    for r in current.itertuples():
        x = feats(r)
        if x is not None:
            expected[r.crash_record_id] = 1 / (1 + np.exp(-(trained.model.intercept + np.dot(beta, x))))
    got = {r.crash_record_id: r.probability for r in feed_jobs.score_live_crashes(spark, d).collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in expected) < 1e-9


def test_injury_scores_follow_the_coefficients(spark):
    d = tables("sf0.01")
    trained = model_jobs.train(spark, d)
    scores = model_jobs.injury_scores(spark, d).toPandas()
    rows = trained.model_rows.where("NOT is_train").toPandas()
    assert len(scores) == len(rows)
    x = rows[FEATURES].to_numpy(float)
    margin = trained.model.intercept + x @ np.array(trained.model.coefficients)
    assert np.allclose(np.sort(scores.margin.to_numpy()), np.sort(margin), atol=1e-9)
    assert ((scores.probability > 0.5).astype(int) == scores.prediction).all()


def test_street_report_page_holds_the_three_reports(spark):
    d = tables("sf0.01")
    street = st.DEFAULT_STREET
    page = st.street_report_page(spark, d, street).toPandas()
    segs = st.street_segment_report(spark, d, street).count()
    assert (page.section == "segment_speeds").sum() == segs
    expected_crashes = hist.recent_crashes(spark, d).where(f"street = '{street}'").count()
    assert (page.section == "recent_crashes").sum() == expected_crashes
    assert (page.section == "camera_totals").sum() <= 1
    assert (page.street == street).all()


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_holdout_auc_matches_rank_formula(spark, sf):
    d = tables(sf)
    scores = model_jobs.injury_scores(spark, d).toPandas()
    ranks = scores.probability.rank(method="average")
    pos = scores.label == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    got = model_jobs.holdout_auc(spark, d).first()
    assert got.test_rows == len(scores)
    assert got.test_auc == pytest.approx(auc, abs=1e-9)
