"""Observed against expected injury crashes per street."""

import pytest
from pyspark.sql import functions as F

from roadlens.operators import model
from roadlens.plans import history, risk
from roadlens.schemas import EXPORT_COLUMNS

from .conftest import tables


def test_expected_injuries_are_sums_of_row_probabilities(spark):
    got = {r.street: r for r in risk.street_excess_injuries(spark, tables("odd")).collect()}
    rows = history.model_input(spark, tables("odd"))
    fitted = model.fit(model.patterns(rows))
    raw = spark.read.parquet(tables("odd") + "/crash_history.parquet").select("crash_record_id", "street_name").distinct()
    single = raw.groupBy("crash_record_id").count().where("count = 1").join(raw, "crash_record_id")
    streets = {r.street_name: r for r in rows.join(single, "crash_record_id").groupBy("street_name")
               .agg(F.count("*").alias("n"), F.sum(fitted.probability()).alias("p")).collect()}
    whole = [s for s in streets if streets[s].n == got[s].crashes]
    assert len(whole) > 20 and all(got[s].expected_injury_crashes == pytest.approx(streets[s].p) for s in whole)
    assert sum(r.crashes for r in got.values()) == rows.count() and None in got
    assert sum(r.expected_injury_crashes for r in got.values()) == pytest.approx(sum(r.injury_crashes for r in got.values()), rel=0.01)


@pytest.mark.parametrize("labels, message", [([], "empty"), (["0", "0"], "one label")])
def test_a_history_that_cannot_be_modelled_is_an_error(spark, tmp_path, labels, message):
    rows = [tuple({"crash_record_id": "a", "posted_speed_limit": "30", "injuries_total": x}.get(c) for c in EXPORT_COLUMNS) for x in labels]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXPORT_COLUMNS)).write.parquet(str(tmp_path / "crash_history.parquet"))
    with pytest.raises(ValueError, match=message):
        risk.street_excess_injuries(spark, str(tmp_path))
