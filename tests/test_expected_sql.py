"""Every job that has a SQL statement beside it returns exactly the rows DuckDB computes from the same tables."""

import pytest

from roadlens.jobs import JOBS
from roadlens.plans import expected_sql, expected_sql_names

from .conftest import tables
from .oracle import assert_same

ORDERED = {"crashes_by_hour", "crashes_by_weekday", "crashes_by_month", "high_risk_streets", "high_risk_beats"}


@pytest.mark.parametrize("name", expected_sql_names())
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, sf):
    d = tables(sf)
    assert_same(JOBS[name](spark, d), expected_sql(name), d, ordered=name in ORDERED)


def test_every_statement_names_a_job():
    assert set(expected_sql_names()) <= set(JOBS)
