"""Street reports: exact lookups, approximate quantiles against brute force, cell round trips, CSV exports."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.operators import cells as cl
from roadlens.plans import cells as cell_jobs
from roadlens.plans import history as hist
from roadlens.plans import streets as st
from roadlens.sources.history import read_cleaned, read_history, write_cleaned
from roadlens.operators import cleaning

from .conftest import tables


def test_unknown_street_gives_empty_report_with_full_schema(spark):
    d = tables("sf0.01")
    full = st.segment_speeds(spark, d)
    none = st.street_segment_report(spark, d, street="NO SUCH ST")
    assert none.count() == 0 and none.schema == full.schema
    # A prefix of a street name matches nothing.
    assert st.street_segment_report(spark, d, street="HARROWGATE").count() == 0


def test_quantiles_within_rank_tolerance(spark):
    d = tables("sf0.1")
    as_of = st.DEFAULT_AS_OF
    got = {r.segment_id: r for r in st.segment_speed_quantiles(spark, d, as_of).collect()}
    readings = (spark.read.parquet(f"{d}/segment_readings.parquet").dropDuplicates(["reading_id"])
                .where(f"observed_at > TIMESTAMP_NTZ '{as_of}' - INTERVAL 7 DAYS AND observed_at <= "
                       f"TIMESTAMP_NTZ '{as_of}' AND speed > 0").toPandas())
    groups = readings.groupby("segment_id")["speed"]
    assert set(got) == set(groups.groups)
    for seg, speeds in groups:
        s = np.sort(speeds.to_numpy())
        n = len(s)
        assert got[seg].readings == n
        for q, value in [(0.5, got[seg].median_speed), (0.9, got[seg].p90_speed)]:
            target = int(np.ceil(q * n))
            ranks = np.nonzero(s == value)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= max(1, 0.01 * n), (seg, q)


def test_report_cells_round_trip(spark):
    d = tables("sf0.01")
    cells = cell_jobs.build_street_cells(spark, d)
    stored = spark.read.parquet(f"{d}/report_cells.parquet").agg({"cell_seq": "max"}).first()[0]
    assert cells.agg({"cell_seq": "min"}).first()[0] > stored
    segs = st.segment_speeds(spark, d).select("street", "segment_id", "from_street", "to_street",
                                                "traffic_direction", "speed_month", "speed_week", "speed_day",
                                                "speed_hour", "speed_now")
    back = cl.segment_records(cells)
    assert back.exceptAll(segs).count() == 0 and segs.exceptAll(back).count() == 0
    crashes = hist.recent_crashes(spark, d).where("street IS NOT NULL").select(
        "street", "crash_record_id", "crash_date", "address", "first_crash_type", "crash_type", "prim_cause", "damage")
    back = cl.crash_records(cells)
    assert back.exceptAll(crashes).count() == 0 and crashes.exceptAll(back).count() == 0


def test_later_cells_overwrite_earlier_ones(spark):
    """Made-up cells: a repeated field where the later write must win."""
    rows = [(1, "camera_totals", "A ST", "A ST", "stats:speed_year", b"5"),
            (2, "camera_totals", "A ST", "A ST", "stats:speed_year", b"7"),
            (3, "camera_totals", "A ST", "A ST", "stats:redlight_year", b"0"),
            (4, "camera_totals", "A ST1", "A ST1", "stats:speed_year", b"x")]
    cells = spark.createDataFrame(rows, "cell_seq bigint, report string, street string, row_key string, "
                                        "column string, value binary")
    got = {r.street: tuple(r)[1:] for r in cl.camera_records(cells).collect()}
    assert got == {"A ST": (0, None, 7, None), "A ST1": (None, None, None, None)}
    shown = {r.street: tuple(r)[1:] for r in cl.camera_display(cl.camera_records(cells)).collect()}
    assert shown["A ST"] == ("0", "-", "7", "-")


def test_csv_export_with_reordered_columns_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="history-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("crash_record_id,crash_hour\nx,1\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("crash_hour,crash_record_id\n2,y\n")
    with pytest.raises(Exception):
        read_history(spark, folder).collect()


def test_cleaned_table_keeps_types_through_csv(spark):
    cleaned = cleaning.clean(hist.history(spark, tables("sf0.001")))
    out = os.path.join(tempfile.mkdtemp(prefix="cleaned-"), "cleaned")
    write_cleaned(cleaned, out, "csv")
    back = read_cleaned(spark, out, "csv")
    assert back.schema == cleaned.schema or [f.dataType for f in back.schema] == [f.dataType for f in cleaned.schema]
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0


def test_camera_counts_null_only_without_rows(spark):
    """Made-up violations: a street with a null count in the period keeps 0, one with none gets NULL."""
    import datetime
    rows = [(1, "c1", "speed", "A ST", "1 A ST", datetime.date(2024, 11, 1), None),
            (2, "c2", "redlight", "B ST", "1 B ST", datetime.date(2020, 1, 1), 3),
            (2, "c2", "redlight", "B ST", "1 B ST", datetime.date(2020, 1, 1), 3)]
    df = spark.createDataFrame(rows, "violation_row_id bigint, camera_id string, camera_kind string, street string, "
                                     "address string, violation_date date, violations bigint")
    from roadlens.operators.reports import camera_totals
    got = {r.street: tuple(r)[1:] for r in camera_totals(df, "2024-11-30 00:00:00").collect()}
    assert got == {"A ST": (None, None, 0, 0), "B ST": (None, None, None, None)}


def test_history_jobs_survive_repartitioning(spark):
    d = tables("sf0.01")
    a = hist.crashes_by_weekday_hour(spark, d)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = hist.crashes_by_weekday_hour(spark, d)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.agg(F.sum("crashes")).first()[0] == 6000


def test_quoted_lighting_value_in_a_csv_export(spark, tmp_path):
    """A made-up two-row export whose lighting value holds a comma inside quotes."""
    from roadlens.schemas import HISTORY_COLUMNS
    header = ",".join(HISTORY_COLUMNS)
    row = {c: "" for c in HISTORY_COLUMNS}
    row.update(crash_record_id="x1", crash_date="01/02/2024 12:05:00 PM", posted_speed_limit="30",
               lighting_condition='"DARKNESS, LIGHTED ROAD"', injuries_total="1")
    (tmp_path / "export.csv").write_text(header + "\n" + ",".join(row[c] for c in HISTORY_COLUMNS) + "\n")
    cleaned = cleaning.clean(read_history(spark, str(tmp_path))).first()
    assert (cleaned.dark_with_light, cleaned.dark_no_light, cleaned.daylight) == (1, 0, 0)
    assert cleaned.crash_date == "01/02/2024 12:05:00" and cleaned.injuries == 1
