"""Reading the downloaded export: quoted text, headers in any case, and files that do not fit."""

import csv

import pytest

from roadlens.plans import history
from roadlens.schemas import EXPORT_COLUMNS
from roadlens.sources.history import read_history


def write_export(path, rows, columns=EXPORT_COLUMNS):
    """One made-up export file; ``rows`` map column names to text, absent ones are empty."""
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow([c.upper() for c in columns])
        writer.writerows([r.get(c, "") for c in columns] for r in rows)


ODD = ['a "quoted" word', 'two\nlines', "back\\slash", 'ends in \\', 'comma, "and"\n\\"', "  kept  spaces ", "Élan", '"']


def test_odd_text_survives(spark, tmp_path):
    write_export(tmp_path / "in/a.csv", [{"crash_record_id": f"a{k}", "street_name": text, "crash_hour": "07"} for k, text in enumerate(ODD)])
    write_export(tmp_path / "in/b.csv", [{"crash_record_id": "b", "crash_date": "01/02/2020 03:04:05 PM"}] * 2)
    got = history.import_history_export(spark, str(tmp_path / "in/*.csv"), str(tmp_path / "tables"))
    assert got.columns == EXPORT_COLUMNS
    assert sorted((r.crash_record_id, r.street_name, r.crash_hour, r.damage) for r in got.collect() if r.crash_record_id != "b") == [
        (f"a{k}", text, "07", None) for k, text in enumerate(ODD)]
    cleaned = history.clean_history(spark, str(tmp_path / "in/*.csv"))
    assert cleaned.count() == len(ODD) + 2 and cleaned.where("crash_date = '01/02/2020 15:04:05'").count() == 2
    assert history.crashes_by_hour(spark, str(tmp_path / "tables")).where("crashes > 0").count() >= 1
    with pytest.raises(Exception, match="exist"):
        history.import_history_export(spark, str(tmp_path / "in/*.csv"), str(tmp_path / "tables"))


def test_files_that_do_not_fit_are_errors(spark, tmp_path):
    row = {"crash_record_id": "a", "crash_hour": "1"}
    write_export(tmp_path / "short/a.csv", [row], EXPORT_COLUMNS[:-1])
    with pytest.raises(ValueError, match="longitude"):
        history.import_history_export(spark, str(tmp_path / "short/*.csv"), str(tmp_path / "t1"))
    write_export(tmp_path / "mixed/a.csv", [row])
    write_export(tmp_path / "mixed/b.csv", [row], [*EXPORT_COLUMNS[1:], EXPORT_COLUMNS[0]])
    with pytest.raises(Exception, match="(?i)header"):
        history.import_history_export(spark, str(tmp_path / "mixed/*.csv"), str(tmp_path / "t2"))


def test_one_file_is_read_by_many_tasks(spark, tmp_path):
    rows = [{"crash_record_id": f"a{k}", "street_name": ODD[k % len(ODD)] * (k % 5), "longitude": "two\n\n\"lines\"" if k % 7 == 0 else ""} for k in range(400)]
    write_export(tmp_path / "in/a.csv", rows)
    write_export(tmp_path / "in/b.csv", [{"crash_record_id": "b", "damage": "line\n" * 2000}])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        got = read_history(spark, str(tmp_path / "in/*.csv"))
        assert got.rdd.getNumPartitions() > 20
        found = sorted((r.CRASH_RECORD_ID, r.STREET_NAME or "", r.LONGITUDE or "", r.DAMAGE or "") for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted([*((r["crash_record_id"], r["street_name"], r["longitude"], "") for r in rows), ("b", "", "", "line\n" * 2000)])
