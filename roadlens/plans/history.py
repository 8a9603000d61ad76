"""Jobs over the raw crash-history export: cleaning, profiles, rankings and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import cleaning, profiles
from roadlens.operators import reports as rep
from roadlens.schemas import EXPORT_COLUMNS, HISTORY_COLUMNS
from roadlens.session import configure, scratch_path
from roadlens.sources.history import read_cleaned, read_history, write_cleaned
from roadlens.sources.tables import read_table, table_path

DEFAULT_AS_OF = "2024-12-20 12:00:00"


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export in ``tables_dir``, which may also be the path or glob of CSV exports themselves (``*.csv``)."""
    configure(spark)
    if tables_dir.endswith(".csv"):
        raw = read_history(spark, tables_dir)
        return raw.toDF(*(c.lower() for c in raw.columns))
    return read_history(spark, table_path(tables_dir, "crash_history"))


def import_history_export(spark: SparkSession, export: str, tables_dir: str) -> DataFrame:
    """Load CSV files of the downloaded export (a path or glob) into the history table of ``tables_dir``, and return it.

    Header names may be in either case. A missing column, or a file with another
    order of columns than the first, is an error, and so is a table that exists
    already. Empty text becomes null; all else stays as written.
    """
    configure(spark)
    raw = read_history(spark, export, "csv")
    raw = raw.toDF(*(c.lower() for c in raw.columns))
    if missing := [c for c in EXPORT_COLUMNS if c not in raw.columns]:
        raise ValueError(f"history export lacks columns: {missing}")
    path = table_path(tables_dir, "crash_history")
    raw.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in EXPORT_COLUMNS)).write.parquet(path)
    return spark.read.parquet(path)


def cleaned_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-column cleaned table, computed in memory from the raw export."""
    return cleaning.clean(history(spark, tables_dir))


def clean_history(spark: SparkSession, tables_dir: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Clean the raw export, save it to ``out`` (replacing it) and return the saved table read back.

    Without ``out`` the table goes to a new folder under the session's shared
    checkpoint folder.
    """
    out = out or scratch_path(spark, "cleaned_history")
    write_cleaned(cleaned_history(spark, tables_dir), out, fmt)
    return read_cleaned(spark, out, fmt)


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.model_input(cleaned_history(spark, tables_dir))


def excluded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many history rows cannot be modelled for lack of a speed bucket."""
    return cleaning.count_excluded(cleaned_history(spark, tables_dir))


def crashes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.counts_by_calendar_field(history(spark, tables_dir), "crash_hour")


def crashes_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.counts_by_calendar_field(history(spark, tables_dir), "crash_day_of_week")


def crashes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.counts_by_calendar_field(history(spark, tables_dir), "crash_month")


def crashes_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.counts_by_weekday_hour(history(spark, tables_dir))


def crashes_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.counts_by_year_month(history(spark, tables_dir))


def injury_rate_by_speed_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.rate_by_speed_bucket(history(spark, tables_dir))


def injury_rate_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.rate_by_condition(history(spark, tables_dir))


def cause_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.cause_profile(history(spark, tables_dir))


def high_risk_streets(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return profiles.top_injury_places(history(spark, tables_dir), "street_name", "street", n)


def high_risk_beats(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return profiles.top_injury_places(history(spark, tables_dir), "beat_of_occurrence", "beat", n, with_rate_col=True)


def history_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.history_quality(history(spark, tables_dir), HISTORY_COLUMNS)


def history_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.duplicate_ids(history(spark, tables_dir))


def recent_crashes(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rep.recent_crashes(history(spark, tables_dir), as_of)


def street_crash_totals(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rep.street_crash_totals(history(spark, tables_dir), as_of)


def street_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streets a user can choose for a street report, exactly as stored."""
    configure(spark)
    return read_table(spark, tables_dir, "street_directory").where("street IS NOT NULL").select("street").distinct()
