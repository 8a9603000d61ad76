"""Cleaning the raw history export into model-ready features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import encoding as enc
from roadlens.functions.parsing import format_report_time, parse_history_time
from roadlens.schemas import CLEANED_COLUMNS, FEATURES, HISTORY_COLUMNS


def select_history(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep the twelve raw columns the cleaning uses, and those in ``keep``, bound by name in either case; a missing one is an error."""
    found = {c.lower(): c for c in df.columns}
    wanted = [*HISTORY_COLUMNS, *keep]
    missing = [c for c in wanted if c not in found]
    if missing:
        raise ValueError(f"history export lacks columns: {missing}")
    return df.select(*[F.col(found[c]).alias(c) for c in wanted])


def clean(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 20-column cleaned table, one row per input row, in a single projection.

    The crash date is re-written as MM/dd/yyyy HH:mm:ss (NULL if it does not
    parse), the five condition fields become 12 integer codes, the injury
    count becomes a 0/1 label and the speed limit a bucket of ten. Raw columns
    named in ``keep`` are added as they stand.
    """
    raw = select_history(df, keep)
    cols = {
        "crash_record_id": F.col("crash_record_id"),
        "crash_date": format_report_time(parse_history_time("crash_date")),
        "posted_speed_limit": F.col("posted_speed_limit"),
        "crash_hour": F.col("crash_hour"),
        "crash_day_of_week": F.col("crash_day_of_week"),
        "crash_month": F.col("crash_month"),
        "injuries": enc.injury_label("injuries_total"),
        "posted_speed_limit_int": enc.speed_bucket("posted_speed_limit"),
    }
    cols.update(enc.condition_features())
    return raw.select(*[cols[name].alias(name) for name in CLEANED_COLUMNS], *keep)


def _no_speed_bucket():
    """True where the speed limit gives no bucket that the model's int feature can hold."""
    return F.col("posted_speed_limit_int").try_cast("int").isNull()


def model_input(cleaned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Modelling rows: crash id, the 13 features in model order (all int) and the label.

    Rows without a speed bucket are left out; ``count_excluded`` reports how many.
    """
    return (cleaned.where(~_no_speed_bucket())
            .select("crash_record_id",
                    *[F.col(c).cast("int").alias(c) for c in FEATURES],
                    F.col("injuries").alias("label"), *keep))


def count_excluded(cleaned: DataFrame) -> DataFrame:
    """One row: how many cleaned rows lack a speed bucket and so cannot be modelled."""
    return cleaned.agg(F.count_if(_no_speed_bucket()).alias("excluded_rows"))
