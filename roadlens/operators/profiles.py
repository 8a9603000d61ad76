"""Crash profiles over the history export: counts and injury rates by time, condition, cause and place.

Every profile is one grouped aggregate. Spark computes it in two phases (a
partial aggregate inside each task, then a final one after the shuffle), so a
street or cause holding a third of all rows still reaches the shuffle as one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.encoding import CONDITION_COLUMNS, injury_label, speed_bucket
from roadlens.functions.parsing import is_blank, parse_history_time, read_int, read_number


def _injured() -> Column:
    return injury_label("injuries_total") == 1


def crash_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Rows and injury rows per group; every row counts, repeated rows included."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count_if(_injured()).alias("injury_crashes"),
    )


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("injury_rate", F.col("injury_crashes") / F.col("crashes"))


def counts_by_calendar_field(df: DataFrame, field: str) -> DataFrame:
    """Crashes and injury crashes per calendar field read as an integer, in numeric order, NULL last.

    Text is cast before grouping, so hours sort 0, 1, 2, ... 10 rather than
    as text, and unreadable text forms one NULL group.
    """
    return (crash_counts(df, read_int(field).alias(field))
            .orderBy(F.asc_nulls_last(field)))


def counts_by_weekday_hour(df: DataFrame) -> DataFrame:
    """Crashes and injury crashes per (day of week, hour) pair."""
    return crash_counts(df, read_int("crash_day_of_week").alias("crash_day_of_week"),
                        read_int("crash_hour").alias("crash_hour"))


def counts_by_year_month(df: DataFrame) -> DataFrame:
    """Monthly trend from the parsed crash date; unparsable dates form one (NULL, NULL) group."""
    t = parse_history_time("crash_date")
    return with_rate(crash_counts(df, F.year(t).alias("year"), F.month(t).alias("month")))


def rate_by_speed_bucket(df: DataFrame) -> DataFrame:
    """Crashes, injury crashes and injury rate per speed bucket (limit over ten, rounded down)."""
    return with_rate(crash_counts(df, speed_bucket("posted_speed_limit").alias("posted_speed_limit_int")))


def rate_by_condition(df: DataFrame, conditions: list[str] | None = None) -> DataFrame:
    """Injury rate per raw value of each condition field.

    The five fields are unpivoted into (condition, value) pairs inside each
    task, then aggregated once, so the table is scanned a single time.
    """
    conditions = conditions or CONDITION_COLUMNS
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("condition"), F.col(c).alias("value")) for c in conditions
    ]))
    unpivoted = df.select(pairs.alias("p"), "injuries_total").select("p.condition", "p.value", "injuries_total")
    return with_rate(crash_counts(unpivoted, "condition", "value"))


def cause_profile(df: DataFrame) -> DataFrame:
    """Crashes, injury crashes, injury rate and share of all rows per primary contributory cause.

    The table total is a scalar subquery, evaluated once and inlined as a
    constant, so no join is needed to compute shares.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    return (with_rate(crash_counts(df, "prim_contributory_cause"))
            .withColumn("share", F.col("crashes") / total))


def top_injury_places(df: DataFrame, place: str, out_name: str, n: int = 20, with_rate_col: bool = False) -> DataFrame:
    """The ``n`` places with the most injury crashes (ties: more crashes, then name), ranked 1..n.

    A global top-n: each task keeps its own best ``n`` groups and only those
    reach the final merge, so the ranking window sees at most ``n`` rows.
    """
    counts = crash_counts(df.where(F.col(place).isNotNull()), F.col(place).alias(out_name))
    if with_rate_col:
        counts = with_rate(counts)
    order = [F.desc("injury_crashes"), F.desc("crashes"), F.asc(out_name)]
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    cols = ["rank", out_name, "crashes", "injury_crashes"] + (["injury_rate"] if with_rate_col else [])
    return ranked.select(*cols).orderBy("rank")


# Validation rules for the cleaning inputs: column -> expression that is true for a readable value.
def _quality_rules() -> dict[str, Column]:
    def int_in(c, lo, hi):
        v = read_int(c)
        return v.between(lo, hi)
    return {
        "crash_date": parse_history_time("crash_date").isNotNull(),
        "posted_speed_limit": read_number("posted_speed_limit").isNotNull(),
        "injuries_total": read_number("injuries_total").isNotNull(),
        "crash_hour": int_in("crash_hour", 0, 23),
        "crash_day_of_week": int_in("crash_day_of_week", 1, 7),
        "crash_month": int_in("crash_month", 1, 12),
    }


def history_quality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per checked column: rows, NULLs, blank values and values failing the column's rule.

    All counts come from one aggregate over the table (one scan, no shuffle
    of rows), then are unpivoted into one row per column.
    """
    rules = _quality_rules()
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        blank = is_blank(c)
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(blank).alias(f"{c}__blanks"))
        if c in rules:
            aggs.append(F.count_if(F.col(c).isNotNull() & ~blank & ~F.coalesce(rules[c], F.lit(False)))
                        .alias(f"{c}__invalid"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__invalid"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"), F.col(f"{c}__nulls").alias("nulls"),
                 F.col(f"{c}__blanks").alias("blanks"), F.col(f"{c}__invalid").alias("invalid"))
        for c in columns
    ]))
    return wide.select(rows.alias("r")).select("r.*")


def duplicate_ids(df: DataFrame) -> DataFrame:
    """Crash ids held by more than one row, with copies and distinct versions (NULL equals NULL).

    Two aggregates: whole rows are first collapsed to distinct versions with
    their copy counts (exact repeats merge inside each task before the
    shuffle), then versions are counted per id.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("crash_record_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))
