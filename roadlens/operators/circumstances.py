"""Which circumstances together make crashes injurious."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.parsing import read_number

CIRCUMSTANCES = (
    "posted_speed_limit", "traffic_control_device", "device_condition", "weather_condition", "lighting_condition", "first_crash_type",
    "trafficway_type", "alignment", "roadway_surface_cond", "road_defect", "prim_contributory_cause",
)


def risk_patterns(history: DataFrame, one_in: int = 100) -> DataFrame:
    """Every combination of two or three circumstances that at least one in ``one_in`` rows has, with its injury rate.

    A circumstance is a column and its value; null is none. ``lift`` sets the
    rate against that of all rows, and is null where no row has injuries.

    A combination is never more frequent than its parts. So rare values are left
    out first, which leaves at most ``one_in`` of each column, and equal rows are
    counted before their combinations are formed.
    """
    crashes, injuries = F.count("*").alias("crashes"), F.count_if(read_number("injuries_total") >= 1).alias("injury_crashes")
    total = history.agg(crashes, injuries).first()
    frequent = lambda n: n * one_in >= F.lit(total.crashes)
    values = history.select(F.inline(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in CIRCUMSTANCES)))).dropna()
    common: dict[str, list[str]] = {c: [] for c in CIRCUMSTANCES}
    for row in values.groupBy("name", "value").count().where(frequent(F.col("count"))).collect():
        common[row.name].append(row.value)
    names, numbers = [""], []  # common circumstances are numbered from 1 in order of columns, so that a combination is one number
    for c, found in common.items():
        matches = (F.when(F.col(c) == value, F.lit(k).cast("long")) for k, value in enumerate(found, len(names)))
        numbers.append(F.coalesce(*matches, F.lit(None).cast("long")).alias(c))
        names += [f"{c}={value}" for value in found]
    counted = history.groupBy(*numbers).agg(crashes, injuries)

    base, sums = len(names), ["crashes", "injury_crashes"]
    after = lambda items, place: F.slice(items, F.col(place) + 2, F.size(items)).alias("rest")
    first = counted.select(F.array_compact(F.array(*CIRCUMSTANCES)).alias("rest"), *sums).select("rest", *sums, F.posexplode("rest").alias("i", "x"))
    second = first.select(after("rest", "i"), *sums, "x").select("rest", *sums, "x", F.posexplode("rest").alias("j", "y"))
    third = second.select(*sums, "x", "y", F.explode(F.concat(F.array(F.lit(0).cast("long")), after("rest", "j"))).alias("z"))  # 0: no third one
    name = lambda number: F.element_at(F.lit(names), (number + 1).cast("int"))
    rate = F.col("injury_crashes") / F.col("crashes")
    lift = rate / F.lit(total.injury_crashes / total.crashes if total.injury_crashes else None).cast("double")
    return (third.groupBy(((F.col("x") * base + F.col("y")) * base + F.col("z")).alias("key")).agg(*(F.sum(c).alias(c) for c in sums)).where(frequent(F.col("crashes")))
            .select(F.transform(F.filter(F.array(F.expr(f"key div {base * base}"), F.expr(f"key div {base} % {base}"), F.col("key") % base), lambda n: n > 0), name).alias("circumstances"),
                    *sums, rate.alias("injury_rate"), lift.alias("lift")))
