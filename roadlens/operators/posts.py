"""Where to station emergency crews."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.parsing import read_number
from roadlens.operators.proximity import EARTH_RADIUS_MILES, miles_between
from roadlens.session import ensure_checkpoint_dir


def _sites_in_reach(miles: float) -> Column:
    """All sites, in hundredths of a degree, at most ``miles`` from the point (``lat``, ``lon``)."""
    lat, lon = F.col("lat"), F.col("lon")
    angle = miles / EARTH_RADIUS_MILES
    high = math.degrees(angle)
    # Meridians draw together towards the poles; a circle around a pole meets all of them.
    wide = F.when(F.abs(lat) + high < 90, F.degrees(F.asin(F.least(math.sin(angle) / F.cos(F.radians(lat)), F.lit(1.0))))).otherwise(180.0)
    steps = lambda at, reach, most: F.sequence(F.greatest(F.floor((at - reach) * 100), F.lit(-most)), F.least(F.ceil((at + reach) * 100), F.lit(most)))
    # Beyond 180 degrees the circle goes on from the other end.
    east = F.array_distinct(F.flatten(F.transform(steps(lon, wide, 36000), lambda x: F.when(x <= -18000, F.array(x, x + 36000)).when(x >= 18000, F.array(x, x - 36000)).otherwise(F.array(x)))))
    site = lambda y, x: F.struct(y.cast("int").alias("lat"), x.cast("int").alias("lon"))
    near = lambda s: (F.abs(s["lon"]) <= 18000) & (miles_between(lat, lon, s["lat"] / 100, s["lon"] / 100) <= miles)
    return F.filter(F.flatten(F.transform(steps(lat, F.lit(high), 9000), lambda y: F.transform(east, lambda x: site(y, x)))), near)


def emergency_posts(history: DataFrame, posts: int = 20, miles: float = 1.5) -> DataFrame:
    """Up to ``posts`` sites on a grid of 0.01 degree, each the one with most injury crashes within ``miles`` that no earlier one reaches.

    Equal sites go by the smaller latitude, then longitude. Copies of a crash
    count once; rows without a valid place are left out.

    Crashes that the same sites reach are alike, so they are counted together
    once. How many such zones there are depends on the area, not on the number
    of crashes, and only they are read again for each post.
    """
    spark = history.sparkSession
    ensure_checkpoint_dir(spark)
    crashes = (history.where(read_number("injuries_total") >= 1)
               .select("crash_record_id", read_number("latitude").alias("lat"), read_number("longitude").alias("lon"))
               .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).distinct())
    zones = (crashes.groupBy("lat", "lon").agg(F.count("*").alias("crashes")).select(_sites_in_reach(miles).alias("sites"), "crashes")
             .groupBy("sites").agg(F.sum("crashes").alias("crashes")).checkpoint())
    total = zones.agg(F.sum("crashes")).first()[0]
    chosen, reached, left = [], 0, zones
    while len(chosen) < posts:
        best = (left.select(F.explode("sites").alias("site"), "crashes").groupBy("site").agg(F.sum("crashes").alias("crashes"))
                .orderBy(F.desc("crashes"), "site.lat", "site.lon").first())
        if best is None:
            break
        reached += best.crashes
        chosen.append((len(chosen) + 1, best.site.lat / 100, best.site.lon / 100, best.crashes, reached / total))
        left = left.where(~F.array_contains("sites", F.struct(F.lit(best.site.lat).alias("lat"), F.lit(best.site.lon).alias("lon"))))
    return spark.createDataFrame(chosen, "rank int, latitude double, longitude double, new_crashes long, covered_share double")
