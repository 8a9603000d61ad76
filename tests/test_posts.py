"""Places for emergency crews, on small made-up crashes against trying every site."""

import random

import pytest

from roadlens.operators import posts

from .test_proximity import miles

SCHEMA = "crash_record_id string, latitude string, longitude string, injuries_total string"


@pytest.mark.parametrize("centre", [(41.8, -87.6), (0.0, 180.0), (-89.97, 30.0)])
def test_each_post_is_the_best_of_all_sites(spark, centre):
    rnd = random.Random(3)
    around = lambda x, most: min(most, max(-most, round(x + rnd.choice([0, 0.01, rnd.uniform(-0.06, 0.06)]), 5)))
    made = {(f"c{k}", around(centre[0], 90), around(centre[1], 180)) for k in range(10 if abs(centre[0]) > 89 else 60)} | {("c0", 41.8, -87.6), ("c1", centre[0], -centre[1])}
    rows = [(i, f" {la!r}", repr(lo), "1") for i, la, lo in sorted(made)]
    rows += rows[:9] + [("mild", rows[0][1], rows[0][2], "0"), ("none", None, "1", "2"), ("junk", "x", "1", "2"), ("out", "90.1", "1", "2"), ("half", *rows[0][1:3], "0.9")]
    grid = lambda x, most, reach: range(max(-most, round(x * 100) - reach), min(most, round(x * 100) + reach) + 1)
    near = {}
    for crash in made:
        lons = range(-18000, 18001) if abs(crash[1]) > 89 else {*grid(crash[2], 18000, 9), *grid(-crash[2], 18000, 9)}
        near[crash] = {(y, x) for y in grid(crash[1], 9000, 3) for x in lons if miles(crash[1:], (y / 100, x / 100)) <= 1.5}
    expected, left = [], set(made)
    while left and len(expected) < 6:
        counts = {}
        for crash in left:
            for site in near[crash]:
                counts[site] = counts.get(site, 0) + 1
        best = min(counts, key=lambda s: (-counts[s], s))
        left = {c for c in left if best not in near[c]}
        expected.append((len(expected) + 1, best[0] / 100, best[1] / 100, counts[best], pytest.approx(1 - len(left) / len(made))))
    got = posts.emergency_posts(spark.createDataFrame(rows, SCHEMA), posts=6)
    assert [tuple(r) for r in got.collect()] == expected


def test_posts_end_with_the_crashes(spark):
    one = spark.createDataFrame([("a", "41.8", "-87.6", "3")], SCHEMA)
    assert [(r.new_crashes, r.covered_share) for r in posts.emergency_posts(one).collect()] == [(1, 1.0)]
    assert posts.emergency_posts(one.limit(0)).count() == 0
