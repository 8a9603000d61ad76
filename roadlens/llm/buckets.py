"""All comparisons inside buckets of any size, with bounded memory and output linear in the rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, bucket: list[str], member: Column, size: int) -> DataFrame:
    """Deal the rows of each bucket out so that every two of them meet in exactly one cell of at most about ``2 * size`` rows.

    A bucket of more than ``size`` rows is cut into parts; each part meets every
    other in a cell of its own. Adds ``cell`` (bigint), ``part`` and ``within``
    (true where the cell holds one part only); two rows are to be compared where
    ``within`` is true or their parts differ. The result is sorted by cell in
    each partition.
    """
    large = (rows.groupBy(*bucket).count().where(F.col("count") > size)
             .select(*bucket, F.ceil(F.col("count") / size).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    return (rows.join(large, bucket, "left")
            .withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("cell", F.xxhash64(*bucket, F.least("part", "other"), F.greatest("part", "other")))
            .withColumn("within", F.col("part") == F.col("other"))
            .drop("parts", "other", *bucket)
            .repartition("cell").sortWithinPartitions("cell"))


def whole_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a stream of frames sorted by ``cell`` anew, so that each cell's rows are in one frame."""
    held = None
    for frame in frames:
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        cells = frame["cell"].to_numpy()
        cut = int(np.argmax(cells == cells[-1])) if len(cells) else 0
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held = frame.iloc[cut:]
    if held is not None and len(held):
        yield held.reset_index(drop=True)


def pairs(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the rows to compare, as pairs of arrays that are no longer than the frame."""
    cell, part, within = (frame[c].to_numpy() for c in ("cell", "part", "within"))
    first, apart = np.arange(len(cell)), 0
    while len(first):
        apart += 1
        first = first[first + apart < len(cell)]
        first = first[cell[first] == cell[first + apart]]
        meet = first[within[first] | (part[first] != part[first + apart])]
        if len(meet):
            yield meet, meet + apart


class Groups:
    """Union of linked positions; each group is known by its smallest position."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != (up := self.root[self.root])).any():
                self.root = up
