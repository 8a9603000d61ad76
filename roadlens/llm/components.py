"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: every node's links move to the smallest node it knows.

    The smallest neighbour comes from a map-side combined ``min`` and is joined
    back, so a node with very many links never lands whole in one task.
    """
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
    moved = larger.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two bigint columns ``u`` and ``v``; direction, repeats, self
    links and nulls do not matter. Returns ``node`` and ``component`` for every
    node that is not the smallest of its component; all other nodes are their
    own component. Each pass is checkpointed in the session's shared folder, so
    a lost executor costs one pass at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        before, state = state, now.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        now = _stars(now).checkpoint()
