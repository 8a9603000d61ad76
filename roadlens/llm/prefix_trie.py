"""The trie of conversation prefixes: which conversations begin alike, and how much text they share.

Totals over subtrees are rolled up in bands of a fixed number of levels. A
node adds its own figures to its ancestors in the band, up to the node above the
band's first level, which stands for all that lies below it in the next round.
So no node is copied more often than a band is high, and there are as many
rounds as the longest conversation has bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import scratch_path

FIGURES = ("n_children", "n_leaves", "saved")


def _prefixes(turns: DataFrame, others: DataFrame | None, columns: tuple[str, str, str, str], height: int) -> DataFrame:
    """One row per conversation and number of turns from 0 up, with the node that the conversation passes there.

    A node is known by 128 bits: the hashes of its turns, each with its place,
    combined. ``path`` has the nodes from the one above the band to this one.
    """
    conv, order, role, text = columns
    blank = F.lit("")
    own = turns.select(F.col(conv).cast("long").alias("conv"), F.lit(False).alias("begins"), F.col(order).alias("at"),
                       F.coalesce(F.col(role), blank).alias("role"), F.coalesce(F.col(text), blank).alias("text"))
    known = own.select("conv") if others is None else own.select("conv").unionByName(others.select(F.col(conv).cast("long").alias("conv")))
    roots = known.distinct().select("conv", F.lit(True).alias("begins"), F.lit(None).cast(own.schema["at"].dataType).alias("at"), blank.alias("role"), blank.alias("text"))
    along = Window.partitionBy("conv").orderBy(F.desc("begins"), F.asc_nulls_first("at"), "role", "text")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    depth = F.col("depth")

    def turn_hash(salt: int) -> Column:
        return F.when(depth > 0, F.xxhash64(F.lit(salt), depth, "role", "text")).otherwise(0)

    passed = (roots.unionByName(own).where("conv is not null")
              .select("conv", "role", "text", (F.row_number().over(along) - 1).alias("depth"), "begins", "at", F.lead("conv").over(along).isNull().alias("ends"))
              .withColumns({"a": turn_hash(1), "b": turn_hash(2)})
              .withColumns({"node": F.struct(F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"))}))
    parent = F.struct(F.col("node.a").bitwiseXOR(F.col("a")).alias("a"), F.col("node.b").bitwiseXOR(F.col("b")).alias("b"))
    in_band = F.when(depth > 0, (depth - 1) % height + 2).otherwise(1)
    return passed.select("conv", "depth", "ends", "node", F.when(depth > 0, parent).alias("parent"), F.length("text").cast("long").alias("size"),
                         F.slice(F.collect_list("node").over(along.rowsBetween(-height, 0)), -in_band, in_band).alias("path"))


def _end_hashes(prefixes: DataFrame, run: int = 1024) -> DataFrame:
    """SHA-256 of the ids, in order and joined by commas, of the conversations that end at each node.

    The ids are joined in short runs first and the runs hashed as a stream, so
    any number of conversations may end alike.
    """
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for frame in frames:
            out = []
            for a, b, ids in frame.itertuples(index=False):
                if node == (a, b):
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        out.append((*node, digest.hexdigest()))
                    node, digest = (a, b), sha256(ids.encode())
            yield pd.DataFrame(out, columns=["a", "b", "ends"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends"])

    runs = (prefixes.where("ends").groupBy("node", F.floor(F.col("conv") / run).alias("run"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids")).select("node.a", "node.b", "run", "ids"))
    return (runs.repartition("a", "b").sortWithinPartitions("a", "b", "run").select("a", "b", "ids").mapInPandas(hashed, "a long, b long, ends string")
            .select(F.struct("a", "b").alias("node"), F.col("ends").alias("ends_sha256")))


def _roll_up(nodes: DataFrame, totals: str, deepest: int, height: int) -> DataFrame:
    """Each node's children, and the leaves and saved text of its subtree, from the lowest band to the root."""
    spark = nodes.sparkSession
    below = None
    for band in range((deepest - 1) // height, -2, -1):
        here = nodes.where(F.col("band") == band).select("node", "depth", "path", F.lit(0).cast("long").alias("n_children"), "n_leaves", "saved")
        if below is not None:
            here = (here.join(below.select("node", *(F.col(f).alias(f"more_{f}") for f in FIGURES)), "node", "left")
                    .select("node", "depth", "path", *((F.col(f) + F.coalesce(f"more_{f}", F.lit(0))).alias(f) for f in FIGURES)))
        up = F.size("path") - 1 - F.col("at")
        children = F.when(up == 0, F.col("n_children")).otherwise((up == 1).cast("long"))
        (here.select("depth", *FIGURES, "path", F.posexplode("path").alias("at", "node"))
         .select("node", (F.col("depth") - up).alias("depth"), children.alias("n_children"), "n_leaves", "saved")
         .groupBy("node", "depth").agg(*(F.sum(f).alias(f) for f in FIGURES)).write.parquet(f"{totals}/band={band}"))
        below = spark.read.parquet(f"{totals}/band={band}").where(F.col("depth") == max(band, 0) * height)
    return spark.read.parquet(totals).where(F.col("depth") > F.col("band") * height).select("node", *FIGURES)


def prefix_trie(turns: DataFrame, others: DataFrame | None = None, conv_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                text_col: str = "text", height: int = 32) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` are ordered by ``order_col``, null first, then by role and text;
    ``others`` may name conversations without turns. A node of depth d stands
    for the conversations that share their first d turns. Returns ``conv_id``
    (smallest of them), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its
    subtree), ``saved_tokens`` (over the subtree: characters of a node's last
    turn times the conversations beyond the first that need not repeat them)
    and ``ends_sha256``, of the ids of those that have no further turn.

    Null roles and texts count as empty, repeated rows as turns of their own.
    Rows without a conversation id belong to no conversation. Other columns are
    not read; an empty table gives no rows.
    """
    spark, work = turns.sparkSession, scratch_path(turns.sparkSession, "prefix-trie")
    _prefixes(turns, others, (conv_col, order_col, role_col, text_col), height).write.parquet(f"{work}/prefixes")
    prefixes = spark.read.parquet(f"{work}/prefixes")
    figures = (prefixes.groupBy("node", "depth").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.bool_and("ends").cast("long").alias("n_leaves"),
        *(F.any_value(c).alias(c) for c in ("parent", "size", "path")))
        .withColumns({"saved": (F.col("n_convs") - 1) * F.col("size"), "band": F.floor((F.col("depth") - 1) / height).cast("int")}))
    figures.write.partitionBy("band").parquet(f"{work}/nodes")
    deepest = prefixes.agg(F.max("depth")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    nodes = spark.read.schema(figures.schema).parquet(f"{work}/nodes")
    totals = _roll_up(nodes, f"{work}/totals", deepest, height)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.select("node", "parent", "conv_id", "depth", "n_convs").join(totals, "node").join(_end_hashes(prefixes), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
