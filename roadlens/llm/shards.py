"""Balanced shards: the smallest shard capacity that holds ordered groups, found by bisection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir

GROUPS = 1 << 14
SLOT_PARTS = 1024


def text_group(text: Column) -> Column:
    """The group of a text; equal texts are always in one group, and there are ``GROUPS`` of them at any table size."""
    return F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int")


def text_size(text: Column) -> Column:
    """UTF-8 bytes and one for the text's end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _shards_needed(capacity: str) -> str:
    """SQL: how many shards a greedy pass over ``rest`` fills at a capacity."""
    return f"""aggregate(rest, struct(1L AS shards, 0L AS held), (f, g) -> IF(f.held + g.size <= {capacity},
        struct(f.shards AS shards, f.held + g.size AS held), struct(f.shards + 1L AS shards, g.size AS held)), f -> f.shards)"""


def partition_groups(sizes: DataFrame, shards: int) -> DataFrame:
    """Cut groups, in order of falling size, into contiguous shards whose largest is as small as can be.

    ``sizes`` has ``group`` and ``size`` (bigint) and a bounded number of rows.
    A group that alone reaches an equal share of what is left gets a shard of
    its own. For the rest, bisection finds the smallest capacity at which a
    greedy pass needs no more than the remaining shards, and the cuts of that
    pass are taken. Returns ``group`` and ``shard``.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    listed = F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("order"), "group", "size"))).alias("sizes")
    ordered = sizes.agg(listed).checkpoint()
    # Each search gives a few numbers, which the next one takes as constants rather than working them out for every group.
    alone, left = ordered.select(F.expr(f"""aggregate(sizes, struct(0 AS n, aggregate(sizes, 0L, (t, g) -> t + g.size) AS left, false AS done),
        (s, g) -> IF(s.done OR s.n >= {shards - 1} OR g.size * ({shards} - s.n) < s.left, struct(s.n AS n, s.left AS left, true AS done),
                     struct(s.n + 1 AS n, s.left - g.size AS left, false AS done)))""").alias("alone")).select("alone.n", "alone.left").first()
    rest = ordered.select(F.expr(f"slice(sizes, {alone} + 1, greatest(size(sizes) - {alone}, 0))").alias("rest"))
    middle = "s.low + (s.high - s.low) DIV 2"
    capacity, = rest.select(F.expr(f"""aggregate(sequence(1, 63), struct(coalesce(get(rest, 0).size, 0L) AS low, {left}L AS high),
        (s, k) -> IF(s.low >= s.high, s, IF({_shards_needed(middle)} <= {shards - alone}, struct(s.low AS low, {middle} AS high),
                                            struct({middle} + 1L AS low, s.high AS high))), s -> s.high)""")).first()
    cuts, = rest.select(F.expr(f"""aggregate(rest, struct(0 AS at, 0L AS held, array_repeat(0, 0) AS cuts), (s, g) ->
        IF(s.held + g.size <= {capacity}L, struct(s.at + 1 AS at, s.held + g.size AS held, s.cuts AS cuts),
           struct(s.at + 1 AS at, g.size AS held, array_append(s.cuts, s.at) AS cuts)), s -> s.cuts)""")).first()
    starts = [*range(1, alone + 1), *(alone + c for c in cuts)] if alone else list(cuts)
    shard = sum((F.when(F.col("at") >= s, 1).otherwise(0) for s in starts), F.lit(0))
    return ordered.select(F.posexplode("sizes").alias("at", "g")).select("g.group", shard.alias("shard"))


def with_shards(docs: DataFrame, shards: int, text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard``, from 0: shards hold nearly equal bytes, and equal texts share one.

    The search sees one size per group, so it costs the same for any table; the
    groups' shards are sent to every task. A null text is like an empty one but
    groups with null texts. An existing column ``shard`` is replaced; an empty
    table gives no rows.
    """
    group = text_group(F.col(text_col))
    sizes = docs.groupBy(group.alias("group")).agg(F.sum(text_size(F.col(text_col))).alias("size"))
    placed = partition_groups(sizes, shards).select(F.col("group").alias("_group"), F.col("shard").alias("_shard"))
    columns = [F.col(c) for c in docs.columns if c != "shard"]
    return docs.join(F.broadcast(placed), group == F.col("_group")).select(*columns, F.col("_shard").alias("shard"))


def with_slots(rows: DataFrame, order: list[str], shard_col: str = "shard") -> DataFrame:
    """Add ``slot``: each row's place in its shard, from 0 without gaps.

    Each shard's rows are numbered in ``SLOT_PARTS`` parts at once, dealt by the
    ``order`` columns and sorted by them within a part.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(SLOT_PARTS)).alias("part")
    own = rows.select("*", part)
    earlier = Window.partitionBy(shard_col).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (own.groupBy(shard_col, "part").count()
               .select(shard_col, "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy(shard_col, "part").orderBy(*order)) - 1
    return own.withColumn("slot", place).join(F.broadcast(offsets), [shard_col, "part"]).withColumn("slot", F.col("slot") + F.col("before")).drop("part", "before")
