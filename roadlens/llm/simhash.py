"""SimHash near-duplicates: fingerprints of word shingles, joined on blocks of agreeing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.buckets import Groups, pairs, tiled, whole_cells
from roadlens.llm.components import connected_components
from roadlens.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
SPACES = b" \t\n\r\x0b\x0c"


def _shingles(text: bytes, words: int, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """The text's shingles, a bounded block of text at a time; a text of fewer words is one shingle."""
    held: list[bytes] = []
    at, short = 0, True
    while at < len(text):
        end = at + block
        while end < len(text) and text[end] not in SPACES:
            end += 1
        held += text[at:end].split()
        at = end
        if len(held) >= words:
            short = False
            yield [b" ".join(s) for s in zip(*(held[k:] for k in range(words)))]
            held = held[len(held) - words + 1:]
    if short and held:
        yield [b" ".join(held)]


def fingerprint_of(text: str | None, words: int) -> int:
    """The signed 64-bit SimHash of one text; 0 where it has no words."""
    ones, total = np.zeros(BITS, np.int64), 0
    for shingles in _shingles((text or "").encode().lower(), words):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        for k in range(0, len(hashes), 1 << 14):
            bits = np.unpackbits(hashes[k:k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int32)
        total += len(hashes)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """A bigint column with each text's fingerprint.

    ASCII letters count as lower case, words are runs of anything but ASCII
    white space, and a bit is set where over half of the shingles' hashes have it.
    """
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return of(text)


def block_masks(distance: int, blocks: int) -> list[int]:
    """Signed bit masks of which one at least covers only agreeing bits of any two close fingerprints.

    The bits are cut into ``blocks`` blocks. At most ``distance`` of them can
    differ, so some choice of the other ones agrees throughout.
    """
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_fingerprints(prints: DataFrame, distance: int = 3, blocks: int = 6, size: int = 1024) -> DataFrame:
    """Links ``u``, ``v`` that connect all distinct ``fingerprint`` values at ``distance`` or fewer differing bits.

    Fingerprints meet where a choice of their blocks agrees, and every meeting
    pair's bits are counted. What comes out is a tree for each group found in a
    bucket rather than its pairs, so a large group of near copies stays linear.
    """
    keys = F.explode(F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                               for k, m in enumerate(block_masks(distance, blocks)))))
    rows = prints.select("fingerprint", keys.alias("key")).select("fingerprint", "key.choice", "key.bits")

    def trees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(frames):
            prints = frame["fingerprint"].to_numpy()
            groups = Groups(len(prints))
            for i, j in pairs(frame):
                close = np.bitwise_count((prints[i] ^ prints[j]).view(np.uint64)) <= distance
                groups.link(i[close], j[close])
            linked = groups.root != np.arange(len(prints))
            yield pd.DataFrame({"u": prints[linked], "v": prints[groups.root[linked]]})

    return tiled(rows, ["choice", "bits"], F.col("fingerprint"), size).mapInPandas(trees, "u long, v long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3,
                    blocks: int = 6) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of ``distance`` or fewer differing bits.

    Returns one row per row of ``docs``: its id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id in its group. Null, empty and blank texts
    have fingerprint 0 and link like any other. Copies share one fingerprint and
    are compared once. Null ids are never a group's smallest unless it has no
    other; other columns of ``docs`` are not read. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), distance, blocks))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
