"""Near-duplicate embeddings: p-stable hashing for Euclidean distance, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.buckets import Groups, pairs, tiled, whole_cells
from roadlens.llm.components import connected_components
from roadlens.session import ensure_checkpoint_dir


def projections(dims: int, tables: int, hashes: int, width: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Gaussian directions and uniform shifts for vectors of ``dims`` components."""
    rng = np.random.default_rng((seed, dims))
    return rng.standard_normal((dims, tables * hashes)), rng.uniform(0, width, tables * hashes)


def bucket_keys(unit: np.ndarray, tables: int, hashes: int, width: float, seed: int) -> np.ndarray:
    """A bigint key per vector and table: its quantised projections, mixed to one number."""
    directions, shifts = projections(unit.shape[1], tables, hashes, width, seed)
    cells = np.floor((unit @ directions + shifts) / width).astype(np.int64).reshape(len(unit), tables, hashes)
    odd = np.random.default_rng(seed + 1).integers(1 << 62, size=hashes) * 2 + 1
    return (cells * odd).sum(axis=2)  # wraps on purpose; a chance collision only costs a comparison


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                 tables: int = 40, hashes: int = 8, width: float = 1.5, seed: int = 7, size: int = 1024) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``cosine`` or more.

    Vectors of length one are hashed ``tables`` times; each hash quantises
    ``hashes`` random projections in steps of ``width``. Vectors that share a
    bucket are compared exactly. With the defaults a pair at cosine 0.95
    misses all common buckets with a chance of 0.00003, closer ones with less.

    Returns one row per input row: its id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (true for that smallest id). Equal vectors are compared once and counted
    each. Vectors that are null, empty, zero or hold null or non-finite
    components, or whose id is null, link with nothing; neither do vectors of
    different lengths.
    Rows that repeat an id stand for one member of a component. Other columns
    are not read; an empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    stored = "array<float>" if vectors.select(vector_col).dtypes[0][1] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(stored).alias("vector"))
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable & F.col("id").isNotNull(), F.col("vector")))
    classes = (rows.where("vector is not null").groupBy("vector")
               .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
               .withColumn("content", F.xxhash64("vector")))

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame["vector"].map(len)):
                keys = bucket_keys(_unit(same["vector"]), tables, hashes, width, seed)
                yield same.assign(keys=list(keys))

    signed = classes.mapInPandas(hashed, f"vector {stored}, first_id long, copies long, content long, keys array<long>").checkpoint()
    dealt = (signed.select("*", F.posexplode("keys").alias("table", "key"), F.size("vector").alias("dims"))
             .withColumn("keys", F.slice("keys", 1, F.col("table"))))  # those of earlier tables

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(frames):
            found = np.zeros(len(frame), np.int64)
            groups = Groups(len(frame))
            first_id, copies, table = (frame[c].to_numpy() for c in ("first_id", "copies", "table"))
            earlier = np.arange(tables) < table[:, None]
            keys = np.zeros(earlier.shape, np.int64)
            keys[earlier] = np.concatenate(frame["keys"].to_numpy())
            lengths = frame["vector"].map(len)
            unit = np.zeros((len(frame), int(lengths.max())))
            for dims, same in frame.groupby(lengths):
                unit[same.index.to_numpy(), :dims] = _unit(same["vector"])
            for i, j in pairs(frame):
                near = np.einsum("ij,ij->i", unit.take(i, axis=0), unit.take(j, axis=0)) >= cosine
                if not near.any():
                    continue
                i, j = i[near], j[near]
                # A pair counts in the first table where it meets.
                new = ~((keys[i] == keys[j]) & earlier[i]).any(axis=1)
                i, j = i[new], j[new]
                np.add.at(found, i, copies[j])
                np.add.at(found, j, copies[i])
                groups.link(i, j)
            some = found > 0
            yield pd.DataFrame({"first_id": first_id[some], "content": frame["content"].to_numpy()[some], "found": found[some],
                                "root": first_id[groups.root[some]]})

    buckets = dealt.withColumn("of_table", F.col("table"))
    links = (tiled(buckets, ["of_table", "dims", "key"], F.col("content"), size)
             .mapInPandas(linked, "first_id long, content long, found long, root long").checkpoint())
    roots = connected_components(links.select(F.col("first_id").alias("u"), F.col("root").alias("v")))
    counts = links.groupBy("first_id", "content").agg(F.sum("found").alias("found"))
    known = (signed.select("vector", "first_id", "copies", "content").join(counts, ["first_id", "content"], "left")
             .join(roots, F.col("first_id") == F.col("node"), "left")
             .select("vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    unlinked = F.col("component_id").isNull()
    return (rows.join(known, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(unlinked, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
