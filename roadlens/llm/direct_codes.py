"""Token files of directly addressable codes: any token can be read without decoding those before it.

A file is a Parquet dataset of segments, each a run of whole documents in id
order. A segment's ids are cut into 8-bit chunks. Level 0 holds the lowest chunk
of every id; a bitmap says which ids go on, and only those have a chunk in the
next level. A rank directory counts the bitmap's ones before every 512th bit, so
the place of an id's next chunk is found from one entry and at most 64 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.units import WordIds, WordMemo, load_tokenizer, tokenizer_memo

RANK_BITS = 512
LEVELS = "array<struct<chunks: binary, more: binary, ranks: binary>>"
SEGMENT = f"part int, start long, n_tokens long, doc_ids array<long>, doc_starts array<long>, levels {LEVELS}"


@lru_cache(maxsize=1)
def id_memo(tokenizer: str) -> WordIds | WordMemo:
    """Texts' ids as bytes; a Python worker keeps the words it knows from task to task."""
    model = load_tokenizer(tokenizer)
    if WordIds.fits(model):
        return WordIds(model)
    return tokenizer_memo(tokenizer, lambda e: np.array(e.ids, "<u4").tobytes(), b"".join)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BITS // 8), dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4")
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


def decode_levels(levels: list) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        low = chunks.astype(np.uint32)
        low[more] |= ids << 8
        ids = low
    return ids


def read_id(levels: list, position: int) -> int:
    """One id, from one chunk, one bit and one rank entry of each of its levels."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * depth)
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = position // RANK_BITS
        rank = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
        before = level["more"][block * RANK_BITS // 8:byte] + bytes([level["more"][byte] & ((1 << bit) - 1)])
        position = rank + int.from_bytes(before, "little").bit_count()
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 segment_tokens: int = 1 << 20) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids in ascending id order.

    Null and empty texts hold the end id only. Null ids come first; rows that
    repeat an id stay side by side, ordered by text. Other columns are not
    written; an empty table gives a file without segments.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = id_memo(tokenizer)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, starts, held, size = [], [], [], 0

        def segment() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pd.DataFrame([(part, start, size, doc_ids, starts, encode_levels(ids))],
                                columns=["part", "start", "n_tokens", "doc_ids", "doc_starts", "levels"])

        for frame in frames:
            for doc_id, ids in zip(frame["id"], memo.encode(frame["text"])):
                ids += end
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                starts.append(size)
                held.append(ids)
                size += len(ids) // 4
                if size >= segment_tokens:
                    yield segment()
                    start, doc_ids, starts, held, size = start + size, [], [], [], 0
        if held:
            yield segment()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
     .repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
     .mapInPandas(segments, SEGMENT).write.option("compression", "zstd").parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The file's segments, with ``start`` counted from the file's first token.

    Segments know their start within the part that wrote them; one total per
    part, of which there are no more than write tasks, gives the parts' starts.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
             .select("part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before")))
    return segments.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_documents(spark: SparkSession, path: str, schema: str = "ids array<long>",
                   make: Callable[[np.ndarray], tuple] = lambda ids: (ids.astype(np.int64),)) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens``, and what ``make`` gives for its ids, named in ``schema``."""
    names = ["doc_id", "start", "n_tokens", *(c.split()[0] for c in schema.split(","))]

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids = decode_levels(row.levels)
                ends = [*row.doc_starts[1:], len(ids)]
                yield pd.DataFrame([(None if pd.isna(d) else int(d), row.start + a, b - a, *make(ids[a:b]))
                                    for d, a, b in zip(row.doc_ids, row.doc_starts, ends)], columns=names).astype({"doc_id": "Int64"})

    return (read_segments(spark, path).select("start", "doc_ids", "doc_starts", "levels")
            .mapInPandas(documents, f"doc_id long, start long, n_tokens long, {schema}"))


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The token at a place counted from the file's first one; reads one segment and decodes one id."""
    here = read_segments(spark, path).where((F.col("start") <= position) & (F.col("start") + F.col("n_tokens") > position))
    row = here.select("start", "levels").first()
    if row is None:
        raise IndexError(f"the file has no token {position}")
    return read_id(row.levels, position - row.start)
