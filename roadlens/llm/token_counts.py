"""Token counts of whole texts; huge ones are encoded in overlapping chunks that are spliced where they agree."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.units import WORD_END, load_tokenizer, tokenizer_memo
from roadlens.session import ensure_checkpoint_dir


def short_counts(text: Column, tokenizer: str) -> Column:
    """Token counts of texts that are encoded as one piece."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = tokenizer_memo(tokenizer, len, sum)
        for texts in batches:
            yield pd.Series(list(memo.encode(texts)), dtype="int64")

    return count(text)


def chunk_boundaries(text: str, start: int, ends_text: bool, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Places in the whole text where an encoding of this chunk can be spliced, and its tokens before each.

    A place counts where a token ends and a word ends, so what follows is
    encoded alike however far back the encoding began. The text's end counts too.
    """
    ends = np.array([end for _, end in tokenizer.encode(text, add_special_tokens=False).offsets], np.int64)
    places = np.array([m.start() for m in WORD_END.finditer(text)] + [len(text)] * ends_text, np.int64)
    places = places[np.isin(places, ends)] if len(ends) else places[:0]
    return places + start, np.searchsorted(ends, places, side="right")


def _spliced(texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """``key``, ``n_tokens`` of long texts; null where two neighbouring chunks share no place to splice them."""
    length = F.length("text")
    chunks = (texts.select("key", "text", length.alias("length"), F.explode(F.sequence(F.lit(0), length - 1, F.lit(chunk))).alias("start"))
              .select("key", "start", "length", F.substring("text", F.col("start") + 1, F.lit(chunk + overlap)).alias("piece"))
              .repartition("key", "start"))

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_tokenizer(tokenizer)
        for frame in frames:
            out = []
            for key, start, length, piece in frame.itertuples(index=False):
                places, before = chunk_boundaries(piece, start, start + len(piece) == length, model)
                if start:
                    head = (places > start) & (places <= start + overlap)
                    out.append((key, start, None, None, places[head], before[head]))
                if start + chunk < length:
                    tail = places > start + chunk
                    out.append((key, start + chunk, places[tail], before[tail], None, None))
                else:
                    out.append((key, length, [length], [before[-1]], [length], [0]))
            yield pd.DataFrame(out, columns=["key", "seam", "left_at", "left_n", "right_at", "right_n"])

    lists = ["left_at", "left_n", "right_at", "right_n"]
    seams = (chunks.mapInPandas(encoded, "key string, seam long, " + ", ".join(f"{x} array<long>" for x in lists))
             .groupBy("key", "seam").agg(*(F.first(x, ignorenulls=True).alias(x) for x in lists))
             .withColumn("at", F.array_min(F.array_intersect("left_at", "right_at"))))
    count = lambda side: F.element_at(f"{side}_n", F.array_position(f"{side}_at", F.col("at")).cast("int"))
    # Each chunk counts from its own splice to the next, so the seams' differences add up to the text's tokens.
    tokens = F.when(F.col("at").isNotNull(), count("left") - count("right"))
    return (seams.select("key", tokens.alias("tokens")).groupBy("key")
            .agg(F.when(F.count("tokens") == F.count("*"), F.sum("tokens")).alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = 65_536,
                 overlap: int = 512) -> DataFrame:
    """Count every text's tokens as the tokenizer file gives them for the whole text.

    Texts of more than ``chunk`` characters are encoded in chunks on any
    executor. Each chunk reads ``overlap`` characters into the next one, and the
    two are spliced at the first place where both end a token at a word's end.
    Where they share none, the text is done again with the overlap widened, up
    to the whole text. Special tokens' strings count as the library's default
    has them; none are added.

    Returns each row's id, ``n_bytes`` (UTF-8) and ``n_tokens``. Null and empty
    texts have 0 of both. Repeated rows each get their count. Other columns are
    not read; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    short = rows.where(F.length("text") <= chunk).select(id_col, n_bytes, short_counts(F.col("text"), tokenizer).alias("n_tokens"))
    long_rows = rows.where(F.length("text") > chunk).withColumn("key", F.sha2("text", 256))
    left = long_rows.select("key", "text").dropDuplicates(["key"])
    done = []
    while True:
        counted = _spliced(left, tokenizer, chunk, overlap).checkpoint()
        done.append(counted.where("n_tokens is not null"))
        failed = counted.where("n_tokens is null").select("key")
        if failed.isEmpty():
            break
        left, overlap = left.join(failed, "key", "left_semi"), overlap * 8
    counts = reduce(DataFrame.unionByName, done)
    return short.unionByName(long_rows.select(id_col, n_bytes, "key").join(counts, "key").drop("key"))
