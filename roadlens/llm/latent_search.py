"""Benchmark decontamination: a latent semantic search for benchmark passages in documents, checked word by word.

The benchmark's passages span a space found by a randomised SVD of their TF-IDF
matrix. Passages of every document are projected into it; those that point the
same way as a benchmark passage are compared with it by their longest common
subsequence, and a partial match also has to contain the answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.units import WORD_END
from roadlens.session import scratch_path

WORD = re.compile(r"\w+")
PASSAGE, STEP = 32, 16
# Weight of a word that no benchmark item has, as a share of the median word's: in full, it would hide short items among other words.
OTHER_WORDS = 0.3


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        if match := places.get(word, 0):
            both = row & match
            row = ((row + both) | (row - both)) & full
    return len(a) - row.bit_count()


@dataclass
class Passages:
    """Benchmark items, their answers and their passages as word ids from 1 up; ``item`` has the place of each passage's item."""

    item_ids: list
    words: dict[str, int]
    texts: list[np.ndarray]
    answers: list[np.ndarray]
    item: list[int]
    ids: list[np.ndarray]


def benchmark_passages(items: list[tuple], answer_words: int) -> Passages:
    """Cut the texts of (id, text, answer) into passages; without an answer of its own, an item's is its last words."""
    words: dict[str, int] = {}
    known = lambda text: np.array([words.setdefault(w, len(words) + 1) for w in words_of(text)], np.int64)
    texts = [known(text) for _, text, _ in items]
    answers = [known(answer) if answer else text[-answer_words:] for (*_, answer), text in zip(items, texts)]
    cut = [(k, text[start:start + PASSAGE]) for k, text in enumerate(texts) if len(text) for start in range(0, max(len(text) - STEP, 1), STEP)]
    return Passages([i for i, *_ in items], words, texts, answers, [k for k, _ in cut], [ids for _, ids in cut])


def latent_basis(spark, passages: Passages, idf: np.ndarray, rank: int, rounds: int = 4) -> np.ndarray:
    """An orthonormal basis (word by dimension) of the strongest directions of the passages' TF-IDF matrix.

    A randomised SVD: a random block is multiplied by the matrix and its
    transpose, and made orthonormal again after each round. All rounds run in
    one task, which has the passages of one block of items; the driver gets the
    finished basis and no sums on the way to it.
    """
    rank = min(rank + 16, len(passages.ids), len(idf))
    kept = max(rank - 16, 1) if rank > 16 else rank

    def directions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counted = [np.unique(ids, return_counts=True) for frame in frames for ids in frame["ids"]]
        weighted = [(words, times * idf[words]) for words, times in counted]
        basis = np.linalg.qr(np.random.default_rng(5).standard_normal((len(idf), rank)))[0]
        for _ in range(rounds):
            sums = np.zeros_like(basis)
            for words, weights in weighted:
                sums[words] += np.outer(weights, weights @ basis[words])
            strength, turn = np.linalg.eigh(basis.T @ sums)
            basis = np.linalg.qr(sums @ turn[:, np.argsort(-strength)])[0]
        yield pd.DataFrame({"basis": [basis[:, :kept].tobytes()]})

    rows = spark.createDataFrame([(p.tolist(),) for p in passages.ids], "ids array<long>").coalesce(1)
    return np.frombuffer(rows.mapInPandas(directions, "basis binary").collect()[0].basis).reshape(len(idf), kept)


def known_words(text: str, words: dict[str, int], block: int = 1 << 21) -> bytes:
    """A text as word ids (32-bit, 0 for other words); a long one is split where words end, so it is never one list."""
    parts, at = [], 0
    while at < len(text):
        cut = WORD_END.search(text, at + block)
        end = cut.start() if cut else len(text)
        parts.append(np.fromiter(map(words.get, WORD.findall(text[at:end].lower()), repeat(0)), "<u4").tobytes())
        at = end
    return b"".join(parts)


def word_ids(docs: DataFrame, id_col: str, text_col: str, words: dict[str, int]) -> DataFrame:
    """Each text as the benchmark's word ids, saved in the session's shared folder."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([known_words(text, shared.value) for text in texts], dtype=object)

    path = scratch_path(docs.sparkSession, "word-ids")
    docs.select(F.col(id_col).alias("doc_id"), ids(F.coalesce(F.col(text_col), F.lit(""))).alias("ids")).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def inverse_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """Log of all documents over those that hold each word id; 0 for other words."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = np.zeros(size, np.int64)
            for ids in frame["ids"]:
                seen[np.unique(np.frombuffer(ids, "<u4"))] += 1
            seen[0] = len(frame)
            some = np.flatnonzero(seen)
            yield pd.DataFrame({"word": some, "n": seen[some]})

    counts = np.zeros(size)
    for row in texts.select("ids").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    idf = np.log((1 + counts[0]) / (1 + np.minimum(counts, counts[0]))) + 1e-3
    idf[0] = 0
    return idf


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text: str = "text", answer_col: str | None = None, rank: int = 192, cosine: float = 0.3, copied: float = 0.8,
                  paraphrased: float = 0.7, answer_words: int = 8, block: int = 256) -> DataFrame:
    """Documents that hold a benchmark item, with the item.

    A document's passages are ``PASSAGE`` words long and begin every ``STEP``
    words, and so do a benchmark item's. Where two of them reach ``cosine``, the
    words around the document's are compared with the whole item. It is a hit
    if the longest common subsequence has ``copied`` of the item's words, or
    ``paraphrased`` of them and ``copied`` of its answer's.

    The benchmark is a set of stated queries: it is searched for in blocks of
    ``block`` items, each with a space of its own, against all documents.
    Returns ``id_col``, ``item_col``, and the best hit's ``cosine`` and
    ``overlap``; a row for each document and item. Null and empty texts, on
    either side, hit nothing. Repeated rows each have their hits. An empty
    benchmark or an empty table gives no rows.
    """
    spark = docs.sparkSession
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    queries = benchmark.select(F.col(item_col).alias("id"), F.col(item_text).alias("text"), answer.alias("answer"))
    queries = queries.coalesce(1).sortWithinPartitions("id", "text").toLocalIterator()  # a job for each partition otherwise
    schema = f"`{id_col}` long, `{item_col}` long, cosine double, overlap double"
    found, items = [], []
    for query in [*queries, None]:
        if query is not None:
            items.append(tuple(query))
        if items and (query is None or len(items) == block):
            passages = benchmark_passages(items, answer_words)
            if passages.ids:
                found.append(_search(docs, passages, id_col, text_col, rank, cosine, copied, paraphrased, schema))
            items = []
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def _search(docs: DataFrame, passages: Passages, id_col: str, text_col: str, rank: int, cosine: float, copied: float, paraphrased: float,
            schema: str) -> DataFrame:
    spark = docs.sparkSession
    coded = word_ids(docs, id_col, text_col, passages.words)
    idf = inverse_frequencies(coded, len(passages.words) + 1)
    basis = (latent_basis(spark, passages, idf, rank) * idf[:, None]).astype(np.float32)
    targets = np.stack([basis[p].sum(axis=0) for p in passages.ids])
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-12)
    fewest = min(int(np.ceil(paraphrased * len(t))) for t in passages.texts if len(t))
    longest, other = max(map(len, passages.texts)), OTHER_WORDS * float(np.median(idf[1:]))
    shared = spark.sparkContext.broadcast((passages, basis, targets))

    def hits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passages, basis, targets = shared.value
        items, answers = [t.tolist() for t in passages.texts], [a.tolist() for a in passages.answers]
        # A common subsequence that is long enough has at least one of these words, an item's rarest.
        rare = [set(sorted(t, key=lambda w: -idf[w])[:len(t) - int(paraphrased * len(t)) + 1]) for t in items]
        for frame in frames:
            texts = [np.frombuffer(data, "<u4") for data in frame["ids"]]
            best: dict[tuple[int, int], tuple[float, float]] = {}
            here, words, place, there = -1, [], -1, set()
            for text, start, passage, near in candidates(texts, basis, targets, fewest, longest, cosine, other):
                if text != here:
                    here, words, place = text, texts[text].tolist(), -1
                if start != place:
                    place, there = start, set(words[max(start - longest, 0):start + PASSAGE + longest])
                k = passages.item[passage]
                if rare[k].isdisjoint(there) or best.get((text, k), (0.0,))[0] == 1:
                    continue
                item = items[k]
                if sum(w in there for w in item) < paraphrased * len(item):
                    continue  # so is any common subsequence
                around = words[max(start - len(item), 0):start + PASSAGE + len(item)]
                overlap = common_length(item, around) / len(item)
                if overlap >= copied or overlap >= paraphrased and common_length(answers[k], around) >= copied * len(answers[k]):
                    best[text, k] = max(best.get((text, k), (0.0, 0.0)), (overlap, near))
            out = [(frame["doc_id"].iat[text], passages.item_ids[k], near, overlap) for (text, k), (overlap, near) in best.items()]
            yield pd.DataFrame(out, columns=["doc", "item", "cosine", "overlap"]).astype({"doc": "Int64", "item": "Int64"}).set_axis(
                [c.split()[0].strip("`") for c in schema.split(", ")], axis=1)

    return coded.mapInPandas(hits, schema)


def candidates(texts: list[np.ndarray], basis: np.ndarray, targets: np.ndarray, fewest: int, longest: int, cosine: float,
               other: float, block: int = 2048) -> Iterator[tuple[int, int, int, float]]:
    """Texts' passages (text, start) with the benchmark passages they resemble, a bounded number of passages at a time.

    A passage with its surroundings must have ``fewest`` benchmark words, or no
    common subsequence could be long enough. A word that the benchmark lacks adds
    a direction of its own, of length ``other``.
    """
    # All texts lie in one grid of steps, each followed by a blank step; id 0 adds nothing to a sum.
    lengths = np.array([len(t) for t in texts], np.int64)
    steps = -(-lengths // STEP)
    first = np.concatenate([[0], np.cumsum(steps + 1)])
    grid = np.zeros((first[-1], STEP), np.uint32)
    for text, row in zip(texts, first):
        grid.reshape(-1)[row * STEP:row * STEP + len(text)] = text
    known = np.concatenate([[0], np.cumsum(grid.reshape(-1) > 0)])
    owner = np.repeat(np.arange(len(texts)), np.maximum(steps - 1, 1))
    at = np.arange(len(owner)) - np.searchsorted(owner, owner) + first[owner]
    begin, end = first[owner] * STEP, first[owner] * STEP + lengths[owner]
    reach = known[np.minimum(at * STEP + PASSAGE + longest, end)] - known[np.maximum(at * STEP - longest, begin)]
    keep = reach >= fewest
    owner, at, begin, end = owner[keep], at[keep], begin[keep], end[keep]
    stop = np.minimum(at * STEP + PASSAGE, end)
    others = stop - at * STEP - (known[stop] - known[at * STEP])
    for k in range(0, len(at), block):
        some = at[k:k + block]
        rows = np.union1d(some, some + 1)
        sums = basis[grid[rows, 0]]
        for column in range(1, STEP):
            sums += basis[grid[rows, column]]
        place = np.searchsorted(rows, some)
        vectors = sums[place] + sums[place + 1]
        length = np.sqrt((vectors ** 2).sum(axis=1) + others[k:k + block] * other ** 2)
        near = (vectors / np.maximum(length, 1e-12)[:, None].astype(np.float32)) @ targets.T
        rows, found = np.nonzero(near >= cosine)
        yield from zip(owner[k + rows].tolist(), (some[rows] * STEP - begin[k + rows]).tolist(), found.tolist(), near[rows, found].tolist())
