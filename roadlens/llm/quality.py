"""Text quality by nearest neighbours: labelled documents vote on every other one in a latent semantic space."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir

SPACE = re.compile(rb"\s")
# Terms are hash buckets of words and, after those, of the words' shapes; the last one counts words that repeat the one before.
WORDS, SHAPES = 4096, 1024
TERMS = WORDS + SHAPES + 1
LETTER = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
KIND = bytes(ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127 else ord("0") if 48 <= b <= 57 else b for b in range(256))


def text_terms(text: str | None, block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """The terms that a text has, in order, and how often each stands in it.

    A word's shape is what stands between white space with its letters and
    digits made alike and runs cut to one: ``Word`` is ``Aa``, ``12.5%`` is ``0.0%``.
    """
    data, at = (text or "").encode(), 0
    words: Counter = Counter()
    shapes: Counter = Counter()
    repeats = 0
    while at < len(data):
        cut = SPACE.search(data, at + block)  # a long text is never one list of words
        part, at = data[at:cut.start() if cut else len(data)], cut.start() if cut else len(data)
        found = part.lower().translate(LETTER).split()
        words.update(found)
        repeats += sum(map(eq, found, islice(found, 1, None)))
        kinds = np.frombuffer(part.translate(KIND), np.uint8)
        shapes.update(kinds[np.flatnonzero(np.diff(kinds, prepend=0))].tobytes().split())
    totals = np.zeros(TERMS, np.int64)
    for counts, first, size in ((words, 0, WORDS), (shapes, WORDS, SHAPES)):
        buckets = np.fromiter(map(crc32, counts), np.int64, len(counts)) % size
        np.add.at(totals, first + buckets, np.fromiter(counts.values(), np.int64, len(counts)))
    totals[-1] = repeats
    some = np.flatnonzero(totals)
    return some, totals[some]


def weigh(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of a text's terms; its words and its shapes have a length of one each."""
    words = terms < WORDS
    weights = np.where(words, 1 + np.log(counts), counts) * idf[terms]
    for part in (words, ~words):
        weights[part] /= max(np.linalg.norm(weights[part]), 1e-12)
    return weights


@dataclass
class Neighbours:
    """Labelled documents as unit vectors of a latent space, with each term's weight and direction there."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def document_weights(docs: DataFrame) -> np.ndarray:
    """Each term's inverse document frequency over all of ``docs`` (a ``text`` column)."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(TERMS + 1, np.int64)
        for frame in frames:
            for text in frame["text"]:
                seen[text_terms(text)[0]] += 1
            seen[-1] += len(frame)
        some = np.flatnonzero(seen)
        yield pd.DataFrame({"term": some, "n": seen[some]})

    counts = np.zeros(TERMS + 1)
    for term, n in docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def latent_basis(rows: DataFrame, rank: int, rounds: int = 4, spare: int = 8) -> np.ndarray:
    """The ``rank`` strongest directions (term by dimension) of documents given as ``terms`` and ``weights``.

    A randomised SVD: a random block is multiplied by the documents' matrix and
    its transpose on the executors, and made orthonormal after each round.
    """
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((TERMS, rank + spare)))[0]
    for _ in range(rounds):
        def product(frames: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(basis)
            for frame in frames:
                for terms, weights in zip(frame["terms"], frame["weights"]):
                    total[terms] += np.outer(weights, weights @ basis[terms])
            yield pd.DataFrame({"total": [total.tobytes()]})

        sums = sum((np.frombuffer(r.total).reshape(basis.shape) for r in rows.mapInPandas(product, "total binary").collect()), np.zeros_like(basis))
        strength, turn = np.linalg.eigh(basis.T @ sums)
        basis = np.linalg.qr(sums @ turn[:, np.argsort(-strength)])[0]
    return basis[:, :rank]


def unit_vector(text: str | None, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A text's direction in the latent space; zero for a text without terms."""
    terms, counts = text_terms(text)
    vector = weigh(terms, counts, idf) @ basis[terms]
    return vector / max(np.linalg.norm(vector), 1e-12)


def fit_neighbours(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                   max_rows: int = 4096, rank: int = 32, parts: int = 4) -> Neighbours:
    """Place labelled documents in a latent semantic space.

    Terms are weighed by how few of all documents have them. At most
    ``max_rows`` labelled documents, those whose ids have the smallest hashes,
    span the space and vote in it. Labels that are null, or whose document is
    missing, do not count; a repeated id counts once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    voters = (labels.select(F.col(id_col).alias("id"), F.col(label).cast("double").alias("label")).dropna().join(texts.select("id"), "id", "left_semi")
              .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id", F.lit("vote")), "id").limit(max_rows))
    idf = document_weights(texts)

    @F.pandas_udf("terms array<int>, weights array<double>")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        found = [text_terms(t) for t in texts]
        return pd.DataFrame({"terms": [t for t, _ in found], "weights": [weigh(t, n, idf) for t, n in found]})

    chosen = texts.join(F.broadcast(voters), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    rows = chosen.select("label", weighed("text").alias("w")).select("label", "w.*").repartition(parts).checkpoint()
    basis = latent_basis(rows, rank)
    vectors, voted = np.zeros((max_rows, rank)), np.zeros(max_rows)
    n = 0
    for n, row in enumerate(rows.toLocalIterator(), 1):
        vectors[n - 1], voted[n - 1] = np.array(row.weights) @ basis[row.terms], row.label
    vectors = vectors[:n] / np.maximum(np.linalg.norm(vectors[:n], axis=1, keepdims=True), 1e-12)
    return Neighbours(idf, basis, vectors, voted[:n])


def score(docs: DataFrame, neighbours: Neighbours, text_col: str = "text", into: str = "score", nearness: float = 0.02, block: int = 256) -> DataFrame:
    """Add (or replace) ``into``: the share of label 1 among the labelled documents, near ones counting most.

    The cosine of every document with every labelled one is computed, ``block``
    documents at a time; a vote's weight falls by a factor of e for each
    ``nearness`` that the cosine is lower. A null, empty or blank text is equally
    far from all, so it gets their mean. Without any labelled document all
    scores are 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(neighbours)

    @F.pandas_udf("double")
    def votes(texts: pd.Series) -> pd.Series:
        known, out = shared.value, np.full(len(texts), 0.5)
        for k in range(0, len(texts) if len(known.labels) else 0, block):
            units = np.stack([unit_vector(t, known.idf, known.basis) for t in texts[k:k + block]])
            weights = np.exp((units @ known.vectors.T - 1) / nearness)
            out[k:k + block] = weights @ known.labels / weights.sum(axis=1)
        return pd.Series(np.clip(out, 0, 1))

    return docs.withColumn(into, votes(F.col(text_col)))
