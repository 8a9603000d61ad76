"""Toxicity by a classifier chain: each category's model also sees the probabilities of the categories before it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)


def word_features(word: str) -> list[str]:
    """A word and its stems, which are marked so they are told apart from words."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def text_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class Chain:
    """The chosen features with, for each category in order, its weights: one per feature, one per earlier category, a bias."""

    categories: list[str]
    features: dict[str, int]
    weights: np.ndarray
    earlier: np.ndarray
    bias: np.ndarray

    def probabilities(self, present: list[list[int]]) -> np.ndarray:
        """Rows of category probabilities for texts given as the positions of their features."""
        sums = np.array([self.weights[p].sum(axis=0) for p in present]).reshape(len(present), len(self.categories))
        found = np.zeros_like(sums)
        for k in range(len(self.categories)):
            found[:, k] = 1 / (1 + np.exp(-np.clip(sums[:, k] + found[:, :k] @ self.earlier[k, :k] + self.bias[k], -50, 50)))
        return found


def choose_features(texts: DataFrame, categories: Sequence[str], count: int) -> list[str]:
    """The ``count`` features that tell most about any category, by their log-likelihood ratio over ``texts``."""
    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: Counter = Counter()
            for text, *labels in frame.itertuples(index=False):
                kind = sum(1 << k for k, label in enumerate(labels) if label)
                seen.update((f, kind) for f in {f for w in text_words(text) for f in word_features(w)})
            yield pd.DataFrame([(f, kind, n) for (f, kind), n in seen.items()], columns=["feature", "kind", "n"])

    totals = texts.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    counts = (texts.select("text", *categories).mapInPandas(tally, "feature string, kind long, n long").groupBy("feature")
              .agg(F.sum("n").cast("double").alias("n"), *(F.sum(F.when(F.col("kind").bitwiseAND(F.lit(1 << k)) != 0, F.col("n")).otherwise(0)).cast("double").alias(f"n{k}")
                                                             for k in range(len(categories)))).where("n >= 3"))
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = F.greatest(F.lit(0.0), F.lit(0.0), *(term(F.col(f"n{k}"), F.col("n") * (totals[k + 1] or 0) / max(totals[0], 1))
                                     + term(F.col("n") - F.col(f"n{k}"), F.col("n") * (totals[0] - (totals[k + 1] or 0)) / max(totals[0], 1))
                                     for k in range(len(categories)) if totals[0] and 0 < (totals[k + 1] or 0) < totals[0]))
    return [r.feature for r in counts.orderBy(ratio.desc(), "feature").limit(count).collect()]


def present_features(text: str | None, features: dict[str, int], known: dict[str, tuple[int, ...]]) -> list[int]:
    """Positions of a text's features; ``known`` remembers those of its words."""
    found: set[int] = set()
    for word in text_words(text):
        hits = known.get(word)
        if hits is None:
            if len(known) > 500_000:
                known.clear()
            hits = known[word] = tuple(features[f] for f in word_features(word) if f in features)
        if hits:
            found.update(hits)
    return sorted(found)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
              max_rows: int = 20_000, max_features: int = 2_000, folds: int = 3, strength: float = 1e-4) -> Chain:
    """Fit a chain of logistic regressions on labelled documents.

    ``labels`` has the id and a 0/1 column per category. A later category learns
    from probabilities that models fitted on the other ``folds`` gave for the
    earlier ones, so it sees them as good or bad as they will be on new texts.
    At most ``max_rows`` labelled documents are used, chosen by a hash of their
    ids. A category with one outcome only is given that outcome, and one half
    without any labelled document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = labels.select(F.col(id_col).alias("id"), *(F.col(c).cast("int").alias(c) for c in categories)).dropna().dropDuplicates(["id"])
    share = max_rows / max(labelled.count(), 1)
    chosen = labelled.where(F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
            .withColumn("fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(folds)).cast("int")).checkpoint())
    features = {f: k for k, f in enumerate(choose_features(rows, categories, max_features))}
    size = max(len(features), 1)

    known: dict[str, tuple[int, ...]] = {}  # travels empty; each task fills its own

    @F.udf(VectorUDT())
    def vector(text: str | None) -> SparseVector:
        return Vectors.sparse(size, [(k, 1.0) for k in present_features(text, features, known)])

    data = rows.withColumn("present", vector("text")).drop("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism).checkpoint()
    weights, earlier, bias = np.zeros((size, len(categories))), np.zeros((len(categories), len(categories))), np.zeros(len(categories))
    for k, category in enumerate(categories):
        inputs = VectorAssembler(inputCols=["present", *(f"chance{j}" for j in range(k))], outputCol="inputs")
        learner = LogisticRegression(featuresCol="inputs", labelCol=category, probabilityCol="chances", regParam=strength, maxIter=40)
        counts = {(r.fold, r[category]) for r in data.select("fold", category).distinct().collect()}
        outcomes = {outcome for _, outcome in counts}
        if len(outcomes) == 2:
            ready = inputs.transform(data)
            model = learner.fit(ready)
            weights[:, k], earlier[k, :k], bias[k] = model.coefficients.toArray()[:size], model.coefficients.toArray()[size:], model.intercept
        else:
            bias[k] = sum(50 if outcome else -50 for outcome in outcomes)
        if k + 1 < len(categories):
            unseen = []
            for f in range(folds):
                others = {outcome for fold, outcome in counts if fold != f}
                if len(others) == 2:
                    unseen.append(learner.fit(ready.where(F.col("fold") != f)).transform(ready.where(F.col("fold") == f)).select(*data.columns, vector_to_array("chances")[1].alias(f"chance{k}")))
                else:
                    unseen.append(data.where(F.col("fold") == f).select(*data.columns, F.lit(float(max(others, default=0.5))).alias(f"chance{k}")))
            data = reduce(DataFrame.unionByName, unseen).checkpoint()
    return Chain(list(categories), features, weights, earlier, bias)


def score(docs: DataFrame, chain: Chain, text_col: str = "text", into: str = "chances") -> DataFrame:
    """Add ``into``: a struct with the chain's probability of each category for the whole text.

    Null and empty texts get the probabilities of a text without any of the
    chosen features. An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"{c} double" for c in chain.categories))
    def chances(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            present = [present_features(t, shared.value.features, known) for t in texts]
            yield pd.DataFrame(shared.value.probabilities(present), columns=shared.value.categories)

    return docs.withColumn(into, chances(F.col(text_col)))
