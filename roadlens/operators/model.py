"""The injury-risk model: seeded split, weighted training patterns, logistic fit, scoring and exact AUC.

All 13 features are small integer codes, so the modelling rows collapse into
a few thousand distinct (features, label, side) patterns however large the
history is. The model is fitted on those patterns with their row counts as
weights, which gives the same likelihood (and so the same fit) as the rows
themselves while the optimiser's passes touch kilobytes instead of the full
table. Scoring is a plain column expression with the fitted coefficients as
literals, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.schemas import FEATURES

DEFAULT_SEED = 12345
# A row trains when the first 8 hex digits of md5('<seed>:<crash id>') are
# below this value: 0xcccccccd / 2**32 = 80% of the range.
TRAIN_BELOW_HEX = "cccccccd"


def is_train(crash_record_id: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Seeded, partition-independent 80/20 assignment from a hash of the seed and the crash id.

    Equal ids always land on the same side, and the answer does not depend
    on partitioning or row order (unlike a seeded ``randomSplit``).
    """
    cid = F.col(crash_record_id) if isinstance(crash_record_id, str) else crash_record_id
    digest = F.md5(F.encode(F.concat(F.lit(f"{seed}:"), cid), "UTF-8"))
    return F.substring(digest, 1, 8) < F.lit(TRAIN_BELOW_HEX)


def split(model_rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return model_rows.withColumn("is_train", is_train("crash_record_id", seed))


def patterns(model_rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Distinct (13 features, label[, extra keys]) combinations with their row counts as ``crashes``."""
    keys = FEATURES + ["label"] + (extra_keys or [])
    return model_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("crashes"))


@dataclass(frozen=True)
class InjuryModel:
    """Fitted coefficients (feature order of FEATURES) and intercept, on the original feature scale."""

    coefficients: tuple[float, ...]
    intercept: float

    def margin(self) -> Column:
        expr = F.lit(float(self.intercept))
        for name, coef in zip(FEATURES, self.coefficients):
            expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
        return expr

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def prediction(self, threshold: float = 0.5) -> Column:
        return (self.probability() > F.lit(threshold)).cast("int")

    def score(self, df: DataFrame) -> DataFrame:
        """Add margin, probability and predicted class (threshold 0.5)."""
        return (df.withColumn("margin", self.margin())
                .withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
                .withColumn("prediction", (F.col("probability") > F.lit(0.5)).cast("int")))

    def coefficient_rows(self, spark) -> DataFrame:
        rows = [(i + 1, name, float(c)) for i, (name, c) in enumerate(zip(FEATURES, self.coefficients))]
        rows.append((len(FEATURES) + 1, "intercept", float(self.intercept)))
        return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def check_training_set(train_patterns: DataFrame) -> None:
    """Raise a clear error when the training set is empty or holds one label only."""
    labels = {r["label"]: r["n"] for r in
              train_patterns.groupBy("label").agg(F.sum("crashes").alias("n")).collect()}
    if not labels:
        raise ValueError("the training set is empty: no modelling rows fell on the training side")
    if len(labels) < 2:
        raise ValueError(f"the training set holds one label only ({next(iter(labels))}); "
                         "a logistic model needs both injury and non-injury crashes")


def fit(train_patterns: DataFrame, max_iter: int = 200, tol: float = 1e-10) -> InjuryModel:
    """Unpenalised binary logistic regression of label on the 13 features, weighted by pattern counts.

    Weighted patterns give exactly the unweighted row likelihood. No penalty
    and an intercept, fitted to maximum likelihood (L-BFGS to a tight tolerance).
    """
    check_training_set(train_patterns)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        train_patterns.withColumn("weight", F.col("crashes").cast("double")))
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                            standardization=True, maxIter=max_iter, tol=tol, family="binomial")
    model = lr.fit(assembled.withColumn("label", F.col("label").cast("double")))
    return InjuryModel(tuple(float(x) for x in model.coefficients.toArray()), float(model.intercept))


def exact_auc(scored: DataFrame, score: str = "probability", label: str = "label",
              weight: str | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties in score counting one half (one row: ``auc``, ``rows``).

    Rows are first reduced to (score -> positive and negative weight) with a
    two-phase aggregate; the ranking pass then runs over distinct scores only,
    which for this model are bounded by the distinct feature patterns.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    by_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(F.lit(0.0))).alias("pos"),
        F.sum(F.when(F.col(label) == 0, w).otherwise(F.lit(0.0))).alias("neg"))
    below = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0.0)))
    return ranked.agg(
        (F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg")))
         / (F.sum("pos") * F.sum("neg"))).alias("auc"),
        F.coalesce(F.sum(F.col("pos") + F.col("neg")), F.lit(0.0)).cast("bigint").alias("rows"))
