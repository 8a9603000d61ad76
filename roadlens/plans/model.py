"""Injury-model jobs: split, training patterns, fit, scores, AUCs, confusion counts and the analysis reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import cleaning, model
from roadlens.operators import profiles
from roadlens.plans import history as hist

from roadlens.session import configure, ensure_checkpoint_dir, scratch_path
from roadlens.sources.history import read_cleaned, write_cleaned


@dataclass
class TrainedModel:
    """A fitted model with the weighted patterns it was trained and evaluated on."""

    model: model.InjuryModel
    patterns: DataFrame  # FEATURES, label, is_train, crashes (checkpointed)
    model_rows: DataFrame  # crash_record_id, FEATURES, label, is_train (lazy)


def train_from_rows(rows: DataFrame, seed: int = model.DEFAULT_SEED) -> TrainedModel:
    """Split the modelling rows, reduce them to weighted patterns and fit the model.

    The patterns are checkpointed to the shared folder: the optimiser reads
    them many times, and they survive the loss of any executor.
    """
    with_side = model.split(rows, seed)
    ensure_checkpoint_dir(rows.sparkSession)
    pats = model.patterns(with_side, extra_keys=["is_train"]).checkpoint(eager=True)
    fitted = model.fit(pats.where("is_train"))
    return TrainedModel(fitted, pats, with_side)


def train(spark: SparkSession, tables_dir: str, seed: int = model.DEFAULT_SEED) -> TrainedModel:
    return train_from_rows(hist.model_input(spark, tables_dir), seed)


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = model.DEFAULT_SEED) -> DataFrame:
    rows = hist.model_input(spark, tables_dir)
    return rows.select("crash_record_id", model.is_train("crash_record_id", seed).alias("is_train"))


def feature_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.patterns(hist.model_input(spark, tables_dir))


def injury_model_coefficients(spark: SparkSession, tables_dir: str, seed: int = model.DEFAULT_SEED) -> DataFrame:
    return train(spark, tables_dir, seed).model.coefficient_rows(spark)


def _side_auc(trained: TrainedModel, train_side: bool) -> DataFrame:
    side = trained.patterns.where(F.col("is_train") == F.lit(train_side))
    scored = side.withColumn("probability", trained.model.probability())
    prefix = "train" if train_side else "test"
    return model.exact_auc(scored, "probability", "label", "crashes").select(
        F.col("auc").alias(f"{prefix}_auc"), F.col("rows").alias(f"{prefix}_rows"))


def holdout_auc(spark: SparkSession, tables_dir: str, seed: int = model.DEFAULT_SEED) -> DataFrame:
    return _side_auc(train(spark, tables_dir, seed), train_side=False)


def training_auc(spark: SparkSession, tables_dir: str, seed: int = model.DEFAULT_SEED) -> DataFrame:
    return _side_auc(train(spark, tables_dir, seed), train_side=True)


def holdout_confusion(spark: SparkSession, tables_dir: str, seed: int = model.DEFAULT_SEED) -> DataFrame:
    trained = train(spark, tables_dir, seed)
    test = trained.patterns.where(~F.col("is_train"))
    return (test.withColumn("prediction", trained.model.prediction())
            .groupBy("label", "prediction").agg(F.sum("crashes").cast("bigint").alias("crashes")))


def injury_scores(spark: SparkSession, tables_dir: str, seed: int = model.DEFAULT_SEED) -> DataFrame:
    trained = train(spark, tables_dir, seed)
    test = trained.model_rows.where(~F.col("is_train"))
    return trained.model.score(test).select("crash_record_id", "label", "margin", "probability", "prediction")


def flagged_predictions(spark: SparkSession, tables_dir: str, seed: int = model.DEFAULT_SEED) -> DataFrame:
    trained = train(spark, tables_dir, seed)
    test = trained.model_rows.where(~F.col("is_train"))
    return (test.withColumn("prediction", trained.model.prediction())
            .where((F.col("label") != 0) | (F.col("prediction") != 0))
            .select("crash_record_id", "label", "prediction"))


def metrics(spark: SparkSession, trained: TrainedModel, excluded: DataFrame) -> DataFrame:
    """One (name, value) row per coefficient, the intercept, both AUCs and the row counts."""
    coefs = trained.model.coefficient_rows(spark).select(F.col("feature").alias("name"),
                                                         F.col("coefficient").alias("value"))
    train_m = _side_auc(trained, True)
    test_m = _side_auc(trained, False)
    return coefs.unionByName(
        train_m.select(F.stack(F.lit(2), F.lit("train_auc"), F.col("train_auc"),
                               F.lit("train_rows"), F.col("train_rows").cast("double")).alias("name", "value"))
    ).unionByName(
        test_m.select(F.stack(F.lit(2), F.lit("test_auc"), F.col("test_auc"),
                              F.lit("test_rows"), F.col("test_rows").cast("double")).alias("name", "value"))
    ).unionByName(
        excluded.select(F.lit("excluded_rows").alias("name"), F.col("excluded_rows").cast("double").alias("value")))


def analyse_cleaned(spark: SparkSession, tables_dir: str, cleaned_path: str | None = None,
                    fmt: str = "parquet", seed: int = model.DEFAULT_SEED) -> DataFrame:
    """From a saved cleaned table: fit the model and report coefficients, AUCs and row counts.

    Without ``cleaned_path`` the history in ``tables_dir`` is cleaned and saved
    to a new folder under the shared folder first; the job then reads the
    saved table back with its declared column types.
    """
    configure(spark)
    if cleaned_path is None:
        cleaned_path = scratch_path(spark, "cleaned_history")
        write_cleaned(hist.cleaned_history(spark, tables_dir), cleaned_path, fmt)
    cleaned = read_cleaned(spark, cleaned_path, fmt)
    trained = train_from_rows(cleaning.model_input(cleaned), seed)
    return metrics(spark, trained, cleaning.count_excluded(cleaned))


@dataclass
class HistoryAnalysis:
    metrics: DataFrame
    crashes_by_hour: DataFrame


def analyse_history_results(spark: SparkSession, tables_dir: str, seed: int = model.DEFAULT_SEED) -> HistoryAnalysis:
    """Raw export to hourly counts and model metrics in one run, writing no cleaned table."""
    raw = hist.history(spark, tables_dir)
    cleaned = cleaning.clean(raw)
    trained = train_from_rows(cleaning.model_input(cleaned), seed)
    return HistoryAnalysis(metrics(spark, trained, cleaning.count_excluded(cleaned)),
                           profiles.counts_by_calendar_field(raw, "crash_hour"))


def analyse_history(spark: SparkSession, tables_dir: str, seed: int = model.DEFAULT_SEED) -> DataFrame:
    return analyse_history_results(spark, tables_dir, seed).metrics


