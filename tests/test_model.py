"""The injury model against a NumPy Newton fit, exact AUC against brute force, and the planted signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.operators import model
from roadlens.plans import history as hist
from roadlens.plans import model as model_jobs
from roadlens.schemas import FEATURES

from .conftest import tables


def newton_fit(x, y, w=None, iters=50):
    """Unpenalised logistic regression with an intercept by Newton's method (brute-force check)."""
    x1 = np.hstack([np.ones((x.shape[0], 1)), x])
    w = np.ones(len(y)) if w is None else w
    beta = np.zeros(x1.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x1 @ beta))
        grad = x1.T @ (w * (y - p))
        hess = x1.T @ (x1 * (w * p * (1 - p))[:, None])
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def brute_auc(scores, labels):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    greater = (pos[:, None] > neg[None, :]).sum()
    ties = (pos[:, None] == neg[None, :]).sum()
    return (greater + 0.5 * ties) / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def trained(spark):
    return model_jobs.train(spark, tables("sf0.01"))


@pytest.fixture(scope="module")
def rows(spark):
    df = model.split(hist.model_input(spark, tables("sf0.01")))
    pdf = df.toPandas()
    return pdf


def test_fit_matches_newton_on_the_rows(trained, rows):
    train = rows[rows.is_train]
    beta = newton_fit(train[FEATURES].to_numpy(float), train.label.to_numpy(float))
    got = np.array([trained.model.intercept, *trained.model.coefficients])
    assert np.allclose(got, beta, rtol=1e-4, atol=1e-4), (got, beta)


def test_planted_signal_is_found(trained):
    coefs = dict(zip(FEATURES, trained.model.coefficients))
    assert coefs["posted_speed_limit_int"] > 0.2
    assert coefs["dark_no_light"] > 0.3


def test_auc_matches_brute_force(spark, trained, rows):
    for side, name in [(False, "test_auc"), (True, "train_auc")]:
        part = rows[rows.is_train == side]
        x1 = np.hstack([np.ones((len(part), 1)), part[FEATURES].to_numpy(float)])
        beta = np.array([trained.model.intercept, *trained.model.coefficients])
        p = 1 / (1 + np.exp(-x1 @ beta))
        expected = brute_auc(np.round(p, 12), part.label.to_numpy())
        got = model_jobs._side_auc(trained, side).first()[0]
        assert abs(got - expected) < 1e-9, (name, got, expected)


def test_exact_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)], "probability double, label int")
    assert model.exact_auc(df).first()[0] == pytest.approx(brute_auc(np.array([0.5, 0.5, 0.9, 0.1]),
                                                                     np.array([1, 0, 1, 0])))


def test_weighted_patterns_equal_row_fit(spark, rows):
    pats = model.patterns(spark.createDataFrame(rows[rows.is_train].drop(columns=["is_train"])))
    pdf = pats.toPandas()
    beta_w = newton_fit(pdf[FEATURES].to_numpy(float), pdf.label.to_numpy(float), pdf.crashes.to_numpy(float))
    train = rows[rows.is_train]
    beta = newton_fit(train[FEATURES].to_numpy(float), train.label.to_numpy(float))
    assert np.allclose(beta_w, beta, atol=1e-8)


def test_split_is_partition_independent(spark):
    rows = hist.model_input(spark, tables("sf0.01")).select("crash_record_id")
    a = model.split(rows.repartition(2)).where("is_train").select("crash_record_id")
    b = model.split(rows.repartition(5)).where("is_train").select("crash_record_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = model.split(rows).agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert 0.77 < share < 0.83


def test_single_class_training_set_is_an_error(spark):
    df = spark.createDataFrame([tuple([0] * len(FEATURES)) + (0, 5)],
                               ", ".join(f"{c} int" for c in FEATURES) + ", label int, crashes bigint")
    with pytest.raises(ValueError, match="one label"):
        model.fit(df)
    with pytest.raises(ValueError, match="empty"):
        model.fit(df.where("false"))


def test_analyses_agree(spark):
    a = {r["name"]: r["value"] for r in model_jobs.analyse_history(spark, tables("sf0.01")).collect()}
    b = {r["name"]: r["value"] for r in model_jobs.analyse_cleaned(spark, tables("sf0.01")).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-6, abs=1e-6), k
    assert a["train_rows"] + a["test_rows"] + a["excluded_rows"] == 6000


def test_confusion_and_flags_are_consistent(spark):
    d = tables("sf0.01")
    conf = {(r.label, r.prediction): r.crashes for r in model_jobs.holdout_confusion(spark, d).collect()}
    flagged = model_jobs.flagged_predictions(spark, d).count()
    assert flagged == sum(n for (lab, pred), n in conf.items() if lab != 0 or pred != 0)
    scores = model_jobs.injury_scores(spark, d)
    assert scores.count() == sum(conf.values())
