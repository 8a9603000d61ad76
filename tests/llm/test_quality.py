"""Neighbour voting on labels that were held out, and on odd tables."""

import random

import numpy as np
import pytest

from roadlens.llm import quality

DOCS = "doc_id long, text string, score string, label string"


def made_up_documents(n=500):
    """Invented texts: plain ones, and junk that shouts, repeats itself or is full of signs."""
    rnd = random.Random(41)
    words = ["".join(rnd.choice("aeiounrst") for _ in range(rnd.randint(1, 8))) for _ in range(900)]
    spoil = [lambda w: [x.upper() + "!!" for x in w], lambda w: [x + "%%#" for x in w], lambda w: [w[0]] * len(w)]
    made = []
    for k in range(n):
        text = [rnd.choice(words) for _ in range(rnd.randint(8, 80))]
        good = rnd.random() < 0.7
        made.append((k, " ".join(text if good else rnd.choice(spoil)(text)) + ".", int(good)))
    return made


def test_held_out_labels(spark):
    made = made_up_documents()
    docs = spark.createDataFrame([(k, t, "clash", "clash") for k, t, _ in made] + [(900, None, "", ""), (901, "", "", ""), (902, " \n", "", ""), (903, "plain words " * 100_000, "", "")], DOCS)
    labels = spark.createDataFrame([(k, good) for k, _, good in made if k % 3] + [(1, None), (7777, 1)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.score(docs, quality.fit_neighbours(docs, labels)).collect()}
    right = [(scored[k] >= 0.5) == bool(good) for k, _, good in made if k % 3 == 0]
    assert np.mean(right) >= 0.97
    assert len(scored) == len(made) + 4 and all(0 <= s <= 1 for s in scored.values())
    share = np.mean([good for k, _, good in made if k % 3])
    assert [scored[k] for k in (900, 901, 902)] == pytest.approx([share] * 3)


def test_votes_against_all_cosines(spark):
    made = made_up_documents(60)
    docs = spark.createDataFrame([(k, t, "", "") for k, t, _ in made], DOCS)
    known = quality.fit_neighbours(docs, spark.createDataFrame([(k, g) for k, _, g in made], "doc_id long, quality int"), rank=8)
    got = {r.doc_id: r.score for r in quality.score(docs, known, block=7).collect()}
    for k, text, _ in made:
        own = quality.unit_vector(text, known.idf, known.basis)
        votes = [np.exp((own @ v - 1) / 0.02) for v in known.vectors]
        assert got[k] == pytest.approx(sum(w * y for w, y in zip(votes, known.labels)) / sum(votes))


@pytest.mark.parametrize("rows, expected", [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0), ([(9, 1)], 0.5)])
def test_few_labels(spark, rows, expected):
    docs = spark.createDataFrame([(0, "one text", "", ""), (1, "another", "", ""), (None, None, "", "")], DOCS)
    known = quality.fit_neighbours(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
    assert [r.score for r in quality.score(docs, known).collect()] == pytest.approx([expected] * 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert quality.score(docs, quality.fit_neighbours(docs, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0


def test_long_texts_are_counted_in_blocks():
    text = " ".join(t for _, t, _ in made_up_documents(30))
    whole, blocks = quality.text_terms(text), quality.text_terms(text, block=50)
    assert whole[0].tolist()[:-1] == blocks[0].tolist()[:len(whole[0]) - 1]
    assert (whole[1][:-1] == blocks[1][:len(whole[0]) - 1]).all()
