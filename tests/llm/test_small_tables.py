"""Classifier chain and pipeline on tables with few labels or none."""

import os

import pytest

import corpus_pipeline
from roadlens.llm import pieces, toxicity
from roadlens.sources.tables import table_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("n, labels, expected", [
    (0, [], []), (3, [], [(0.5, 0.5)] * 3), (0, [(0, 1, 0)], []),
    (3, [(0, 1, 0), (1, 1, 0), (2, 1, 0)], [(1.0, 0.0)] * 3), (2, [(0, 1, 0), (1, 0, 1)], None)])
def test_few_labels(spark, n, labels, expected):
    docs = spark.createDataFrame([(k, f"text number {k}", "en", "x", 1) for k in range(n)], DOCS)
    chain = toxicity.fit_chain(docs, spark.createDataFrame(labels, "doc_id long, junk int, toxic int"), ["junk", "toxic"])
    got = [tuple(r.chances) for r in toxicity.score(docs, chain).collect()]
    assert all(0 <= c <= 1 for row in got for c in row) and len(got) == n
    assert expected is None or got == [pytest.approx(e) for e in expected]


def test_the_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCS), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_one_step_encodes_and_decodes_like_two(spark):
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(k, t, "", "", 0) for k, t in enumerate(["some words", None, "", " \n▁é🎉 ", "some words"])], DOCS)
    one = pieces.encode_and_decode(docs, vocabulary).select("doc_id", "token_ids", "decoded").collect()
    two = pieces.decode_documents(pieces.encode_documents(docs, vocabulary), vocabulary, text_col="decoded").select("doc_id", "token_ids", "decoded").collect()
    assert one == two and [r.decoded for r in one] == [r.text for r in docs.collect()]
