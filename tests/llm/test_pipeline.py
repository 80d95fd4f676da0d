"""Every stage of the corpus pipeline on odd texts beside columns that operators name themselves."""

import pytest

import corpus_pipeline

FILTERS = corpus_pipeline.STAGES[:-1]


@pytest.fixture(scope="module")
def clashing(odd_documents):
    return odd_documents.selectExpr("doc_id", "text", "length(text) AS n_chars", "places AS n_lines", "key AS n_removed",
                                    "1 AS component_id", "true AS kept")


@pytest.mark.parametrize("stage", [stage for _, stage in FILTERS], ids=[name for name, _ in FILTERS])
def test_stage_keeps_columns_and_adds_no_rows(spark, clashing, sf001, stage):
    kept = stage(spark, clashing, sf001)
    assert kept.columns == clashing.columns
    given = {row.doc_id for row in clashing.collect()}
    rows = kept.collect()
    assert len(rows) <= clashing.count() and {row.doc_id for row in rows} <= given
    assert all(row.n_lines == 1 and row.n_removed == "kept" for row in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_of_no_documents(spark, clashing, sf001, stage):
    assert stage(spark, clashing.limit(0), sf001).collect() == []
