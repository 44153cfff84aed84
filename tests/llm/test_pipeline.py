"""The corpus pipeline stage by stage on odd rows, and as a whole."""

import pytest
from corpus_rows import empty_docs, odd_docs

import corpus_pipeline

DECISIONS = corpus_pipeline.STAGES[:-1]


@pytest.mark.parametrize("stage", [stage for _, stage in DECISIONS], ids=[name for name, _ in DECISIONS])
def test_stages_return_the_columns_of_the_documents(spark, stage):
    docs = odd_docs(spark)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() > 0
    assert stage(spark, empty_docs(spark), "").count() == 0


def test_whole_run(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.count() > 100
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
