"""The corpus pipeline, stage by stage, on made-up documents."""

import corpus_pipeline
from tests.llm.conftest import prose


def test_near_copies_go_and_documents_without_an_id_stay(spark, tmp_path):
    text = prose(1, 400)
    rows = [(1, text), (2, text + " end"), (3, prose(2, 300)), (None, text), (None, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 3, 4]
