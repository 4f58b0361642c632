"""All stages in a row, over the small corpus."""

import corpus_pipeline
from pitwall.llm import jobs


def test_stages_keep_columns_and_pack_what_is_left(spark, sf001):
    docs = jobs.read_table(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        assert before * 0.5 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.where("text <> ''").count()


def test_stages_take_odd_and_empty_documents(spark, odd):
    documents = jobs.read_table(spark, odd, "documents")
    for docs in (documents, documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, odd).checkpoint()
        assert docs.count() >= 0
