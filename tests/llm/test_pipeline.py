import corpus_pipeline
from llm.made_up import odd_rows


def test_every_stage_takes_odd_rows(spark, odd):
    for name, stage in corpus_pipeline.STAGES:
        docs = odd_rows(spark)
        found = stage(spark, docs, odd)
        assert found.count() > 0, name
        assert name == "packing" or found.columns == docs.columns
        assert stage(spark, docs.limit(0), odd).count() == 0, name


def test_each_document_is_packed_at_most_once(spark, odd):
    pieces = corpus_pipeline.run(spark, odd)
    ids = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id")
    assert pieces.where("start = 0").count() == pieces.select("doc_id").distinct().count()
    assert 500 < pieces.join(ids, "doc_id").select("doc_id").distinct().count() < ids.count()
