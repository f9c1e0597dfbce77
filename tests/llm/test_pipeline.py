import os

import corpus_pipeline


def test_stages_in_order(spark, sf001):
    docs = corpus_pipeline.documents(spark, sf001)
    placed = corpus_pipeline.run(spark, sf001).toPandas()
    assert 0 < placed.doc_id.nunique() < docs.count()
    ends = placed.groupby("sequence_id").length.sum()
    assert ends.max() <= corpus_pipeline.SEQUENCE


def test_stages_take_odd_tables(spark, make_docs, data_dir):
    odd = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    for docs in (odd, make_docs([(1, None), (None, None)]), odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == odd.columns
        corpus_pipeline.STAGES[-1][1](spark, docs, "").count()
