"""The corpus pipeline over real tables and over odd rows."""

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_only_what_they_should(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert 0.7 * kept < (kept := docs.count()) <= 200
    tokens = corpus_pipeline.run(spark, small).collect()
    assert len(tokens) == kept and all(len(r.ids) == 4 * r.n_tokens for r in tokens)


def test_odd_rows_pass_all_stages(spark, small, odd_docs):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
    assert docs.count() == odd_docs.count() - 1
