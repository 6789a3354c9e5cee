import corpus_pipeline
from incomelens.sources.locations import checkpoint


def test_stages(spark, odd_dir, odd_docs):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, checkpoint(stage(spark, kept, odd_dir))
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= before.count()
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.select("doc_id").distinct().count() == kept.count()
