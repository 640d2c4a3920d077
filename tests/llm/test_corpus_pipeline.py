import corpus_pipeline


def test_every_stage_gets_what_the_one_before_kept(spark, folders):
    docs = spark.read.parquet(f"{folders['sf0.001']}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, folders["sf0.001"]), "test")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.run(spark, folders["sf0.001"])
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
