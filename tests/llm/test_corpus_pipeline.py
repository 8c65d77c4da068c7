from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    n, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).cache()
        assert docs.columns == columns and 0.6 * n < docs.count() <= n, name
        n = docs.count()
    assert docs.where(F.col("text").rlike(r"@mail\d\.example")).count() == 0


def test_pipeline_runs_on_odd_rows(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_pipeline_takes_columns_of_any_name_and_no_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    names = ["spans", "lang_pred", "accepted", "perplexity", "component_id", "_text"]
    named = docs.withColumns({n: F.lit(f"own {n}") for n in names})
    for rows in (named, named.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, odd_dir).cache()
            assert rows.columns == named.columns, name
            assert rows.where(F.col("spans") != "own spans").count() == 0
        assert corpus_pipeline.STAGES[-1][1](spark, rows, odd_dir).count() >= rows.count()
