import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_encodes(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = before = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables).checkpoint()
        assert kept.columns == before.columns and 0 < kept.count() <= docs.count()
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
    assert corpus_pipeline.encode(spark, docs, tables).count() == docs.count()
    assert corpus_pipeline.keep_one_copy(spark, before.limit(0), tables).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_judged_by_their_own_text(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kind = docs.schema["doc_id"].dataType
    odd = docs.withColumn("source", F.lit("own")).union(docs.withColumns({"doc_id": F.lit(None).cast(kind), "source": F.lit("null")})).union(
        docs.withColumns({"doc_id": F.lit("-1").cast(kind), "source": F.lit("repeated")}))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_poor, corpus_pipeline.drop_contaminated):
        kept = {r.source: sorted(r.texts) for r in stage(spark, odd, tables).groupBy("source").agg(F.collect_list("text").alias("texts")).collect()}
        assert 0 < len(kept["own"]) < docs.count() and kept["own"] == kept["null"] == kept["repeated"]
    copies = corpus_pipeline.keep_one_copy(spark, odd.where("source <> 'own'"), tables)
    assert copies.count() == corpus_pipeline.keep_one_copy(spark, docs, tables).count()
    assert copies.where("doc_id is null").count() == 0
