"""How many rows a Python task holds at once."""

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import piece_transducer, toxicity
from tidemark.llm.texts import BATCH_BYTES, small_batches


def test_toxicity_scores_long_texts_in_small_batches(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)

    def score(docs, model, carry=()):
        def run(batches):
            for batch in batches:
                sizes.add(1)
                yield batch[["doc_id", "lang"]].assign(toxicity=float(batch["text"].str.len().sum()))
        return docs.select("doc_id", "lang", "text").mapInPandas(run, "doc_id bigint, lang string, toxicity double")

    monkeypatch.setattr(toxicity, "score", score)
    # made-up texts of 20,000 characters
    docs = spark.range(1000).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 4000).alias("text"), F.lit("en").alias("lang"))
    judged = toxicity.judge(docs, spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")).agg(F.count("*"), F.max("toxicity")).first()
    assert judged[0] == 1000 and judged[1] <= 1.1 * BATCH_BYTES and sizes.value >= 4


def test_batches_are_small_only_within_the_block(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    with small_batches(spark):
        assert spark.conf.get(name) == str(BATCH_BYTES)
    assert spark.conf.get(name) == before


def test_the_last_stage_encodes_long_texts_in_small_batches(spark, monkeypatch):
    def encode(docs, model_file):
        return docs.select("text").mapInPandas(lambda batches: (b[["text"]].sum().astype(str).str.len().to_frame("size") for b in batches), "size bigint")

    monkeypatch.setattr(piece_transducer, "encode_texts", encode)
    # made-up texts of 20,000 characters
    docs = spark.range(1000).coalesce(1).select(F.repeat(F.lit("word "), 4000).alias("text"))
    sizes = [row["size"] for row in corpus_pipeline.encode(spark, docs, "").collect()]
    assert sum(sizes) == 20_000_000 and max(sizes) <= 1.1 * BATCH_BYTES
