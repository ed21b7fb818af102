"""Corpus preparation: drop toxic and poor texts, near copies and leaked benchmarks, then encode.

Each stage takes the documents that the one before kept and returns documents with the same columns;
the last returns their SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, jobs, piece_transducer, quality, simhash, toxicity
from tidemark.llm.texts import small_batches
from tidemark.session import run_dir


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` of each row's own, since ids may be null or repeated.

    The rows are written with their keys, so that a key means the same row whenever it is read.
    """
    path = f"{run_dir(docs.sparkSession, 'numbered')}/rows"
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _by_row(rows: DataFrame) -> DataFrame:
    """Texts under their row keys, for operators that need no labels."""
    return rows.select(F.col("row_key").alias("doc_id"), "text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of ``rows`` less those whose row key is rejected.

    The keys are written first: the optimizer then knows their size and sends them to
    the documents if they are few, or else joins both sides by key.
    """
    path = f"{run_dir(rows.sparkSession, 'rejected')}/keys"
    with small_batches(rows.sparkSession):
        rejected.select("row_key").write.parquet(path)
    return rows.join(rows.sparkSession.read.parquet(path), "row_key", "left_anti").drop("row_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under their language's threshold."""
    rows, labels = _numbered(docs), jobs.table(spark, sf_dir, "labels").where(~jobs.held_out())
    return _without(rows, toxicity.judge(rows, labels, carry=("row_key",)).where("toxic"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _numbered(docs)
    return _without(rows, quality.judge(rows, jobs.table(spark, sf_dir, "labels"), carry=("row_key",)).where("not kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; one without an id only if none has one."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(_by_row(rows)).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(first.alias("row_key"))
    return _without(rows, rows.select("row_key").join(kept, "row_key", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands inside benchmark passages."""
    rows = _numbered(docs)
    found = contamination.contaminated_words(_by_row(rows), jobs.table(spark, sf_dir, "benchmark"))
    return _without(rows, found.where(contamination.is_contaminated()).withColumnRenamed("doc_id", "row_key"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of the documents left."""
    path = f"{run_dir(spark, 'encoded')}/rows"
    with small_batches(spark):
        piece_transducer.encode_texts(docs, jobs.tokenizer_path("piece_bpe_32k.model")).write.parquet(path)
    return spark.read.parquet(path)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("simhash near-dedup", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
