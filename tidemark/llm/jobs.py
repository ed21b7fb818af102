"""Named jobs over a folder of corpus tables, each of ``(spark, tables_dir)``.

They read ``documents``, ``labels``, ``pages`` and ``benchmark`` whole and return one row for each of
their rows. Models learn from labelled documents outside a fixed quarter that is held out for tests.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (alignment, contamination, language, license_digests, main_text, piece_transducer, quality, sharding, simhash,
                          token_files, toxicity)
from tidemark.session import run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, its decision at 0.3 and the one at its language's threshold."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.judge(table(spark, tables_dir, "documents"), labels).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that each document is, and licence notices that it holds as a line."""
    return license_digests.scan_licences(table(spark, tables_dir, "documents"), license_digests.known_licences(spark))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return main_text.main_texts(table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return piece_transducer.encode_texts(table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to binary files, and read back where each one lies and its checksum."""
    return token_files.read_token_files(token_files.write_token_files(
        table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), run_dir(spark, "token-files")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every document and whether the rules keep it."""
    return quality.judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand inside benchmark passages, and a digest of the items found."""
    found = contamination.contaminated_words(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, tables_dir, "documents")
    return language.identify(docs, language.fit(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into eight equal shards and read back where each one lies; also its shard among nine."""
    docs, folder = table(spark, tables_dir, "documents"), f"{run_dir(spark, 'shards')}/rows"
    sharding.write_shards(docs, folder, dict.fromkeys(range(8), 1.0))
    text = F.coalesce("row.text", F.lit(""))
    return sharding.read_shards(spark, folder, docs.schema).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        sharding.rendezvous_shard(F.col("row.doc_id"), dict.fromkeys(range(9), 1.0)).alias("grown_shard"))


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, groups and links of every document under two tokenizers, and a digest of its groups."""
    def digest(texts: pd.DataFrame) -> pd.DataFrame:
        groups = [sha256(g.encode()).hexdigest() if g else "" for g in alignment.spelled_groups(texts)]
        return pd.DataFrame({
            "doc_id": texts["doc_id"].astype("Int64"), "n_a": texts["a_starts"].str.len(), "n_b": texts["b_starts"].str.len(),
            "n_groups": [starts.count(1) for starts in texts["a_starts"]], "n_links": texts["n_links"],
            "n_best": texts["n_best"], "count_sum": texts["count_sum"], "groups_sha256": groups})

    return alignment.link_statistics(
        table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"),
        (digest, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                 "count_sum bigint, groups_sha256 string"))
