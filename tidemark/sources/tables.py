"""Readers for the change stream, export lines, event tables and source snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.schemas import (
    EXPORT_LINE, MESSAGE, RAW_EVENT, SOURCE_CUSTOMERS, SOURCE_ORDERS, SOURCE_PAYMENTS,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table, with a declared schema when given (no inference pass)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


#: Messages or lines that one task decodes and may keep in memory: about 75 MB once decoded.
ROWS_PER_TASK = 50_000


def task_count(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks the rows of ``df`` call for: one for each core, and more where those would get too many rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over :func:`task_count` tasks when it has fewer splits.

    Decoding is CPU-bound, and decoded rows are several times as large as their
    compressed file; a table of few large splits would otherwise be
    decoded, and kept, by few tasks. Inputs with enough splits pass
    through untouched, with no shuffle.
    """
    try:
        target = min_partitions or task_count(df)
        splits = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (Spark Connect) plan splits server-side; leave as is
        return df
    return df.repartition(target) if splits < target else df


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Delivered messages ``(value BINARY, arrival_ts TIMESTAMP)``, spread over the cores."""
    return spread(read_table(spark, path, MESSAGE))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export-file lines ``(file_path, line_no, value)``, spread over the cores."""
    return spread(read_table(spark, path, EXPORT_LINE))


def read_export_files(spark: SparkSession, glob: str) -> DataFrame:
    """JSON-lines export files as ``(file_path, line_no, value)``.

    Blank and malformed lines are kept, so they reach the dead letters; only a
    line feed ends a line. ``line_no`` grows along a file but has gaps, since
    parts of one file are read at the same time. The text source drops a UTF-8
    byte-order mark at the very start of a file. A file that is longer than
    its lines had one, and its first line gets the mark back (a mark in a
    compressed file stays dropped).
    """
    place = F.col("_metadata.file_block_start").cast("decimal(20,0)") * (1 << 33) + \
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    lines = spark.read.option("lineSep", "\n").text(glob).select(
        F.col("_metadata.file_path").alias("file_path"), place.cast("decimal(38,0)").alias("line_no"), "value",
        F.col("_metadata.file_size").alias("_size"))
    unseen = F.max("_size") - F.sum(F.octet_length("value") + 1)
    marked = lines.where(~F.col("file_path").rlike(r"\.(gz|bz2|zst|lz4|snappy|deflate)$")).groupBy("file_path").agg(
        F.min("line_no").alias("line_no"), unseen.alias("_unseen")).where("_unseen >= 2")
    return lines.join(marked, ["file_path", "line_no"], "left").select(
        "file_path", "line_no",
        F.when(F.col("_unseen").isNotNull(), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value")).alias("value"))


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The canonical event table (raw layer)."""
    return read_table(spark, path, RAW_EVENT)


def read_source_orders(spark: SparkSession, path: str) -> DataFrame:
    """The source snapshot of the orders table."""
    return read_table(spark, path, SOURCE_ORDERS)


def read_source_payments(spark: SparkSession, path: str) -> DataFrame:
    """The source snapshot of the payments table."""
    return read_table(spark, path, SOURCE_PAYMENTS)


def read_source_customers(spark: SparkSession, path: str) -> DataFrame:
    """The source snapshot of the customers table."""
    return read_table(spark, path, SOURCE_CUSTOMERS)
