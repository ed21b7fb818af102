"""Outputs of micro-batches that appear whole, once, however often a batch is repeated.

A batch that died midway is run again from the start. Each of its outputs is
therefore a folder of its own, ``batch=<id>``: written beside its place under a
hidden name, then renamed. A repeated batch finds the folder and leaves it alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.sinks.events import table_exists


def publish_batch(df: DataFrame, root: str, batch_id: int, format: str = "parquet") -> bool:
    """Write ``df`` as the output of a batch under ``root``; False if an earlier attempt did."""
    spark, final = df.sparkSession, f"{root}/batch={batch_id}"
    if table_exists(spark, final):
        return False
    draft = f"{root}/_draft-{uuid.uuid4().hex[:12]}"
    df.write.format(format).save(draft)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(draft).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.rename(path(draft), path(final)):
        raise OSError(f"could not publish {final}")
    return True


def read_batches(spark: SparkSession, root: str, schema: str, format: str = "parquet") -> DataFrame:
    """All published outputs under ``root`` with their ``batch``; no rows before the first."""
    schema = f"{schema}, batch bigint"
    if not table_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.format(format).schema(schema).load(root)
