"""Weighted shards for a corpus by rendezvous hashing of a stable key.

Every shard bids for every key with a number drawn from the hash of both, and the
highest bid wins. A key's shard thus depends on nothing but the key and the shards: a shard that is
added takes about its share of rows from the others, and no row moves between those.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tidemark.session import run_dir


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of ``key``: a shard of twice the weight gets twice the keys, one of weight 0 none.

    Bids are ``-ln(u) / weight`` for ``u`` between 0 and 1, and the lowest counts, which gives shares
    in proportion to the weights. Null is a key like any other.
    """
    if not any(w > 0 for w in weights.values()) or any(w < 0 for w in weights.values()):
        raise ValueError("shards need weights of 0 or more, and one above 0")

    def bid(shard: int, weight: float) -> Column:
        # the upper 53 bits, a whole number that a double holds exactly
        drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(int(shard))), 11)
        return F.struct((-F.log((drawn + 0.5) / float(1 << 53)) / float(weight)).alias("bid"), F.lit(int(shard)).alias("shard"))

    bids = [bid(s, w) for s, w in weights.items() if w > 0]
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def write_shards(docs: DataFrame, path: str, weights: Mapping[int, float], key: str = "doc_id") -> None:
    """Write all rows as Parquet under ``path``, in one folder for each shard.

    Rows go straight from their scan to their shard's folder, without a shuffle, so a hot key or a
    very large shard burdens no single task. Columns keep their names within a struct ``row``. Rows with
    equal or null keys lie in one shard; an empty table gives an empty one.
    """
    docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                rendezvous_shard(F.col(key), weights).alias("shard")).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """The written rows, which had ``columns``: ``row``, ``shard`` and ``slot``, their place in the shard from 0 without gaps.

    A row's slot is the number of rows in earlier files of its shard plus its own place in its file.
    """
    rows = spark.read.schema(StructType().add("row", columns).add("shard", IntegerType())).parquet(path)
    rows = rows.select("row", "shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = f"{run_dir(spark, 'shard-files')}/starts"
    # written first: the optimizer then knows how small it is, and leaves the rows where they are
    rows.groupBy("shard", "file").agg(F.count("*").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.parquet(starts)
    return rows.join(spark.read.parquet(starts), "file").select("row", "shard", (F.col("start") + F.col("place")).alias("slot"))
