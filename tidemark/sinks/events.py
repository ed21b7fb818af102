"""Day-partitioned, clustered table writes and idempotent event loads.

Layout: rows are range-partitioned on (partition column, cluster columns,
split columns) and sorted within each task, so every task writes a few files
each covering a contiguous key range of a day. A hot day is split across many
tasks (unlike ``repartition(day)``, which would send a whole day to one task),
and the split columns (event time, event id) let range boundaries fall inside
one hot key, so a key carrying a tenth of a day's changes is spread too. The
sorted files give Parquet min/max statistics that skip row groups on key
filters.

Loads are idempotent: an event id already stored for its day is not written
again, so a replayed backfill or a redelivered stream batch adds nothing.
Plain Parquet has no transactions: allow one writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.dedup import first_arrival


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table (any file system Hadoop can reach)."""
    fs, place = _file_system(spark, path), _path(spark, path)
    if not fs.exists(place):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(place))


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Rows of a range that one task sorts and writes, where a table's number of rows is known.
ROWS_PER_RANGE = 50_000
#: Columns that break ties inside a cluster key when ranges are cut.
EVENT_SPLIT_COLUMNS = ("event_timestamp", "event_id")


def write_clustered(df: DataFrame, path: str, *, partition_col: str | None,
                    cluster_cols: Sequence[str] = (), mode: str = "append",
                    dynamic_overwrite: bool = False,
                    split_cols: Sequence[str] | None = None, rows: int | None = None,
                    arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col`` and sorted by ``cluster_cols``.

    ``split_cols`` (default: event time and id when present) extend the range
    key so one heavy cluster key can be cut into several tasks. With the number of ``rows``, a small load is cut into
    few ranges: the driver draws hundreds of sample rows for each. ``arrange`` deals and sorts the rows in another way.
    """
    if split_cols is None:
        split_cols = [c for c in EVENT_SPLIT_COLUMNS if c in df.columns and c not in cluster_cols]
    order = ([partition_col] if partition_col else []) + list(cluster_cols) + list(split_cols)
    ranges = None if rows is None else max(1, -(-rows // ROWS_PER_RANGE))
    if ranges and ranges >= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        ranges = None
    laid_out = df.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order) if order else df
    if arrange:
        laid_out = arrange(df)
    writer = laid_out.write.mode(mode)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def _touched_days(df: DataFrame, partition_col: str) -> list:
    # one value per calendar day of the batch: bounded by the days it spans
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def append_new_events(df: DataFrame, path: str, *, schema: StructType, id_col: str = "event_id",
                      partition_col: str = "partition_date",
                      cluster_cols: Sequence[str] = ("source_table", "business_key"),
                      idempotent: bool = True) -> int:
    """Append events whose id the table does not hold yet; return rows written.

    Of several rows of ``df`` with one id and day only one is written. The existing ids are read only from the days the batch touches -- an event's
    copies share its event time and hence its day -- and the anti join runs on
    (day, id). ``idempotent=False`` appends blindly (at-least-once).
    """
    spark = df.sparkSession
    batch = (df.dropDuplicates([partition_col, id_col]) if idempotent else df).persist()
    try:
        if idempotent and table_exists(spark, path):
            days = _touched_days(batch, partition_col)
            if not days:
                return 0
            stored = spark.read.schema(schema).parquet(path) \
                .where(F.col(partition_col).isin(days)).select(partition_col, id_col)
            new = batch.join(stored, [partition_col, id_col], "left_anti")
        else:
            new = batch
        new = new.persist()
        try:
            written = new.count()
            if written:
                write_clustered(new, path, partition_col=partition_col, cluster_cols=cluster_cols, rows=written)
            return written
        finally:
            new.unpersist()
    finally:
        batch.unpersist()


def replace_days(df: DataFrame, path: str, staging_path: str, *, schema: StructType,
                 partition_col: str = "partition_date",
                 cluster_cols: Sequence[str] = ("source_table", "business_key"),
                 arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace every row of the days in ``df`` by its rows; other days are not touched.

    The rows are staged whole first (one job cannot read and overwrite the same path), then swapped in
    with a dynamic partition overwrite. If a job dies during the swap, its rows are still staged:
    :func:`finish_replacing` completes it. Call that before reading the table for ``df``.
    """
    draft = f"{staging_path}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(draft)
    _swap_in(df.sparkSession, draft, path, schema, partition_col, cluster_cols, arrange)
    _file_system(df.sparkSession, draft).delete(_path(df.sparkSession, draft), True)


def finish_replacing(spark: SparkSession, path: str, staging_path: str, *, schema: StructType,
                     partition_col: str = "partition_date",
                     cluster_cols: Sequence[str] = ("source_table", "business_key")) -> int:
    """Complete the swaps that earlier jobs began; returns their number.

    Rows staged only in part are left alone: their swap had not begun.
    """
    if not table_exists(spark, staging_path):
        return 0
    fs, done = _file_system(spark, staging_path), 0
    for status in fs.listStatus(_path(spark, staging_path)):
        name = status.getPath().getName()
        if not name.startswith("_") and fs.exists(_path(spark, f"{staging_path}/{name}/_SUCCESS")):
            _swap_in(spark, f"{staging_path}/{name}", path, schema, partition_col, cluster_cols)
            fs.rename(_path(spark, f"{staging_path}/{name}"), _path(spark, f"{staging_path}/_swapped-{name}"))
            done += 1
    return done


def _swap_in(spark: SparkSession, draft: str, path: str, schema: StructType, partition_col: str,
             cluster_cols: Sequence[str], arrange: Callable[[DataFrame], DataFrame] | None = None) -> None:
    staged = spark.read.schema(schema).parquet(draft)
    write_clustered(staged, path, partition_col=partition_col, cluster_cols=cluster_cols, mode="overwrite",
                    dynamic_overwrite=True, rows=None if arrange else staged.count(), arrange=arrange)


def clear_days(spark: SparkSession, path: str, days: Sequence, *, schema: StructType,
               partition_col: str = "partition_date") -> None:
    """Leave no row in the given days of a table, which a dynamic overwrite cannot do."""
    rest = StructType([f for f in schema.fields if f.name != partition_col])
    for day in days:
        if table_exists(spark, f"{path}/{partition_col}={day}"):
            spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path}/{partition_col}={day}")


def rebuild_days(spark: SparkSession, path: str, days: Sequence, staging_path: str, *,
                 schema: StructType, id_col: str = "event_id", partition_col: str = "partition_date",
                 cluster_cols: Sequence[str] = ("source_table", "business_key"),
                 first_by: str = "ingested_at", tie_by: str = "event_timestamp") -> None:
    """Replace every row of ``days`` by one row per event id (earliest ``first_by``)."""
    layout = {"schema": schema, "partition_col": partition_col, "cluster_cols": cluster_cols}
    finish_replacing(spark, path, staging_path, **layout)
    chosen = spark.read.schema(schema).parquet(path).where(F.col(partition_col).isin(list(days)))
    deduped = first_arrival(chosen, key=id_col, arrival=first_by, tie=tie_by, count_col=None) \
        .select(*schema.fieldNames())
    replace_days(deduped, path, staging_path, **layout)
