"""A ledger of the event ids that a table holds, so that each id is stored once, whatever its day.

An event that comes back under another day would pass a check of that day
alone. The ledger keeps every id in buckets of its own hash: a load shuffles only the new
rows to those buckets, never the history.

A load that dies between the table's append and the ledger's leaves a note of
the days it was writing. The next load first enters the ids of those days, so a
repeated load adds only what is missing. One writer at a time, as for the table itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sinks.events import table_exists, write_clustered


class EventLedger:
    """Event ids of the table at ``table_path``, kept under ``path`` in ``buckets`` buckets.

    ``buckets`` must stay the same for the life of a ledger: about one for each
    20 million ids that it will hold. A table that has rows but no ledger yet is entered on first use.
    """

    def __init__(self, spark: SparkSession, path: str, table_path: str, schema: StructType, *, buckets: int = 64,
                 id_col: str = "event_id", partition_col: str = "partition_date"):
        self.spark, self.path, self.table_path, self.schema = spark, path, table_path, schema
        self.buckets, self.id_col, self.partition_col = buckets, id_col, partition_col
        self.name = f"event_ledger_{hashlib.md5(path.encode()).hexdigest()[:16]}"
        known = table_exists(spark, f"{path}/ids")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (id STRING) USING parquet "
                  f"CLUSTERED BY (id) SORTED BY (id) INTO {buckets} BUCKETS LOCATION '{path}/ids'")
        if not known and table_exists(spark, table_path):
            self._enter(self._stored())

    def ids(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose id the table does not hold.

        Compared bucket by bucket: the ids would else pass through the driver with every load while they are few.
        """
        return df.join(self.ids().hint("merge"), F.col(self.id_col) == F.col("id"), "left_anti")

    def append(self, df: DataFrame, cluster_cols=("source_table", "business_key")) -> int:
        """Append the rows of ``df``, one for each id that the table lacks; returns their number.

        Ids in ``df`` must not repeat and must not be null.
        """
        self._finish_interrupted()
        # materialised: the rows are defined by the ledger as it was before this load
        new = self.unseen(df).checkpoint()
        # one value for each day that the load touches
        days = [row[0] for row in new.select(self.partition_col).distinct().collect()]
        if not days:
            return 0
        self._note(days)
        written = new.count()
        write_clustered(new, self.table_path, partition_col=self.partition_col, cluster_cols=cluster_cols, rows=written)
        self._enter(new)
        self._note([])
        return written

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.table_path)

    def _enter(self, rows: DataFrame) -> None:
        rows.select(F.col(self.id_col).alias("id")).distinct().repartition(self.buckets, "id") \
            .write.insertInto(self.name)

    def _note(self, days: list) -> None:
        self.spark.createDataFrame([(days,)], "days array<date>").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/writing")

    def _finish_interrupted(self) -> None:
        note = f"{self.path}/writing"
        row = self.spark.read.schema("days array<date>").parquet(note).first() if table_exists(self.spark, note) else None
        if row and row["days"]:
            rows = self._stored() if table_exists(self.spark, self.table_path) else None
            if rows is not None:
                self._enter(self.unseen(rows.where(F.col(self.partition_col).isin(row["days"]))))
            self._note([])
