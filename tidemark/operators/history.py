"""Version history of source rows, and what was valid at another row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(events: DataFrame, keys: Sequence[str] = ("source_table", "business_key"),
             carry: Sequence[str] = ("operation", "payload_json")) -> DataFrame:
    """One row per version of a key: ``valid_from``, ``valid_to`` (exclusive, null while current), ``event_id``.

    Of changes at one instant the greatest event id counts. A delete ends a version
    and starts none. Repeats are merged before the shuffle; the changes of one key are then walked in
    order by one task, which sorts them on disk if they are many.
    """
    changes = events.groupBy(*keys, F.col("event_timestamp").alias("valid_from")).agg(
        F.max_by(F.struct("event_id", *carry), "event_id").alias("_change"))
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return changes.select(*keys, "valid_from", following.alias("valid_to"), "_change.*").where(
        F.col("operation") != "delete")
