"""Prefix trie of conversations: which openings they share, and what sharing them would save.

1. Identical conversations collapse into one sequence with its number and the ids of those that end there.
2. Sequences that are a proper prefix of another are told from leaves by an anti join.
3. The weighted prefixes of the distinct sequences are summed into nodes.

A prefix is known by two running sums of 60-bit hashes of its turns, each hashed with its place, so
all work is grouping and joins on narrow rows. A very common opening is summed before it is
shuffled. One value holds the ids that end in one node, so copies of one conversation must fit in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_KEY = ("k1", "k2", "depth")


def _hash(*parts: Column) -> list[Column]:
    """Two sums' worth of a hash: 60 bits each, as decimals, so that sums of many stay exact."""
    digest = F.sha2(F.concat_ws("\x00", *parts), 256)
    return [F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(38,0)") for start in (1, 16)]


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns as ``conv_id, depth, h1, h2, words``; texts are hashed before anything moves."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    placed = narrow.withColumn("depth", F.row_number().over(order))
    h1, h2 = _hash(F.col("depth").cast("string"), F.col("said"))
    return placed.select("conv_id", "depth", h1.alias("h1"), h2.alias("h2"), "words")


def _total(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(38,0)").alias(f"k{col[-1]}")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id, turn, role, text``).

    Turns are taken in order of ``turn`` (null first, ties by what is said); a null role or text is empty. Turns without a conversation
    id are left out. ``conversations`` may list more ``conv_id``, for conversations without turns. The root
    has depth 0; no conversations give no nodes.

    Output: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes below, or the node itself), ``saved_tokens`` (words that need not be stored again if
    members share their turns, here and below) and ``ends`` (ids of the conversations that end here, ascending, or null).
    """
    said = _numbered(turns).checkpoint()
    per_conv = said.select("conv_id", "h1", "h2", F.lit(1).alias("one"))
    if conversations is not None:
        per_conv = per_conv.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    per_conv = per_conv.groupBy("conv_id").agg(_total("h1"), _total("h2"), F.count("one").cast("int").alias("depth"))
    sequences = per_conv.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                            F.array_sort(F.collect_list("conv_id")).alias("ends")).checkpoint()

    # every prefix of every distinct sequence; `rest` counts the words from its last turn to the sequence's end
    by_conv = Window.partitionBy("conv_id")
    so_far = by_conv.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    ids = sequences.select("conv_id", "weight", F.col("depth").alias("length"))
    steps = said.join(ids, "conv_id").unionByName(
        ids.withColumn("depth", F.lit(0)), allowMissingColumns=True).fillna(0, ["h1", "h2", "words"]).select(
        "conv_id", "weight", "length", "depth", "h1", "h2", F.sum("h1").over(so_far).alias("k1"), F.sum("h2").over(so_far).alias("k2"),
        (F.sum("words").over(by_conv) - F.sum("words").over(so_far) + F.col("words")).alias("rest"))
    prefixes = steps.select("*", (F.col("k1") - F.col("h1")).alias("p1"), (F.col("k2") - F.col("h2")).alias("p2")).drop(
        "h1", "h2").checkpoint()

    inner = prefixes.where("depth < length").select(*_KEY).distinct()
    leaves = sequences.join(inner, list(_KEY), "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # each node's words are counted once, with its smallest member: from where that one parts with smaller ones to its end
    first = prefixes.groupBy(*_KEY).agg(F.min(F.struct("conv_id", "rest")).alias("first"))
    own = first.groupBy("first.conv_id").agg(F.min(F.struct("depth", "first.rest")).alias("own"))
    own = own.select("conv_id", F.col("own.depth").alias("own_from"), F.col("own.rest").alias("own_words"))
    known = ids.select("conv_id").join(leaves, "conv_id", "left").join(own, "conv_id", "left")
    once = F.when(F.col("depth") >= F.col("own_from"), F.col("rest")).otherwise(F.coalesce("own_words", F.lit(0)))
    nodes = prefixes.join(known, "conv_id").groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.first("p1").alias("p1"), F.first("p2").alias("p2"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest") - once).alias("saved_tokens")).checkpoint()

    below = nodes.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2"), (F.col("depth") - 1).alias("depth")) \
        .agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(below, list(_KEY), "left").join(sequences.select(*_KEY, "ends"), list(_KEY), "left") \
        .join(parents, ["p1", "p2", "depth"], "left").select(
            "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens", "ends")
