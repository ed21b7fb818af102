"""Chat conversations as training windows of a bounded number of tokens.

Prefix sums of turn tokens cut a conversation into spans at turn boundaries, so every span is
known from a turn's own sums, without walking through the turns before it. Each window opens with
the conversation's system turn and a limited stretch of the turns before its span; only
the assistant turns of the span itself bear loss, so each is learnt once. All of it is Spark SQL.

A turn is written ``<|role|>\\ntext<|end|>\\n``. Control strings of this and other common chat
templates that occur inside a text get a backslash after their first character, which
:func:`read_windows` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of one conversation summed together before the sums of such runs are added up.
RUN = 256
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
_END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{_CONTROL}", "$1$2$3")


def count_tokens(text: Column) -> Column:
    """Words and marks of a text, and four for the turn's own marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]")).cast("bigint") + 4


def _with_prefix_sums(turns: DataFrame, tokens) -> DataFrame:
    """Each turn with its number, its tokens' place in the conversation and the leading system turn.

    Sums run inside stretches of :data:`RUN` turn numbers and over stretches, so a conversation of
    any length is spread over many tasks. The leading system turn takes no place.
    """
    order = F.struct("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"run": F.floor(F.coalesce("turn", F.lit(0)) / RUN), "tokens": tokens(F.col("text"))})
    by_run = Window.partitionBy("conv_id").orderBy(F.col("run").asc_nulls_first())
    before = by_run.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("conv_id")
    runs = (rows.groupBy("conv_id", "run")
            .agg(F.count("*").alias("n"), F.sum("tokens").alias("sum"), F.min(order).alias("first"),
                 F.min_by("tokens", order).alias("first_tokens"))
            .select(F.col("conv_id").alias("c"), F.col("run").alias("r"),
                    F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                    F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum_before"),
                    F.first("first").over(by_run).alias("opening"),
                    F.first("first_tokens").over(by_run).alias("opening_tokens"),
                    F.sum("n").over(everything).alias("n_turns")))
    inside = Window.partitionBy("conv_id", "run").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, 0)
    led = (F.col("opening.role") == "system") & (F.col("n_turns") > 1)
    return (rows.withColumns({"n": F.count("*").over(inside), "sum": F.sum("tokens").over(inside)})
            .join(runs, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("run") == F.col("r")))
            .withColumns({"n": F.col("n") + F.col("n_before"),
                          "system": F.when(led, F.col("opening.text")),
                          "system_tokens": F.when(led, F.col("opening_tokens")).otherwise(0)})
            .withColumn("end", F.col("sum_before") + F.col("sum") - F.col("system_tokens"))
            .withColumn("start", F.col("end") - F.col("tokens"))
            .where(F.col("system").isNull() | (F.col("n") > 1)))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens=count_tokens) -> DataFrame:
    """Windows of ``turns(conv_id, turn, role, text)``, at most ``budget`` tokens unless one turn is longer.

    Returns ``conv_id``, ``window`` (ascending along the conversation), ``text``, ``n_repeated`` (turns at its
    start that an earlier window holds already) and ``loss`` (spans ``start, end`` in code points of
    the assistant texts to learn). At most ``history`` tokens of earlier turns are repeated. A long system turn leaves its
    windows at least a quarter of the budget. Turns are ordered by number, then role and text;
    null texts and roles are empty, null conversation ids are one conversation, repeated turns are all kept, and an empty
    table gives no windows. No turn is cut or dropped.
    """
    room = F.greatest(F.lit(budget - history) - F.col("system_tokens"), F.lit(budget // 4))
    placed = _with_prefix_sums(turns, tokens).withColumn("room", room.cast("bigint")).withColumns(
        {"cell": F.floor(F.col("start") / F.col("room")), "last": F.floor((F.col("end") - 1) / F.col("room"))})
    own = 2 * F.col("cell") + (F.col("cell") != F.col("last")).cast("int")
    later = F.sequence(2 * F.floor(F.col("end") / F.col("room")),
                       2 * F.floor((F.greatest("end", F.col("start") + history)) / F.col("room")) + 1)
    seats = F.concat(F.array(F.struct(own.alias("window"), F.lit(True).alias("own"))), F.transform(
        F.when(F.col("tokens") <= history, F.filter(later, lambda w: w > own)).otherwise(F.array().cast("array<bigint>")),
        lambda w: F.struct(w.alias("window"), F.lit(False).alias("own"))))
    members = placed.withColumn("seat", F.explode(seats)).groupBy("conv_id", "seat.window").agg(
        F.min(F.when(F.col("seat.own"), F.col("start"))).alias("from"), F.first("system").alias("system"),
        F.sort_array(F.collect_list(F.struct("n", "start", "end", F.col("seat.own").alias("own"), "role",
                                             "text"))).alias("turns")).where(F.col("from").isNotNull())
    near = F.filter("turns", lambda t: t["own"] | ((t["end"] <= F.col("from")) & (t["start"] >= F.col("from") - history)))
    opening = F.when(F.col("system").isNull(), F.array().cast("array<struct<own:boolean,role:string,text:string>>")
                     ).otherwise(F.array(F.struct((F.col("from") == 0).alias("own"), F.lit("system").alias("role"),
                                                  F.col("system").alias("text"))))
    chosen = members.select("conv_id", "window", F.concat(opening, F.transform(near, lambda t: F.struct(
        t["own"].alias("own"), t["role"].alias("role"), t["text"].alias("text")))).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        t["own"].alias("own"), (t["own"] & (t["role"] == "assistant")).alias("learn"),
        F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>\n")).alias("head"), escape(t["text"]).alias("text")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def add(acc: Column, t: Column) -> Column:
        begin = acc["at"] + F.length(t["head"])
        end = begin + F.length(t["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(_END)).alias("at"),
                        F.when(t["learn"], F.concat(acc["loss"], span)).otherwise(acc["loss"]).alias("loss"))

    return chosen.select("conv_id", "window", written.alias("turns")).select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(_END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: ~t["own"])).alias("n_repeated"),
        F.aggregate("turns", start, add, lambda acc: acc["loss"]).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Turns and learnt texts back from :func:`chat_windows`, each once.

    Returns ``conv_id``, ``window``, ``turns ARRAY<STRUCT<role, text>>`` without the repeated ones, ``learnt``
    (the texts under the loss mask) and ``n_chars``, the code points of the window.
    """
    parts = F.split("text", r"<\|end\|>\n")
    fresh = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))
    return windows.select(
        "conv_id", "window", F.transform(fresh, lambda t: F.struct(
            unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"(?s)^<\|.*?\|>\n", "")).alias("text"))).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["end"] - s["start"]))).alias("learnt"),
        F.length("text").cast("bigint").alias("n_chars"))
