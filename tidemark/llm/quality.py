"""Text quality rules whose cutoffs carry a guarantee on labelled texts.

Each rule rejects texts whose figure lies above a cutoff. A cutoff may only be used
in a stratum (a language) if an exact binomial test on its labelled good texts shows
that all rules together reject fewer than the allowed share of good texts there; the test level is
divided by the number of choices there are. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from itertools import combinations
from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_dir

#: Candidate cutoffs of each rule, fixed before any label is seen.
CUTOFFS = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.3, 0.5, 0.8, 1.2, 2.0),
    "repeated_word_share": (0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45),
    "duplicate_lines_per_line": (0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8),
    "chars_per_word": (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0),
}
_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\f\r"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, though ``use`` refers to it inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words standing in a three-word window that the text holds at least twice.

    A window is a 64-bit hash with its position, so one sort brings equal windows together.
    """
    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, k: x["window"].eqNullSafe(F.get(ordered, k - 1)["window"])
                         | x["window"].eqNullSafe(F.get(ordered, k + 1)["window"]))
        places = F.sort_array(F.transform(again, lambda x: x["at"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(places, start, lambda acc, at: F.struct(
            at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")), lambda acc: acc["n"])

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("window"), i.alias("at")))
        return F.when(F.size(w) < 4, F.lit(0).cast("bigint")).otherwise(_let(F.sort_array(windows), covered))

    return _let(words, count)


def text_figures(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, lang)`` and the counts the rules use, for each whole text of ``docs``.

    Words end at ASCII white space. Null and empty texts have none of anything; of the further
    columns those in ``carry`` are kept; repeated rows are counted alike.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACES)) != "")
    figures = _let(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"), F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words")))
    by_line = _let(lines, lambda x: F.struct(
        F.size(x).cast("bigint").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
    return docs.select("doc_id", "lang", *carry, figures.alias("w"), by_line.alias("l"),
                       F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols")).select(
        "doc_id", "lang", *carry, "w.*", "l.*", "n_symbols")


def base_failed() -> Column:
    """Too short, or mostly repetition: rejected whatever the labels say."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _rates() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "repeated_word_share": F.col("n_repeat_words") / words,
            "duplicate_lines_per_line": F.col("n_dup_lines") / lines, "chars_per_word": F.col("word_chars") / words}


def _log_chance(n: Column, k: Column, share: float) -> Column:
    """Log of the exact chance of at most ``k`` rejections among ``n`` when each has chance ``share``."""
    first = n * log(1 - share)
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(acc, j):
        term = acc["term"] + F.log((n - j + 1) / j) + log(share / (1 - share))
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda acc: acc["total"])


def safe_cutoffs(figures: DataFrame, labels: DataFrame, share: float = 0.01, risk: float = 0.05) -> DataFrame:
    """``(stratum, cutoffs MAP<rule, cutoff>)`` from ``labels(doc_id, quality)``.

    With probability ``1 - risk`` the cutoffs of no stratum together reject more than ``share`` of
    the good texts that pass the base rules. Each rule proposes the cutoff with the most bad over good
    rejections among those safe by themselves, the loosest on ties. Of all sets of these proposals that are
    proven safe together, the one with the most bad over good rejections is used, the smallest on ties.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = figures.where(~base_failed()).join(known, "doc_id").select(
        F.coalesce("lang", F.lit("")).alias("stratum"), "quality", *(x.alias(rule) for rule, x in _rates().items()))
    # Any set of cutoffs, one or none for each rule, could be the one used: the level is divided by their number.
    made = F.greatest(F.lit(1), rows.agg(F.count_distinct("stratum")).scalar()) * prod(len(x) + 1 for x in CUTOFFS.values())
    won = F.col("bad_out") - F.col("good_out")

    def safe(tests: DataFrame, *keys: str) -> DataFrame:
        counts = tests.groupBy("stratum", *keys).agg(
            F.sum("quality").alias("good"), F.sum(F.col("quality") * F.col("out")).alias("good_out"),
            F.sum((1 - F.col("quality")) * F.col("out")).alias("bad_out"))
        return counts.where((F.col("good_out") < share * F.col("good")) & (won > 0)).where(
            _log_chance(F.col("good"), F.col("good_out"), share) <= F.log(F.lit(risk) / made))

    single = F.inline(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"),
                                         (F.col(rule) > cut).cast("int").alias("out"))
                                for rule, cuts in CUTOFFS.items() for cut in cuts)))
    proposed = (safe(rows.select("stratum", "quality", single), "rule", "cutoff").groupBy("stratum", "rule")
                .agg(F.max_by("cutoff", F.struct(won, "cutoff")).alias("cutoff")).groupBy("stratum")
                .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    joint = F.inline(F.array(*(F.struct(
        F.array(*map(F.lit, rules)).alias("rules"),
        F.greatest(F.lit(0), *(F.coalesce((F.col(r) > F.col("cutoffs")[r]).cast("int"), F.lit(0)) for r in rules)).alias("out"))
        for n in range(1, len(CUTOFFS) + 1) for rules in combinations(CUTOFFS, n))))
    best = safe(rows.join(F.broadcast(proposed), "stratum").select("stratum", "quality", joint), "rules").groupBy("stratum").agg(
        F.max_by("rules", F.struct(won, -F.size("rules"), "rules")).alias("rules"))
    return proposed.join(best, "stratum").select(
        "stratum", F.map_filter("cutoffs", lambda rule, _: F.array_contains("rules", rule)).alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame, share: float = 0.01, risk: float = 0.05,
          carry: tuple[str, ...] = ()) -> DataFrame:
    """:func:`text_figures` of every row with ``base_failed`` and ``kept``.

    A text is kept if it passes the base rules and every cutoff proven safe for its
    language (see :func:`safe_cutoffs`). Without labels only the base rules reject.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "quality")
    text_figures(docs, carry).write.parquet(f"{folder}/figures")
    figures = spark.read.parquet(f"{folder}/figures")
    safe_cutoffs(figures, labels, share, risk).write.parquet(f"{folder}/cutoffs")
    over = F.lit(False)
    for rule, rate in _rates().items():
        over = over | F.coalesce(rate > F.col("cutoffs")[rule], F.lit(False))
    return (figures.withColumn("stratum", F.coalesce("lang", F.lit("")))
            .join(spark.read.parquet(f"{folder}/cutoffs"), "stratum", "left")
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~over)
            .drop("stratum", "cutoffs"))
