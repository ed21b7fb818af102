"""Known licences in a corpus by digests of canonical text.

A text is made canonical (case, punctuation, line breaks, copyright lines and
spelling variants do not count) and its digest is looked up among those of known licences.
The same is done with each run of up to three of its lines, which finds licence notices in longer texts.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A line that names a copyright holder or its changing address or reserves rights, not one that mentions the notice,
#: nor a clause that is numbered (c).
_COPYRIGHT_LINE = (r"(?i)^\W*((portions )?copyright\W+(\(c\)|©|\d{4}).*|©.*|\(c\)\W*(\d{4}|<year>|by ).*|all rights reserved\W*"
                   r"|(51 Franklin St|59 Temple Pl|675 Mass).*|https?://fsf\.org\W*)$")
#: Lines over which a notice may run.
NOTICE_LINES = 3
#: Ends the terms of a licence; many copies leave out the advice that follows.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical_lines(text: Column) -> Column:
    """Lines of a text in canonical spelling, without empty and copyright lines."""
    kept = F.filter(F.split(text, r"\r?\n"), lambda x: ~x.rlike(_COPYRIGHT_LINE))

    def canonical(line: Column) -> Column:
        line = F.replace(F.replace(F.lower(line), F.lit("licenc"), F.lit("licens")),
                         F.lit("acknowledgement"), F.lit("acknowledgment"))
        line = F.replace(line, F.lit("https://"), F.lit("http://"))
        line = F.regexp_replace(line, "(?<=[a-z]{3})is(?=(e|ed|es|ing|ation|ations)\\b)", "iz")
        return F.btrim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))

    return F.filter(F.transform(kept, canonical), lambda x: x != "")


def _whole(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)`` of the licences and notices in the ``licences`` folder of this package.

    A file name is the licence's name, for further wordings followed by two underscores and a word of its own.
    Licences with advice after their terms are listed with it and without it.
    """
    rows = []
    for file in sorted((Path(__file__).parent / "licences").glob("*.txt")):
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(_END_OF_TERMS)
        rows += [F.struct(F.lit(file.stem.split("__")[0]).alias("licence"), F.lit(x).alias("text"))
                 for x in sorted({text, terms + end})]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, licences, notices)`` for every row of ``docs(doc_id, text)``.

    ``licences`` names the entries of ``known(licence, text)`` that the whole text is,
    ``notices`` those that one to three lines of it in a row are; both are sorted and empty if there are none.
    Null and empty texts match nothing; rows with the same doc_id share what they match; further columns are ignored.
    """
    digests = known.select("licence", canonical_lines(F.col("text")).alias("lines")).where(
        F.size("lines") > 0).select("licence", _whole(F.col("lines")).alias("digest"))
    lines = docs.select("doc_id", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))

    def runs(n: int) -> Column:
        return F.transform("lines", lambda _, i: F.struct(_whole(F.slice("lines", i + 1, n)).alias("digest"),
                                                          F.lit(False).alias("whole")))

    units = F.concat(F.array(F.struct(_whole(F.col("lines")).alias("digest"), F.lit(True).alias("whole"))),
                     *map(runs, range(1, NOTICE_LINES + 1)))
    found = (lines.select("doc_id", F.explode(units).alias("unit")).select("doc_id", "unit.*").join(digests, "digest")
             .groupBy(F.col("doc_id").alias("id"))
             .agg(F.sort_array(F.collect_set(F.when(F.col("whole"), F.col("licence")))).alias("licences"),
                  F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices")))
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", F.coalesce("licences", none).alias("licences"), F.coalesce("notices", none).alias("notices"))
