import re
from collections import Counter
from math import comb, log

import pytest
from pyspark.sql import functions as F

from tidemark.llm import contamination, license_digests, quality


def test_figures_match_a_plain_count(odd_docs, no_docs):
    for row in quality.text_figures(odd_docs).join(odd_docs.select("doc_id", "text"), "doc_id").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}))
    assert quality.text_figures(no_docs).count() == 0


def test_different_windows_of_a_long_text_are_not_taken_for_one(spark):
    # The hashes of the first two windows agree in their lower 44 bits.
    words = ["a5920191 x y", "a7536428 x y", *(f"w{i}" for i in range(600_000))]
    docs = spark.createDataFrame([(1, " ".join(words), "en")], "doc_id int, text string, lang string")
    assert quality.text_figures(docs).first().n_repeat_words == 0


@pytest.mark.parametrize("n, k", [(50, 0), (400, 3), (3000, 29)])
def test_binomial_bound_is_exact(spark, n, k):
    got = spark.range(1).select(quality._log_chance(F.lit(n).cast("bigint"), F.lit(k).cast("bigint"), 0.01)).first()[0]
    assert got == pytest.approx(log(sum(comb(n, j) * 0.01 ** j * 0.99 ** (n - j) for j in range(k + 1))), abs=1e-8)


def test_cutoffs_spare_good_texts_and_need_enough_labels(spark):
    plain, junk = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}###" for i in range(60))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, junk).otherwise(plain).alias("text"),
                                    F.when(F.col("id") < 2900, "en").otherwise("fr").alias("lang"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
    kept = {(r.lang, r.quality): r.kept for r in quality.judge(docs, labels).join(labels, "doc_id").groupBy(
        "lang", "quality").agg(F.bool_and("kept").alias("kept")).collect()}
    assert kept == {("en", 1): True, ("en", 0): False, ("fr", 1): True, ("fr", 0): True}
    assert quality.judge(docs, labels.limit(0)).where("not kept").count() == 0


def test_all_rules_together_spare_good_texts(spark):
    # Made-up figures: two rules each reject 0.7 % of the good texts, and not the same ones.
    place, good = F.col("id") % 1000, F.col("id") < 40_000
    long_words, symbols = F.when(good, place < 7).otherwise(place < 600), F.when(good, place.between(7, 13)).otherwise(place >= 600)
    figures = spark.range(44_000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(100).alias("n_words"), F.when(long_words, 4000).otherwise(500).alias("word_chars"),
        F.lit(0).alias("n_repeat_words"), F.lit(1).alias("n_lines"), F.lit(0).alias("n_dup_lines"), F.when(symbols, 300).otherwise(0).alias("n_symbols"))
    labels = spark.range(44_000).select(F.col("id").alias("doc_id"), good.cast("int").alias("quality"))
    assert [list(r.cutoffs) for r in quality.safe_cutoffs(figures, labels).collect()] == [["chars_per_word"]]


def plain_hits(text, items, window):
    def terms(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), x or ""))

    words, hit, found = terms(text), set(), set()
    for item, passage in items:
        wanted = terms(passage)
        size = min(window, len(wanted))
        for i in range(len(wanted) - size + 1 if wanted else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == wanted[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_phrases_match_a_plain_search(spark, odd_docs, no_docs):
    items = [(1, "two THREE, four five six seven eight nine ten eleven twelve thirteen fourteen after"), (2, "a b"), (10, None),
             (3, ""), (4, "fourteen fifteen"), (5, "日本語"), (6, "w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15 w16 w17 w18")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.contaminated_words(odd_docs, benchmark).collect()}
    assert got == {r.doc_id: plain_hits(r.text, items, 13) for r in odd_docs.collect()}
    unnamed = benchmark.unionByName(benchmark.selectExpr("cast(null as string) item_id", "text"))
    both = {r.doc_id: r["items"] for r in contamination.contaminated_words(odd_docs, unnamed).collect()}
    assert both == {k: [""] + v[2] if v[2] else [] for k, v in got.items()}
    assert contamination.contaminated_words(no_docs, benchmark).count() == 0
    assert contamination.contaminated_words(odd_docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_proximity_allows_words_to_stand_off(spark):
    docs = spark.createDataFrame([(1, "red old green tall blue"), (2, "red and then many more words green blue")], "doc_id int, text string")
    wanted = spark.createDataFrame([(1, "red green blue")], "item_id int, text string")
    exact, near = (contamination.contaminated_words(docs, wanted, slop=s).where("n_hit > 0") for s in (0, 2))
    assert exact.count() == 0 and [r.doc_id for r in near.collect()] == [1]


def test_proximity_does_not_depend_on_the_other_texts(spark):
    wanted = spark.createDataFrame([(1, "red green blue")], "item_id int, text string")
    for others in ("red red blue blue", "green green blue blue", "red red green green"):
        texts = ["red old green tall blue", others, "then red", "green blue"]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
        found = contamination.contaminated_words(docs, wanted, slop=1).where("n_hit > 0")
        assert [r.doc_id for r in found.collect()] == [0]


def test_licences_by_canonical_text(spark, odd_docs):
    known = license_digests.known_licences(spark)
    mit = known.where("licence = 'MIT'").first().text
    texts = ["Copyright (c) 2020 Some Author\n\n" + mit.upper().replace(",", ""), " ".join(mit.split()), mit + "\nand more",
             "Code.\nReleased under the MIT Licence", None, "Copyright 2020 A. Uthor"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.licences, r.notices) for r in license_digests.scan_licences(docs, known).collect()}
    assert [got[i][0] for i in range(6)] == [["MIT"], ["MIT"], [], [], [], []] and got[3][1] == ["MIT-notice"]
    assert license_digests.scan_licences(odd_docs, known).count() == odd_docs.count()


def test_common_licences_and_their_headers(spark):
    known = license_digests.known_licences(spark)
    full = {r.licence: r.text for r in known.groupBy("licence").agg(F.max_by("text", F.length("text")).alias("text")).collect()}
    names = ["Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"]
    terms = full["Apache-2.0"].partition("   APPENDIX")[0]
    apache = '# Copyright 2020 A. Uthor\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'
    gpl = ("/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version. */\nint x;")
    moved = full["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307")
    docs = spark.createDataFrame(list(enumerate([*(full[n] for n in names), terms, moved, apache, gpl])), "doc_id int, text string")
    got = [(r.licences, r.notices) for r in license_digests.scan_licences(docs, known).orderBy("doc_id").collect()]
    assert [x[0] for x in got] == [[n] for n in [*names, "Apache-2.0", "GPL-2.0"]] + [[], []]
    assert [x[1] for x in got[-2:]] == [["Apache-2.0-notice"], ["GPL-3.0-notice"]]
