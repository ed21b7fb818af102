"""Broken markup never ends the job or reaches the text; re-wrapped licences are found and altered ones are not."""

import random
import textwrap

from pyspark.sql import functions as F

from tidemark.llm.license_digests import known_licences, scan_licences
from tidemark.llm.main_text import blocks_of

#: Made-up scraps of broken markup.
SCRAPS = ["<p>", "</p>", "<!", "<![", "<![CDATA[", "]]>", "<!--", "-->", "<?", "</", "<", "&", "&#", ">", "a b", '"', "=",
          "<script>", "</script>", "<!DOCTYPE", "[", "<a href=", "\x00", "<textarea>", "<![x y>", "<title>"]


def test_random_broken_pages_are_read():
    draw = random.Random(7)
    for _ in range(5000):
        blocks_of("".join(draw.choice(SCRAPS) for _ in range(draw.randint(1, 15))))
    assert [b[0] for b in blocks_of("<p>a</p><![x y>b<p>c<![endif]><p>d<![if")] == ["a", "b", "c", "d"]


def test_rewrapped_licences_are_found_and_altered_clauses_are_not(spark):
    known = known_licences(spark)
    apache = known.where("licence = 'Apache-2.0'").first().text
    wrapped = "\n\n".join(textwrap.fill(" ".join(p.split()), 60) for p in apache.split("\n\n"))
    clause = "(c) You must retain, in the Source form"
    assert clause in " ".join(apache.split())
    altered = apache.replace("(c) You must retain", "(c) You need not retain")
    docs = spark.createDataFrame([(1, apache), (2, wrapped), (3, altered), (None, apache), (5, None)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in scan_licences(docs, known.where(F.col("licence") == "Apache-2.0")).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["Apache-2.0"], 3: [], None: ["Apache-2.0"], 5: []}
