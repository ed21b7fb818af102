import os

import pytest
from pyspark.sql import functions as F

from tidemark.llm import jobs, language, main_text, toxicity


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_languages_of_held_out_texts(spark, tables, odd_docs, no_docs):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = jobs.document_languages(spark, tables).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.train(["the cat", "le chat"], ["en", "fr"])
    odd = {r.doc_id: r.lang_pred for r in language.identify(odd_docs, model).collect()}
    assert [odd[i] for i in (0, 1, 2)] == ["und"] * 3 and odd[3] == "en"
    assert language.identify(no_docs, language.train([], [])).count() == 0


def test_toxicity_of_held_out_texts(spark, tables, odd_docs, no_docs):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    got = jobs.toxicity_scores(spark, tables).where("held_out").join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id").toPandas()
    assert (got.predicted == got.label).mean() > 0.95
    model = toxicity.train(["you fool", "good day"] * 30, [1, 0] * 30)
    scores = toxicity.flag(toxicity.score(odd_docs, model), model)
    assert scores.where("toxicity between 0 and 1").count() == odd_docs.count()
    assert toxicity.score(no_docs, toxicity.train([], [])).count() == 0


def test_thresholds_weigh_all_labelled_texts_as_they_are_mixed(spark):
    # Made-up scores: in "en" the texts at 0.4 are mostly clean, but not among those the weights were fitted on.
    groups = [("en", 0.4, 0, 3000), ("en", 0.4, 1, 1000), ("en", 0.8, 1, 1000), ("fr", 0.12, 1, 12), ("fr", 0.02, 0, 2000)]
    rows = spark.createDataFrame(groups, "lang string, toxicity double, toxic int, n int").select(
        "*", F.explode(F.sequence(F.lit(1), "n")).alias("k")).withColumn("doc_id", F.concat_ws("-", "lang", "toxicity", "toxic", "k"))
    learned = rows.where("toxic = 0 and k > 500 and lang = 'en'").select("doc_id")
    model = toxicity.train([], [])
    toxicity.set_thresholds(model, rows.select("doc_id", "lang", "toxicity"), rows.select("doc_id", "toxic"), learned)
    assert 0.4 < model.thresholds["en"] <= 0.8 and 0.02 < model.thresholds["fr"] <= 0.12


def test_field_labels_new_pages_of_known_layouts():
    field = main_text.trained_field()
    found = [(label, block[3]) for page in main_text.labelled_pages(2, seed=77) for blocks in [main_text.blocks_of(page)]
             for label, block in zip(field.decode(blocks), blocks)]
    assert sum(a == b for a, b in found) / len(found) > 0.97


def test_main_text_of_odd_pages(spark):
    article = "<nav><a href=x>Home</a></nav><article><p>Caf&eacute;  &amp;\n tea are served here.<p>Second &lt;part&gt;.</article><footer>&copy; us</footer>"
    pages = spark.createDataFrame([(1, "u", article), (2, None, None), (3, "u", ""), (4, "u", "<" * 500 + "</p></p>")],
                                  "page_id int, url string, html string").withColumn("text", F.lit("clash"))
    got = {r.page_id: r.text for r in main_text.main_texts(pages).collect()}
    assert got[1] == "Café & tea are served here.\nSecond <part>." and got[2] == got[3] == "" and len(got) == 4
    assert main_text.main_texts(pages.limit(0)).count() == 0
