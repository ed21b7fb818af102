"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's vector is the sum of hashed rows for the word and its beginnings, so an
unseen inflection still means something. Filters over one, two and three words
slide along the whole text, each keeps its highest response, and a logistic layer turns
those into a score. The model is fitted on a bounded sample of labelled texts and
then scores every row inside Spark tasks. The scores of all other labelled texts set the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.texts import WordTable, letter_words, pieces, release_memory, small_batches
from tidemark.session import run_dir

#: Bytes of a word's beginnings that get rows of their own, besides the whole word.
BEGINNINGS = (3, 4, 5, 6, 7)
BUCKETS, DIMS, FILTERS, WIDTHS = 1 << 17, 8, 6, (1, 2, 3)
#: Scores at which a threshold may lie.
STEPS = np.linspace(0.05, 0.95, 19)


def _rows_of(words: list[bytes]) -> np.ndarray:
    """Embedding rows of each word: itself, then its beginnings."""
    return np.array([[crc32(w + b"$"), *(crc32(w[:n]) for n in BEGINNINGS)] for w in words],
                    np.int64).reshape(-1, 1 + len(BEGINNINGS)) % BUCKETS


@dataclass
class ToxicityModel:
    """Weights of the classifier and the score thresholds of each language."""

    rows: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.3

    def responses(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to every filter at each of the filter's places."""
        vectors = self.rows[_rows_of(words)].sum(axis=1)
        return np.hstack([vectors @ place for one in self.filters for place in one]).astype(np.float32)

    def word_table(self) -> WordTable:
        return WordTable(self.responses, sum(WIDTHS) * FILTERS)

    def score(self, texts: list[str], table: WordTable) -> Iterator[float]:
        """Scores of whole texts; ``table`` keeps the responses of words seen before."""
        for text in texts:
            yield float(self._head(_pooled(table.rows(letter_words(text)), self.bias)))

    def _head(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ self.weights + self.offset, -30, 30)))


def _pooled(found: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Highest response of every filter; a text shorter than a filter is padded with silence."""
    if len(found) < WIDTHS[-1]:
        found = np.vstack([found, np.zeros((WIDTHS[-1] - len(found), found.shape[1]), found.dtype)])
    out, at = [], 0
    for width in WIDTHS:
        span = len(found) - width + 1
        total = found[:span, at:at + FILTERS]
        for j in range(1, width):
            total = total + found[j:j + span, at + j * FILTERS:at + (j + 1) * FILTERS]
        out.append(total.max(axis=0))
        at += width * FILTERS
    return np.concatenate(out) + bias


def train(texts: list[str], labels: list[int], epochs: int = 6, rate: float = 0.02, seed: int = 7) -> ToxicityModel:
    """Fit the classifier's weights; :func:`set_thresholds` fits its thresholds.

    The first dimension starts from each row's smoothed log-odds of toxicity, which the first
    filters read, so that training starts from a sensible ranking. Without both
    classes the model scores every text 0.
    """
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros((BUCKETS, DIMS)), [np.zeros((w, DIMS, FILTERS)) for w in WIDTHS],
                             np.zeros(FILTERS * len(WIDTHS)), np.zeros(FILTERS * len(WIDTHS)), -30.0)
    index: dict[bytes, int] = {}
    docs = [np.array([index.setdefault(w, len(index)) for w in letter_words(t)] or [index.setdefault(b"", len(index))],
                     np.int64) for t in texts]
    docs = [np.pad(d, (0, max(0, WIDTHS[-1] - len(d))), constant_values=index.setdefault(b"", len(index)))
            for d in docs]
    rows = _rows_of(list(index))

    seen = np.zeros((2, BUCKETS))
    for i in range(len(docs)):
        seen[int(y[i]), np.unique(rows[np.unique(docs[i])])] += 1
    share = y.mean()
    odds = np.log((seen[1] + 4 * share) / (seen[0] + 4 * (1 - share)) * (1 - share) / share)
    model = ToxicityModel(
        rng.normal(0, 0.05, (BUCKETS, DIMS)), [rng.normal(0, 0.3, (w, DIMS, FILTERS)) for w in WIDTHS],
        np.zeros(FILTERS * len(WIDTHS)), np.full(FILTERS * len(WIDTHS), 0.3), -3.0)
    model.rows[:, 0] = odds / 3
    for one in model.filters:
        one[:, 0] = 1 / len(one)

    params = [model.rows, *model.filters, model.bias, model.weights]
    squares = [np.full_like(p, 1e-3) for p in params]
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            _step(model, squares, rows[docs[i]], y[i], rate)
    return model


def _step(model: ToxicityModel, squares: list[np.ndarray], rows: np.ndarray, label: float, rate: float) -> None:
    """One Adagrad step on one text; only the words that won a filter's maximum are changed."""
    vectors = model.rows[rows].sum(axis=1)
    pooled, winners = [], []
    for one in model.filters:
        span = len(vectors) - len(one) + 1
        total = sum(vectors[j:j + span] @ place for j, place in enumerate(one))
        winners.append(total.argmax(axis=0))
        pooled.append(total.max(axis=0))
    pooled = np.concatenate(pooled) + model.bias
    error = float(model._head(pooled)) - label
    active = error * model.weights * (pooled > 0)

    def move(param, square, at, grad):
        np.add.at(square, at, grad ** 2)
        np.subtract.at(param, at, rate * grad / np.sqrt(square[at]))

    for k, one in enumerate(model.filters):
        grad = active[k * FILTERS:(k + 1) * FILTERS]
        for j in range(len(one)):
            at = winners[k] + j
            back = grad[:, None] * one[j].T
            move(one, squares[1 + k], np.s_[j], vectors[at].T * grad)
            move(model.rows, squares[0], rows[at], np.repeat(back[:, None], rows.shape[1], axis=1))
    move(model.bias, squares[-2], np.s_[:], active)
    move(model.weights, squares[-1], np.s_[:], error * np.maximum(pooled, 0))
    model.offset -= rate * error


def _known(labels: DataFrame) -> DataFrame:
    return labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> pd.DataFrame:
    """Up to ``max_rows`` labelled texts ``(doc_id, text, toxic)``, half of them for each class at most.

    The choice is a fixed pseudo-random one by doc_id, so it does not depend on partitions. A fifth of the
    documents is never chosen, so that small tables too have labels left to set thresholds by.
    """
    order = F.xxhash64("doc_id")
    ids = docs.select("doc_id").join(_known(labels), "doc_id").where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(5)) > 0)
    chosen = [ids.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(max_rows // 2) for k in (0, 1)]
    return (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .orderBy(order, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").toPandas())


def set_thresholds(model: ToxicityModel, scored: DataFrame, labels: DataFrame, learned: DataFrame) -> None:
    """Give each language the threshold with the fewest errors on its labelled rows of ``scored``.

    Scores of ``learned(doc_id)``, the texts the weights were fitted on, say nothing about new texts. The others of
    a class stand for them, so errors weigh as the classes are mixed in all labelled rows. A language
    with fewer than ten toxic texts or no clean one among those others gets the threshold of all languages together.
    """
    step = sum((F.col("toxicity") >= float(t)).cast("int") for t in STEPS)
    counts = (scored.join(_known(labels), "doc_id")
              .join(F.broadcast(learned.distinct().withColumn("learned", F.lit(1))), "doc_id", "left")
              .groupBy(F.coalesce("lang", F.lit("")).alias("lang"), "toxic", step.alias("step"))
              .agg(F.count("*").alias("n"), F.count_if(F.col("learned").isNull()).alias("new")).toPandas())

    def best(part: pd.DataFrame, least_toxic: int) -> float | None:
        wrong = np.zeros(len(STEPS))
        for toxic, least in ((0, 1), (1, least_toxic)):
            one = part[part["toxic"] == toxic]
            new = np.bincount(one["step"], one["new"], len(STEPS) + 1)
            if new.sum() < least:
                return None
            reached = new[::-1].cumsum()[-2::-1]
            wrong += one["n"].sum() / new.sum() * (new.sum() - reached if toxic else reached)
        fewest = STEPS[np.isclose(wrong, wrong.min())]
        return float(fewest[np.abs(fewest - 0.3).argmin()])

    model.default_threshold = best(counts, 1) or model.default_threshold
    found = {str(lang): best(part, 10) for lang, part in counts.groupby("lang") if lang}
    model.thresholds = {lang: threshold for lang, threshold in found.items() if threshold}


def score(docs: DataFrame, model: ToxicityModel, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, lang, toxicity)`` with a score from 0 to 1 for each whole text of ``docs``.

    Null and empty texts are scored as silence; repeated rows are
    scored alike; an empty table gives no rows; of the further columns of ``docs`` those in ``carry`` are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value.word_table()
        for batch in batches:
            texts = batch.pop("text").tolist()
            scores = [s for a, b in pieces(texts) for s in shared.value.score(texts[a:b], table)]
            yield batch.assign(toxicity=np.array(scores, float))
        del table
        release_memory()

    kept = docs.select("doc_id", "lang", *carry)
    kinds = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in kept.schema)
    return docs.select(*kept.columns, F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, f"{kinds}, toxicity double")


def flag(scored: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxic``: whether a score reaches the threshold of the row's language."""
    limit = F.lit(model.default_threshold)
    for lang, threshold in model.thresholds.items():
        limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return scored.withColumn("toxic", F.col("toxicity") >= limit)


def judge(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, carry: tuple[str, ...] = ()) -> DataFrame:
    """:func:`score` and :func:`flag` every row of ``docs(doc_id, text, lang)`` by a model of ``labels(doc_id, toxic)``.

    The weights come from :func:`training_sample`, the thresholds from all labelled rows.
    """
    spark, path = docs.sparkSession, f"{run_dir(docs.sparkSession, 'toxicity')}/scores"
    sample = training_sample(docs, labels, max_rows)
    model = train(sample["text"].tolist(), sample["toxic"].tolist())
    with small_batches(spark):
        score(docs, model, carry).write.parquet(path)
    scored = spark.read.parquet(path)
    learned = spark.createDataFrame(sample[["doc_id"]], StructType([docs.schema["doc_id"]]))
    set_thresholds(model, scored, labels, learned)
    return flag(scored, model)
