"""Language identification, known words first.

A word seen in training is scored by its log frequency in each language. An unseen
word backs off to its character n-grams, the longest length of which any is
known, so only the words that need it pay for n-grams.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import WordTable, letter_words, pieces
from tidemark.session import run_dir

UNKNOWN = "und"
#: Lengths of the character n-grams that unseen words back off to, longest first.
GRAMS = (5, 4, 3, 2, 1)


def _grams(word: bytes, length: int) -> list[str]:
    marked = f"<{word.decode('utf-8', 'replace')}>"
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language: one table for words, one for each n-gram length."""

    langs: list[str]
    words: dict[bytes, np.ndarray]
    grams: dict[int, dict[str, np.ndarray]]

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        return np.array([self._score(w) for w in words], np.float32).reshape(-1, len(self.langs))

    def _score(self, word: bytes) -> np.ndarray:
        if (known := self.words.get(word)) is not None:
            return known
        for length in GRAMS:
            table = self.grams[length]
            if found := [table[g] for g in _grams(word, length) if g in table]:
                return np.mean(found, axis=0)
        return np.zeros(len(self.langs))

    def word_table(self) -> WordTable:
        return WordTable(self.word_scores, max(1, len(self.langs)))

    def predict(self, text: str, table: WordTable) -> tuple[str, float]:
        """Language of a whole text and its share of the evidence; ``und`` without a letter."""
        if not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        words = letter_words(text)
        total = table.rows(words).sum(axis=0, dtype=np.float64) / max(1, len(words)) ** 0.5
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.langs[best], float(share[best] / share.sum())


def train(texts: list[str], langs: list[str], max_words: int = 50_000) -> LanguageModel:
    """Model from labelled texts; each language keeps its ``max_words`` most frequent words and n-grams."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in zip(texts, langs):
        counts[lang].update(letter_words(text))
    names = sorted(counts)
    grams = {n: {lang: Counter() for lang in names} for n in GRAMS}
    for lang in names:
        for word, times in counts[lang].items():
            for n in GRAMS:
                for gram in _grams(word, n):
                    grams[n][lang][gram] += times
    return LanguageModel(names, _log_frequencies([counts[x] for x in names], max_words),
                         {n: _log_frequencies([grams[n][x] for x in names], max_words) for n in GRAMS})


def _log_frequencies(counts: list[Counter], most: int) -> dict:
    """Log of each key's share in every language, add-one smoothed, kept for keys frequent in any of them."""
    kept = sorted({key for one in counts for key, _ in one.most_common(most)})
    totals = np.array([sum(one.values()) + len(kept) + 1 for one in counts], float)
    return {key: np.log((np.array([one[key] for one in counts]) + 0.5) / totals) for key in kept}


def fit(docs: DataFrame, max_rows: int = 1000) -> LanguageModel:
    """Model from about ``max_rows`` texts of each language of ``docs(doc_id, text, lang)``, or all of fewer.

    A text's doc_id decides by its hash whether it is in the sample. Rows without a language are left out.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    shares = f"{run_dir(docs.sparkSession, 'languages')}/shares"
    # written first: the optimizer then sends these few rows to the texts, and no text moves before it is chosen
    known.groupBy("lang").agg((F.lit(max_rows) / F.count("*")).alias("share")).write.parquet(shares)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = known.join(docs.sparkSession.read.parquet(shares), "lang").where(place < F.col("share")).orderBy("doc_id").toPandas()
    return train(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each whole text of ``docs(doc_id, text)``.

    A null or empty text, or one without a letter, is ``und`` with score 0; ties go to the
    first language by name; repeated rows are judged alike; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value.word_table()
        for batch in batches:
            texts = batch["text"].tolist()
            found = [shared.value.predict(t, table) for a, b in pieces(texts) for t in texts[a:b]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found],
                                "score": np.array([s for _, s in found], float)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, f"doc_id {kind}, lang_pred string, score double")
