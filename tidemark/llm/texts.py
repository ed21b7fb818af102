"""Shared helpers for the text operators: whole texts to Python tasks in bounded pieces."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters whose word lists a Python task holds at once.
CHUNK_CHARS = 1_000_000
#: Bytes of rows that go to a Python task at once under :func:`small_batches`, or one larger row.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run in this block send rows to Python tasks in batches of :data:`BATCH_BYTES`.

    By default a batch holds up to 10,000 whole texts, several times over: in Spark, in Arrow and as strings.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def release_memory() -> None:
    """Give memory that Arrow and the C library keep for later use back to the system, at the end of a Python task.

    Spark keeps its Python workers, so what one step of a job leaves there would add to what the next one takes.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_texts(docs: DataFrame, step: Callable[[list, list[str]], pd.DataFrame], schema: str,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply ``step(ids, texts)`` to all rows; only the two named columns reach Python.

    A null text arrives as an empty one. Rows come in pieces of about
    :data:`CHUNK_CHARS` characters (one longer text is a piece of its own), so
    memory follows the longest text, not the table.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["id"].tolist(), batch["text"].tolist()
            for start, end in pieces(texts):
                yield step(ids[start:end], texts[start:end])
        release_memory()

    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(run, schema)


def pieces(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` characters, or of one longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


#: Lower-cased UTF-8 with ASCII digits, marks and controls turned into spaces.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letter_words(text: str) -> list[bytes]:
    """Lower-cased words as UTF-8, cut at everything in ASCII that is no letter."""
    return text.lower().encode("utf-8", "replace").translate(_LETTERS).split()


class WordTable:
    """Remembers a row of numbers for each word, so a task computes common words once.

    At ``capacity`` words it starts afresh; a text with more words of its own enlarges it.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], width: int, capacity: int = 150_000):
        self.compute = compute
        self.places: dict[bytes, int] = {}
        self.values = np.zeros((capacity, width), np.float32)

    def rows(self, words: list[bytes]) -> np.ndarray:
        """One row for each of ``words``, repeats included."""
        fresh = list({w for w in words if w not in self.places})
        if len(self.places) + len(fresh) > len(self.values):
            self.places.clear()
            fresh = list(set(words))
            if len(fresh) > len(self.values):
                self.values = np.zeros((2 * len(fresh), self.values.shape[1]), np.float32)
        if fresh:
            start = len(self.places)
            self.values[start:start + len(fresh)] = self.compute(fresh)
            self.places.update(zip(fresh, range(start, start + len(fresh))))
        return self.values[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]
