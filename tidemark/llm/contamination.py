"""Benchmark passages inside training texts, found through a positional inverted index.

The index is cut by document: each shard lists, for every term the benchmark uses, the
positions at which it stands in the shard's texts. A phrase is found by shifting
the lists of its terms by their offsets and intersecting them from the rarest
term on, so a phrase with a term that a shard lacks costs nothing there. The index is
written to shared storage before it is searched; a lost task re-reads only its shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import pieces, release_memory, small_batches
from tidemark.session import run_dir

#: Lower-cases A-Z; ASCII other than letters and digits ends a word.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))
#: Characters of text behind one index shard, and of benchmark text that one search may hold.
SHARD_CHARS, MAX_BENCHMARK_CHARS = 8_000_000, 200_000_000


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_TERMS).split()


@dataclass
class Phrases:
    """Windows of consecutive benchmark terms: term numbers by window, -1 past a short item's end."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: list[str]


def phrases(benchmark: DataFrame, window: int = 13) -> Phrases:
    """All windows of ``benchmark(item_id, text)``; an item of fewer words is one window, an empty one none."""
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"{size} characters of benchmark text; search it in parts of {MAX_BENCHMARK_CHARS}")
    numbers: dict[bytes, int] = {}
    rows, lengths, items = [], [], []
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where("text is not null").collect():
        ids = [numbers.setdefault(t, len(numbers)) for t in terms(text)]
        length = min(window, len(ids))
        for start in range(len(ids) - length + 1 if ids else 0):
            rows.append(ids[start:start + length] + [-1] * (window - length))
            lengths.append(length)
            items.append(item)
    return Phrases(numbers, np.array(rows, np.int64).reshape(-1, window), np.array(lengths, np.int64), items)


def positional_index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """One row per shard: its documents with their first positions, and the positions of each numbered term.

    ``places`` holds the positions ordered by term, ``ends`` where each term's list
    ends in it. Documents are one position apart, so no phrase runs across two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = shared.value.get
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for a, b in pieces(texts, SHARD_CHARS):
                starts, found = [0], []
                for text in texts[a:b]:
                    words = terms(text)
                    found.append(np.fromiter((find(w, -1) for w in words), np.int32, len(words)))
                    found.append(np.array([-1], np.int32))
                    starts.append(starts[-1] + len(words) + 1)
                numbered = np.concatenate(found)
                places = np.flatnonzero(numbered >= 0).astype(np.int32)
                kept = numbered[places]
                ends = np.bincount(kept, minlength=len(shared.value)).cumsum()
                yield pd.DataFrame({"doc_ids": [ids[a:b]], "starts": [np.array(starts, np.int32).tobytes()],
                                    "places": [places[np.argsort(kept, kind="stable")].tobytes()],
                                    "ends": [ends.astype(np.int32).tobytes()]})
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, f"doc_ids array<{kind}>, starts binary, places binary, ends binary")


def _matches(window: np.ndarray, places: np.ndarray, ends: np.ndarray, starts: np.ndarray,
             slop: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions from which all terms of a window stand at most ``slop`` words off, and their documents.

    Every position that the rarest term allows is tried, so it does not matter which term that is.
    """
    lists = sorted(((places[ends[t - 1] if t else 0:ends[t]], j) for j, t in enumerate(window)),
                   key=lambda x: len(x[0]))
    at, owner = lists[0][0] - lists[0][1], np.searchsorted(starts, lists[0][0], side="right") - 1
    if slop:
        tried = (at[:, None] + np.arange(-slop, slop + 1)).ravel()
        owner, at = np.unique([np.repeat(owner, 2 * slop + 1), tried], axis=1)
    for other, j in lists[1:]:
        if not len(at):
            break
        first = np.searchsorted(other, np.maximum(at + j - slop, starts[owner]))
        last = np.minimum(at + j + slop, starts[owner + 1] - 1)
        fits = (first < len(other)) & (other[np.minimum(first, len(other) - 1)] <= last)
        at, owner = at[fits], owner[fits]
    return at, owner


def search(index: DataFrame, wanted: Phrases, slop: int = 0) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every indexed document.

    ``n_hit`` counts its words inside any match, ``items`` lists the benchmark items
    matched. With ``slop`` 0 matches are exact phrases; above, each term may stand that many words
    from its place (proximity).
    """
    shared = index.sparkSession.sparkContext.broadcast(wanted)
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = shared.value
        for batch in batches:
            for doc_ids, *lists in zip(batch["doc_ids"], batch["starts"], batch["places"], batch["ends"]):
                starts, places, ends = (np.frombuffer(x, np.int32).astype(np.int64) for x in lists)
                edges = np.zeros(starts[-1] + 1, np.int64)
                items: list[set] = [set() for _ in doc_ids]
                sizes = np.append(np.diff(ends, prepend=0), 1)
                for w in np.flatnonzero(sizes[asked.windows].min(axis=1, initial=1)):
                    length = asked.lengths[w]
                    at, owner = _matches(asked.windows[w, :length], places, ends, starts, slop)
                    for edge, step in ((at, 1), (at + length, -1)):
                        np.add.at(edges, np.clip(edge, starts[owner], starts[owner + 1] - 1), step)
                    for d in np.unique(owner):
                        items[d].add(asked.items[w])
                hit = np.append(0, (edges.cumsum() > 0).cumsum())
                yield pd.DataFrame({"doc_id": list(doc_ids), "n_words": np.diff(starts) - 1,
                                    "n_hit": hit[starts[1:]] - hit[starts[:-1]], "items": [sorted(x) for x in items]})
        release_memory()

    return index.mapInPandas(run, f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>")


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0) -> DataFrame:
    """Index ``docs(doc_id, text)`` and search it for all windows of ``benchmark(item_id, text)``.

    See :func:`search` for the columns. Null and empty texts have no words; repeated rows are
    judged alike; items without an id count as one with an
    empty id; an empty table or benchmark gives rows without hits; further columns are ignored.
    """
    spark = docs.sparkSession
    wanted = phrases(benchmark, window)
    path = f"{run_dir(spark, 'positional-index')}/index"
    with small_batches(spark):
        positional_index(docs, wanted.numbers).write.parquet(path)
    return search(spark.read.parquet(path), wanted, slop)


def is_contaminated(n_hit="n_hit", n_words="n_words"):
    """At least a twentieth of a document's words stand inside benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
