"""Links between the tokens of two tokenizers that cut the same texts differently.

Tokens and the bytes they cover form sparse 0/1 matrices in compressed rows. The product of
one tokenizer's matrix with the other's transpose, taken row by row after Gustavson, holds the pairs of tokens that
overlap. Where both tokenizers end a token at the same byte, a new group begins. The matrices of groups
and token ids give, multiplied in the same way, the id pairs that share a group and how often.

Texts are taken in blocks. A block's distinct id pairs meet the corpus-wide counts by a join, so no task
holds the counts of all pairs, and a very common pair takes one row for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import pieces, release_memory, small_batches
from tidemark.llm.token_files import WordEncoder
from tidemark.session import run_dir

#: Words whose ids a Python worker remembers for each tokenizer.
MEMORY = 200_000
#: Characters that are aligned at once (or one longer text), and how many such pieces make a block.
PIECE_CHARS, PIECES = 200_000, 5
#: Entries of a product that are held at once before equal ones are summed.
PRODUCT_ENTRIES = 200_000


@dataclass
class Rows:
    """A sparse matrix in compressed rows: row i has ``columns[starts[i]:starts[i + 1]]`` and their ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> Rows:
        """A matrix from single entries, equal places summed; columns ascend within a row."""
        if not len(rows):
            return cls(np.zeros(n_rows + 1, np.int64), columns, values)
        place = rows * (int(columns.max()) + 1) + columns
        if (place[1:] < place[:-1]).any():
            order = np.argsort(place)
            place, rows, columns, values = place[order], rows[order], columns[order], values[order]
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        return cls(np.searchsorted(rows[first], np.arange(n_rows + 1)), columns[first], np.add.reduceat(values, first))

    def row_of_entries(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def products(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Entries ``(row, column, value)`` of ``left @ right``, some rows at a time, equal places summed.

    Gustavson's way: each entry of a row of ``left`` calls up a row of ``right``, and what they bring is added up.
    """
    called = np.diff(right.starts)[left.columns]
    cost = np.r_[0, np.cumsum(called)][left.starts]
    start, n_rows = 0, len(left.starts) - 1
    while start < n_rows:
        end = max(start + 1, int(np.searchsorted(cost, cost[start] + PRODUCT_ENTRIES, "right")) - 1)
        a, b = left.starts[start], left.starts[end]
        n = called[a:b]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(right.starts[left.columns[a:b]], n) + within
        rows = np.repeat(np.repeat(np.arange(end - start), np.diff(left.starts[start:end + 1])), n)
        found = Rows.summed(rows, right.columns[at], np.repeat(left.values[a:b], n) * right.values[at], end - start)
        yield found.row_of_entries() + start, found.columns, found.values
        start = end


def group_numbers(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of both tokenizers, from the tokens' lengths over the same bytes.

    Overlapping tokens run down both sides like stairs; a step on which both sides go on starts a group.
    """
    n_bytes = int(a_lengths.sum())
    ones = np.ones(n_bytes, np.int64)
    a = Rows(np.r_[0, np.cumsum(a_lengths)], np.arange(n_bytes), ones)
    # transposed, each byte calls up the one token that covers it
    b = Rows(np.arange(n_bytes + 1), np.repeat(np.arange(len(b_lengths)), b_lengths), ones)
    links = [(i, j) for i, j, _ in products(a, b)]
    i, j = (np.concatenate([part[k] for part in links]) for k in (0, 1))
    group = np.cumsum(np.r_[True, (np.diff(i) > 0) & (np.diff(j) > 0)]) - 1
    return group[np.searchsorted(i, np.arange(len(a_lengths)))], group[np.searchsorted(j, np.arange(len(b_lengths)))]


def shared_pairs(text_of_a: np.ndarray, a_ids: np.ndarray, a_group: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray
                 ) -> pd.DataFrame:
    """Id pairs ``a, b`` that share a group in a ``text``, each once, and their number ``n`` of token pairs."""
    known, row = np.unique(text_of_a.astype(np.int64) << 32 | a_ids, return_inverse=True)
    by_a = Rows.summed(row, a_group, np.ones(len(row), np.int64), len(known))
    by_group = Rows.summed(b_group, b_ids, np.ones(len(b_ids), np.int64), int(b_group[-1]) + 1)
    parts = [pd.DataFrame({"text": known[i] >> 32, "a": known[i] & 0xFFFFFFFF, "b": j, "n": n})
             for i, j, n in products(by_a, by_group)]
    return pd.concat(parts, ignore_index=True)


class PieceWords:
    """Ids of whole texts from a SentencePiece model, which sees each distinct word once.

    No piece holds a space after another character, so the pieces of a text cut at its single spaces are those of its
    words. Texts with other runs of spaces are encoded whole.
    """

    def __init__(self, piece_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        spelled = map(self.model.id_to_piece, range(self.model.vocab_size()))
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(spelled)]
        self.size = np.array(list(map(len, self.bytes)))
        self.by_word = not any(b" " in p.lstrip(b" ") for p in self.bytes)
        self.known: dict[str, bytes | None] = {}

    def _spelled(self, texts: list[str]) -> list[bytes | None]:
        """The ids of each text as bytes, or None where they do not spell a space and the text."""
        found = self.model.encode(texts, num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        ends = np.cumsum([0, *map(len, found)])
        wanted = [b" " + t.encode("utf-8", "replace") for t in texts]
        lengths = np.diff(np.r_[0, np.cumsum(self.size[ids])][ends])
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        parts = [packed[i:j] for i, j in zip(ends, ends[1:])]
        spelled = list(map(self.bytes.__getitem__, ids.tolist()))
        if (lengths == list(map(len, wanted))).all() and b"".join(spelled) == b"".join(wanted):
            return parts
        return [part if b"".join(spelled[i // 4:j // 4]) == text else None
                for part, text, i, j in zip(parts, wanted, ends, ends[1:])]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray | None]:
        """Ids of each text, or None if they do not spell it byte for byte after a space."""
        split = [t.split(" ") for t in texts]
        fresh = {w for words in split for w in words if w not in self.known}
        if len(self.known) + len(fresh) > MEMORY:
            self.known.clear()
            fresh = {w for words in split for w in words}
        self.known.update(zip(fresh, self._spelled(list(fresh))))
        for text, words in zip(texts, split):
            if not self.by_word or "" in words:
                found = self._spelled([text])[0]
            else:
                parts = list(map(self.known.__getitem__, words))
                found = None if None in parts else b"".join(parts)
            yield None if found is None else np.frombuffer(found, np.int32)


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model (B) over the same bytes: a space and the text."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = WordEncoder(byte_file, MEMORY), PieceWords(piece_file)
        self.a.tokenizer.encode_special_tokens = True
        self.lossless = self.a.tokenizer.normalizer is None
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in shown} | {
            chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(shown)))}
        vocab = self.a.tokenizer.get_vocab()
        self.a_bytes = [b""] * len(vocab)
        for token, i in vocab.items():
            self.a_bytes[i] = bytes(map(letters.get, token)) if all(c in letters for c in token) else token.encode()
        self.b_bytes = self.b.bytes
        self.a_size, self.b_size = np.array(list(map(len, self.a_bytes))), self.b.size

    def forget(self) -> None:
        """Give back the memory of words, so that later tasks of the same worker have it."""
        for known in (self.a.known, self.a.marks, self.b.known):
            known.clear()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of A and B for each text, or None if it is empty or either side does not spell it byte for byte."""
        for text, a, b in zip(texts, self.a.encode([" " + t for t in texts]), self.b.encode(texts)):
            # without a normaliser, a byte-level tokenizer spells every text
            same = text and b is not None and (self.lossless or b"".join(
                map(self.a_bytes.__getitem__, a.tolist())) == b" " + text.encode("utf-8", "replace"))
            yield (a.astype(np.int64), b.astype(np.int64)) if same else None


@lru_cache(maxsize=1)
def tokenizer_pair(byte_file: str, piece_file: str) -> TokenizerPair:
    """The two tokenizers, once for each Python worker."""
    return TokenizerPair(byte_file, piece_file)


_ALIGNED = "doc_id bigint, a_ids binary, b_ids binary, a_starts binary, b_starts binary"
_LISTS = ["a_ids", "b_ids", "a_groups", "b_groups"]


def _aligned(pair: TokenizerPair, texts: list[str]) -> pd.DataFrame:
    """Ids and groups of each text; groups are found for all texts at once, since a text's end ends both sides' tokens."""
    rows = [found or (np.zeros(0, np.int64),) * 2 for found in pair.encode(texts)]
    a_ends, b_ends = (np.cumsum([len(row[k]) for row in rows]) for k in (0, 1))
    if not a_ends[-1]:
        return pd.DataFrame({name: [[]] * len(rows) for name in _LISTS})
    a_groups, b_groups = group_numbers(*(size[np.concatenate([row[k] for row in rows])]
                                         for k, size in enumerate((pair.a_size, pair.b_size))))
    def own(groups: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        return [part - part[0] if len(part) else part for part in np.split(groups, ends[:-1])]

    return pd.DataFrame({"a_ids": [row[0] for row in rows], "b_ids": [row[1] for row in rows],
                         "a_groups": own(a_groups, a_ends), "b_groups": own(b_groups, b_ends)})


def packed(aligned: pd.DataFrame) -> pd.DataFrame:
    """Ids as little-endian 32-bit numbers and, for every token, a byte that is 1 where it starts a group."""
    return pd.DataFrame({name: [x.astype("<i4").tobytes() for x in map(np.asarray, aligned[name])] for name in _LISTS[:2]} | {
        name.replace("groups", "starts"): [np.diff(np.asarray(x, np.int64), prepend=-1).astype(np.uint8).tobytes() for x in aligned[name]]
        for name in _LISTS[2:]})


def unpacked(texts: pd.DataFrame) -> pd.DataFrame:
    """``a_ids, b_ids, a_groups, b_groups`` as numbers, from packed columns."""
    return pd.DataFrame({name: [np.frombuffer(x, "<i4") for x in texts[name]] for name in _LISTS[:2]} | {
        name: [np.cumsum(np.frombuffer(x, np.uint8), dtype=np.int64) - 1 for x in texts[name.replace("groups", "starts")]]
        for name in _LISTS[2:]})


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token ids of every text by both tokenizers, where groups start (see :func:`packed`), and a ``block`` number.

    Null and empty texts, and those that a tokenizer changes (a text with U+2581, say), have no tokens.
    A block is a stretch of about a million characters. Ids may be null or repeat.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, block = tokenizer_pair(byte_file, piece_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch["id"], batch["text"].tolist()
            for n, (start, end) in enumerate(pieces(texts, PIECE_CHARS)):
                out = packed(_aligned(pair, texts[start:end]))
                out.insert(0, "doc_id", ids[start:end].astype("Int64").values)
                yield out.assign(block=block + n // PIECES)
            block += n // PIECES + 1
        pair.forget()
        release_memory()

    return docs.select(F.col("doc_id").cast("bigint").alias("id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInPandas(run, f"{_ALIGNED}, block bigint")


def _pairs(texts: pd.DataFrame) -> pd.DataFrame:
    """:func:`shared_pairs` of packed texts, numbered as they come."""
    texts = unpacked(texts)
    n_groups = np.r_[0, np.cumsum([g[-1] + 1 if len(g) else 0 for g in texts["a_groups"]])][:-1]
    if not texts["a_ids"].str.len().sum():
        return pd.DataFrame({name: np.zeros(0, np.int64) for name in ("text", "a", "b", "n")})
    ids_a, ids_b = (np.concatenate(texts[name].tolist()) for name in ("a_ids", "b_ids"))
    group_a, group_b = (np.concatenate([g + first for g, first in zip(texts[name], n_groups)]) for name in ("a_groups", "b_groups"))
    of_a = np.repeat(np.arange(len(texts)), texts["a_ids"].str.len())
    return shared_pairs(of_a, ids_a.astype(np.int64), group_a.astype(np.int64), ids_b.astype(np.int64), group_b.astype(np.int64))


def whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each ``block``, which lie together but may run on over several batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for block, rows in batch.groupby("block", sort=False):
            if held and held[0]["block"].iloc[0] != block:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held, ignore_index=True)


def link_statistics(docs: DataFrame, byte_file: str, piece_file: str,
                    finish: tuple[Callable[[pd.DataFrame], pd.DataFrame], str] | None = None) -> DataFrame:
    """:func:`align_texts` with each text's links: pairs of an A and a B token that share a group.

    An id pair's count is the number of rows of the table that link it. Adds ``n_links``, ``n_best`` (links whose pair has
    the highest count of all pairs with its A id) and ``count_sum`` (counts summed over the links). ``finish``, a function and
    the schema of what it returns, turns the rows of a block into others where they are made, so that ids need not leave the task.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "alignment")
    with small_batches(spark):
        align_texts(docs, byte_file, piece_file).write.options(
            **{"compression": "zstd", "parquet.block.size": 32 << 20}).parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Texts of each id pair, summed within a block."""
        for texts in whole_blocks(batches):
            found = _pairs(texts)
            pairs, n = np.unique(found["a"].to_numpy() << 32 | found["b"].to_numpy(), return_counts=True)
            yield pd.DataFrame({"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": n, "block": texts["block"].iloc[0]})
        release_memory()

    with small_batches(spark):
        aligned.mapInPandas(count, "a int, b int, n bigint, block bigint").write.option("compression", "zstd") \
            .parquet(f"{folder}/pairs")
    by_block = spark.read.parquet(f"{folder}/pairs")
    counts = by_block.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    needed = by_block.select("block", "a", "b").distinct().join(counts, ["a", "b"])

    def add_up(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        links = _pairs(texts).merge(known, on=["a", "b"])
        links = pd.DataFrame({"text": links["text"], "n_links": links["n"], "n_best": links["n"] * links["best"],
                              "count_sum": links["n"] * links["count"]})
        sums = links.groupby("text").sum().reindex(range(len(texts)), fill_value=0)
        found = texts.drop(columns="block").reset_index(drop=True).join(sums)
        return finish[0](found) if finish else found

    return aligned.groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(
        add_up, finish[1] if finish else f"{_ALIGNED}, n_links bigint, n_best bigint, count_sum bigint")


def spelled_groups(texts: pd.DataFrame) -> list[str]:
    """Each packed text's groups as ``a1,a2|b1;a3|b2``: the ids of both sides, in order."""
    def sides(ids: np.ndarray, groups: np.ndarray) -> list[str]:
        words = list(map(str, ids.tolist()))
        cuts = np.searchsorted(groups, np.arange(groups[-1] + 2)).tolist()
        return [words[i] if j == i + 1 else ",".join(words[i:j]) for i, j in zip(cuts, cuts[1:])]

    return [";".join(map("|".join, zip(sides(row.a_ids, row.a_groups), sides(row.b_ids, row.b_groups))))
            if len(row.a_ids) else "" for row in unpacked(texts).itertuples()]
