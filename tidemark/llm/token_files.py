"""Token ids of a corpus in flat binary files that training jobs memory-map.

A part is three files of little-endian numbers: ``.tokens`` (unsigned ids, two bytes
each if the vocabulary allows it, else four), ``.offsets`` (unsigned 64-bit, the first id of each
document and the end) and ``.docs`` (signed 64-bit document ids). A manifest table lists the parts
in document order with their base, the number of ids before them, so the position of any
document in the whole corpus is its part's base plus its offset.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import urlparse
from zlib import crc32

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.texts import pieces

#: Words whose ids a Python worker remembers.
MEMORY = 1_000_000
#: Marks that often close a word; an apostrophe may start a contraction and is none of them.
_MARKS = ".,;:!?|*#%&$"


class WordEncoder:
    """Ids of whole texts from a byte-level tokenizer, which sees each distinct word once.

    Such a tokenizer never joins a space to the word before it, so a text that is cut before its
    single spaces has the ids of its parts. Texts with other runs of white space before a
    space are encoded whole.
    """

    def __init__(self, tokenizer_file: str, memory: int = MEMORY):
        self.memory, self.tokenizer = memory, Tokenizer.from_file(tokenizer_file)
        size = self.tokenizer.get_vocab_size()
        self.type = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        self.starts_word = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.starts_word[i] = token.startswith("Ġ")
        self.known: dict[str, bytes | None] = {}
        self.marks: dict[str, bytes] = {}

    def _whole(self, *texts: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(one.ids for one in found), self.type)

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space; None for those whose ids depend on what comes next.

        A run of marks after letters is a token run of its own, so ``word.`` is learnt as ``word`` and ``.``.
        """
        closed = [w for w in words if w and not w[-1].isspace()]
        if len(closed) < len(words):
            self.known.update(dict.fromkeys(words.difference(closed)))
        bases = [w.rstrip(_MARKS) for w in closed]
        marked = [(w, base) for w, base in zip(closed, bases) if len(base) < len(w) and base.isalpha()]
        plain = words.intersection(closed).difference(w for w, _ in marked).union(base for _, base in marked)
        plain = list(plain.difference(self.known))
        ids = self._whole(*(" " + " ".join(plain[i:i + 50]) for i in range(0, len(plain), 50)))
        packed, size = ids.tobytes(), self.type.itemsize
        cuts = (size * np.flatnonzero(self.starts_word[ids])).tolist() + [len(packed)]
        self.known.update(zip(plain, [packed[a:b] for a, b in zip(cuts, cuts[1:])]))
        for word, base in marked:
            marks = word[len(base):]
            if marks not in self.marks:
                self.marks[marks] = self._whole(marks).tobytes()
            self.known[word] = self.known[base] + self.marks[marks]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, without special tokens around it."""
        if len(self.known) > self.memory:
            self.known.clear()
            self.marks.clear()
        split = [t.split(" ") for t in texts]
        if fresh := set().union(*split).difference(self.known):
            self._learn(fresh)
        for text, (first, *rest) in zip(texts, split):
            try:
                found = b"".join(map(self.known.__getitem__, rest))
            except TypeError:
                yield self._whole(text)
                continue
            if not first:
                yield np.frombuffer(found, self.type)
            elif first[-1].isspace():
                yield self._whole(text)
            else:
                yield np.concatenate([self._whole(first), np.frombuffer(found, self.type)])


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file, once for each Python worker.

    It runs in one thread unless the environment says otherwise, since Spark keeps the other cores busy with tasks.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_file)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a shared location, given as a path or URI."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), parsed.path
    return fs.FileSystem.from_uri(path)


def _read(path: str, kind) -> np.ndarray:
    """Numbers of one file, memory-mapped where the store is a mounted folder."""
    store, plain = _store(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(plain, kind, "r") if store.get_file_info(plain).size else np.zeros(0, kind)
    with store.open_input_file(plain) as file:
        return np.frombuffer(file.read(), kind)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into files under ``path`` and return their manifest.

    Documents follow each other by ascending doc_id, each closed by ``end_id``; null and
    empty texts are just that id; rows with a null doc_id come first, as document -1. The manifest has
    ``part`` (path without ending), ``first_doc``, ``n_docs``, ``n_tokens``, ``token_bytes`` and
    ``base``, and is kept in ``path/manifest``. A repeated task writes files of
    its own, and the manifest names only those of the attempt that counted. An empty table gives no parts.
    """
    spark = docs.sparkSession
    store, plain = _store(path)
    store.create_dir(f"{plain}/parts")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, name = word_encoder(tokenizer_file), f"{path}/parts/{uuid.uuid4().hex}"
        store, plain = _store(name)
        offsets, ids = [0], []
        with store.open_output_stream(f"{plain}.tokens") as out:
            for batch in batches:
                texts = batch["text"].tolist()
                for a, b in pieces(texts):
                    for found in encoder.encode(texts[a:b]):
                        out.write(np.append(found, encoder.type.type(end_id)).tobytes())
                        offsets.append(offsets[-1] + len(found) + 1)
                ids += batch["doc_id"].tolist()
        for ending, numbers in (("offsets", np.array(offsets, "<u8")), ("docs", np.array(ids, "<i8"))):
            with store.open_output_stream(f"{plain}.{ending}") as out:
                out.write(numbers.tobytes())
        if ids:
            yield pd.DataFrame({"part": [name], "first_doc": ids[0], "last_doc": ids[-1], "n_docs": len(ids), "n_tokens": offsets[-1],
                                "token_bytes": encoder.type.itemsize})

    ordered = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1).cast("bigint")).alias("doc_id"),
                          F.coalesce("text", F.lit("")).alias("text"))
    parts = ordered.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id").mapInPandas(
        run, "part string, first_doc bigint, last_doc bigint, n_docs bigint, n_tokens bigint, token_bytes int")
    parts.write.parquet(f"{path}/written")
    before = Window.orderBy("first_doc", "last_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(f"{path}/written").withColumn(
        "base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from the files of a manifest.

    ``start`` counts all ids before the document; the checksum is over its ids as little-endian
    unsigned 32-bit numbers.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                tokens = _read(f"{part.part}.tokens", f"<u{part.token_bytes}")
                offsets = _read(f"{part.part}.offsets", "<u8").astype(np.int64)
                yield pd.DataFrame({
                    "doc_id": _read(f"{part.part}.docs", "<i8"), "start": part.base + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets, offsets[1:])]})

    spread = manifest.repartition(max(1, manifest.count()), "part")
    return spread.mapInPandas(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
