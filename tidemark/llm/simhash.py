"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, one majority vote over the hashes of a text's word
shingles. Two fingerprints that differ in few bits agree on most of their
blocks, so joining on every choice of blocks finds all close pairs, and only
those that share a choice are compared.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import component_labels
from tidemark.llm.texts import map_texts, small_batches

_LOWER_AZ = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_hash = partial(xxhash.xxh64_intdigest, seed=42)
_BYTE_PLACES = np.arange(8, dtype=np.int64) * 256
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1

#: Blocks the 64 bits are cut into, and those a crowded bucket's free bits are cut into.
BLOCKS, INNER_BLOCKS = 6, 8
#: Fingerprints in one bucket above which it is split again.
CROWDED = 1000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of one text: the bits set in over half of its shingle hashes; 0 without words.

    A-Z is lower-cased, words end at ASCII white space, repeated shingles count
    each time, and a text of fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").translate(_LOWER_AZ).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(_hash, map(b" ".join, shingles)), np.uint64)
    per_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(),
                           minlength=2048).reshape(8, 256)
    return int(np.packbits(2 * (per_byte @ _BITS_OF_BYTE) > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint BIGINT)`` of every whole text; null texts count as empty."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def step(ids, texts):
        return pd.DataFrame({"doc_id": ids, "fingerprint": [fingerprint(t, shingle_words) for t in texts]})

    return map_texts(docs, step, f"doc_id {id_type}, fingerprint bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Fingerprints within ``max_bits`` are linked; ``component_id`` is the
    smallest doc_id that links lead to. Copies share one fingerprint, so a large group
    of them is one node. Empty and null texts have fingerprint 0 and link to
    each other; other columns are ignored; an empty table gives no rows.
    """
    with small_batches(docs.sparkSession):
        marks = fingerprints(docs, shingle_words).checkpoint()
    nodes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    labels = component_labels(close_pairs(nodes, max_bits))
    return (marks.join(nodes, "fingerprint").join(labels, "node", "left")
            .select("doc_id", "fingerprint", F.coalesce("component", "node").alias("component_id")))


def close_pairs(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``(a, b)`` of nodes whose distinct fingerprints differ in at most ``max_bits``.

    A bucket of over :data:`CROWDED` fingerprints is split by blocks of the bits
    its members need not share, which leaves few free bits: buckets, and with them
    the comparisons for one fingerprint, stay bounded however many documents there are.
    """
    outer = _block_masks(range(64), BLOCKS, max_bits)
    finer = [[mask | inner for inner in _block_masks([b for b in range(64) if not mask >> b & 1],
                                                     INNER_BLOCKS, max_bits)] for mask in outer]
    keyed = nodes.select("node", "fingerprint", F.posexplode(_keys(_longs(outer))).alias("choice", "key"))
    sized = keyed.withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1")
    split = sized.where(F.col("size") > CROWDED).select("node", "fingerprint", F.explode(_keys(
        F.array(*map(_longs, finer))[F.col("choice")])).alias("inner"), "key")
    return _compare(sized.where(F.col("size") <= CROWDED), ["key"], max_bits).union(
        _compare(split, ["key", "inner"], max_bits)).distinct()


def _compare(rows: DataFrame, keys: list[str], max_bits: int) -> DataFrame:
    left = rows.select(*keys, F.col("node").alias("a"), F.col("fingerprint").alias("fa"))
    right = rows.select(*keys, F.col("node").alias("b"), F.col("fingerprint").alias("fb"))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    return left.join(right, keys).where((F.col("a") > F.col("b")) & close).select("a", "b")


def _block_masks(bits, blocks: int, differ: int) -> list[int]:
    """Bit masks of every choice of blocks that ``differ`` changed bits can leave untouched."""
    cut = np.array_split(np.array(list(bits)), blocks)
    return [sum(1 << int(b) for k in chosen for b in cut[k])
            for chosen in combinations(range(blocks), blocks - differ)]


def _longs(masks: list[int]):
    """Unsigned 64-bit masks as an array of BIGINT."""
    return F.lit([m - (1 << 64) * (m >> 63) for m in masks]).cast("array<bigint>")


def _keys(masks):
    """Bucket keys of a fingerprint: each mask with the bits it selects."""
    return F.transform(masks, lambda m: F.struct(m.alias("mask"), m.bitwiseAND(F.col("fingerprint")).alias("bits")))
