"""Shards, conversation tries and token alignments against plain versions of their rules, odd rows included."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.llm.alignment import TokenizerPair, group_numbers, link_statistics, spelled_groups, unpacked, whole_blocks
from tidemark.llm.conversation_trie import prefix_trie
from tidemark.llm.sharding import read_shards, rendezvous_shard, write_shards


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).select(*[rendezvous_shard(F.col("id"), w).alias(n) for n, w in (
        ("eight", dict.fromkeys(range(8), 1)), ("nine", dict.fromkeys(range(9), 1)), ("uneven", {0: 1, 1: 3, 2: 0}))]).toPandas()
    moved = keys[keys["eight"] != keys["nine"]]
    assert set(moved["nine"]) == {8} and 0.09 < len(moved) / len(keys) < 0.13
    assert keys["eight"].value_counts().between(2300, 2700).all()
    assert 0.73 < (keys["uneven"] == 1).mean() < 0.77 and 2 not in set(keys["uneven"])
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), {0: 0})


def test_shards_hold_every_row_in_gapless_slots(spark, odd_docs, no_docs, tmp_path):
    docs = odd_docs.unionByName(odd_docs).withColumn("shard", F.lit("x")).withColumn("slot", F.lit(None).cast("int"))
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") > 2, F.col("doc_id")))
    write_shards(docs, f"{tmp_path}/shards", dict.fromkeys(range(3), 1.0))
    rows = read_shards(spark, f"{tmp_path}/shards", docs.schema)
    assert rows.select("row.*").exceptAll(docs).count() == 0 and rows.count() == docs.count()
    places = rows.select("shard", "slot").toPandas().groupby("shard")["slot"].apply(sorted)
    assert all(slots == list(range(len(slots))) for slots in places)
    write_shards(no_docs, f"{tmp_path}/none", {0: 1.0})
    assert read_shards(spark, f"{tmp_path}/none", no_docs.schema).count() == 0


def plain_trie(conversations):
    """Nodes of a trie, built turn by turn."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
             tuple(sorted(c for c in m if len(conversations[c]) == len(node)))) for node, m in members.items()}


def test_trie_equals_one_built_turn_by_turn(spark):
    # made-up chats: copies, shared openings, one that is another's beginning, null and empty turns, one without turns
    chats = {1: ["a b", "c"], 2: ["a b", "c"], 3: ["a b"], 4: ["a b", "d e f", "c"], 5: [None], 6: [""], 7: ["c", "a b"], 8: [],
             9: ["a b", "d e f", "c", "c"], 10: ["a b", "c"]}
    rows = [(c, None if n == 0 else n, "user", text, "x") for c, texts in chats.items() for n, text in enumerate(texts)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, depth string")
    everyone = spark.createDataFrame([(c, "y") for c in chats], "conv_id long, k1 string")
    found = prefix_trie(turns, everyone).collect()
    wanted = plain_trie({c: tuple(("user", text or "") for text in texts) for c, texts in chats.items()})
    assert {(*row[:-1], tuple(row.ends or ())) for row in found} == wanted and len(found) == len(wanted)
    assert prefix_trie(turns.limit(0)).count() == 0


def plain_groups(a_sizes, b_sizes):
    """Group of every token by walking both sides to each common end."""
    ends = [{sum(sizes[:i + 1]) for i in range(len(sizes))} for sizes in (a_sizes, b_sizes)]
    common = sorted(ends[0] & ends[1])
    return [[sum(end < sum(sizes[:i + 1]) for end in common) for i in range(len(sizes))] for sizes in (a_sizes, b_sizes)]


def test_groups_begin_where_both_sides_end(spark):
    import numpy as np
    for a, b in (([3, 2, 1], [1, 2, 2, 1]), ([5, 3], [3, 5]), ([1], [1]), ([1] * 9, [9]), ([2, 2, 2], [3, 3])):
        assert [g.tolist() for g in group_numbers(np.array(a), np.array(b))] == plain_groups(a, b)


def test_a_block_that_runs_on_over_batches_stays_whole():
    batches = [pd.DataFrame({"block": b, "row": r}) for b, r in (([1, 1, 2], [0, 1, 2]), ([2], [3]), ([2, 5], [4, 5]))]
    assert [rows["row"].tolist() for rows in whole_blocks(iter(batches))] == [[0, 1], [2, 3, 4], [5]]
    assert not list(whole_blocks(iter([])))


def test_links_can_be_summed_up_where_they_are_made(spark, odd_docs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = link_statistics(odd_docs, *files).select("doc_id", "n_links", F.length("a_starts").cast("bigint").alias("n_a")).collect()
    short = link_statistics(odd_docs, *files, finish=(
        lambda texts: texts[["doc_id", "n_links"]].assign(n_a=texts["a_starts"].str.len()), "doc_id bigint, n_links bigint, n_a bigint"))
    assert sorted(short.collect()) == sorted(rows)


def test_links_equal_a_count_of_all_pairs(spark, odd_docs, no_docs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    pair = TokenizerPair(*files)
    found = link_statistics(odd_docs, *files).toPandas()
    spelled = dict(zip(found["doc_id"], spelled_groups(found)))
    found = found[["doc_id", "n_links", "n_best", "count_sum"]].join(unpacked(found)).set_index("doc_id")
    links = {}
    for row in odd_docs.collect():
        ids = next(iter(pair.encode([row.text or ""])))
        if ids is None:
            assert found.loc[row.doc_id, "n_links"] == 0 and not len(found.loc[row.doc_id, "a_ids"])
            continue
        a, b = (x.tolist() for x in ids)
        assert b"".join(pair.a_bytes[i] for i in a) == b"".join(pair.b_bytes[i] for i in b) == f" {row.text}".encode()
        groups_a, groups_b = found.loc[row.doc_id, ["a_groups", "b_groups"]]
        by_group = defaultdict(list)
        for j, g in zip(b, groups_b):
            by_group[g].append(j)
        links[row.doc_id] = [(i, j) for i, g in zip(a, groups_a) for j in by_group[g]]
    counts = Counter(link for one in links.values() for link in set(one))
    best = {i: max(n for (k, _), n in counts.items() if k == i) for i in {i for i, _ in counts}}
    for doc_id, one in links.items():
        row = found.loc[doc_id]
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(one), sum(counts[x] == best[x[0]] for x in one), sum(counts[x] for x in one))
    assert len(found) == odd_docs.count() and link_statistics(no_docs, *files).count() == 0
    assert spelled[1] == "" and spelled[7] == "|".join(",".join(map(str, found.loc[7, side])) for side in ("a_ids", "b_ids"))
