import random

import pytest
import xxhash

from tidemark.llm import simhash
from tidemark.llm.components import component_labels


def groups(nodes, links):
    """Smallest member of each node's group, by plain union-find."""
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        str.maketrans("\t\n\v\f\r", "     ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_odd_texts_match_a_plain_version(odd_docs, no_docs):
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    marks = {r.doc_id: plain_fingerprint(r.text) for r in odd_docs.collect()}
    close = [(a, b) for a in marks for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3]
    assert got == {d: (marks[d], c) for d, c in groups(marks, close).items()}
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("crowded", [1000, 2])
def test_all_close_pairs_are_found(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(20)]
    marks = list({b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4, 5) for _ in range(4)})
    rows = [(i, m - (1 << 64) * (m >> 63)) for i, m in enumerate(marks)]
    got = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame(rows, "node bigint, fingerprint bigint")).collect()}
    assert got == {(a, b) for a in range(len(marks)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= 3}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = ([(i, i + 1) for i in range(100, 130)] + [(200, i) for i in range(201, 220)] + [(7, 7), (3, None)]
             + [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(40)])
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    whole = [(a, b) for a, b in links if b is not None and a != b]
    assert got == groups({n for link in whole for n in link}, whole)
