"""Near-duplicates against brute force over all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from churnlab.llm import simhash
from churnlab.llm.components import connected_components


def plain_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """nodes: {id: value}; the smallest id reachable over linked values."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(nodes[a], nodes[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def near(a, b):
    return bin((a ^ b) & (2**64 - 1)).count("1") <= 3


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "ÉCOLE É É", "a b c", "a b c a b c"]
    for _ in range(30):
        copy = list(base)
        copy[rng.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    return texts + [" ".join(rng.choice(words) for _ in range(50)) for _ in range(30)] + ["a b c"]


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, near)


def test_crowded_index_entries_give_the_same_components(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    values = {centre} | {centre ^ sum(1 << b for b in rng.sample(range(63), rng.choice((1, 2, 5)))) for _ in range(60)}
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    expected = plain_components({v: v for v in values}, near)
    for limit in (1, 10, 8192):
        links = simhash.fingerprint_links(frame, pairwise_limit=limit)
        assert all(near(r.a, r.b) for r in links.collect())
        found = {r.node: r.component for r in connected_components(links).collect()}
        assert {v: found.get(v, v) for v in values} == expected


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, "x y z"), (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_extra", F.lit(1))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(3, "a b c d", 1), (None, "x y z", 1), (8, "", 1)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 201 and {r.component for r in found} == {0}
