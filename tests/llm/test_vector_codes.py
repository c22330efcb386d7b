"""Vector codes against a plain restatement that compares every part with every entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from churnlab.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def plain_codes(rows, rounds=6):
    kept = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(8)]
    books = [[cut(v)[p] for _, v, _ in sorted(kept)[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for _, v, _ in kept:
                own[nearest(cut(v)[p], book)[1]].append(cut(v)[p])
            books[p] = [[sum(c) // len(c) for c in zip(*m)] if m else e for m, e in zip(own, book)]
    found = {}
    for i, v, label in kept:
        best = [nearest(part, book) for part, book in zip(cut(v), books)]
        found[i] = ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), label)
    text = ",".join(str(x) for book in books for e in book for x in e)
    return found, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("values", [None, (-0.5, 0.0, 0.25)], ids=["distinct", "alike"])
def test_codes_equal_the_plain_restatement(spark, tmp_path, values):
    rng = random.Random(3)
    draw = lambda: rng.choice(values) if values else rng.gauss(0, 0.2)
    rows = [(i * 3, [draw() for _ in range(16)], rng.choice((None, 1, 2)), 7) for i in range(150)]
    rows += [(1, None, 1, 7), (4, [], 1, 7), (7, [None] * 16, 1, 7), (10, [float("nan")] * 16, 2, 7), (13, [float("inf")] * 16, 2, 7)]
    rows += [(1000 + i, rows[5][1], None, 7) for i in range(40)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, digest = plain_codes(rows)
    got = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == {i: e[:2] for i, e in expected.items()} and len(got) == len(expected)
    for r in got:
        assert r.codebooks_sha256 == digest
        assert r.label_error == sum(e for _, e, label in expected.values() if label == expected[r.vec_id][2])


def test_lengths_and_empty_tables(spark, tmp_path):
    rows = [(1, [0.5] * 10, 1, 0), (2, [0.25] * 10, 1, 0), (2, [0.25] * 10, 1, 0), (3, [1.0], 1, 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    usable = vector_codes.whole_number_vectors(frame)
    coded = vector_codes.encode_vectors(usable, vector_codes.learn_codebooks(usable)).collect()
    assert sorted((r.vec_id, r.error) for r in coded) == [(1, 0), (2, 0), (2, 0)]
    frame.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, str(tmp_path)).count() == 0
