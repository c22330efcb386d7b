"""Bit-sliced top-k against sorted inner products."""

import numpy as np
import pytest

from churnlab.llm import exact_topk
from churnlab.llm.vectors import usable_vectors


def plain_top(vectors, queries, k):
    whole = {i: np.floor(1024 * np.array(v, dtype=float)).astype(int) for i, v in vectors.items()}
    out = {}
    for q in queries:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


@pytest.mark.parametrize("slices", [1, 4, 16])
def test_index_sums_and_selection(slices):
    rng = np.random.default_rng(slices)
    values = rng.integers(-300, 300, (137, 5))
    index = exact_topk.BitSlicedIndex(values, slices)
    for query in (*rng.integers(-50, 50, (20, 5)), np.zeros(5, int), np.array([0, 0, 1, 0, 0])):
        best = np.sort(values @ query)[::-1][:7]
        rows = index.top(query, 7, np.zeros(137, bool))
        assert sorted(values[rows] @ query)[::-1][:7] == best.tolist()


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=8).round(2).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)} | {400: [0.0] * 8}
    odd = [(None, [1.0] * 8), (500, None), (501, [None] + [1.0] * 7), (502, [float("nan")] + [1.0] * 7),
           (503, [float("inf")] + [1.0] * 7), (504, [1.0]), (505, []), (3, vectors[3])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    usable = usable_vectors(frame)
    got = {}
    for r in exact_topk.exact_top_k(usable, usable.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == plain_top(vectors, [i for i in vectors if i % 20 == 0], 10)


def test_few_rows_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    for rows, expected in (([], 0), ([(0, [1.0])], 0), ([(0, [1.0]), (1, [2.0])], 2)):
        usable = usable_vectors(spark.createDataFrame(rows, schema))
        assert exact_topk.exact_top_k(usable, usable).count() == expected
