"""Nearest neighbours: recall against brute force, exact scores and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm import nearest
from churnlab.llm.vectors import usable_vectors


def recall(got, vectors, k):
    hits = wanted = 0
    ids = np.array(list(vectors))
    values = np.array([vectors[i] for i in ids], dtype=float)
    for query in {r.query_id for r in got}:
        scores = values @ np.array(vectors[query], dtype=float)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
        rows = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda r: (-r.score, r.vec_id))
        assert all(r.score == pytest.approx(float(np.dot(vectors[r.vec_id], vectors[query])), abs=1e-12) for r in rows)
        hits += len({r.vec_id for r in rows} & {int(ids[i]) for i in order})
        wanted += len(order)
    return hits / wanted


def test_recall_on_the_embeddings_table(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 100)
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    got = nearest.embeddings_nearest(spark, path).collect()
    rows = usable_vectors(spark.read.parquet(f"{path}/embeddings.parquet")).collect()
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in rows}
    assert {r.query_id for r in got} == {i for i in vectors if i % 20 == 0}
    assert len(got) == 20 * len({r.query_id for r in got})
    assert recall(got, vectors, 20) >= 0.9


def test_vectors_of_unequal_length_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = {i: (rng.normal(size=6) * rng.uniform(0.1, 9)).tolist() for i in range(400)}
    vectors |= {i: vectors[20] for i in range(400, 500)}
    odd = [(600, [0.0] * 6), (601, None), (602, [float("nan")] * 6), (None, [1.0] * 6), (603, [1.0])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    usable = usable_vectors(frame)
    got = nearest.nearest_neighbours(usable, usable.where("vec_id % 20 = 0"), 5).collect()
    assert len(got) == 25 * 5 and recall(got, vectors, 5) >= 0.9


def test_few_rows_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    for rows, expected in (([], 0), ([(0, [0.0])], 0), ([(0, [1.0]), (1, [-2.0])], 2)):
        usable = usable_vectors(spark.createDataFrame(rows, schema))
        assert nearest.nearest_neighbours(usable, usable).select(F.col("score")).count() == expected
