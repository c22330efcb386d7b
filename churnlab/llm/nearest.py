"""Approximate nearest neighbours by largest inner product.

Vectors lie in lists around centroids; a query visits its nearest lists.  In a
list, vectors are scanned in blocks of rotated columns: after each block the
distance so far estimates the whole distance, and a candidate whose estimate
fails a hypothesis test against the query's bound is abandoned.  A random
rotation makes every block of columns equally informative.  Survivors are
scored on the original vectors.  Queries that end up with too few neighbours
are compared with every row.

Inner products become distances by one more column that brings all vectors to
the same length.  Centroids, bounds and the number of lists to visit are
fitted on a bounded sample; every row is indexed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import read_table
from churnlab.llm.vectors import best_rows, matrix, meet_in_blocks, usable_vectors
from churnlab.workspace import materialize

NEIGHBOURS = 20
QUERY_EVERY = 20
SEED = 7
SAMPLE_ROWS = 8192  # rows that the index is fitted on
LIST_ROWS = 2048  # aimed size of a list
MOST_LISTS = 1024  # more rows make lists longer; long lists are cut into blocks
RECALL = 0.97  # aimed share of the sample's true neighbours in the visited lists
COLUMNS = 16  # columns of one block
# Strictness of the abandoning test: a true neighbour fails with a probability
# that falls as exp(-c STRICTNESS^2).
STRICTNESS = 2.1


@dataclass
class Index:
    """The fitted part: small arrays that travel with the tasks."""

    longest: float
    rotation: np.ndarray
    centroids: np.ndarray
    sample: np.ndarray
    sample_ids: np.ndarray
    visits: int

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors of equal length in rotated columns; distance order is inner-product order."""
        room = np.zeros(len(vectors)) if query else np.sqrt(
            np.maximum(0.0, self.longest**2 - np.einsum("ij,ij->i", vectors, vectors)))
        return np.column_stack([vectors, room]) @ self.rotation


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``a`` to every row of ``b``."""
    return np.maximum(0.0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2.0 * (a @ b.T))


def fit_index(vectors: DataFrame, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> Index | None:
    """Fit on the ``SAMPLE_ROWS`` rows with the smallest id hash; ``None`` for an empty table."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    count, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    if not count:
        return None
    sample = vectors.orderBy(F.xxhash64(F.lit(SEED), "vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    ids, raw = sample["vec_id"].to_numpy(), matrix(sample["embedding"])
    rng = np.random.default_rng(SEED)
    size = raw.shape[1] + 1
    index = Index(longest, np.linalg.qr(rng.normal(size=(size, size)))[0], np.zeros((0, size)), raw, ids, 1)
    points = index.rotated(raw)
    lists = max(1, min(MOST_LISTS, len(points), math.ceil(count / LIST_ROWS)))
    centroids = points[rng.choice(len(points), lists, replace=False)]
    for _ in range(10):
        nearest = distances(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=lists)[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    index.centroids = centroids
    # Visit as many lists as hold the aimed share of true neighbours within the sample.
    tried = raw[:256]
    scores = tried @ raw.T
    scores[np.arange(len(tried)), np.arange(len(tried))] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :neighbours]
    to_lists = distances(index.rotated(tried, query=True), centroids)
    place = np.argsort(np.argsort(to_lists, axis=1), axis=1)
    own = distances(points, centroids).argmin(1)
    needed = np.sort(np.take_along_axis(place, own[true], axis=1).ravel())
    index.visits = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
    return index


def _listed(rows: DataFrame, index: Index, schema: str, query: bool, neighbours: int) -> DataFrame:
    """Rows with the list they lie in, or for queries with each list they visit and their bound."""

    def place(frames):
        for frame in frames:
            if not len(frame):
                continue
            raw = matrix(frame["embedding"])
            points = index.rotated(raw, query)
            to_lists = distances(points, index.centroids)
            if not query:
                yield frame.assign(part=to_lists.argmin(1))[["part", "vec_id", "embedding"]]
                continue
            # The sample's own k-th best neighbour bounds the distance of the true one.
            to_sample = distances(points, index.rotated(index.sample))
            to_sample[frame["vec_id"].to_numpy()[:, None] == index.sample_ids] = np.inf
            k = min(neighbours, to_sample.shape[1]) - 1
            bound = np.partition(to_sample, k, axis=1)[:, k] if k == neighbours - 1 else np.full(len(raw), np.inf)
            order = np.argsort(to_lists, axis=1)[:, :index.visits]
            repeated = frame.assign(bound=bound).loc[frame.index.repeat(order.shape[1])]
            yield repeated.assign(part=order.ravel())[["part", "vec_id", "embedding", "bound"]]

    return rows.select("vec_id", "embedding").mapInPandas(place, schema)


def scan_list(index: Index, neighbours: int = NEIGHBOURS, columns: int = COLUMNS, strictness: float = STRICTNESS):
    """The search of one block of a list for the queries that visit it."""

    def scan(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})]
        if not len(candidates) or not len(queries):
            return found[0]
        ids, raw = candidates["vec_id"].to_numpy(), matrix(candidates["embedding"])
        points = index.rotated(raw)
        size = points.shape[1]
        for start in range(0, len(queries), 64):
            part = queries.iloc[start:start + 64]
            query_ids, wanted = part["vec_id"].to_numpy(), matrix(part["embedding"])
            rotated, bound = index.rotated(wanted, query=True), part["bound"].to_numpy()[:, None] * (1 + 1e-9)
            so_far = np.zeros((len(part), len(ids)))
            alive = query_ids[:, None] != ids
            for done in range(columns, size + columns, columns):
                block = slice(done - columns, min(done, size))
                open_rows = alive.any(axis=0)  # candidates that every query abandoned are scanned no further
                so_far[:, open_rows] += distances(rotated[:, block], points[open_rows, block])
                done = min(done, size)
                test = (1 + strictness / math.sqrt(done)) ** 2 * done / size if done < size else 1.0
                alive &= so_far <= bound * test + 1e-9
            for row, kept in enumerate(alive):
                rows = np.flatnonzero(kept)
                scores = np.einsum("ij,j->i", raw[rows], wanted[row])
                best = np.lexsort((ids[rows], -scores))[:neighbours]
                found.append(pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[rows][best], "score": scores[best]}))
        return pd.concat(found)

    return scan


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
                       recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest rows found for each query, nearest first.

    ``score`` is the exact inner product of the original vectors in double
    precision.  Every query gets ``neighbours`` rows, or all there are if fewer.
    Both tables hold ``(vec_id, embedding)`` as :func:`usable_vectors` returns
    them; zero vectors take no part; a query never finds its own id; ties go to
    the smaller id."""
    nonzero = F.exists("embedding", lambda x: x != 0)
    vectors, queries = vectors.where(nonzero), queries.where(nonzero)
    index = fit_index(vectors, neighbours, recall)
    schema = "part long, vec_id long, embedding array<double>"
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = materialize(_listed(vectors, index, schema, False, neighbours), "vector_lists")
    visits = materialize(_listed(queries, index, f"{schema}, bound double", True, neighbours), "list_visits")
    result = "query_id long, vec_id long, score double"
    found = best_rows(meet_in_blocks(lists, visits, scan_list(index, neighbours), result), neighbours)
    found = materialize(found, "neighbours_found")
    # The visited lists or the bound can leave a query short; without a bound no candidate is abandoned.
    full = found.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"))
    everywhere = F.pmod(F.xxhash64("vec_id"), F.lit(1)).alias("part")  # one part holds all
    short = materialize(queries.join(full, "vec_id", "left_anti").select(
        everywhere, "vec_id", "embedding", F.lit(float("inf")).alias("bound")), "short_queries")
    if short.isEmpty():
        return found
    again = meet_in_blocks(lists.select(everywhere, "vec_id", "embedding"), short, scan_list(index, neighbours), result)
    kept = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
    return kept.unionByName(best_rows(again, neighbours))


def embeddings_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest found among all embeddings for every twentieth one."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
