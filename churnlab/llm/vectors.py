"""What the vector searches share: usable rows, blockwise meeting of queries and
candidates, and the merge of the blocks' best rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.workspace import materialize

# Rows of either side that meet in one task at a time.
BLOCK_ROWS = 16384
QUERY_ROWS = 2048


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that can take part, written once.

    Left out are null ids, null or empty vectors, vectors with a null or
    non-finite component, and vectors of another length than the most common
    one.  A repeated id counts once, with its smallest vector."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad)
    rows = materialize(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == length.n) if length else rows


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def meet_in_blocks(candidates: DataFrame, queries: DataFrame, search: Callable, schema: str,
                   block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``search(candidates, queries)`` for every block of each side with the same ``part``.

    Both sides hold ``(part, vec_id, embedding, ...)``.  A part of any size is cut into
    blocks of about ``block_rows`` candidates and ``query_rows`` queries, so a
    task's memory stays bounded and a crowded part spreads over many tasks."""
    blocks = candidates.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    query_blocks = queries.groupBy("part").agg(F.ceil(F.count("*") / query_rows).alias("query_blocks"))
    cuts = materialize(blocks.join(query_blocks, "part"), "search_blocks")

    def cut(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        return rows.join(cuts, "part").withColumn(own, F.pmod(F.xxhash64("vec_id"), own_count)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1))).drop("blocks", "query_blocks")

    key = ["part", "block", "query_block"]
    left = cut(candidates, "block", "blocks", "query_block", "query_blocks").groupBy(*key)
    # toDF gives the columns an identity of their own: both sides may come from one table.
    right = cut(queries, "query_block", "query_blocks", "block", "blocks")
    right = right.toDF(*right.columns).groupBy(*key)
    return left.cogroup(right).applyInPandas(search, schema)


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest scores, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
