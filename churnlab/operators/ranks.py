"""Exact ranks without sorting a group in one task.

Rows are dealt to tasks by ranges of (group, order), so a task holds a stretch of
the whole order and numbers its rows as it writes them.  The number of a group's rows
in earlier tasks, one small row per group and task, turns that into ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.workspace import materialize

TASK_BITS = 33  # monotonically_increasing_id keeps the task above these bits


def with_ranks(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str],
               rank_col: str = "rank", size_col: str = "group_rows") -> DataFrame:
    """Add each row's rank in its group, from 1 in the given order, and the group's rows.

    ``order`` must tell any two rows of a group apart, or ties are ranked in any order."""
    keys = [*group_cols, *order]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    ordered = materialize(ordered.withColumn("_at", F.monotonically_increasing_id()), "ranked_rows")
    task = F.shiftright("_at", TASK_BITS)
    parts = ordered.groupBy(*group_cols, task.alias("_task")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    group = Window.partitionBy(*(group_cols or [F.lit(0)]))
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*[F.col(c).alias(f"_own_{c}") for c in group_cols], F.col("_task").alias("_own_task"),
                           (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"),
                           F.sum("_n").over(group).alias(size_col))
    same = task == F.col("_own_task")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_own_{c}"))
    return ordered.join(offsets, same).select(*df.columns, (F.col("_at") + F.col("_offset")).alias(rank_col), size_col)
