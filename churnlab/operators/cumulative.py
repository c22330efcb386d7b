"""Exact running totals over an ordered column, without a one-task sort.

A window ordered by score over a whole group puts the group into one task.
Instead the order column is cut into about ``buckets`` ranges at approximate
quantiles (the cut points are only a balancing device; results stay exact):

1. every row gets its range number,
2. totals per (group, range) form a small table whose own running sums give
   each range's offset,
3. a window partitioned by (group, range) adds the running sum inside the
   range to that offset.

Work is spread over groups x ranges tasks, and only the cut points (a fixed
number of doubles) reach the driver.  The input (already one row per group
and order value) is written once and read back, because the cut points, the
range totals and the final pass all read it; otherwise its whole upstream
plan would run once per read.  :func:`window_sums` builds sliding
time-window sums per key on the same machinery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.workspace import materialize

DEFAULT_BUCKETS = 1024
# Fixed range width on time axes: 1 day in microseconds.
TIME_RANGE_MICROS = 86_400 * 1_000_000


def quantile_cuts(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Strictly increasing split points for ``Bucketizer``, open at both ends."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(col, probs, 1.0 / (4 * buckets)) if buckets > 1 else []
    inner = sorted({float(c) for c in cuts if c is not None and c == c})
    if not inner:
        inner = [0.0]
    return [float("-inf"), *inner, float("inf")]


def with_ranges(df: DataFrame, order_col: str, buckets: int, width: float | None) -> DataFrame:
    """Add ``_range``: fixed-width ranges of the order column when ``width`` is
    given (time axes: no pass over the data needed), else ranges cut at
    approximate quantiles (arbitrary scores)."""
    if width:
        return df.withColumn("_range", F.floor(F.col(order_col) / float(width)))
    cuts = quantile_cuts(df, order_col, buckets)
    return Bucketizer(splits=cuts, inputCol=order_col, outputCol="_range",
                      handleInvalid="keep").transform(df)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    width: float | None = None,
    with_group_totals: bool = False,
) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over rows of the same group whose
    ``order_col`` is strictly smaller.  ``with_group_totals`` adds ``<c>_all``, the
    sum over the whole group.

    ``df`` must hold one row per (group, order value) with a non-null, non-NaN
    double ``order_col``; aggregate first, which also collapses ties.
    """
    group_cols = list(group_cols)
    df = materialize(df, "ranked_input")
    bucketed = with_ranges(df, order_col, buckets, width)
    per_range = bucketed.groupBy(*group_cols, "_range").agg(
        *[F.sum(c).alias(f"_rt_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    totals = [f"{c}_all" for c in sum_cols] if with_group_totals else []
    offsets = per_range.select(
        *group_cols, "_range",
        *[F.coalesce(F.sum(f"_rt_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
          for c in sum_cols],
        *[F.sum(f"_rt_{t.removesuffix('_all')}").over(whole).alias(t) for t in totals])
    inside = Window.partitionBy(*group_cols, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    joined = bucketed.join(offsets, [*group_cols, "_range"], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_below")
          for c in sum_cols], *totals)


def window_sums(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    sum_cols: Sequence[str],
    queries: DataFrame,
    query_col: str,
    lookback_micros: int | None,
    total_cols: Sequence[str] = (),
    range_micros: int = TIME_RANGE_MICROS,
) -> DataFrame:
    """For each distinct (key, query time q): sums of ``sum_cols`` over events
    of the key with time in (q - lookback, q], or (-inf, q] without lookback,
    and sums of ``total_cols`` over (-inf, q].

    Each result is prefix(q) - prefix(q - lookback), where prefix(x) sums events
    at or before x.  Event times and both query bounds become one table of
    (key, time) points with summed weights (a partial aggregate, so a key with
    a huge history is combined map-side) and :func:`running_totals` gives the
    prefixes over fixed one-day ranges, so no key's history is sorted in one task.
    Sums have the type that ``sum`` gives, which is wider than a decimal input.
    """
    keys = list(key_cols)
    totals = list(total_cols)
    sum_cols = [*sum_cols, *totals]
    t = F.unix_micros(F.col(time_col)).cast("double")
    ev = events.select(*keys, t.alias("_t"), *[F.col(c) for c in sum_cols])
    q = queries.select(*keys, F.unix_micros(F.col(query_col)).alias("_q")).distinct()
    # Each query reads the prefix at q (side +1) and, with a lookback, at q - lookback (side -1).
    bounds = q.select(*keys, "_q", F.col("_q").cast("double").alias("_t"), F.lit(1).alias("_side"))
    if lookback_micros is not None:
        bounds = bounds.unionByName(q.select(
            *keys, "_q", (F.col("_q") - lookback_micros).cast("double").alias("_t"),
            F.lit(-1).alias("_side")))
    bounds = materialize(bounds, "window_bounds")
    zeros = [F.lit(0).cast(events.schema[c].dataType).alias(c) for c in sum_cols]
    points = ev.unionByName(bounds.select(*keys, "_t", *zeros))
    points = points.groupBy(*keys, "_t").agg(*[F.sum(c).alias(c) for c in sum_cols])
    ranked = running_totals(points, keys, "_t", sum_cols, width=range_micros)
    upto = ranked.select(*keys, "_t", *[(F.col(f"{c}_below") + F.col(c)).alias(c) for c in sum_cols])
    joined = bounds.join(upto, [*keys, "_t"])
    hi = F.col("_side") == 1
    out = joined.groupBy(*keys, "_q").agg(
        *[F.sum(F.when(hi, F.col(c))).alias(c) if c in totals
          else F.sum(F.col(c) * F.col("_side")).alias(c) for c in sum_cols])
    summed = events.agg(*[F.sum(c).alias(c) for c in sum_cols]).schema
    return out.select(*keys, F.timestamp_micros(F.col("_q")).alias(query_col),
                      *[F.col(c).cast(summed[c].dataType).alias(c) for c in sum_cols])


def running_extremes(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    max_cols: Sequence[str] = (),
    min_cols: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    inclusive: bool = True,
    width: float | None = None,
) -> DataFrame:
    """Add ``<c>_upto``: the max (or min) of ``c`` over rows of the same group
    whose ``order_col`` is at most this row's (strictly below it when
    ``inclusive`` is false).

    Same layout as :func:`running_totals` (one row per (group, order value),
    a double ``order_col``): maxima per range give each range's offset, and a
    window inside (group, range) finishes the job.  Values may be structs,
    which compare field by field.
    """
    group_cols = list(group_cols)
    df = materialize(df, "ranked_input")
    bucketed = with_ranges(df, order_col, buckets, width)
    aggs = {**{c: F.max for c in max_cols}, **{c: F.min for c in min_cols}}
    per_range = bucketed.groupBy(*group_cols, "_range").agg(
        *[fn(c).alias(f"_rx_{c}") for c, fn in aggs.items()])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_range.select(*group_cols, "_range",
                               *[fn(f"_rx_{c}").over(before).alias(f"_off_{c}") for c, fn in aggs.items()])
    inside = Window.partitionBy(*group_cols, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    joined = bucketed.join(offsets, [*group_cols, "_range"], "inner")

    def combine(c, fn):
        here = fn(c).over(inside)
        prior = F.col(f"_off_{c}")
        pick = F.greatest if fn is F.max else F.least
        return F.coalesce(pick(here, prior), here, prior).alias(f"{c}_upto")

    return joined.select(*df.columns, *[combine(c, fn) for c, fn in aggs.items()])
