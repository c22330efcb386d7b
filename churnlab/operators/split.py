"""Seeded stratified train/test split with exact sizes, and a seeded
per-class Bernoulli sample.

Both decide a row from a hash of the seed and the row key, so the result does
not depend on partitioning or row order.  The exact split ranks rows within
each class by that hash without putting a class into one task: the hash's top
bits cut every class into ``2^bits`` similar-sized buckets, a small table of
bucket counts gives each bucket's offset, and ranks are numbered only inside
(class, bucket).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.workspace import materialize

HASH_BUCKET_BITS = 12


def class_quotas(counts: DataFrame, label_col: str, test_size: float | int, rare_classes: bool = False) -> DataFrame:
    """``(label, count)`` -> ``(label, quota)``, the training rows of each class:
    floor(n_c * n_train / n), leftover slots to the largest remainders (ties to
    the smaller label).  With ``rare_classes`` a class may be missing on one side."""
    n, k, smallest, missing = counts.agg(F.sum("count"), F.count("*"), F.min("count"),
                                         F.count_if(F.col(label_col).isNull())).first()
    if missing:
        raise ValueError(f"label column {label_col!r} has null values")
    if not n or smallest < 2 and not rare_classes:
        raise ValueError("every class needs at least 2 rows for a stratified split")
    n_test = math.ceil(test_size * n) if isinstance(test_size, float) else int(test_size)
    n_train = n - n_test
    if min(n_train, n_test) < (1 if rare_classes else k):
        raise ValueError("each side of the split needs at least one row per class")
    share = F.col("count").cast("decimal(20,0)") * F.lit(n_train).cast("decimal(18,0)")
    based = counts.withColumn("base", F.floor(share / n).cast("bigint")).withColumn(
        "rest", (share - F.col("base").cast("decimal(20,0)") * F.lit(n).cast("decimal(18,0)")).cast("decimal(38,0)"))
    left = n_train - based.agg(F.sum("base")).first()[0]
    order = F.row_number().over(Window.orderBy(F.desc("rest"), label_col))
    return based.select(label_col, (F.col("base") + (order <= left).cast("bigint")).alias("quota"))


def class_counts(df: DataFrame, label_col: str) -> dict:
    """Rows per class on the driver, for models that keep one output per class."""
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    if None in counts:
        raise ValueError(f"label column {label_col!r} has null values")
    return counts


def _row_hash(seed: int, key_cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_cols])


def stratified_split(df: DataFrame, key_cols: Sequence[str], label_col: str,
                     test_size: float | int = 0.25, seed: int = 42,
                     split_col: str = "split", rare_classes: bool = False) -> DataFrame:
    """Add ``split`` = 'train' or 'test' with exact per-class sizes.

    Rows go by a seeded hash of their key.  Counts per class and hash range
    show in which range a class's quota is reached; only that range's rows are
    ranked, all others follow from their hash without a shuffle."""
    tagged = df.withColumn("_h", _row_hash(seed, key_cols)).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - HASH_BUCKET_BITS).cast("int"))
    ranges = materialize(tagged.groupBy(label_col, "_b").agg(F.count("*").alias("_n")), "split_ranges")
    quotas = class_quotas(ranges.groupBy(label_col).agg(F.sum("_n").alias("count")), label_col, test_size, rare_classes)
    before = Window.partitionBy(label_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    reached = ranges.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).join(quotas, label_col)
    reached = reached.where((F.col("_off") <= F.col("quota")) & (F.col("quota") < F.col("_off") + F.col("_n")))
    cuts = materialize(reached.select(
        F.col(label_col).alias("_label"), F.col("_b").alias("_cut"), (F.col("quota") - F.col("_off")).alias("_need")), "split_cuts")
    # A class that goes to training as a whole has no cut.
    placed = tagged.join(cuts, F.col(label_col) == F.col("_label"), "left")
    clear = placed.where(F.col("_cut").isNull() | (F.col("_b") != F.col("_cut"))).withColumn(
        split_col, F.when(F.col("_b") > F.col("_cut"), "test").otherwise("train"))
    # Ties on the hash fall back to the key, then to a hash of the whole row.
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy("_h", *key_cols, tiebreak))
    ranked = placed.where(F.col("_b") == F.col("_cut")).withColumn("_rank", rank).withColumn(
        split_col, F.when(F.col("_rank") <= F.col("_need"), "train").otherwise("test"))
    return clear.select(*df.columns, split_col).unionByName(ranked.select(*df.columns, split_col))


def bernoulli_sample(df: DataFrame, key_cols: Sequence[str], label_col: str,
                     fractions: Mapping, seed: int = 42) -> DataFrame:
    """Keep each row independently with its class's fraction.

    The draw is a uniform number from the hash of (seed, key), so the same
    seed keeps the same rows under any partitioning.  Classes not listed keep
    nothing.
    """
    u = F.shiftrightunsigned(_row_hash(seed, key_cols), 11).cast("double") / float(1 << 53)
    frac = F.element_at(F.create_map(*[x for c, f in fractions.items()
                                       for x in (F.lit(c), F.lit(float(f)))]), F.col(label_col))
    return df.where(u < F.coalesce(frac, F.lit(0.0)))
