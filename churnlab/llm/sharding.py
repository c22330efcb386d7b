"""Shards whose mixture of sources matches the whole corpus.

Each source's rows are shuffled by a seeded hash and numbered.  Sorted by
fractional rank (number over source size), every stretch of the order holds
every source in its overall proportion, so cutting the order into equal parts
gives shards that differ by at most one row in size and, for each source, by
about one row from the exact share.  A seeded offset per source keeps the rows of
many small sources from falling on the same fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.tables import read_table
from churnlab.workspace import materialize

SHARDS = 8
SEED = 17
# Ranks are counted inside this many ranges (per source, then overall), so no
# source and no shard is sorted in one task.
RANGES = 4096


def _positions(df: DataFrame, group: list[str], range_: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the exact 0-based position within ``group`` by range, then ``order``, and ``{name}_of``, the group's size."""
    ranged = df.withColumn("_range", range_)
    counts = ranged.groupBy(*group, "_range").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_range").alias("_r"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias(f"{name}_of"))
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    inside = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    return ranged.withColumn("_inside", inside).join(offsets, same).withColumn(
        name, F.col("_before") + F.col("_inside") - 1).drop("_range", "_inside", "_r", "_before", *[f"_g{i}" for i in range(len(group))])


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, ranges: int = RANGES) -> DataFrame:
    """``(doc_id, source, size, text_crc32, shard, slot)`` for every row of ``docs(doc_id, text, source, ...)``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its unsigned
    CRC-32; a null text counts as empty.  ``slot`` numbers a shard's rows from
    0 without gaps.  Null sources form a source of their own.  Repeated rows
    are placed one by one; which of two equal rows gets which place makes no
    difference.  Other columns are ignored; an empty table gives no rows."""
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(text.cast("binary"))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), crc.alias("text_crc32"))
    rows = materialize(rows.withColumn("_mix", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")), "shard_rows")
    order = ["_mix", "doc_id", "text_crc32", "size"]
    shift = 64 - (ranges - 1).bit_length()
    # Flipping the sign bit makes the top bits rise with the signed hash.
    by_hash = F.shiftrightunsigned(F.col("_mix").bitwiseXOR(F.lit(-(1 << 63))), shift)
    ranked = _positions(rows, ["source"], by_hash, order, "_rank")
    # (rank + offset) / size lies between 0 and 1, 1 excluded.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), 12) / float(1 << 52)
    ranked = ranked.withColumn("_fraction", (F.col("_rank") + offset) / F.col("_rank_of"))
    ranked = materialize(ranked, "shard_ranks")
    placed = _positions(ranked, [], F.floor(F.col("_fraction") * ranges), ["_fraction", *order], "_place")
    shard = F.expr(f"_place * {shards} div _place_of")
    start = F.expr(f"(shard * _place_of + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - start).select(
        "doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards with equal row counts and the corpus's mixture of sources."""
    placed = interleaved_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
