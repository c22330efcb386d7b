"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words.  A document is taken zero, one or
two times: the whole part of target / source size for certain, the rest with a
probability that the cube method settles.  It moves the probabilities of a few
documents at a time along directions that change neither the expected words
nor the expected documents, until each is 0 or 1.  Blocks of a source settle
side by side; the two documents that a block may leave open meet in the next
level, and the last few of a source form a small landing problem that is
solved by trying every outcome.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.tables import numbered, packed, read_table, taken_rows
from churnlab.workspace import materialize

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 29
# Documents that settle together in one task, and those left to the landing.
BLOCK_ROWS = 4096
LANDING_ROWS = 14
EPS = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``(source, size)`` rows -> ``(source, source_size, source_rows, target)``, one row per source.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``total_share`` of all words by weight.  No target exceeds
    ``most_repeats`` times its source; the excess goes to the others by weight
    until none is above."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.expr(f"int((_turn - 1) % {len(weights)})")
    totals = totals.withColumn("_turn", F.row_number().over(order)).withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    totals = materialize(totals.withColumn("_most", most_repeats * F.col("source_size")), "source_sizes")
    wanted = total_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:  # each round caps at least one more source, or ends
        full = F.col("_weight") * level >= F.col("_most")
        row = totals.agg(F.count_if(full), F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))).first()
        if row[0] == capped:
            break
        capped = row[0]
        level = (wanted - (row[1] or 0.0)) / row[2] if row[2] else level
    target = F.least(F.col("_weight") * level, F.col("_most"))
    return totals.select("source", "source_size", "source_rows", target.alias("target"))


def settle(sizes: Sequence[float], chances: Sequence[float], rng: random.Random, landing: int = 0) -> np.ndarray:
    """Flight phase over one block: chances after moving them to 0 or 1.

    Keeps the sums of chances and of size times chance.  At most two entries
    stay between 0 and 1, or about ``landing`` when that many are held back
    and then settled by :func:`land`."""
    chances = [float(c) for c in chances]
    waiting = [i for i, c in enumerate(chances) if EPS < c < 1 - EPS]
    held, waiting = waiting[:landing], waiting[landing:][::-1]
    active: list[int] = []
    while True:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 3:
            break
        i, j, k = active
        move = (sizes[j] - sizes[k], sizes[k] - sizes[i], sizes[i] - sizes[j])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        forth = min((1 - chances[x]) / m if m > 0 else chances[x] / -m for x, m in zip(active, move) if m)
        back = min(chances[x] / m if m > 0 else (1 - chances[x]) / -m for x, m in zip(active, move) if m)
        step = forth if rng.random() * (forth + back) < back else -back
        for x, m in zip(active, move):
            chances[x] = min(1.0, max(0.0, chances[x] + step * m))
        active = [x for x in active if EPS < chances[x] < 1 - EPS]
    result = np.round(chances, 9)
    if landing:
        left = held + active
        result[left] = land(np.array([sizes[x] for x in left], dtype=float), np.array([chances[x] for x in left]))
    return result


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The 0/1 outcome whose words, then documents, come nearest to the expected ones."""
    n = len(sizes)
    outcomes = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    words = np.abs(outcomes @ sizes - sizes @ chances)
    rows = np.abs(outcomes.sum(axis=1) - chances.sum())
    return outcomes[np.lexsort((rows, words))[0]]


def _flight(seed: int, level: int):
    def flight(key, block):
        block = block.sort_values(["_key", "size", "_row"])
        last = block["blocks"].iloc[0] <= 1
        rng = random.Random(f"{seed} {level} {key[0]} {int(key[1])}")
        chances = settle(block["size"].tolist(), block["chance"].tolist(), rng, LANDING_ROWS if last else 0)
        return block.assign(chance=chances)[["_row", "_key", "source", "size", "chance", "blocks"]]

    return flight


def balanced_repeats(rows: DataFrame, seed: int = SEED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(_row, _key, source, size, source_rows, ratio)`` -> ``(_row, repeats)``.

    ``ratio`` is how often the source's words are wanted; equal ``_key`` values
    settle in a fixed order, so the result doesn't depend on partitions."""
    whole = F.floor(F.col("ratio") + EPS)
    rows = rows.withColumn("chance", F.greatest(F.lit(0.0), F.col("ratio") - whole))
    open_rows = rows.select("_row", "_key", "source", F.col("size").cast("double").alias("size"), "chance", "source_rows")
    settled, level = rows.where(F.col("chance") <= EPS).select("_row", F.lit(0.0).alias("chance")), 0
    open_rows = open_rows.where(F.col("chance") > EPS)
    while True:
        blocks = F.ceil(F.col("source_rows") / block_rows)
        blocked = open_rows.withColumn("blocks", blocks).withColumn(
            "block", F.pmod(F.xxhash64(F.lit(seed + level), "_key"), F.col("blocks")))

        moved = materialize(blocked.groupBy("source", "block").applyInPandas(
            _flight(seed, level), "_row long, _key long, source string, size double, chance double, blocks long"), "mixing_level")
        still = (F.col("chance") > EPS) & (F.col("chance") < 1 - EPS)
        settled = settled.unionByName(moved.where(~still).select("_row", "chance"))
        # A block leaves two rows at most.
        open_rows = moved.where(still).withColumn("source_rows", 2 * F.col("blocks")).drop("blocks")
        if open_rows.isEmpty():
            break
        level += 1
    return settled.join(rows.select("_row", whole.alias("whole")), "_row").select(
        "_row", (F.col("whole") + F.round("chance")).cast("int").alias("repeats"))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
            most_repeats: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """How often each row of ``docs(_row, doc_id, text, source, ...)`` is taken.

    Returns ``(_row, doc_id, source, size, source_size, target, repeats)``.
    ``size`` counts runs without ASCII white space (null text: 0).  ``_row`` must
    be unique and stored with the rows.  Null sources form one source; a source
    without words has target 0 and isn't taken."""
    words = F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")
    rows = docs.select("_row", "doc_id", "source", words.alias("size"), F.xxhash64("doc_id", "text").alias("_key"))
    rows = materialize(rows, "mixing_rows")
    targets = source_targets(rows.select("source", "size"), weights, total_share, most_repeats)
    targets = materialize(targets.withColumnRenamed("source", "_source"), "mixing_targets")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    repeats = balanced_repeats(rows.withColumn("ratio", ratio), seed)
    return rows.join(repeats, "_row").select(
        "_row", "doc_id", "source", "size", "source_size", "target", "repeats")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_repeats: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """``docs`` with each row as often as the mixture takes it, columns unchanged."""
    rows = numbered(packed(docs), "mixing_documents")
    taken = mixture(rows.select("_row", "doc.doc_id", "doc.text", "doc.source"), weights, total_share, most_repeats, seed)
    return taken_rows(rows, taken.where("repeats > 0"), math.ceil(most_repeats)).select("doc.*")


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture takes from every document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    docs = docs.withColumn("_row", F.monotonically_increasing_id())
    return mixture(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
