"""Permutation importance: how much worse a model ranks rows when one feature's values are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.metrics import roc_auc
from churnlab.operators.model import ChurnModel
from churnlab.operators.ranks import with_ranks
from churnlab.workspace import materialize


def random_donors(numbered: DataFrame, repeats: int, seed: int) -> DataFrame:
    """For each repeat from 1, a random reordering of the rows' ``id``: row ``id`` takes the values of row ``donor``.

    Each repeat ranks the ids by a hash; the rows at the same place in two such
    orders are matched.  No task holds a whole order."""
    drawn = numbered.select("id", F.explode(F.sequence(F.lit(0), F.lit(repeats))).alias("repeat"))
    drawn = drawn.withColumn("draw", F.xxhash64(F.lit(seed), "repeat", "id"))
    places = with_ranks(drawn, ["repeat"], ["draw", "id"], rank_col="place")
    donors = places.where("repeat = 0").select("place", F.col("id").alias("donor"))
    return places.where("repeat > 0").select("repeat", "id", "place").join(donors, "place").drop("place")


def permutation_importance(model: ChurnModel, rows: DataFrame, features: Sequence[str], repeats: int = 5,
                           seed: int = 42) -> DataFrame:
    """Per feature: the model's AUC on ``rows``, its mean AUC over ``repeats`` shuffles of the feature, and the loss.

    A shuffle moves missing values along and leaves the other columns as they are.  It depends
    on the rows and the seed only, not on their order or partitions.  All three values
    are null when the rows hold one class."""
    keys, label = model.meta["key_cols"], model.meta["label_col"]
    rows = rows.select(*keys, label, *features)
    # Rows that agree in everything may swap numbers without any effect.
    numbered = with_ranks(rows, [], [*keys, F.xxhash64(label, *features)], rank_col="id").drop("group_rows")
    numbered = materialize(numbered, "numbered_rows")
    chance = model.chance(1).alias("p")
    whole = roc_auc(model.transform(numbered).select(label, chance), label, "p", one_class="null").first()
    auc = F.lit(whole["auc"] if whole else None).cast("double")

    own = numbered.select("id", F.struct(label, *features).alias("own"))
    other = numbered.select(F.col("id").alias("donor"), F.struct(*features).alias("other"))
    pairs = random_donors(numbered.select("id"), repeats, seed).join(own, "id").join(other, "donor")
    shuffled = pairs.withColumn("column_name", F.explode(F.array(*[F.lit(c) for c in features]))).select(
        "column_name", "repeat", F.col(f"own.{label}").alias(label),
        *[F.when(F.col("column_name") == c, F.col(f"other.{c}")).otherwise(F.col(f"own.{c}")).alias(c) for c in features])
    scores = materialize(model.transform(shuffled).select("column_name", "repeat", label, chance), "shuffled_scores")
    means = roc_auc(scores, label, "p", ["column_name", "repeat"], one_class="null").groupBy("column_name").agg(
        F.avg("auc").alias("shuffled_auc"))
    names = numbered.sparkSession.createDataFrame([(c,) for c in features], "column_name STRING")
    return names.join(means, "column_name", "left").select(
        "column_name", auc.alias("auc"), "shuffled_auc", (auc - F.col("shuffled_auc")).alias("importance"))
