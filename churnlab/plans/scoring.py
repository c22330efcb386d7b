"""Scoring from keys alone: a saved model fetches its own features.

A model trained on lookups stores which feature tables it read and how.  Scoring
needs only customers and times; the features are looked up as they were known at
those times, so a pair's score doesn't depend on which others are scored with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators.lookup import fetch_features
from churnlab.operators.model import ChurnModel
from churnlab.plans.features import KEY_COLS
from churnlab.plans.modeling import train_lookup_model
from churnlab.sources.tables import read_table
from churnlab.workspace import materialize


def score_keys(model: ChurnModel, keys: DataFrame, few_keys: bool = False) -> DataFrame:
    """Churn probability and decision of each (customer_id, as_of_ts) row.

    Pairs without feature rows get nulls, which the model fills as in training.
    ``few_keys`` as in :func:`fetch_features`."""
    chance = model.chance(1)
    rows = fetch_features(keys, "as_of_ts", model.meta["lookups"], few_keys)
    return model.transform(rows).select(*KEY_COLS, chance.alias("p_churn"), (chance > 0.5).cast("int").alias("prediction"))


def score_with_lookups(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every customer and snapshot of the score log with the model saved at
    ``model_path``, and store the scores.  Only without a path is a model trained first."""
    model = ChurnModel.load(spark, model_path or train_lookup_model(spark, data_dir).model_path)
    pairs = read_table(spark, data_dir, "score_log").select(*KEY_COLS).distinct()
    return materialize(score_keys(model, pairs), "scores")
