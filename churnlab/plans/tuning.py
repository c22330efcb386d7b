"""Choosing the churn forest's settings by cross-validation over customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import mean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import metrics as M
from churnlab.operators.forest import DEFAULT_FOREST
from churnlab.operators.model import ChurnModel, prepare_rows
from churnlab.plans import features as FT
from churnlab.workspace import materialize, run_folder

FOLDS = 3
SEED = 42
# From the plainest to the most detailed forest; ties go to the earlier one.
SETTINGS = tuple({"max_depth": depth, "min_samples_leaf": leaf} for depth in (4, 8) for leaf in (1, 0.01))


@dataclass
class Tuned:
    """``results``: (setting, fold, auc) for every setting and fold; ``best``: the
    index of the chosen setting; ``model``: that setting fitted on all rows."""

    results: list[tuple[int, int, float | None]]
    best: int
    model: ChurnModel


def customer_fold(customer: Column, folds: int = FOLDS, seed: int = SEED) -> Column:
    """A fold that depends on the customer alone, so all rows of a customer share it."""
    return F.pmod(F.xxhash64(F.lit(seed), customer), F.lit(folds)).cast("int")


def best_setting(results: Sequence[tuple[int, int, float | None]], settings: int) -> int:
    """The setting with the greatest mean AUC over the folds that have one; the first of equals."""
    scores = [[auc for own, _, auc in results if own == i and auc is not None] for i in range(settings)]
    return max(range(settings), key=lambda i: mean(scores[i]) if scores[i] else -1.0)


def tune(rows: DataFrame, key_cols: Sequence[str], label_col: str, numeric: Sequence[str], categorical: Sequence[str],
         settings: Sequence[Mapping] = SETTINGS, folds: int = FOLDS) -> Tuned:
    """Cross-validate ``settings`` on ``rows`` with a column ``fold``, then fit the best one on all rows.

    For each fold, medians and categories are learnt once from the other folds, and
    every setting's forest grows on them."""
    scored = None
    for fold in range(folds):
        train, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if train.isEmpty() or test.isEmpty():
            continue
        prepared = prepare_rows(train, key_cols, label_col, numeric, categorical)
        prepared.rows = materialize(prepared.rows, "fold_features")
        for i, setting in enumerate(settings):
            model = prepared.grow({**DEFAULT_FOREST, **setting})
            own = model.transform(test).select(F.lit(i).alias("setting"), "fold", label_col, model.chance(1).alias("p"))
            scored = own if scored is None else scored.unionByName(own)
    found = {}
    if scored is not None:
        auc = M.roc_auc(materialize(scored, "fold_scores"), label_col, "p", ["setting", "fold"], one_class="null")
        found = {(r["setting"], r["fold"]): r["auc"] for r in auc.collect()}
    results = [(i, fold, found.get((i, fold))) for i in range(len(settings)) for fold in range(folds)]
    best = best_setting(results, len(settings))
    model = prepare_rows(rows, key_cols, label_col, numeric, categorical).grow({**DEFAULT_FOREST, **settings[best]})
    return Tuned(results, best, model)


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per setting and fold with the fold's AUC; the model with the chosen setting is saved."""
    rows = FT.training_rows(spark, data_dir).withColumn("fold", customer_fold(F.col("customer_id")))
    rows = materialize(rows, "tuning_rows")
    tuned = tune(rows, FT.KEY_COLS, FT.LABEL_COL, FT.NUMERIC_FEATURES, FT.CATEGORICAL_FEATURES)
    tuned.model.save(run_folder(spark, "models"), rows.drop("fold"))
    report = [(SETTINGS[i]["max_depth"], float(SETTINGS[i]["min_samples_leaf"]), fold, auc, i == tuned.best)
              for i, fold, auc in tuned.results]
    report = spark.createDataFrame(report, "max_depth INT, min_samples_leaf DOUBLE, fold INT, auc DOUBLE, chosen BOOLEAN")
    sizes = rows.groupBy("fold").agg(F.count("*").alias("rows"), F.count_if(F.col("churned") == 1).alias("positives"))
    return report.join(sizes, "fold", "left").select(
        "max_depth", "min_samples_leaf", "fold", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("positives", F.lit(0)).alias("positives"), "auc", "chosen")
