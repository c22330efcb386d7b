"""Tuning, the downgrade model and staged model versions."""

import random

import pytest
from pyspark.sql import functions as F

from churnlab.operators.registry import ModelRegistry
from churnlab.plans import modeling, tuning
from churnlab.plans.training import TrainConfig, run_training


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        x, kind = rng.random(), rng.choice("ab")
        rows.append((i // 2, i % 2, x, kind, int(x > 0.6) if rng.random() < 0.9 else 1))
    return spark.createDataFrame(rows, "customer_id long, as_of_ts int, x double, kind string, churned int").cache()


def test_folds_keep_customers_together_and_the_best_setting_wins(spark, labelled):
    rows = labelled.withColumn("fold", tuning.customer_fold(F.col("customer_id")))
    assert rows.groupBy("customer_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    settings = [{"max_depth": 2, "min_samples_leaf": 1, "n_estimators": 5}, {"max_depth": 1, "min_samples_leaf": 0.6, "n_estimators": 5}]
    tuned = tuning.tune(rows, ["customer_id", "as_of_ts"], "churned", ["x"], ["kind"], settings)
    assert len(tuned.results) == 6 and tuned.best == 0 and tuned.model.meta["forest"]["max_depth"] == 2
    assert all(auc > 0.8 for i, _, auc in tuned.results if i == 0)
    assert all(auc == 0.5 for i, _, auc in tuned.results if i == 1)  # no split leaves 60 % on both sides


def test_choice_without_scores_and_with_ties():
    assert tuning.best_setting([(0, 0, None), (1, 0, None)], 2) == 0
    assert tuning.best_setting([(0, 0, 0.5), (0, 1, None), (1, 0, 0.5), (1, 1, 0.5), (2, 0, 0.4)], 3) == 0


def test_tuning_job_reports_every_setting_and_fold(spark, sf0001):
    rows = tuning.tune_forest(spark, sf0001).collect()
    assert len(rows) == 12 and sum(r.chosen for r in rows) == 3
    per_fold = {r.fold: (r.rows, r.positives) for r in rows}
    assert all((r.rows, r.positives) == per_fold[r.fold] for r in rows)
    total = spark.read.parquet(f"{sf0001}/churn_labels.parquet")
    assert sum(n for n, _ in per_fold.values()) == total.count()


@pytest.mark.parametrize("positives", [0, 1, 60])
def test_training_with_rare_or_missing_classes(spark, labelled, tmp_path, positives):
    rows = labelled.withColumn("churned", (F.col("customer_id") * 2 + F.col("as_of_ts") < positives).cast("int"))
    cfg = TrainConfig(numeric=None, categorical=None, rare_classes=True, forest={"n_estimators": 5, "max_depth": 3, "class_weight": "balanced"})
    result = run_training(rows, cfg, f"{tmp_path}/model")
    got = {r.metric: r.value for r in result.metrics.collect()}
    assert (got["train_count"], got["test_count"]) == (300, 100)
    if positives < 2:
        assert got["test_roc_auc_score"] is None
    if positives == 0:
        assert result.scored.where("prediction = 0 and p_pos = 0").count() == 400
        assert got["test_accuracy_score"] == 1 and got["test_log_loss"] < 1e-9
    if positives == 1:
        with pytest.raises(ValueError, match="at least 2 rows"):
            run_training(rows, TrainConfig(numeric=None, categorical=None), f"{tmp_path}/strict")
        lone = run_training(rows.where("customer_id = 0"), cfg, f"{tmp_path}/lone")  # one row on each side
        assert lone.scored.agg(F.count_distinct("prediction")).first()[0] == 1


def test_downgrade_job(spark, sf001):
    got = {r.metric: r.value for r in modeling.train_downgrade_model(spark, sf001).collect()}
    assert len(got) == 2 + 14 + 1 and got["test_predicted_count"] >= 0
    assert all(v is None or 0 <= v <= 1 for k, v in got.items() if not k.endswith(("count", "log_loss")))


def test_versions_are_staged_in_turn_and_never_change(spark, labelled, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no staged model"):
        registry.load()
    fit = lambda rows: modeling.fit_churn_model(rows, ["customer_id", "as_of_ts"], "churned", ["x"], ["kind"], {"n_estimators": 3, "max_depth": 2})
    scores = lambda: [round(r.p_churn, 9) for r in modeling.score_staged(registry, labelled).orderBy("customer_id", "as_of_ts").collect()]
    assert registry.stage(fit(labelled.where("customer_id < 50")), labelled) == 1
    first = scores()
    assert registry.stage(fit(labelled), labelled) == 2 and scores() != first
    assert {r.version: r.stage for r in registry.stages().collect()} == {1: "Archived", 2: "Staging"}
    old = registry.load(1)
    again = [round(r.p, 9) for r in old.transform(labelled).orderBy("customer_id", "as_of_ts").select(old.chance(1).alias("p")).collect()]
    assert again == first


def test_staging_job(spark, sf0001):
    rows = modeling.stage_model_versions(spark, sf0001).orderBy("version").collect()
    assert [r.version for r in rows] == list(range(1, len(rows) + 1))
    assert [r.stage for r in rows] == ["Archived"] * (len(rows) - 1) + ["Staging"]
    assert len({r.scored_rows for r in rows}) == 1 and rows[0].scored_rows > 0 and rows[-1].train_count > rows[0].train_count
