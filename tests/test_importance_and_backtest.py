"""Permutation importance and the backtest, on small planted tables."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from churnlab.functions.time import utc
from churnlab.operators.importance import permutation_importance, random_donors
from churnlab.operators.model import fit_churn_model
from churnlab.plans.backtest import backtest

FOREST = {"n_estimators": 8, "max_depth": 3}


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        x = rng.random() if i % 10 else None
        rows.append((i, 0, x, rng.choice("ab"), 1.5, None, int((x or 0) > 0.6) if rng.random() < 0.95 else 1))
    return spark.createDataFrame(rows, "customer_id long, as_of_ts int, x double, noise string, fixed double, missing double, churned int")


def test_donors_are_reorderings(spark):
    rows = random_donors(spark.range(1, 51), 3, 42).collect()
    by_repeat = {n: {r.id: r.donor for r in rows if r.repeat == n} for n in (1, 2, 3)}
    for moves in by_repeat.values():
        assert sorted(moves) == sorted(moves.values()) == list(range(1, 51))
    assert by_repeat[1] != by_repeat[2] != by_repeat[3]


def test_importance_finds_the_planted_feature(spark, planted):
    keys, features = ["customer_id", "as_of_ts"], ["x", "noise", "fixed", "missing"]
    model = fit_churn_model(planted, keys, "churned", ["x", "fixed", "missing"], ["noise"], FOREST)
    run = lambda rows: {r.column_name: r for r in permutation_importance(model, rows, features).collect()}
    got = run(planted)
    assert set(got) == set(features) and len({r.auc for r in got.values()}) == 1
    assert got["x"].importance > 0.3 and abs(got["noise"].importance) < 0.05
    assert got["fixed"].importance == pytest.approx(0) and got["missing"].importance == pytest.approx(0)
    again = run(planted.repartition(5, "noise").orderBy(F.desc("customer_id")))
    assert {k: r.shuffled_auc for k, r in again.items()} == pytest.approx({k: r.shuffled_auc for k, r in got.items()})
    one_class = run(planted.where("churned = 0"))
    assert len(one_class) == 4 and all(r[1:] == (None, None, None) for r in one_class.values())


def test_backtest_trains_on_known_outcomes_only(spark):
    days = [utc(2025, 1, 1) + timedelta(days=90 * i) for i in range(4)]
    rng = random.Random(2)
    # The second snapshot's labels are reversed; the third is scored without them only if 180 days must pass.
    rows = [(i, d, x, int((x > 0.5) != (n == 1))) for n, d in enumerate(days) if n != 3 for i, x in enumerate(rng.random() for _ in range(200))]
    df = spark.createDataFrame(rows, "customer_id long, as_of_ts timestamp, x double, churned int")
    run = lambda horizon: backtest(df, days, horizon, ["x"], [], FOREST).orderBy("as_of_ts").collect()
    second, third = run(90)
    assert (second.train_rows, second.test_rows, third.train_rows) == (200, 200, 400) and second.auc < 0.1
    positives = [sum(r[3] for r in rows if r[1] == d) for d in days]
    assert (third.train_positives, third.test_positives) == (positives[0] + positives[1], positives[2])
    only, = run(180)
    assert only.train_rows == 200 and only.auc > 0.9
    assert backtest(df.limit(0), days, 90, ["x"], [], FOREST).collect() == []


def test_backtest_with_one_class(spark):
    days = [utc(2025, 1, 1), utc(2025, 6, 1)]
    df = spark.createDataFrame([(i, d, float(i), 0) for d in days for i in range(20)], "customer_id long, as_of_ts timestamp, x double, churned int")
    row, = backtest(df, days, 90, ["x"], [], FOREST).collect()
    assert row.auc is None and row.log_loss < 1e-9 and row.test_positives == 0
