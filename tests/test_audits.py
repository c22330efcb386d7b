"""Audit jobs against reference SQL, and their edge cases."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from churnlab.operators.ranks import with_ranks
from churnlab.plans import audits
from tests.oracle import check

CASES = {
    "labels": (audits.churn_label_audit, audits.CHURN_LABEL_AUDIT_SQL, ["customer_id", "as_of_ts"]),
    "lift": (audits.score_lift_by_decile, audits.SCORE_LIFT_BY_DECILE_SQL, ["model_version", "decile"]),
    "reasons": (audits.churn_reason_distribution, audits.CHURN_REASON_DISTRIBUTION_SQL, ["as_of_ts", "plan_code", "churn_reason"]),
    "retention": (audits.retention_curves, audits.RETENTION_CURVES_SQL, ["contract_type", "month"]),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, request, folder, name):
    job, sql, keys = CASES[name]
    data_dir = request.getfixturevalue(folder)
    check(job(spark, data_dir), sql, data_dir, keys)


def test_labels_missing_on_either_side(spark):
    rows = lambda *r: spark.createDataFrame(r, "customer_id long, as_of_ts timestamp_ntz, churned int")
    when = datetime(2026, 1, 1)
    got = audits.label_disagreements(rows((1, when, 1), (2, when, 0), (3, when, 1)), rows((1, when, 1), (2, when, 1), (4, when, 0))).collect()
    assert {(r.customer_id, r.official, r.derived, r.issue) for r in got} == {(2, 0, 1, "differs"), (3, 1, None, "not_active"), (4, None, 0, "no_label")}


def test_lift_with_equal_scores_and_without_churners(spark):
    rows = [("a", i % 2, 0.5, i) for i in range(25)] + [("b", 0, 0.1 * i, i) for i in range(3)]
    scored = spark.createDataFrame(rows, "v string, y int, p double, id long").repartition(4)
    got = {(r.v, r.decile): r for r in audits.score_lift(scored, "y", "p", "id", "v").collect()}
    assert [got["a", d].rows for d in range(1, 11)] == [3, 2, 3, 2, 3, 2, 3, 2, 3, 2]
    assert [got["a", d].churned for d in range(1, 11)] == [sum(i % 2 for i in range(25) if i * 10 // 25 + 1 == d) for d in range(1, 11)]
    assert got["a", 10].captured == 1 and {k[1] for k in got if k[0] == "b"} == {1, 4, 7}
    assert got["b", 1].lift is None and got["b", 1].captured is None and got["b", 1].mean_score == pytest.approx(0.2)


def test_ranks_are_exact_in_any_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 5 > 0, "warm").alias("g"), (F.col("id") * 7919 % 5003).alias("x"))
    ranked = with_ranks(rows, ["g"], [F.desc("x")]).toPandas()
    for _, own in ranked.groupby("g", dropna=False):
        assert (own["rank"] == own["x"].rank(ascending=False)).all() and (own["group_rows"] == len(own)).all()


def test_drift_of_missing_and_text_features(spark):
    rows = [(1, 1.0, "x", None, True), (1, 3.0, "", None, False), (2, float("nan"), None, None, True), (2, 6.0, "y", None, True), (4, None, "z", None, None)]
    frame = spark.createDataFrame(rows, "t int, a double, b string, c double, d boolean")
    got = {(r.column_name, r.t): tuple(r)[2:] for r in audits.feature_drift(frame, ["a", "b", "c", "d"], "t").collect()}
    assert got == {("a", 2): (1, 6.0, 4.0, 0.5, 0.5), ("a", 4): (2, None, None, 1.0, 0.5), ("b", 2): (1, None, None, 0.5, 0.5),
                   ("b", 4): (2, None, None, 0.0, -0.5), ("c", 2): (1, None, None, 1.0, 0.0), ("c", 4): (2, None, None, 1.0, 0.0),
                   ("d", 2): (1, 1.0, 0.5, 0.0, 0.0), ("d", 4): (2, None, None, 1.0, 1.0)}
    assert audits.feature_drift(frame.where("t = 1"), ["a"], "t").count() == 0
