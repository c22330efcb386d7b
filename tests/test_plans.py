"""Plan shape and point-in-time properties of the jobs."""

import pytest
from pyspark.sql import functions as F

from churnlab.plans import billing, care, features, labels, monitoring, subscriptions, usage

LAZY_JOBS = [
    monitoring.roc_auc_by_version, monitoring.reason_auc_by_version, monitoring.metrics_by_snapshot,
    monitoring.roc_curve_by_version, usage.clean_events, usage.usage_daily_rollup,
    usage.top_data_consumers, usage.approx_distinct_cells, labels.build_churn_labels,
    subscriptions.current_plan_state, billing.bill_line_totals, billing.payment_behaviour,
    features.training_set, features.feature_lookup_asof,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_udf_in_plan(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_usage_records_are_parsed_once(spark, sf001):
    """The second parse belongs to the rare texts that hold a closing brace and bracket."""
    plan = usage.clean_events(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructField(event_id") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    plan = care.care_feature_table(spark, sf001).df._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan and "subject" not in plan
    plan = usage.usage_feature_table(spark, sf001).df._jdf.queryExecution().executedPlan().toString()
    assert "value" in plan and "headers" not in plan


def test_training_set_keeps_every_label_row_and_never_reads_the_future(spark, sf001):
    ts = features.training_set(spark, sf001)
    labels_df = spark.read.parquet(f"{sf001}/churn_labels.parquet")
    assert ts.count() == labels_df.count()
    assert ts.select("customer_id", "as_of_ts").distinct().count() == labels_df.count()
    audit = {r.feature_table: r for r in features.lookup_leakage_audit(spark, sf001).collect()}
    assert set(audit) == {"plan_features", "usage_features", "billing_features", "care_features"}
    assert all(r.future_used == 0 and r.label_rows == labels_df.count() for r in audit.values())
    assert all(r.matched <= r.label_rows for r in audit.values())


def test_usage_features_are_known_only_after_the_day_ends(spark, sf001):
    rows = usage.usage_feature_table(spark, sf001).df
    assert rows.where(F.hour("feature_ts") != 0).count() == 0
    assert rows.groupBy("customer_id", "feature_ts").count().where("count > 1").count() == 0


@pytest.mark.parametrize("job, scans", [(monitoring.evaluate_snapshot_splits, 1), (monitoring.metrics_by_snapshot, 1),
                                        (monitoring.roc_curve_by_version, 0), (monitoring.pr_curve_by_version, 0)])
def test_scans_of_the_score_log(spark, sf001, job, scans):
    """The AUC and the curves read their written counts; all other metrics share one scan."""
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [score_id") == scans
