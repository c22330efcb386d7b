import pytest

from churnlab.plans import monitoring as mon
from tests.oracle import check

CASES = [
    (mon.roc_auc_by_version, mon.ROC_AUC_BY_VERSION_SQL, ["model_version"]),
    (mon.accuracy_by_version, mon.ACCURACY_BY_VERSION_SQL, ["model_version"]),
    (mon.weighted_prf_by_version, mon.WEIGHTED_PRF_BY_VERSION_SQL, ["model_version"]),
    (mon.log_loss_by_version, mon.LOG_LOSS_BY_VERSION_SQL, ["model_version"]),
    (mon.confusion_by_version, mon.CONFUSION_BY_VERSION_SQL, ["model_version", "label", "predicted"]),
    (mon.roc_curve_by_version, mon.ROC_CURVE_BY_VERSION_SQL, ["model_version", "threshold"]),
    (mon.pr_curve_by_version, mon.PR_CURVE_BY_VERSION_SQL, ["model_version", "threshold"]),
    (mon.metrics_by_snapshot, mon.SCORE_METRICS_BY_SNAPSHOT_SQL, ["model_version", "as_of_ts"]),
    (mon.evaluate_snapshot_splits, mon.EVALUATE_SPLITS_SQL, ["metric"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    check(job(spark, sf001), sql, sf001, keys)


def test_profile_value_audit_matches_reference_sql(spark, sf001):
    from churnlab.plans import profile

    check(profile.profile_value_audit(spark, sf001), profile.PROFILE_VALUE_AUDIT_SQL, sf001,
          ["column_name", "raw_value"])


def test_multilabel_and_binned_auc_against_exact(spark, request):
    sf01 = request.getfixturevalue("sf001").replace("sf0.01", "sf0.1")
    exact = {r.model_version: r.auc for r in mon.roc_auc_by_version(spark, sf01).collect()}
    binned = {r.model_version: r.auc for r in mon.roc_auc_binned_by_version(spark, sf01).collect()}
    assert exact.keys() == binned.keys()
    assert all(abs(exact[v] - binned[v]) <= 0.01 for v in exact)
    multi = {r.model_version: r for r in mon.multilabel_auc_by_version(spark, sf01).collect()}
    for v, r in multi.items():
        assert r.auc_churned == pytest.approx(exact[v], abs=1e-12)
        assert min(r.auc_churned, r.auc_downgraded) - 1e-12 <= r.auc <= max(r.auc_churned, r.auc_downgraded) + 1e-12


def test_multilabel_fails_when_a_label_has_one_class(spark, sf001):
    with pytest.raises(Exception, match="needs both classes"):
        mon.multilabel_auc_by_version(spark, sf001).collect()
