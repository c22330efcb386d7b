import pytest

from churnlab.plans import billing, care, labels, subscriptions
from tests.oracle import check

CASES = [
    (labels.build_churn_labels, labels.BUILD_CHURN_LABELS_SQL, ["customer_id", "as_of_ts"]),
    (labels.label_balance, labels.LABEL_BALANCE_SQL, ["as_of_ts", "churned"]),
    (labels.tenure_asof, labels.TENURE_ASOF_SQL, ["customer_id", "as_of_ts"]),
    (subscriptions.current_plan_state, subscriptions.CURRENT_PLAN_STATE_SQL, ["customer_id"]),
    (subscriptions.plan_state_merge, subscriptions.CURRENT_PLAN_STATE_SQL, ["customer_id"]),
    (subscriptions.plan_validity_intervals, subscriptions.PLAN_VALIDITY_INTERVALS_SQL, ["change_id"]),
    (subscriptions.plan_catalogue_check, subscriptions.PLAN_CATALOGUE_CHECK_SQL, ["plan_code"]),
    (lambda s, d: subscriptions.plan_feature_table(s, d).df, subscriptions.PLAN_FEATURES_SQL,
     ["customer_id", "feature_ts"]),
    (billing.effective_invoices, billing.EFFECTIVE_INVOICES_SQL, ["customer_id", "period_start"]),
    (billing.payment_behaviour, billing.PAYMENT_BEHAVIOUR_SQL, ["customer_id"]),
    (billing.bill_line_totals, billing.BILL_LINE_TOTALS_SQL, ["period_start", "code"]),
    (lambda s, d: billing.billing_feature_table(s, d).df, billing.BILLING_FEATURES_SQL,
     ["customer_id", "feature_ts"]),
    (lambda s, d: care.care_feature_table(s, d).df, care.CARE_FEATURES_SQL, ["customer_id", "feature_ts"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[str(i) for i in range(len(CASES))])
def test_matches_reference_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check(job(spark, data_dir), sql, data_dir, keys)
