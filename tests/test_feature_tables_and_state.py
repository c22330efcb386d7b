"""Feature-table metadata round trip and the idempotent state merge."""

from pyspark.sql import functions as F

from churnlab.functions.time import ts_literal
from churnlab.plans import io, subscriptions
from churnlab.plans.subscriptions import MERGE_CUTOFF, latest_state, merge_state
from churnlab.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.drop("recorded_ts").collect()), key=str)


def test_state_merge_is_idempotent_and_order_free(spark, odd):
    log = read_table(spark, odd, "plan_history")
    cutoff = ts_literal(MERGE_CUTOFF)
    stored = latest_state(log.where(F.col("recorded_ts") < cutoff))
    batch = log.where(F.col("recorded_ts") >= cutoff)
    once = merge_state(stored, batch)
    twice = merge_state(once, batch)
    a = batch.where(F.col("change_id") % 2 == 0)
    b = batch.where(F.col("change_id") % 2 == 1)
    pieces_ab = merge_state(merge_state(stored, a), b)
    pieces_ba = merge_state(merge_state(stored, b), a)
    whole = latest_state(log)
    assert _rows(once) == _rows(whole)
    assert _rows(twice) == _rows(whole)
    assert _rows(pieces_ab) == _rows(whole) == _rows(pieces_ba)


def test_feature_tables_read_back_with_key_metadata(spark, sf001):
    rows = {r.table_name: r for r in io.feature_table_read(spark, sf001).collect()}
    assert set(rows) == {"churn_features.profile_features", "churn_features.usage_features",
                         "churn_features.billing_features", "churn_features.care_features"}
    assert rows["churn_features.profile_features"].primary_keys == ["customer_id"]
    assert rows["churn_features.profile_features"].timestamp_key is None
    for name in ("usage", "billing", "care"):
        r = rows[f"churn_features.{name}_features"]
        assert r.primary_keys == ["customer_id"] and r.timestamp_key == "feature_ts" and r.row_count > 0
    assert rows["churn_features.profile_features"].row_count == \
        spark.read.parquet(f"{sf001}/subscribers.parquet").count()
