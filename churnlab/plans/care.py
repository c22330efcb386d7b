"""Support-ticket activity as a point-in-time feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.text import norm
from churnlab.functions.time import MICROS_PER_DAY
from churnlab.operators.cumulative import window_sums
from churnlab.operators.feature_store import FeatureTable
from churnlab.sources.tables import read_table

LOOKBACK_DAYS = 90


def care_feature_rows(tickets: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per customer and distinct opened_ts t: tickets in (t - 90 days, t], how
    many were cancellation requests or billing, and mean satisfaction.  Sliding
    sums come from :func:`window_sums`, so no customer is sorted in one task."""
    tickets = tickets.where(F.col("customer_id").isNotNull())
    category = norm("category")
    ev = tickets.select(
        "customer_id", "opened_ts", F.lit(1).cast("bigint").alias("n"),
        (category == "cancellation_request").cast("bigint").alias("cancel"),
        (category == "billing").cast("bigint").alias("billing"),
        F.coalesce(F.col("satisfaction").cast("bigint"), F.lit(0).cast("bigint")).alias("sat_sum"),
        F.col("satisfaction").isNotNull().cast("bigint").alias("sat_n"))
    ev = ev.fillna(0, subset=["cancel", "billing"])
    points = tickets.select("customer_id", F.col("opened_ts").alias("feature_ts"))
    sums = window_sums(ev, ["customer_id"], "opened_ts", ["n", "cancel", "billing", "sat_sum", "sat_n"],
                       points, "feature_ts", lookback_days * MICROS_PER_DAY)
    return sums.select(
        "customer_id", "feature_ts", F.col("n").alias("tickets_90d"),
        F.col("cancel").alias("cancel_requests_90d"), F.col("billing").alias("billing_90d"),
        F.when(F.col("sat_n") > 0, F.col("sat_sum") / F.col("sat_n")).alias("mean_satisfaction_90d"))


def care_feature_table(spark: SparkSession, data_dir: str,
                       name: str = "churn_features.care_features") -> FeatureTable:
    return FeatureTable(name=name, df=care_feature_rows(read_table(spark, data_dir, "support_tickets")),
                        primary_keys=("customer_id",), timestamp_key="feature_ts",
                        description="Support tickets over the preceding 90 days")


def publish_care_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnlab.operators.feature_store import read_feature_table, write_feature_table
    from churnlab.workspace import run_folder

    table = care_feature_table(spark, data_dir)
    write_feature_table(table, run_folder(spark, "feature_tables") + "/care_features")
    return read_feature_table(spark, table.name).df


CARE_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT customer_id, opened_ts AS feature_ts FROM support_tickets WHERE customer_id IS NOT NULL)
SELECT t.customer_id, t.feature_ts, CAST(count(*) AS BIGINT) AS tickets_90d,
       CAST(count(*) FILTER (WHERE lower(trim(s.category)) = 'cancellation_request') AS BIGINT) AS cancel_requests_90d,
       CAST(count(*) FILTER (WHERE lower(trim(s.category)) = 'billing') AS BIGINT) AS billing_90d,
       avg(s.satisfaction) AS mean_satisfaction_90d
FROM t JOIN support_tickets s ON s.customer_id = t.customer_id
  AND s.opened_ts > t.feature_ts - INTERVAL 90 DAY AND s.opened_ts <= t.feature_ts
GROUP BY t.customer_id, t.feature_ts
"""
