"""Churn labels from the subscription change log, label balance and tenure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.time import plus_days, ts_literal, utc, whole_days_between
from churnlab.plans.subscriptions import distinct_changes
from churnlab.sources.tables import read_table

# Label snapshots (00:00 UTC) and the churn horizon in days.
SNAPSHOTS = (utc(2025, 10, 1), utc(2026, 1, 1))
HORIZON_DAYS = 90


def derive_churn_labels(changes: DataFrame, snapshots: Sequence[datetime | Column] = SNAPSHOTS,
                        horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per customer active at a snapshot: churned within the horizon,
    and the reason of the earliest cancel in it.

    Active at s: an activate before s and no cancel before s.  One grouped
    pass per customer computes every snapshot's facts with conditional
    aggregates (partial aggregation), then one row per snapshot is exploded.
    """
    eff, kind = F.col("effective_ts"), F.col("change_type")
    is_act, is_cancel = kind == "activate", kind == "cancel"
    aggs = []
    for i, s in enumerate(snapshots):
        s_lit = s if isinstance(s, Column) else ts_literal(s)
        end = plus_days(s_lit, horizon_days)
        aggs += [
            F.count_if(is_act & (eff < s_lit)).alias(f"_act{i}"),
            F.count_if(is_cancel & (eff < s_lit)).alias(f"_gone{i}"),
            F.min(F.when(is_cancel & (eff >= s_lit) & (eff < end),
                         F.struct(eff, F.col("recorded_ts"), F.col("change_id"),
                                  F.col("cancel_reason")))).alias(f"_first{i}"),
        ]
    per_customer = changes.groupBy("customer_id").agg(*aggs)
    per_snapshot = per_customer.select("customer_id", F.explode(F.array(*[
        F.struct((s if isinstance(s, Column) else ts_literal(s)).alias("as_of_ts"),
                 ((F.col(f"_act{i}") > 0) & (F.col(f"_gone{i}") == 0)).alias("active"),
                 F.col(f"_first{i}").alias("first_cancel"))
        for i, s in enumerate(snapshots)])).alias("x")).select("customer_id", "x.*")
    churned = F.col("first_cancel").isNotNull()
    return per_snapshot.where("active").select(
        "customer_id", "as_of_ts", churned.cast("int").alias("churned"),
        F.when(churned, F.lower(F.trim(F.col("first_cancel.cancel_reason")))).alias("reason"))


def build_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_churn_labels(distinct_changes(read_table(spark, data_dir, "plan_history")))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each churned value per snapshot."""
    counts = read_table(spark, data_dir, "churn_labels").groupBy("as_of_ts", "churned").agg(
        F.count("*").alias("rows"))
    per_snapshot = Window.partitionBy("as_of_ts")
    return counts.select("as_of_ts", "churned", "rows",
                         (F.col("rows") / F.sum("rows").over(per_snapshot)).alias("share"))


def tenure_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and 30-day months from sign-up to each label snapshot."""
    labels = read_table(spark, data_dir, "churn_labels").select("customer_id", "as_of_ts")
    subs = read_table(spark, data_dir, "subscribers").select("customer_id", "signup_ts")
    days = whole_days_between("as_of_ts", "signup_ts")
    return labels.join(subs, "customer_id", "left").select(
        "customer_id", "as_of_ts", days.alias("tenure_days"),
        F.floor(days / 30).cast("bigint").alias("tenure_months"))


BUILD_CHURN_LABELS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM plan_history),
s AS (SELECT * FROM (VALUES (TIMESTAMPTZ '2025-10-01 00:00:00+00'),
                            (TIMESTAMPTZ '2026-01-01 00:00:00+00')) t(as_of_ts)),
active AS (
  SELECT DISTINCT c.customer_id, s.as_of_ts FROM c, s
  WHERE c.change_type = 'activate' AND c.effective_ts < s.as_of_ts
    AND NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.customer_id = c.customer_id
                    AND c2.change_type = 'cancel' AND c2.effective_ts < s.as_of_ts)),
firsts AS (
  SELECT a.customer_id, a.as_of_ts,
         arg_min(c.cancel_reason, (c.effective_ts, c.recorded_ts, c.change_id)) AS reason,
         count(c.change_id) AS n
  FROM active a LEFT JOIN c ON c.customer_id = a.customer_id AND c.change_type = 'cancel'
    AND c.effective_ts >= a.as_of_ts AND c.effective_ts < a.as_of_ts + INTERVAL 90 DAY
  GROUP BY 1, 2)
SELECT customer_id, as_of_ts, CAST(CASE WHEN n > 0 THEN 1 ELSE 0 END AS INTEGER) AS churned,
       CASE WHEN n > 0 THEN lower(trim(reason)) END AS reason
FROM firsts
"""

LABEL_BALANCE_SQL = """
SELECT as_of_ts, churned, CAST(count(*) AS BIGINT) AS rows,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY as_of_ts) AS share
FROM churn_labels GROUP BY as_of_ts, churned
"""

TENURE_ASOF_SQL = """
SELECT l.customer_id, l.as_of_ts,
       CAST(floor((epoch_us(l.as_of_ts) - epoch_us(s.signup_ts)) / 86400000000.0) AS BIGINT) AS tenure_days,
       CAST(floor(floor((epoch_us(l.as_of_ts) - epoch_us(s.signup_ts)) / 86400000000.0) / 30) AS BIGINT) AS tenure_months
FROM churn_labels l LEFT JOIN subscribers s ON s.customer_id = l.customer_id
"""
