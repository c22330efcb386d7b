"""Subscription state from the plan change log.

The log holds exact repeats and late rows, so every job first keeps one row
per change_id and orders changes by (effective_ts, recorded_ts, change_id),
never by arrival.  "Latest change" is a ``max`` over a struct in that order:
a partial aggregate, so a customer with a very long history is combined
map-side instead of sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.time import ts_literal, utc
from churnlab.operators.cumulative import TIME_RANGE_MICROS, running_extremes
from churnlab.operators.feature_store import FeatureTable
from churnlab.sources.tables import read_table

STATE_COLUMNS = ("change_id", "effective_ts", "change_type", "plan_code", "contract_type",
                 "internet_service", "monthly_charge")

# Changes recorded before this instant form the stored state in the merge job.
MERGE_CUTOFF = utc(2026, 1, 1)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (rows equal in change_id are copies)."""
    return changes.dropDuplicates(["change_id"])


def _ordered_state() -> F.Column:
    return F.struct(F.col("effective_ts").alias("o_eff"), F.col("recorded_ts").alias("o_rec"),
                    F.col("change_id").alias("o_id"),
                    *[F.col(c) for c in STATE_COLUMNS if c not in ("change_id", "effective_ts")])


def _state_row(col: str) -> list[F.Column]:
    return [F.col(f"{col}.o_id").alias("change_id"), F.col(f"{col}.o_eff").alias("effective_ts"),
            *[F.col(f"{col}.{c}").alias(c) for c in STATE_COLUMNS
              if c not in ("change_id", "effective_ts")]]


def latest_state(changes: DataFrame) -> DataFrame:
    """Each customer's latest change by (effective_ts, recorded_ts, change_id)."""
    best = distinct_changes(changes).groupBy("customer_id").agg(F.max(_ordered_state()).alias("s"))
    return best.select("customer_id", *_state_row("s"),
                       (F.col("s.change_type") != "cancel").alias("active"),
                       F.col("s.o_rec").alias("recorded_ts"))


def current_plan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_state(read_table(spark, data_dir, "plan_history")).drop("recorded_ts")


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` changes into a state table (columns of
    :func:`latest_state`): a change replaces the stored row only if it orders
    after it, new customers are inserted, nothing is deleted.  Merging the
    same batch again, or in pieces in any order, gives the same table."""
    stored = state.select("customer_id", F.struct(
        F.col("effective_ts").alias("o_eff"), F.col("recorded_ts").alias("o_rec"),
        F.col("change_id").alias("o_id"),
        *[F.col(c) for c in STATE_COLUMNS if c not in ("change_id", "effective_ts")]).alias("s"))
    incoming = distinct_changes(batch).select("customer_id", _ordered_state().alias("s"))
    best = stored.unionByName(incoming).groupBy("customer_id").agg(F.max("s").alias("s"))
    return best.select("customer_id", *_state_row("s"),
                       (F.col("s.change_type") != "cancel").alias("active"),
                       F.col("s.o_rec").alias("recorded_ts"))


def plan_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the state known before the cutoff, merge the later rows into it,
    and return the merged table."""
    from churnlab.operators.state_table import VersionedTable

    log = read_table(spark, data_dir, "plan_history")
    cutoff = ts_literal(MERGE_CUTOFF)
    table = VersionedTable.create(spark, "plan_state")
    table.commit(latest_state(log.where(F.col("recorded_ts") < cutoff)))
    batch = log.where(F.col("recorded_ts") >= cutoff)
    table.commit(merge_state(table.read(), batch))
    return table.read().drop("recorded_ts")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """One validity interval per distinct change: until the customer's next
    change in (effective_ts, recorded_ts, change_id) order.

    A change that is not the last at its effective_ts ends at that same
    instant (a zero-length interval); the last one ends at the customer's next
    distinct effective_ts, found as a strict running minimum over time ranges
    rather than a per-customer sort.
    """
    changes = distinct_changes(changes)
    order = F.struct(F.col("recorded_ts"), F.col("change_id"))
    instants = changes.groupBy("customer_id", "effective_ts").agg(F.max(order).alias("_last"))
    instants = instants.withColumn("_o", -F.unix_micros("effective_ts").cast("double"))
    nxt = running_extremes(instants, ["customer_id"], "_o", min_cols=["effective_ts"], inclusive=False,
                           width=TIME_RANGE_MICROS)
    nxt = nxt.select("customer_id", "effective_ts", "_last",
                     F.col("effective_ts_upto").alias("_next"))
    joined = changes.join(nxt, ["customer_id", "effective_ts"])
    valid_to = F.when(order == F.col("_last"), F.col("_next")).otherwise(F.col("effective_ts"))
    return joined.select("customer_id", "change_id", F.col("effective_ts").alias("valid_from"),
                         valid_to.alias("valid_to"), "change_type", "plan_code", "contract_type")


def plan_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return validity_intervals(read_table(spark, data_dir, "plan_history"))


def plan_feature_rows(changes: DataFrame) -> DataFrame:
    """Subscription state as known at each distinct recorded_ts of a customer.

    Among rows received so far (recorded_ts <= t), the latest by effect wins;
    a late row changes state only from its arrival on.  Changes are first
    combined per (customer, recorded_ts) - the latest by effect, and the
    earliest activate - and :func:`running_extremes` carries both forward in
    arrival order without sorting any customer's history in one task.
    """
    changes = distinct_changes(changes)
    state = F.struct(F.col("effective_ts"), F.col("recorded_ts"), F.col("change_id"),
                     "contract_type", "internet_service", "plan_code", "monthly_charge",
                     "addons", "change_type")
    activate = F.when(F.col("change_type") == "activate", F.col("effective_ts"))
    per_arrival = changes.groupBy("customer_id", "recorded_ts").agg(
        F.max(state).alias("s"), F.min(activate).alias("a"))
    per_arrival = per_arrival.withColumn("_t", F.unix_micros("recorded_ts").cast("double"))
    known = running_extremes(per_arrival, ["customer_id"], "_t", max_cols=["s"], min_cols=["a"],
                             width=TIME_RANGE_MICROS)
    return known.select(
        "customer_id", F.col("recorded_ts").alias("feature_ts"), "s_upto.contract_type",
        "s_upto.internet_service", "s_upto.plan_code", "s_upto.monthly_charge",
        F.when(F.col("s_upto.addons").isNotNull(), F.size("s_upto.addons")).alias("addon_count"),
        (F.col("s_upto.change_type") == "cancel").alias("cancelled"),
        F.col("a_upto").alias("tenure_start"))


def plan_feature_table(spark: SparkSession, data_dir: str,
                       name: str = "churn_features.plan_features") -> FeatureTable:
    return FeatureTable(name=name, df=plan_feature_rows(read_table(spark, data_dir, "plan_history")),
                        primary_keys=("customer_id",), timestamp_key="feature_ts",
                        description="Subscription state as known when each change-log row arrived")


def plan_catalogue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan codes in the change log missing from the catalogue or used outside
    its launch-to-retirement period.  The catalogue is a fixed list of plans,
    so it is broadcast."""
    changes = distinct_changes(read_table(spark, data_dir, "plan_history")).where(
        F.col("plan_code").isNotNull())
    plans = read_table(spark, data_dir, "rate_plans").select(
        "plan_code", "launched_ts", "retired_ts", F.lit(True).alias("_known"))
    joined = changes.join(F.broadcast(plans), "plan_code", "left")
    eff = F.col("effective_ts")
    return joined.groupBy("plan_code").agg(
        F.count("*").alias("uses"),
        F.coalesce(F.max("_known"), F.lit(False)).alias("in_catalogue"),
        F.count_if(F.col("retired_ts").isNotNull() & (eff >= F.col("retired_ts"))).alias("after_retirement"),
        F.count_if(F.col("launched_ts").isNotNull() & (eff < F.col("launched_ts"))).alias("before_launch"))


def publish_plan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnlab.operators.feature_store import read_feature_table, write_feature_table
    from churnlab.workspace import run_folder

    table = plan_feature_table(spark, data_dir)
    write_feature_table(table, run_folder(spark, "feature_tables") + "/plan_features")
    return read_feature_table(spark, table.name).df


_DISTINCT = "c AS (SELECT DISTINCT ON (change_id) * FROM plan_history)"

CURRENT_PLAN_STATE_SQL = f"""
WITH {_DISTINCT},
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY effective_ts DESC, recorded_ts DESC, change_id DESC) AS rn FROM c)
SELECT customer_id, change_id, effective_ts, change_type, plan_code, contract_type,
       internet_service, monthly_charge, change_type <> 'cancel' AS active
FROM r WHERE rn = 1
"""

PLAN_VALIDITY_INTERVALS_SQL = f"""
WITH {_DISTINCT}
SELECT customer_id, change_id, effective_ts AS valid_from,
       lead(effective_ts) OVER (PARTITION BY customer_id ORDER BY effective_ts, recorded_ts, change_id) AS valid_to,
       change_type, plan_code, contract_type
FROM c
"""

PLAN_CATALOGUE_CHECK_SQL = f"""
WITH {_DISTINCT}
SELECT c.plan_code, CAST(count(*) AS BIGINT) AS uses, bool_or(p.plan_code IS NOT NULL) AS in_catalogue,
       CAST(count(*) FILTER (WHERE p.retired_ts IS NOT NULL AND c.effective_ts >= p.retired_ts) AS BIGINT) AS after_retirement,
       CAST(count(*) FILTER (WHERE p.launched_ts IS NOT NULL AND c.effective_ts < p.launched_ts) AS BIGINT) AS before_launch
FROM c LEFT JOIN rate_plans p ON p.plan_code = c.plan_code
WHERE c.plan_code IS NOT NULL GROUP BY c.plan_code
"""

PLAN_FEATURES_SQL = f"""
WITH {_DISTINCT},
t AS (SELECT DISTINCT customer_id, recorded_ts AS feature_ts FROM c),
pick AS (
  SELECT t.customer_id, t.feature_ts,
         arg_max(c.change_id, (c.effective_ts, c.recorded_ts, c.change_id)) AS change_id,
         min(c.effective_ts) FILTER (WHERE c.change_type = 'activate') AS tenure_start
  FROM t JOIN c ON c.customer_id = t.customer_id AND c.recorded_ts <= t.feature_ts
  GROUP BY 1, 2)
SELECT p.customer_id, p.feature_ts, c.contract_type, c.internet_service, c.plan_code, c.monthly_charge,
       CAST(len(c.addons) AS INTEGER) AS addon_count, c.change_type = 'cancel' AS cancelled, p.tenure_start
FROM pick p JOIN c ON c.change_id = p.change_id
"""
