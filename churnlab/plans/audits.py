"""Checks around training: do labels agree with the change log, do features drift
between snapshots, why and when do customers leave, and how well do scores rank them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.time import MICROS_PER_DAY, micros, ts_literal, utc
from churnlab.operators.lookup import lookup_asof
from churnlab.operators.ranks import with_ranks
from churnlab.plans import features as FT
from churnlab.plans.labels import BUILD_CHURN_LABELS_SQL, derive_churn_labels
from churnlab.plans.monitoring import labelled_scores
from churnlab.plans.subscriptions import PLAN_FEATURES_SQL, distinct_changes, plan_feature_table
from churnlab.sources.tables import read_table
from churnlab.workspace import materialize

DECILES = 10
# Changes from this instant on aren't observed yet.
OBSERVED_UNTIL = utc(2026, 7, 1)
MONTH_DAYS = 30


def label_disagreements(official: DataFrame, derived: DataFrame) -> DataFrame:
    """Customers and snapshots that only one side has, or whose ``churned`` differs."""
    keys = ["customer_id", "as_of_ts"]
    both = official.select(*keys, F.struct(F.col("churned").alias("v")).alias("o")).join(
        derived.select(*keys, F.struct(F.col("churned").alias("v")).alias("d")), keys, "full")
    issue = (F.when(F.col("o").isNull(), "no_label").when(F.col("d").isNull(), "not_active")
             .when(~F.col("o.v").eqNullSafe(F.col("d.v")), "differs"))
    return both.select(*keys, F.col("o.v").alias("official"), F.col("d.v").alias("derived"), issue.alias("issue")).where("issue is not null")


def churn_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official churn labels that the subscription change log doesn't bear out, and the other way round."""
    official = read_table(spark, data_dir, "churn_labels")
    snapshots = sorted(r[0] for r in official.select(micros("as_of_ts")).distinct().collect())
    changes = distinct_changes(read_table(spark, data_dir, "plan_history"))
    derived = derive_churn_labels(changes, [F.timestamp_micros(F.lit(s)) for s in snapshots]) if snapshots else official.limit(0)
    return label_disagreements(official, derived)


def score_lift(scored: DataFrame, label_col: str, score_col: str, id_col: str, group_col: str, bins: int = DECILES) -> DataFrame:
    """Rows, churners, lift and captured share per group and tenth of its rows, highest scores first.

    Ties go to the smaller ``id_col``, so tenths are exact even when all scores are equal."""
    ranked = with_ranks(scored.select(group_col, label_col, score_col, id_col), [group_col], [F.desc(score_col), F.asc(id_col)])
    tenth = F.expr(f"(rank - 1) * {bins} div group_rows + 1").cast("int")
    per = ranked.groupBy(group_col, tenth.alias("decile")).agg(
        F.count("*").alias("rows"), F.count_if(F.col(label_col) == 1).alias("churned"), F.avg(score_col).alias("mean_score"))
    group = Window.partitionBy(group_col)
    down = group.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found, every = F.sum("churned").over(group), F.sum("rows").over(group)
    rate = F.col("churned") / F.col("rows")
    return per.select(group_col, "decile", "rows", "churned", "mean_score", rate.alias("churn_rate"),
                      F.when(found > 0, rate / (found / every)).alias("lift"),
                      F.when(found > 0, F.sum("churned").over(down) / found).alias("captured"))


def score_lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift and calibration of logged churn scores per model version."""
    return score_lift(labelled_scores(spark, data_dir), "churned", "p_churn", "score_id", "model_version")


def feature_drift(rows: DataFrame, features: list[str], time_col: str) -> DataFrame:
    """Mean and missing share of every feature at each snapshot, and their change since the snapshot before.

    One pass over the rows counts all features; the comparison runs on one small row
    per feature and snapshot.  Text features have no mean."""
    types = dict(rows.dtypes)

    def value(c):
        v = F.col(c).cast("double")
        return F.lit(None).cast("double") if types[c] == "string" else F.when(~F.isnan(v), v)

    present = lambda c: F.count(c) if types[c] == "string" else F.count(value(c))
    per = rows.groupBy(time_col).agg(F.count("*").alias("n"), *[
        F.struct(F.avg(value(c)).alias("mean"), present(c).alias("present")).alias(f"_f{i}") for i, c in enumerate(features)])
    long = per.select(time_col, "n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), f"_f{i}.mean", f"_f{i}.present") for i, c in enumerate(features)])).alias("x"))
    long = long.select("x.column_name", time_col, "x.mean", ((F.col("n") - F.col("x.present")) / F.col("n")).alias("missing_share"))
    order = Window.partitionBy("column_name").orderBy(time_col)
    before = lambda c: F.lag(c).over(order)
    return long.select("column_name", time_col, before(time_col).alias("previous_ts"), "mean", (F.col("mean") - before("mean")).alias("mean_change"),
                       "missing_share", (F.col("missing_share") - before("missing_share")).alias("missing_change")).where("previous_ts is not null")


def feature_drift_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the training set whose values or gaps changed between label snapshots."""
    rows = FT.training_rows(spark, data_dir)
    return feature_drift(rows, [c for c in rows.columns if c not in (*FT.KEY_COLS, FT.LABEL_COL)], "as_of_ts")


def churn_reason_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of churn reasons per snapshot and the plan that customers had then."""
    churned = read_table(spark, data_dir, "churn_labels").where("churned = 1").select("customer_id", "as_of_ts", "churn_reason")
    rows = lookup_asof(churned, plan_feature_table(spark, data_dir), "as_of_ts", ["plan_code"])
    counts = rows.groupBy("as_of_ts", "plan_code", "churn_reason").agg(F.count("*").alias("rows"))
    plan = Window.partitionBy("as_of_ts", "plan_code")
    return counts.select("*", (F.col("rows") / F.sum("rows").over(plan)).alias("share"))


def retention(changes: DataFrame, until=OBSERVED_UNTIL) -> DataFrame:
    """Customers at risk, lost and retained by months since their first activation, per contract type.

    Each customer is reduced to the last month that it was at risk in and whether it
    left then; the curves follow from how many customers share these."""
    seen = distinct_changes(changes).where(F.col("effective_ts") < ts_literal(until))
    order = F.struct("effective_ts", "recorded_ts", "change_id", "contract_type")
    starts = seen.where("change_type = 'activate'").groupBy("customer_id").agg(F.min(order).alias("start"))
    cancels = seen.where("change_type = 'cancel'").select("customer_id", F.col("effective_ts").alias("end_ts"))
    lives = starts.join(cancels, "customer_id", "left").groupBy("customer_id").agg(
        F.first("start").alias("start"), F.min(F.when(F.col("end_ts") >= F.col("start.effective_ts"), F.col("end_ts"))).alias("end_ts"))
    month = MONTH_DAYS * MICROS_PER_DAY
    lived = lambda end: micros(end) - micros(F.col("start.effective_ts"))
    # The month that holds the end, or the last one that began before the observation ended.
    last = F.expr(f"_lived div {month}L")
    lives = lives.withColumn("_lived", F.when(F.col("end_ts").isNotNull(), lived(F.col("end_ts"))).otherwise(lived(ts_literal(until)) - 1))
    ends = lives.groupBy(F.col("start.contract_type").alias("contract_type"), last.cast("int").alias("month")).agg(
        F.count("*").alias("n"), F.count("end_ts").alias("churned"))
    ends = materialize(ends, "retention_ends")
    months = ends.groupBy("contract_type").agg(F.max("month").alias("last")).select(
        "contract_type", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("month"))
    table = months.join(ends, ["contract_type", "month"], "left").na.fill(0, ["n", "churned"])
    by_type = Window.partitionBy("contract_type").orderBy("month")
    table = table.withColumn("at_risk", F.sum("n").over(by_type.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    kept = 1 - F.col("churned") / F.col("at_risk")
    return table.withColumn("_kept", kept).select(
        "contract_type", "month", "at_risk", "churned",
        F.product("_kept").over(by_type.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("retained"))


def retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still subscribed by months since activation, per contract type."""
    return retention(read_table(spark, data_dir, "plan_history"))


_SNAPSHOT_VALUES = """SELECT * FROM (VALUES (TIMESTAMPTZ '2025-10-01 00:00:00+00'),
                            (TIMESTAMPTZ '2026-01-01 00:00:00+00')) t(as_of_ts)"""

CHURN_LABEL_AUDIT_SQL = f"""
WITH d AS ({BUILD_CHURN_LABELS_SQL.replace(_SNAPSHOT_VALUES, "SELECT DISTINCT as_of_ts FROM churn_labels")})
SELECT coalesce(o.customer_id, d.customer_id) AS customer_id, coalesce(o.as_of_ts, d.as_of_ts) AS as_of_ts,
       o.churned AS official, d.churned AS derived,
       CASE WHEN o.customer_id IS NULL THEN 'no_label' WHEN d.customer_id IS NULL THEN 'not_active' ELSE 'differs' END AS issue
FROM churn_labels o FULL JOIN d ON o.customer_id = d.customer_id AND o.as_of_ts = d.as_of_ts
WHERE o.churned IS DISTINCT FROM d.churned
"""

SCORE_LIFT_BY_DECILE_SQL = """
WITH v AS (
  SELECT s.model_version, s.p_churn, l.churned,
         10 * (row_number() OVER (PARTITION BY model_version ORDER BY p_churn DESC, score_id) - 1)
           // count(*) OVER (PARTITION BY model_version) + 1 AS decile
  FROM score_log s JOIN churn_labels l ON s.customer_id = l.customer_id AND s.as_of_ts = l.as_of_ts
  WHERE p_churn IS NOT NULL AND NOT isnan(p_churn)),
d AS (SELECT model_version, decile, count(*) AS n, sum(churned) AS c, avg(p_churn) AS m FROM v GROUP BY ALL)
SELECT model_version, CAST(decile AS INTEGER) AS decile, n AS rows, CAST(c AS BIGINT) AS churned, m AS mean_score, c / n AS churn_rate,
       (c / n) / nullif(sum(c) OVER w / sum(n) OVER w, 0) AS lift,
       sum(c) OVER (PARTITION BY model_version ORDER BY decile) / nullif(sum(c) OVER w, 0) AS captured
FROM d WINDOW w AS (PARTITION BY model_version)
"""

CHURN_REASON_DISTRIBUTION_SQL = f"""
WITH pf AS ({PLAN_FEATURES_SQL}),
r AS (SELECT l.as_of_ts, pf.plan_code, l.churn_reason FROM (SELECT * FROM churn_labels WHERE churned = 1) l
      ASOF LEFT JOIN pf ON pf.customer_id = l.customer_id AND l.as_of_ts >= pf.feature_ts)
SELECT as_of_ts, plan_code, churn_reason, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY as_of_ts, plan_code) AS share
FROM r GROUP BY as_of_ts, plan_code, churn_reason
"""

RETENTION_CURVES_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM plan_history WHERE effective_ts < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
s AS (SELECT DISTINCT ON (customer_id) customer_id, contract_type, effective_ts AS t FROM c
      WHERE change_type = 'activate' ORDER BY customer_id, effective_ts, recorded_ts, change_id),
e AS (SELECT s.customer_id, any_value(s.contract_type) AS contract_type, any_value(s.t) AS t, min(c.effective_ts) AS e
      FROM s LEFT JOIN c ON c.customer_id = s.customer_id AND c.change_type = 'cancel' AND c.effective_ts >= s.t GROUP BY 1),
m AS (SELECT e.*, unnest(range(200)) AS month FROM e),
w AS (SELECT *, t + to_days(CAST(30 * month AS INTEGER)) AS a, t + to_days(CAST(30 * (month + 1) AS INTEGER)) AS b FROM m),
r AS (SELECT contract_type, month, count(*) AS at_risk, count(*) FILTER (WHERE e < b) AS churned
      FROM w WHERE a < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND (e IS NULL OR e >= a) GROUP BY 1, 2)
SELECT contract_type, CAST(month AS INTEGER) AS month, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY contract_type ORDER BY month) AS retained
FROM r
"""
