"""Bills: effective bill per month, payment behaviour, bill lines and the
point-in-time billing feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.time import MICROS_PER_DAY, micros
from churnlab.operators.cumulative import window_sums
from churnlab.operators.feature_store import FeatureTable
from churnlab.sources.tables import read_table

LOOKBACK_DAYS = 183
MISMATCH_TOLERANCE = 0.005


def effective_bills(invoices: DataFrame, with_charges: bool = False) -> DataFrame:
    """One bill per (customer_id, period_start): voided bills dropped, the latest
    re-issue kept (ties to the larger invoice_id).  ``reissued`` marks keys that
    had more than one row.  The pick is a max over a struct, so it is combined
    map-side.  Bill lines ride along only when ``with_charges`` is set, so the
    other jobs never read the line arrays."""
    void = F.lower(F.trim("status")) == "void"
    charges = F.col("charges") if with_charges else F.lit(None).cast(
        "array<struct<code:string,amount:double>>").alias("charges")
    bill = F.struct(F.col("issued_ts"), F.col("invoice_id"), "amount_due", "amount_paid",
                    "due_ts", "paid_ts", "status", "currency", charges)
    per_key = invoices.groupBy("customer_id", "period_start").agg(
        F.count("*").alias("_rows"), F.max(F.when(~void, bill)).alias("b"))
    return per_key.where(F.col("b").isNotNull()).select(
        "customer_id", "period_start", F.col("b.invoice_id").alias("invoice_id"),
        "b.amount_due", "b.amount_paid", "b.due_ts", "b.paid_ts",
        F.lower(F.trim("b.status")).alias("status"), F.upper(F.trim("b.currency")).alias("currency"),
        (F.col("_rows") > 1).alias("reissued"), F.col("b.issued_ts").alias("issued_ts"),
        F.col("b.charges").alias("charges"))


def effective_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective_bills(read_table(spark, data_dir, "invoices")).drop("issued_ts", "charges")


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: on-time, late and unpaid bills, mean lateness in days,
    short payments and the outstanding amount (credit notes excluded)."""
    bills = effective_bills(read_table(spark, data_dir, "invoices")).where(F.col("amount_due") >= 0)
    paid, due = F.col("paid_ts"), F.col("due_ts")
    late = paid > due
    days_late = (micros(paid) - micros(due)) / MICROS_PER_DAY
    return bills.groupBy("customer_id").agg(
        F.count("*").alias("bills"), F.count_if(paid <= due).alias("on_time"),
        F.count_if(late).alias("late"), F.count_if(paid.isNull()).alias("unpaid"),
        F.avg(F.when(late, days_late)).alias("mean_days_late"),
        F.count_if(paid.isNotNull() & (F.col("amount_paid") < F.col("amount_due"))).alias("short_paid"),
        F.coalesce(F.sum(F.when(paid.isNull(), F.col("amount_due"))),
                   F.lit(0)).cast("decimal(22,2)").alias("outstanding"))


def bill_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill lines summed per month and charge code, with the number of bills
    whose line total differs from the billed amount."""
    bills = effective_bills(read_table(spark, data_dir, "invoices"), with_charges=True).where(
        F.col("charges").isNotNull())
    line_total = F.aggregate("charges", F.lit(0.0), lambda acc, x: acc + F.coalesce(x["amount"], F.lit(0.0)))
    mismatch = F.abs(line_total - F.col("amount_due").cast("double")) > MISMATCH_TOLERANCE
    lines = bills.select("period_start", "invoice_id", mismatch.alias("mismatch"),
                         F.explode("charges").alias("l")).select(
        "period_start", "invoice_id", "mismatch",
        F.lower(F.trim("l.code")).alias("code"), F.col("l.amount").alias("amount"))
    per_bill = lines.groupBy("period_start", "code", "invoice_id").agg(
        F.count("*").alias("_lines"), F.sum("amount").alias("_amount"),
        F.max("mismatch").alias("_mismatch"))
    return per_bill.groupBy("period_start", "code").agg(
        F.sum("_lines").alias("lines"), F.sum("_amount").cast("double").alias("amount"),
        F.count_if("_mismatch").alias("bills_mismatched"))


def billing_feature_rows(invoices: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Billing facts per customer at each distinct issued_ts t of its effective bills.

    Each bill becomes up to three dated events - issued (counts toward bills
    and amount), due (toward late if paid late or never) and settled (paid, at
    max(due, paid)).  Sliding sums over (t - lookback, t] give bills_6m,
    late_6m and amount_due_6m; unpaid_now = bills due by t minus bills due and
    paid by t.  The sums come from :func:`window_sums`, so a customer with a
    huge billing history is never sorted in one task.
    """
    bills = effective_bills(invoices)
    late = F.col("paid_ts").isNull() | (F.col("paid_ts") > F.col("due_ts"))
    zero = F.lit(0).cast("decimal(12,2)")
    ev = bills.select("customer_id", F.explode(F.array(
        F.struct(F.col("issued_ts").alias("t"), F.lit(1).cast("bigint").alias("issued"),
                 F.col("amount_due").alias("amount"), F.lit(0).cast("bigint").alias("due"),
                 F.lit(0).cast("bigint").alias("late_due"), F.lit(0).cast("bigint").alias("settled")),
        F.struct(F.col("due_ts").alias("t"), F.lit(0).cast("bigint").alias("issued"),
                 zero.alias("amount"), F.lit(1).cast("bigint").alias("due"),
                 late.cast("bigint").alias("late_due"), F.lit(0).cast("bigint").alias("settled")),
        F.struct(F.greatest("due_ts", "paid_ts").alias("t"), F.lit(0).cast("bigint").alias("issued"),
                 zero.alias("amount"), F.lit(0).cast("bigint").alias("due"),
                 F.lit(0).cast("bigint").alias("late_due"),
                 F.when(F.col("paid_ts").isNotNull(), 1).otherwise(0).cast("bigint").alias("settled")),
    )).alias("e")).select("customer_id", "e.*").where(F.col("t").isNotNull())
    points = bills.select("customer_id", F.col("issued_ts").alias("feature_ts"))
    sums = window_sums(ev, ["customer_id"], "t", ["issued", "late_due", "amount"], points,
                       "feature_ts", lookback_days * MICROS_PER_DAY, total_cols=["due", "settled"])
    return sums.select(
        "customer_id", "feature_ts", F.col("issued").alias("bills_6m"),
        F.col("late_due").alias("late_6m"),
        F.col("amount").cast("decimal(22,2)").alias("amount_due_6m"),
        (F.col("due") - F.col("settled")).alias("unpaid_now"))


def billing_feature_table(spark: SparkSession, data_dir: str,
                          name: str = "churn_features.billing_features") -> FeatureTable:
    return FeatureTable(name=name, df=billing_feature_rows(read_table(spark, data_dir, "invoices")),
                        primary_keys=("customer_id",), timestamp_key="feature_ts",
                        description="Billing and late-payment history, stamped when each bill was issued")


def publish_billing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnlab.operators.feature_store import read_feature_table, write_feature_table
    from churnlab.workspace import run_folder

    table = billing_feature_table(spark, data_dir)
    write_feature_table(table, run_folder(spark, "feature_tables") + "/billing_features")
    return read_feature_table(spark, table.name).df


_EFFECTIVE = """
kept AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, period_start
                               ORDER BY issued_ts DESC, invoice_id DESC) AS k
  FROM (SELECT i.*, count(*) OVER (PARTITION BY customer_id, period_start) AS n_all
        FROM invoices i) y
  WHERE lower(trim(status)) <> 'void'),
bills AS (SELECT * FROM kept WHERE k = 1)"""

EFFECTIVE_INVOICES_SQL = f"""
WITH {_EFFECTIVE}
SELECT customer_id, period_start, invoice_id, amount_due, amount_paid, due_ts, paid_ts,
       lower(trim(status)) AS status, upper(trim(currency)) AS currency, n_all > 1 AS reissued
FROM bills
"""

PAYMENT_BEHAVIOUR_SQL = f"""
WITH {_EFFECTIVE}
SELECT customer_id, CAST(count(*) AS BIGINT) AS bills,
       CAST(count(*) FILTER (WHERE paid_ts <= due_ts) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE paid_ts > due_ts) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE paid_ts IS NULL) AS BIGINT) AS unpaid,
       avg((epoch_us(paid_ts) - epoch_us(due_ts)) / 86400000000.0) FILTER (WHERE paid_ts > due_ts) AS mean_days_late,
       CAST(count(*) FILTER (WHERE paid_ts IS NOT NULL AND amount_paid < amount_due) AS BIGINT) AS short_paid,
       CAST(coalesce(sum(amount_due) FILTER (WHERE paid_ts IS NULL), 0) AS DECIMAL(22,2)) AS outstanding
FROM bills WHERE amount_due >= 0 GROUP BY customer_id
"""

BILL_LINE_TOTALS_SQL = f"""
WITH {_EFFECTIVE},
b AS (SELECT invoice_id, period_start, amount_due, charges,
             abs(list_sum(list_transform(charges, lambda x: coalesce(x.amount, 0.0))) - CAST(amount_due AS DOUBLE)) > 0.005 AS mismatch
      FROM bills WHERE charges IS NOT NULL),
l AS (SELECT period_start, invoice_id, mismatch, lower(trim(u.l.code)) AS code, u.l.amount AS amount
      FROM b, unnest(b.charges) AS u(l))
SELECT period_start, code, CAST(count(*) AS BIGINT) AS lines, CAST(sum(amount) AS DOUBLE) AS amount,
       CAST(count(DISTINCT CASE WHEN mismatch THEN invoice_id END) AS BIGINT) AS bills_mismatched
FROM l GROUP BY period_start, code
"""

BILLING_FEATURES_SQL = f"""
WITH {_EFFECTIVE},
t AS (SELECT DISTINCT customer_id, issued_ts AS feature_ts FROM bills)
SELECT t.customer_id, t.feature_ts,
       CAST(count(*) FILTER (WHERE b.issued_ts > t.feature_ts - INTERVAL 183 DAY AND b.issued_ts <= t.feature_ts) AS BIGINT) AS bills_6m,
       CAST(count(*) FILTER (WHERE b.due_ts > t.feature_ts - INTERVAL 183 DAY AND b.due_ts <= t.feature_ts
                             AND (b.paid_ts IS NULL OR b.paid_ts > b.due_ts)) AS BIGINT) AS late_6m,
       CAST(coalesce(sum(b.amount_due) FILTER (WHERE b.issued_ts > t.feature_ts - INTERVAL 183 DAY AND b.issued_ts <= t.feature_ts), 0) AS DECIMAL(22,2)) AS amount_due_6m,
       CAST(count(*) FILTER (WHERE b.due_ts <= t.feature_ts AND (b.paid_ts IS NULL OR b.paid_ts > t.feature_ts)) AS BIGINT) AS unpaid_now
FROM t JOIN bills b ON b.customer_id = t.customer_id
GROUP BY t.customer_id, t.feature_ts
"""
