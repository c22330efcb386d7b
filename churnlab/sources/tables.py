"""Access to the subscriber, billing, care and usage tables stored as Parquet.

Every table lives in one folder as ``<name>.parquet``.  The declared schemas
below describe the stored column order and types; reading with a declared
schema skips schema inference and lets Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the stored tables, in stored column order.
SCHEMAS = {
    "rate_plans": (
        "plan_code STRING, plan_name STRING, service_kind STRING, contract_months INT, "
        "monthly_fee DECIMAL(8,2), data_cap_gb INT, launched_ts TIMESTAMP, retired_ts TIMESTAMP"
    ),
    "subscribers": (
        "customer_id BIGINT, account_code STRING, signup_ts TIMESTAMP, gender STRING, "
        "birth_year INT, has_partner STRING, dependents INT, region_code STRING, "
        "postal_code STRING, segment STRING, payment_method STRING, paperless_billing BOOLEAN, "
        "total_charges_text STRING, updated_ts TIMESTAMP"
    ),
    "plan_history": (
        "change_id BIGINT, customer_id BIGINT, effective_ts TIMESTAMP, recorded_ts TIMESTAMP, "
        "change_type STRING, plan_code STRING, contract_type STRING, internet_service STRING, "
        "addons ARRAY<STRING>, monthly_charge DOUBLE, cancel_reason STRING, channel STRING"
    ),
    "invoices": (
        "invoice_id BIGINT, customer_id BIGINT, period_start DATE, issued_ts TIMESTAMP, "
        "due_ts TIMESTAMP, amount_due DECIMAL(12,2), amount_paid DECIMAL(12,2), paid_ts TIMESTAMP, "
        "currency STRING, status STRING, charges ARRAY<STRUCT<code: STRING, amount: DOUBLE>>"
    ),
    "usage_feed": (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
        "timestampType INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
    ),
    "support_tickets": (
        "ticket_id BIGINT, customer_id BIGINT, opened_ts TIMESTAMP, closed_ts TIMESTAMP, "
        "channel STRING, category STRING, priority INT, satisfaction INT, language STRING, "
        "subject STRING, body STRING"
    ),
    "churn_labels": (
        "customer_id BIGINT, as_of_ts TIMESTAMP, churned INT, churn_reason STRING, downgraded INT"
    ),
    "score_log": (
        "score_id BIGINT, customer_id BIGINT, as_of_ts TIMESTAMP, model_version STRING, "
        "scored_ts TIMESTAMP, p_churn DOUBLE, predicted INT, reason_probs ARRAY<DOUBLE>, "
        "p_downgrade DOUBLE"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with the columns and types that its files have."""
    return spark.read.parquet(table_path(data_dir, name))
