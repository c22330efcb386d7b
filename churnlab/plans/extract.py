"""Extracting warehouse tables into storage and reconciling the copy with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.state_table import VersionedTable
from churnlab.sources.tables import read_table
from churnlab.sources.warehouse import key_ranges, read_table_ranges
from churnlab.workspace import materialize

RANGES = 8
FILES_PER_MONTH = 4


def month_totals(bills: DataFrame, prefix: str) -> DataFrame:
    """Rows, amount and a checksum over all columns per billed month."""
    row = F.xxhash64(*[F.col(c) for c in sorted(bills.columns)]).cast("decimal(38,0)")
    return bills.groupBy("period_start").agg(
        F.count("*").alias(f"{prefix}_rows"), F.sum("amount_due").alias(f"{prefix}_amount"), F.sum(row).alias(f"{prefix}_check"))


def reconcile(source: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per month with the totals of both sides; fails if any month differs, be it in a single value."""
    left, right = month_totals(source, "source"), month_totals(stored, "stored").withColumnRenamed("period_start", "_month")
    both = materialize(left.join(right, F.col("period_start").eqNullSafe(F.col("_month")), "full"), "extract_totals")
    same = F.lit(True)
    for part in ("rows", "amount", "check"):
        same = same & F.col(f"source_{part}").eqNullSafe(F.col(f"stored_{part}"))
    wrong = both.where(~same).select(F.coalesce("period_start", "_month").cast("string")).limit(10).collect()
    if wrong:
        raise ValueError(f"the stored table differs from its source in months {sorted(str(r[0]) for r in wrong)}")
    return both.select("period_start", "source_rows", "stored_rows", "source_amount", "stored_amount")


def extract_bills(source: DataFrame, target: VersionedTable) -> DataFrame:
    """Store ``source`` by billed month as the table's next version, and reconcile the two.

    Readers keep the version before until the new one is complete."""
    spread = F.pmod(F.xxhash64("invoice_id"), F.lit(FILES_PER_MONTH))
    target.commit(source.repartition("period_start", spread), partition_by=["period_start"])
    return reconcile(source, target.read())


def warehouse_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the whole bill table in parallel key ranges."""
    bills = read_table(spark, data_dir, "invoices")
    low, high = bills.agg(F.min("invoice_id"), F.max("invoice_id")).first()
    source = read_table_ranges(bills, key_ranges("invoice_id", low or 0, high or 0, RANGES))
    return extract_bills(source, VersionedTable.create(spark, "bills"))


WAREHOUSE_EXTRACT_SQL = """
SELECT period_start, count(*) AS source_rows, count(*) AS stored_rows,
       sum(amount_due) AS source_amount, sum(amount_due) AS stored_amount
FROM invoices GROUP BY period_start
"""
