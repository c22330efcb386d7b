"""Warehouse extracts and encoding over large vocabularies."""

import pytest
from pyspark.sql import functions as F

from churnlab.operators.dictionary import build_dictionary, encode_positions
from churnlab.operators.state_table import VersionedTable
from churnlab.plans import extract, features
from churnlab.sources.tables import read_table
from churnlab.sources.warehouse import key_ranges, read_table_ranges
from tests.oracle import check


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check(extract.warehouse_extract(spark, data_dir), extract.WAREHOUSE_EXTRACT_SQL, data_dir, ["period_start"])
    check(features.encode_large_vocabularies(spark, data_dir), features.ENCODE_LARGE_VOCABULARIES_SQL, data_dir, ["customer_id", "as_of_ts"])


@pytest.mark.parametrize("low,high,ranges", [(0, 100, 4), (40, 45, 9), (7, 7, 3), (0, 10, 1)])
def test_ranges_hold_every_key_once(spark, low, high, ranges):
    keys = [None, -10**12, *range(-5, 120), 10**15]
    table = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r.k for r in read_table_ranges(table, key_ranges("k", low, high, ranges)).collect()]
    assert sorted(got, key=str) == sorted(keys, key=str)


def test_second_extract_replaces_the_first_and_changes_are_found(spark, sf001, tmp_path):
    bills = read_table(spark, sf001, "invoices")
    table = VersionedTable(spark, str(tmp_path))
    first = extract.extract_bills(bills, table).collect()
    assert extract.extract_bills(bills, VersionedTable(spark, str(tmp_path))).collect() == first
    stored = VersionedTable(spark, str(tmp_path)).read()
    assert stored.count() == bills.count()
    one = bills.agg(F.min("invoice_id")).first()[0]
    changed = stored.withColumn("status", F.when(F.col("invoice_id") == one, "lost").otherwise(F.col("status")))
    with pytest.raises(ValueError, match="differs from its source"):
        extract.reconcile(bills, changed)


def test_a_million_categories(spark):
    rows = spark.range(1_000_000).select("id", F.hex("id").alias("a"), F.when(F.col("id") % 3 > 0, F.lit("x")).alias("b"))
    words = build_dictionary(rows, ["a", "b"])
    assert words.count() == 1_000_002 and words.where("frequent").count() == 2
    got = encode_positions(rows.where("id in (0, 999999)").union(spark.createDataFrame([(5, "new", "new")], rows.schema)), ["id"], ["a", "b"], words)
    assert {r.id: list(r.positions) for r in got.collect()} == {0: [0, 1_000_001], 999999: [got_position(999999), 1_000_001], 5: []}


def got_position(number):
    """Place of a number's hexadecimal text among those of all numbers below a million."""
    text = f"{number:X}"
    return sum(f"{i:X}" < text for i in range(1_000_000))
