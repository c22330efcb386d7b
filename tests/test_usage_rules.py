"""Rules for usage records on payloads made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from churnlab.functions.usage import parse_records
from churnlab.operators.forest import class_weights, forest_params
from churnlab.plans import io
from churnlab.sources.warehouse import jdbc_options

GOOD = '{"event_id":1,"customer_id":2,"event_ts":"2026-01-02T03:04:05Z","kind":"data","units":"5"}'


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_reasons(spark, zone):
    cases = [
        (GOOD, None), (GOOD + " \n", None), (GOOD.replace("Z", ""), None), (GOOD.replace('"5"', "1e3"), None),
        (GOOD.replace('"', "'"), "bad_json"), (GOOD + " x", "bad_json"), (GOOD + GOOD, "bad_json"), (GOOD + "}", "bad_json"),
        (GOOD + "]," + GOOD, "bad_json"), (f"[{GOOD}]", "bad_json"), ("", "bad_json"), (None, "bad_json"),
        (GOOD.replace('"5"', '"5d"'), "bad_units"), (GOOD.replace('"5"', '"Infinity"'), "bad_units"),
        (GOOD.replace('"5"', '"1e999"'), "bad_units"), (GOOD.replace("2026-01-02T03:04:05Z", "12:30"), "no_event_time"),
    ]
    rows = [(None, None if text is None else text.encode(), "t", 0, i, datetime.datetime(2026, 1, 3), 0, None) for i, (text, _) in enumerate(cases)]
    feed = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int, headers array<struct<key: string, value: binary>>")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.offset: r for r in parse_records(feed).select("offset", "reason", F.unix_seconds("event_ts").alias("s")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [got[i].reason for i in range(len(cases))] == [reason for _, reason in cases]
    assert {got[i].s for i in range(4)} == {1767323045}


def test_column_lists_follow_the_stored_file(spark, tmp_path):
    spark.range(3).select("id", F.lit("a").alias("colour"), F.lit(1.5).alias("weight")).write.parquet(f"{tmp_path}/subscribers.parquet")
    assert [r[0] for r in io.select_numeric(spark, str(tmp_path)).collect()] == ["id", "weight"]
    assert [r[0] for r in io.select_categorical(spark, str(tmp_path)).collect()] == ["colour"]


def test_partitioned_warehouse_reads_use_a_derived_table():
    options = jdbc_options("jdbc:x", "SELECT 1 a", {"user": "u"}, "a", 0, 9, 3)
    assert options["dbtable"].startswith("(SELECT 1 a)") and "query" not in options and options["numPartitions"] == "3"
    assert jdbc_options("jdbc:x", "SELECT 1 a") == {"url": "jdbc:x", "query": "SELECT 1 a"}


def test_forest_parameters():
    with pytest.raises(ValueError, match="30"):
        forest_params({"max_depth": 50})
    assert forest_params({"min_samples_leaf": 0.1})["minWeightFractionPerNode"] == 0.1
    assert class_weights("balanced", {0: 30, 1: 10}) == {0: 40 / 60, 1: 2.0}
