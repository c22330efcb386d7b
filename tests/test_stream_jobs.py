"""The streaming jobs give what the batch jobs give over the same feed."""

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from churnlab.plans import usage
from churnlab.sources.broker import read_topic_files
from churnlab.streaming import jobs
from churnlab.streaming.windows import start_watermark_counts
from churnlab.workspace import run_folder


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_raw_records_arrive_unchanged(spark, sf0001):
    assert same_rows(jobs.source_stream(spark, sf0001), spark.read.parquet(f"{sf0001}/usage_feed.parquet"))


def _as_folder(table: str, folder) -> str:
    """A copy of the usage feed whose table is a folder of two files."""
    (folder / "usage_feed.parquet").mkdir()
    feed = pq.read_table(table)
    half = len(feed) // 2
    for k, part in enumerate([feed.slice(0, half), feed.slice(half)]):
        pq.write_table(part, folder / "usage_feed.parquet" / f"part-{k}.parquet")
    return str(folder)


def test_a_feed_stored_as_a_folder_arrives_whole(spark, sf0001, tmp_path):
    data_dir = _as_folder(f"{sf0001}/usage_feed.parquet", tmp_path)
    assert same_rows(jobs.source_stream(spark, data_dir), spark.read.parquet(f"{sf0001}/usage_feed.parquet"))
    assert same_rows(jobs.usage_stream_ingest(spark, data_dir), jobs.usage_stream_ingest(spark, sf0001))


def test_ingested_events_are_the_clean_events(spark, sf0001):
    got = jobs.usage_stream_ingest(spark, sf0001)
    assert not got.isEmpty() and same_rows(got, usage.clean_events(spark, sf0001).select(*got.columns))


def test_merged_daily_totals_are_the_rollup(spark, sf0001):
    rounded = [F.round(c, 4).alias(c) for c in ("units", "charge")]
    keys = ["customer_id", "day", "kind", "events", "roaming_events"]
    got = jobs.usage_daily_stream_upsert(spark, sf0001)
    assert not got.isEmpty() and same_rows(got.select(*keys, *rounded), usage.usage_daily_rollup(spark, sf0001).select(*keys, *rounded))


def test_watermark_counts_of_a_feed_stored_as_a_folder(spark, sf0001, tmp_path):
    got = jobs.usage_watermark_counts(spark, _as_folder(f"{sf0001}/usage_feed.parquet", tmp_path)).select("window_start", "kind", "events")
    assert not got.isEmpty() and same_rows(got, jobs.usage_watermark_counts(spark, sf0001).select(*got.columns))


def test_a_topic_without_files_gives_no_rows(spark, tmp_path):
    (tmp_path / "usage_feed.parquet").mkdir()
    assert jobs.usage_watermark_counts(spark, str(tmp_path)).isEmpty()
    assert jobs.usage_stream_ingest(spark, str(tmp_path)).isEmpty()


def test_feed_files_may_have_any_name(spark, sf0001, tmp_path):
    data_dir = _as_folder(f"{sf0001}/usage_feed.parquet", tmp_path)
    (tmp_path / "usage_feed.parquet" / "part-1.parquet").rename(tmp_path / "usage_feed.parquet" / "part-1")
    counts = jobs.usage_watermark_counts(spark, data_dir).select("window_start", "kind", "events")
    assert not counts.isEmpty() and same_rows(counts, jobs.usage_watermark_counts(spark, sf0001).select(*counts.columns))


def test_watermark_emits_full_windows_and_drops_late_events(spark, sf0001, tmp_path):
    """Events made up for the test, one file a micro-batch: (event_id, time, kind, units)."""
    batches = [
        [(1, "10:10", "data", 5), (1, "10:10", "data", 5), (2, "10:50", "data", 7), (3, "10:20", "voice", 1)],
        [(4, "15:00", "data", 1)],
        [(5, "15:10", "data", 1)],
        [(6, "10:30", "data", 100), (7, "15:20", "sms", 1)],
    ]
    schema = pq.read_schema(f"{sf0001}/usage_feed.parquet")
    for k, batch in enumerate(batches):
        rows = [{"value": json.dumps({"event_id": i, "customer_id": 1, "event_ts": f"2026-01-02T{at}:00Z", "kind": kind, "units": units}).encode(),
                 "topic": "t", "partition": k, "offset": n, "timestamp": datetime.datetime(2026, 1, 2, 16, k), "timestampType": 0}
                for n, (i, at, kind, units) in enumerate(batch)]
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), tmp_path / f"part-{k}.parquet")
        os.utime(tmp_path / f"part-{k}.parquet", (1e9 + k, 1e9 + k))
    root = run_folder(spark, "watermark_test")
    start_watermark_counts(read_topic_files(spark, str(tmp_path), max_files_per_trigger=1), f"{root}/counts", f"{root}/_checkpoint").awaitTermination()
    got = {(f"{r.window_start:%H:%M}", r.kind, r.events, r.units) for r in spark.read.parquet(f"{root}/counts").collect()}
    assert got == {("10:00", "data", 2, 12.0), ("10:00", "voice", 1, 1.0)}
