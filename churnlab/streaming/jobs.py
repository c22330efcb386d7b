"""Streaming jobs run over a folder of topic files until the topic is drained.

Each job takes ``(spark, data_dir)``: the usage topic is the
``usage_feed.parquet`` table of ``data_dir``, one file or a folder of files,
read as a file stream (a broker would be read with :func:`churnlab.sources.broker.read_topic` instead).  The
stream runs with ``availableNow``, so it processes everything present and
stops; running it again from the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.time import utc_day
from churnlab.operators.ranks import with_ranks
from churnlab.sources.broker import read_topic_files
from churnlab.sources.tables import SCHEMAS, read_table
from churnlab.streaming.ingest import compact_events, read_clean_events, read_rollup, start_ingest, stored_rows
from churnlab.streaming.windows import COUNT_SCHEMA, start_watermark_counts
from churnlab.workspace import materialize, run_folder

# A pattern, since a stream's plain path must be a folder; it matches a single file and a folder of files alike.
FEED_FILES = "usage_feed.{parquet}"
# Batches that the compaction job cuts the feed into, and how many of them lie between two merges.
COMPACTION_BATCHES = 20
COMPACT_EVERY = 8
TOPIC_FILE_ROWS = 100_000
CLEAN_COLUMNS = ("event_id", "customer_id", "event_ts", "kind", "units", "charge", "cell",
                 "roaming", "schema", "broker_ts")


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_files(spark, f"{data_dir.rstrip('/')}/{FEED_FILES}", file_glob="*")


def usage_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed; return the clean events table."""
    root = run_folder(spark, "usage_ingest")
    start_ingest(feed_stream(spark, data_dir), root).awaitTermination()
    return read_clean_events(spark, root).select(*CLEAN_COLUMNS)


def usage_daily_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed while merging daily totals; return the rollup table."""
    root = run_folder(spark, "usage_upsert")
    start_ingest(feed_stream(spark, data_dir), root, with_rollup=True).awaitTermination()
    return read_rollup(spark, root).select("customer_id", "day", "kind", "events", "units",
                                           "charge", "roaming_events")


def day_totals(events: DataFrame, suffix: str) -> DataFrame:
    return events.groupBy(utc_day("event_ts").alias("event_day")).agg(
        F.count("*").alias(f"rows_{suffix}"), F.sum("units").alias(f"units_{suffix}"))


def compact_usage_events(spark: SparkSession, data_dir: str, batches: int = COMPACTION_BATCHES) -> DataFrame:
    """Ingest the feed in many batches, merging their files on the way and at the end.

    Returns each day's events before and after the last merge."""
    root, topic = run_folder(spark, "usage_compaction"), run_folder(spark, "usage_topic")
    feed = read_table(spark, data_dir, "usage_feed")
    ranked = with_ranks(feed, [], ["timestamp", "topic", "partition", "offset"])
    slices = f"{topic}/slices"
    ranked.withColumn("slice", F.expr(f"(rank - 1) * {batches} div group_rows")).drop("rank", "group_rows").write.option(
        "maxRecordsPerFile", TOPIC_FILE_ROWS).partitionBy("slice").parquet(slices)
    present = sorted(r[0] for r in spark.read.parquet(slices).select("slice").distinct().collect()) if not feed.isEmpty() else []
    for number, part in enumerate(present, 1):
        # The topic grows by one file folder at a time, as it would between two runs.
        arrived = spark.read.schema(SCHEMAS["usage_feed"]).parquet(f"{slices}/slice={part}")
        arrived.write.mode("append").parquet(f"{topic}/records")
        start_ingest(read_topic_files(spark, f"{topic}/records"), root).awaitTermination()
        if number % COMPACT_EVERY == 0 and number < len(present):
            compact_events(spark, root)
    before = materialize(day_totals(read_clean_events(spark, root), "before"), "usage_days")
    compact_events(spark, root)
    after = materialize(day_totals(read_clean_events(spark, root), "after"), "usage_days")
    return before.join(after, "event_day", "full").select("event_day", "rows_before", "rows_after", "units_before", "units_after")


def source_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the raw records unchanged to a Parquet table, with a checkpoint."""
    root = run_folder(spark, "usage_raw")
    (feed_stream(spark, data_dir).writeStream.format("parquet")
     .option("path", f"{root}/records").option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(f"{root}/records")


def usage_watermark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts per kind as emitted under a two-hour event-time watermark."""
    root = run_folder(spark, "usage_watermark")
    start_watermark_counts(feed_stream(spark, data_dir), f"{root}/counts",
                           f"{root}/_checkpoint").awaitTermination()
    return stored_rows(spark, f"{root}/counts", COUNT_SCHEMA)
