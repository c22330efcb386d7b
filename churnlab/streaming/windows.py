"""Event-time windowed counts over the usage stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlab.functions.usage import parse_records

WATERMARK_DELAY = "2 hours"
WINDOW = "1 hour"
COUNT_SCHEMA = "window_start TIMESTAMP, kind STRING, events BIGINT, units DOUBLE"


def valid_events_stream(records: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Valid usage events of a record stream, one per event, under an
    event-time watermark.  Dropping repeats within the watermark keeps the
    de-duplication state bounded."""
    parsed = parse_records(records).where(F.col("reason").isNull())
    return (parsed.withWatermark("event_ts", delay)
            .dropDuplicatesWithinWatermark(["event_id"]))


def watermark_counts(records: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Hourly events and units per kind, emitted once the watermark passes a
    window's end; events behind the watermark are dropped."""
    events = valid_events_stream(records, delay)
    counts = events.groupBy(F.window("event_ts", WINDOW), "kind").agg(
        F.count("*").alias("events"), F.sum("units").alias("units"))
    return counts.select(F.col("window.start").alias("window_start"), "kind", "events", "units")


def start_watermark_counts(records: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append emitted windows to Parquet at ``out_path``."""
    return (watermark_counts(records).writeStream.outputMode("append").format("parquet")
            .option("path", out_path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
