"""Usage feed: record validation, clean events and usage features.

The feed is read as the broker delivers it (repeats, redeliveries, invalid
JSON, late events).  ``clean_events`` is the batch form of the streaming
ingest: one row per valid event_id from its earliest delivery.  The hot IoT
fleet account never meets a per-customer sort here: every per-customer step
is a partial aggregate first, and windows run over per-day rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.functions.time import (MICROS_PER_SECOND, micros, utc_day, utc_day_start,
                                     utc_hour_start)
from churnlab.functions.usage import EVENT_FIELDS, distinct_records, earliest_per_event, parse_records
from churnlab.operators.feature_store import FeatureTable
from churnlab.sources.tables import read_table

ROLLING_DAYS = 30
ON_TIME_SECONDS = 2 * 3600
TOP_CONSUMERS = 20


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(distinct_records(read_table(spark, data_dir, "usage_feed")))


def clean_events(spark: SparkSession, data_dir: str, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """One row per valid event_id, from its earliest (timestamp, partition, offset) record."""
    parsed = parse_records(read_table(spark, data_dir, "usage_feed"))
    return earliest_per_event(parsed.where(F.col("reason").isNull()), fields)


def usage_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid record, typed; redeliveries of one event kept."""
    return parsed_records(spark, data_dir).where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "event_id", "customer_id", "event_ts", "kind",
        "units", "charge", "cell", "roaming", "schema")


def usage_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct invalid record with the first rule it breaks."""
    return parsed_records(spark, data_dir).where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "raw", F.col("timestamp").alias("broker_ts"))


def usage_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events carried by two or more distinct valid records."""
    valid = parsed_records(spark, data_dir).where(F.col("reason").isNull())
    per_event = valid.groupBy("event_id").agg(
        F.count("*").alias("copies"), F.min("timestamp").alias("first_broker_ts"),
        F.max("timestamp").alias("last_broker_ts"))
    return per_event.where(F.col("copies") >= 2)


def daily_rollup(events: DataFrame) -> DataFrame:
    """Totals per customer, UTC day and kind."""
    return events.groupBy("customer_id", utc_day("event_ts").alias("day"), "kind").agg(
        F.count("*").alias("events"), F.sum("units").alias("units"),
        F.coalesce(F.sum("charge"), F.lit(0.0)).alias("charge"),
        F.count_if(F.col("roaming")).alias("roaming_events"))


def usage_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_rollup(clean_events(spark, data_dir))


def _delay_seconds(events: DataFrame) -> F.Column:
    return F.floor((micros("broker_ts") - micros("event_ts")) / MICROS_PER_SECOND).cast("bigint")


def usage_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events that reached the feed more than two hours after they happened."""
    events = clean_events(spark, data_dir)
    late = (micros("broker_ts") - micros("event_ts")) > ON_TIME_SECONDS * MICROS_PER_SECOND
    return events.where(late).select("event_id", "customer_id", "event_ts", "broker_ts",
                                     _delay_seconds(events).alias("delay_s"))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events and units per UTC hour window and kind."""
    return events.groupBy(utc_hour_start("event_ts").alias("window_start"), "kind").agg(
        F.count("*").alias("events"), F.sum("units").alias("units"))


def usage_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of on-time events (arrived within two hours)."""
    events = clean_events(spark, data_dir)
    on_time = (micros("broker_ts") - micros("event_ts")) <= ON_TIME_SECONDS * MICROS_PER_SECOND
    return hourly_counts(events.where(on_time))


def top_data_consumers(spark: SparkSession, data_dir: str, top: int = TOP_CONSUMERS) -> DataFrame:
    """Customers with the most data volume; ranks 1..top.  The per-customer
    totals are a partial aggregate and the top rows a distributed top-k."""
    per_customer = (clean_events(spark, data_dir).where(F.col("kind") == "data")
                    .groupBy("customer_id")
                    .agg(F.sum("units").alias("data_kb"), F.count("*").alias("events")))
    best = per_customer.orderBy(F.col("data_kb").desc(), F.col("customer_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("data_kb").desc(), F.col("customer_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "customer_id", "data_kb", "events")


def approx_usage_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of units per kind (rank error <= 1/accuracy)."""
    q = F.percentile_approx("units", [0.5, 0.9, 0.99], accuracy)
    return clean_events(spark, data_dir).groupBy("kind").agg(
        F.count("*").alias("events"), q.alias("q")).select(
        "kind", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cells per customer.

    Most customers use few cells, so one row per (customer, cell) is smaller
    than a sketch per customer, and its count has no error."""
    events = clean_events(spark, data_dir).where(F.col("cell").isNotNull())
    per_cell = events.groupBy("customer_id", "cell").agg(F.count("*").alias("n"))
    return per_cell.groupBy("customer_id").agg(F.sum("n").alias("events"), F.count("*").alias("cells"))


def usage_feature_rows(events: DataFrame, days: int = ROLLING_DAYS, marked: Column | None = None) -> DataFrame:
    """Rolling usage per customer and active day d over days [d - 29, d],
    stamped d + 1 day (a day's usage is known when it ends).  Events are first
    summed per (customer, day), so the window sees at most one row per day.
    With ``marked``, column ``marked_30d`` counts the events for which it holds."""
    marks = [] if marked is None else [F.count_if(marked).alias("marked")]
    daily = events.groupBy("customer_id", utc_day("event_ts").alias("day")).agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col("kind") == "data", F.col("units")).otherwise(0.0)).alias("data"),
        F.sum(F.when(F.col("kind") == "voice", F.col("units")).otherwise(0.0)).alias("voice"),
        F.count_if(F.col("kind") == "sms").alias("sms"),
        F.sum(F.coalesce(F.col("charge"), F.lit(0.0))).alias("charge"),
        F.count_if(F.col("roaming")).alias("roaming"), *marks)
    w = (Window.partitionBy("customer_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "customer_id", utc_day_start(F.date_add("day", 1)).alias("feature_ts"),
        F.sum("n").over(w).cast("bigint").alias("events_30d"),
        F.sum("data").over(w).cast("double").alias("data_kb_30d"),
        F.sum("voice").over(w).cast("double").alias("voice_s_30d"),
        F.sum("sms").over(w).cast("bigint").alias("sms_30d"),
        F.sum("charge").over(w).cast("double").alias("charge_30d"),
        F.sum("roaming").over(w).cast("bigint").alias("roaming_30d"),
        *[F.sum("marked").over(w).alias("marked_30d") for _ in marks])


def usage_features(events: DataFrame, name: str = "churn_features.usage_features") -> FeatureTable:
    """The usage feature table of the given clean events."""
    return FeatureTable(name=name, df=usage_feature_rows(events), primary_keys=("customer_id",), timestamp_key="feature_ts",
                        description="Rolling 30-day usage per customer, one row per active day")


def usage_feature_table(spark: SparkSession, data_dir: str) -> FeatureTable:
    # The schema is in the record headers, which are larger than the event itself.
    return usage_features(clean_events(spark, data_dir, [c for c in EVENT_FIELDS if c != "schema"]))


def publish_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnlab.operators.feature_store import read_feature_table, write_feature_table
    from churnlab.workspace import run_folder

    table = usage_feature_table(spark, data_dir)
    write_feature_table(table, run_folder(spark, "feature_tables") + "/usage_features")
    return read_feature_table(spark, table.name).df


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored usage records, repeats and invalid records included."""
    return read_table(spark, data_dir, "usage_feed").agg(F.count("*").alias("rows"))
