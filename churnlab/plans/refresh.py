"""Bring the stored usage feature table up to date with newly arrived events.

Only customers with new events are computed again, from their events of the days
that can matter.  A late event changes later feature rows too: every row whose 30 days
hold it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.time import ts_literal, utc, utc_day
from churnlab.operators.feature_store import merge_feature_rows, read_feature_table, write_feature_table
from churnlab.plans.usage import ROLLING_DAYS, clean_events, usage_feature_rows, usage_features
from churnlab.workspace import materialize, run_folder

# Events that reached the feed from here on are the batch of the refresh job.
REFRESH_CUT = utc(2026, 6, 1)


def changed_feature_rows(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The feature rows, with their new values, whose days hold an event that ``arrived`` adds to ``stored``.

    An event that is stored already counts as it is stored."""
    new = arrived.join(stored.select("event_id"), "event_id", "left_anti")
    first = new.groupBy("customer_id").agg(F.date_sub(F.min(utc_day("event_ts")), ROLLING_DAYS - 1).alias("_from"))
    known = stored.join(first, "customer_id").where(utc_day("event_ts") >= F.col("_from")).drop("_from")
    events = known.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    return usage_feature_rows(events, marked=F.col("_new")).where("marked_30d > 0").drop("marked_30d")


def refresh_feature_table(spark: SparkSession, name: str, stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge the changed rows into feature table ``name``; return them with ``change``, inserted or updated.

    Add ``arrived`` to the stored events afterwards: a run that is cut off before that can
    be repeated, and a batch that is stored already changes nothing."""
    table = read_feature_table(spark, name)
    keys = table.key_columns
    rows = materialize(changed_feature_rows(stored, arrived), "changed_features")
    held = table.df.select(*keys, F.lit("updated").alias("change"))
    changes = materialize(rows.join(held, keys, "left").select(
        *keys, F.coalesce("change", F.lit("inserted")).alias("change"), *table.feature_columns), "feature_changes")
    if not rows.isEmpty():
        merge_feature_rows(spark, name, rows, run_folder(spark, "feature_tables") + "/usage_features")
    return changes


def refresh_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the features of the events known at the cut, then refresh them with all later ones."""
    events = materialize(clean_events(spark, data_dir), "clean_events")
    early = F.col("broker_ts") < ts_literal(REFRESH_CUT)
    table = usage_features(events.where(early))
    write_feature_table(table, run_folder(spark, "feature_tables") + "/usage_features")
    return refresh_feature_table(spark, table.name, events.where(early), events.where(~early))
