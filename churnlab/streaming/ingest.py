"""Streaming ingest of the usage topic.

Every micro-batch is handled by ``foreachBatch`` and written to folders named
after its batch id, so a batch replayed after a failure overwrites exactly
what its first attempt wrote: nothing is lost and nothing counts twice.

* invalid records -> ``quarantine/batch_id=N`` with the first broken rule
* valid records -> each event's first delivery in the batch -> ``events/batch_id=N``
* optionally, what events that are new, or earlier than stored, add to the daily
  totals, less what the deliveries they replace had added -> ``rollup/batch_id=N``

Readers take each event's first delivery and sum the changes to the totals, so
the result is the same however the topic was cut into batches.  Without the totals,
a batch never looks at earlier ones, so its work doesn't grow with the table.

Many batches leave many small files.  :func:`compact_events` merges them into
``compacted/upto=N``, one row per event; readers then take that and the batches after
N.  They only see merged folders that are complete, so a merge that was cut off counts
for nothing and can be run again.  Merged batches stay where they are until the
table's owner removes them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlab.functions.usage import DELIVERY, distinct_records, earliest_per_event, first_delivery, parse_records
from churnlab.plans.usage import daily_rollup

ROLLUP_KEY = ["customer_id", "day", "kind"]
ROWS_PER_FILE = 5_000_000
TOTALS = ["events", "units", "charge", "roaming_events"]
EVENT_SCHEMA = ("event_id BIGINT, timestamp TIMESTAMP, partition INT, offset BIGINT, topic STRING, customer_id BIGINT, "
                "event_ts TIMESTAMP, kind STRING, units DOUBLE, charge DOUBLE, cell STRING, roaming BOOLEAN, "
                "schema STRING, batch_id BIGINT")
ROLLUP_SCHEMA = ("customer_id BIGINT, day DATE, kind STRING, events BIGINT, units DOUBLE, charge DOUBLE, "
                 "roaming_events BIGINT, batch_id BIGINT")
QUARANTINE_SCHEMA = ("topic STRING, partition INT, offset BIGINT, reason STRING, raw STRING, broker_ts TIMESTAMP, "
                     "batch_id BIGINT")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches below ``path``; no rows before the first one."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingest: checkpoint, clean events, quarantine, rollup."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def rollup(self) -> str:
        return f"{self.root}/rollup"



class UsageIngest:
    """The per-batch work of the ingest (and, optionally, the rollup upsert)."""

    def __init__(self, paths: IngestPaths, with_rollup: bool = False):
        self.paths = paths
        self.with_rollup = with_rollup

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{self.paths.root}/_staged/batch_id={batch_id}"
        parse_records(batch).write.mode("overwrite").parquet(staged)
        parsed = spark.read.parquet(staged)
        (distinct_records(parsed.where(F.col("reason").isNotNull()))
         .select("topic", "partition", "offset", "reason", "raw", F.col("timestamp").alias("broker_ts"))
         .write.mode("overwrite").parquet(f"{self.paths.quarantine}/batch_id={batch_id}"))
        found = first_delivery(parsed.where(F.col("reason").isNull()))
        if not self.with_rollup:
            found.write.mode("overwrite").parquet(f"{self.paths.events}/batch_id={batch_id}")
            return
        earlier = _stored_events(spark, self.paths, batch_id)
        stored = first_delivery(earlier.join(found.select("event_id"), "event_id", "left_semi"))
        stored = stored.select("event_id", F.struct(*stored.columns).alias("stored"))
        order = lambda prefix: F.struct(*[F.col(prefix + c) for c in DELIVERY])
        changed = found.join(stored, "event_id", "left").where(
            F.col("stored").isNull() | (order("") < order("stored.")))
        pairs = f"{self.paths.root}/_changed/batch_id={batch_id}"
        changed.write.mode("overwrite").parquet(pairs)
        changed = spark.read.parquet(pairs)
        new = changed.drop("stored")
        new.write.mode("overwrite").parquet(f"{self.paths.events}/batch_id={batch_id}")
        replaced = changed.where(F.col("stored").isNotNull()).select("stored.*")
        less = daily_rollup(replaced).select(*ROLLUP_KEY, *[(-F.col(c)).alias(c) for c in TOTALS])
        _add_up(daily_rollup(new).unionByName(less)).write.mode("overwrite").parquet(
            f"{self.paths.rollup}/batch_id={batch_id}")


def _merged_upto(spark: SparkSession, paths: IngestPaths, before: int | None = None) -> int:
    """The last batch in the newest complete merge (of batches below ``before``), -1 without one."""
    if not _exists(spark, paths.compacted):
        return -1
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(paths.compacted)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    done = [int(n.removeprefix("upto=")) for n in names if _exists(spark, f"{paths.compacted}/{n}/_SUCCESS")]
    return max([n for n in done if before is None or n < before], default=-1)


def _stored_events(spark: SparkSession, paths: IngestPaths, before: int | None = None) -> DataFrame:
    """Every stored delivery (of batches below ``before``): the newest merge and the batches after it."""
    upto = _merged_upto(spark, paths, before)
    later = stored_rows(spark, paths.events, EVENT_SCHEMA).where(F.col("batch_id") > upto)
    if before is not None:
        later = later.where(F.col("batch_id") < before)
    later = later.drop("batch_id")
    return later if upto < 0 else later.unionByName(spark.read.parquet(f"{paths.compacted}/upto={upto}"))


def compact_events(spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Merge all stored batches into few files and return the last batch merged.

    Run it between two runs of the stream.  Running it again changes nothing."""
    paths = IngestPaths(root)
    last = stored_rows(spark, paths.events, EVENT_SCHEMA).agg(F.max("batch_id")).first()[0]
    upto = _merged_upto(spark, paths)
    if last is None or last <= upto:
        return upto
    events = _stored_events(spark, paths)
    files = max(1, math.ceil(events.count() / rows_per_file))
    first_delivery(events).repartition(files, "event_id").write.mode("overwrite").parquet(f"{paths.compacted}/upto={last}")
    return last


def _add_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*ROLLUP_KEY).agg(*[F.sum(c).alias(c) for c in TOTALS])


def start_ingest(records: DataFrame, root: str, with_rollup: bool = False,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a stream of topic records into ``root``."""
    paths = IngestPaths(root)
    writer = (records.writeStream.foreachBatch(UsageIngest(paths, with_rollup))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event, from its first delivery in any batch."""
    return earliest_per_event(_stored_events(spark, IngestPaths(root)))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return distinct_records(stored_rows(spark, IngestPaths(root).quarantine, QUARANTINE_SCHEMA).drop("batch_id"))


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Current daily totals; days whose events all moved elsewhere are gone."""
    return _add_up(stored_rows(spark, IngestPaths(root).rollup, ROLLUP_SCHEMA)).where(F.col("events") > 0)
