"""Score customers as their usage arrives.

Every micro-batch stores its clean events and scores its customers at their latest event
in it, into a folder named after the batch.  Readers keep each customer's score of the latest
time.  So a late event never moves a score back, a replayed batch rewrites its
own folder, the result is the same however the topic was cut, and a batch never reads
earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlab.operators.model import ChurnModel
from churnlab.plans.modeling import train_lookup_model
from churnlab.plans.scoring import score_keys
from churnlab.streaming.ingest import IngestPaths, UsageIngest, read_clean_events, stored_rows
from churnlab.streaming.jobs import feed_stream
from churnlab.workspace import run_folder

SCORE_SCHEMA = "customer_id BIGINT, as_of_ts TIMESTAMP, p_churn DOUBLE, prediction INT"


class UsageScorer:
    """The per-batch work: ingest, then score."""

    def __init__(self, root: str, model: ChurnModel):
        self.paths = IngestPaths(root)
        self.model = model

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        UsageIngest(self.paths)(batch, batch_id)
        events = batch.sparkSession.read.parquet(f"{self.paths.events}/batch_id={batch_id}")
        latest = events.groupBy("customer_id").agg(F.max("event_ts").alias("as_of_ts"))
        score_keys(self.model, latest, few_keys=True).write.mode("overwrite").parquet(
            f"{self.paths.root}/scores/batch_id={batch_id}")


def start_scoring(records: DataFrame, root: str, model: ChurnModel) -> StreamingQuery:
    """Start scoring a stream of topic records into ``root``; stops when the topic is drained."""
    return (records.writeStream.foreachBatch(UsageScorer(root, model))
            .option("checkpointLocation", IngestPaths(root).checkpoint).trigger(availableNow=True).start())


def read_latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer with a clean event: its latest score and its number of events."""
    events = read_clean_events(spark, root).groupBy("customer_id").agg(F.count("*").alias("events"))
    scores = stored_rows(spark, f"{root}/scores", SCORE_SCHEMA)
    latest = scores.groupBy("customer_id").agg(F.max(F.struct("as_of_ts", "p_churn", "prediction")).alias("s"))
    return events.join(latest, "customer_id").select("customer_id", "s.as_of_ts", "events", "s.p_churn", "s.prediction")


def score_usage_stream(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the customers of the whole usage topic with the model saved at ``model_path``.

    Only without a path is a model trained first."""
    model = ChurnModel.load(spark, model_path or train_lookup_model(spark, data_dir).model_path)
    root = run_folder(spark, "usage_scores")
    start_scoring(feed_stream(spark, data_dir), root, model).awaitTermination()
    return read_latest_scores(spark, root)
