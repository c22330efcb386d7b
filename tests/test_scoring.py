"""Scoring from keys alone, on stored feature tables and a saved model."""

import pytest
from pyspark.sql import functions as F

from churnlab.operators.model import ChurnModel
from churnlab.plans import modeling, scoring
from churnlab.plans.features import KEY_COLS
from churnlab.plans.usage import clean_events
from churnlab.sources.tables import read_table
from churnlab.streaming import scoring as stream


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return modeling.train_lookup_model(spark, sf001)


def _scores(df):
    return {(r.customer_id, r.as_of_ts): (r.p_churn, r.prediction) for r in df.collect()}


def test_scores_equal_those_of_training_and_cover_every_pair(spark, sf001, trained):
    got = _scores(scoring.score_with_lookups(spark, sf001, trained.model_path))
    pairs = {tuple(r) for r in read_table(spark, sf001, "score_log").select(*KEY_COLS).distinct().collect()}
    assert set(got) == pairs
    known = {(r.customer_id, r.as_of_ts): r.p_pos for r in trained.scored.collect()}
    shared = set(known) & set(got)
    assert len(shared) > 100 and all(got[k][0] == known[k] for k in shared)
    assert all(0 <= p <= 1 and d == int(p > 0.5) for p, d in got.values())


def test_a_score_depends_on_its_own_pair_only(spark, sf001, trained):
    model = ChurnModel.load(spark, trained.model_path)
    pairs = read_table(spark, sf001, "score_log").select(*KEY_COLS).distinct()
    unknown = spark.createDataFrame([(-1,)], "customer_id long").withColumn("as_of_ts", F.lit("2026-01-01").cast("timestamp"))
    few = pairs.orderBy(*KEY_COLS).limit(5).unionByName(unknown)
    every, alone = _scores(scoring.score_keys(model, pairs)), _scores(scoring.score_keys(model, few, few_keys=True))
    assert len(alone) == 6 and all(every[k] == v for k, v in alone.items() if k[0] != -1)
    with pytest.raises(TypeError, match="does not match"):
        scoring.score_keys(model, few.withColumn("customer_id", F.col("customer_id").cast("string")))


def test_stream_scores_dont_depend_on_the_batches(spark, sf001, trained, tmp_path):
    feed = read_table(spark, sf001, "usage_feed")
    model = ChurnModel.load(spark, trained.model_path)
    parts = feed.randomSplit([1.0, 1.0], seed=5)
    scorer = stream.UsageScorer(str(tmp_path), model)
    for number, part in [(0, parts[1]), (1, parts[0]), (1, parts[0]), (2, parts[1])]:  # out of order, replayed, sent again
        scorer(part, number)
    pieces = sorted(map(tuple, stream.read_latest_scores(spark, str(tmp_path)).collect()))
    whole = sorted(map(tuple, stream.score_usage_stream(spark, sf001, trained.model_path).collect()))
    assert pieces == whole
    expected = clean_events(spark, sf001).groupBy("customer_id").agg(F.max("event_ts"), F.count("*"))
    assert [r[:3] for r in whole] == sorted(map(tuple, expected.collect()))
    direct = _scores(scoring.score_keys(model, spark.createDataFrame([r[:2] for r in whole], "customer_id long, as_of_ts timestamp")))
    assert all(direct[r[:2]] == r[3:] for r in whole)


def test_stream_scores_of_a_feed_stored_as_a_folder(spark, sf001, trained, tmp_path):
    read_table(spark, sf001, "usage_feed").limit(500).repartition(2).write.parquet(f"{tmp_path}/usage_feed.parquet")
    got = stream.score_usage_stream(spark, str(tmp_path), trained.model_path)
    expected = clean_events(spark, str(tmp_path)).groupBy("customer_id").agg(F.max("event_ts"), F.count("*"))
    assert sorted(tuple(r)[:3] for r in got.collect()) == sorted(map(tuple, expected.collect())) != []


def test_no_scores_from_a_topic_without_files(spark, trained, tmp_path):
    (tmp_path / "usage_feed.parquet").mkdir()
    assert stream.score_usage_stream(spark, str(tmp_path), trained.model_path).isEmpty()
