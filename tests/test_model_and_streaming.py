"""Model properties (learning, probabilities, save/load) and streaming
restarts, on the sf0.01 tables."""

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnlab.operators.model import ChurnModel
from churnlab.plans import features as FT
from churnlab.plans.training import TrainConfig, run_training
from churnlab.plans.usage import clean_events, daily_rollup
from churnlab.sources.broker import BrokerSettings, Secret, read_topic_files
from churnlab.streaming.ingest import read_clean_events, read_quarantine, read_rollup, start_ingest
from churnlab.workspace import run_folder


@pytest.fixture(scope="module")
def trained(spark, sf001):
    """A forest fitted on a planted label: churn when the plan is month-to-month
    or expensive, flipped for one customer in twenty."""
    rows = FT.training_rows(spark, sf001)
    planted = F.coalesce((F.col("contract_type") == "month-to-month")
                         | (F.col("monthly_charge") > 70), F.lit(False))
    flip = (F.col("customer_id") % 20) == 0
    rows = rows.withColumn("churned", F.when(flip, ~planted).otherwise(planted).cast("int"))
    cfg = TrainConfig(numeric=FT.NUMERIC_FEATURES, categorical=FT.CATEGORICAL_FEATURES)
    return run_training(rows, cfg, run_folder(spark, "models"))


def test_planted_label_is_learned(trained):
    metrics = {r.metric: r.value for r in trained.metrics.collect()}
    assert metrics["test_roc_auc_score"] > 0.85
    assert metrics["test_score"] == metrics["test_accuracy_score"]
    assert metrics["train_count"] + metrics["test_count"] == trained.split.count()
    for name, value in metrics.items():
        if name.endswith("log_loss"):
            assert value >= 0
        elif not name.endswith("_count"):
            assert 0 <= value <= 1


def test_probabilities_sum_to_one_and_reload_scores_identically(spark, trained):
    scored = trained.model.transform(trained.split)
    sums = scored.select(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    loaded = ChurnModel.load(spark, trained.model_path)
    a = {(r.customer_id, r.as_of_ts): r.probability for r in scored.collect()}
    b = {(r.customer_id, r.as_of_ts): r.probability
         for r in loaded.transform(trained.split).collect()}
    assert a == b
    assert ChurnModel.examples(spark, trained.model_path).count() == 5
    assert loaded.meta["input_schema"]["fields"][0]["name"] == "customer_id"


def test_unseen_category_scores_without_error(spark, trained):
    row = trained.split.limit(1).withColumn("gender", F.lit("never-seen"))
    assert trained.model.transform(row).count() == 1


def test_refit_on_same_rows_and_layout_gives_same_trees(spark, trained):
    from churnlab.operators.model import fit_churn_model

    train = trained.split.where("split = 'train'")
    cfg = TrainConfig(numeric=FT.NUMERIC_FEATURES, categorical=FT.CATEGORICAL_FEATURES)
    again = fit_churn_model(train, cfg.key_cols, cfg.label_col, cfg.numeric, cfg.categorical, cfg.forest)
    def body(model):  # the first line names the model's uid, which differs per fit
        return model.forest.toDebugString.split("\n", 1)[1]

    assert body(again) == body(trained.model)


def test_broker_options_and_secret_redaction():
    # Made-up connection settings and passwords, for this test only.
    s = BrokerSettings(bootstrap_servers="broker-1:9093", subscribe="usage-events",
                       ssl_truststore_location="/etc/ts.jks", ssl_keystore_location="/etc/ks.jks",
                       keystore_password=Secret("ks-pass"), truststore_password=Secret("ts-pass"),
                       key_password=Secret("key-pass"))
    opts = s.options()
    assert opts["kafka.bootstrap.servers"] == "broker-1:9093"
    assert opts["kafka.ssl.keystore.password"] == "ks-pass"
    assert opts["failOnDataLoss"] == "false" and opts["includeHeaders"] == "true"
    assert opts["startingOffsets"] == "latest" and opts["subscribe"] == "usage-events"
    text = repr(s) + str(s)
    assert "ks-pass" not in text and "ts-pass" not in text and "key-pass" not in text


def _split_feed(src: str, folder: str, parts: int) -> list[str]:
    """Copy the feed into ``parts`` files in broker-time order (a stand-in
    for a topic that delivers records over time)."""
    table = pq.read_table(src).sort_by("timestamp")
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_ingest_survives_restart_and_replay(spark, sf001, tmp_path):
    staging = tmp_path / "staging"
    source = tmp_path / "topic"
    staging.mkdir()
    source.mkdir()
    parts = _split_feed(f"{sf001}/usage_feed.parquet", str(staging), 4)
    root = run_folder(spark, "ingest_test")
    # First run sees two files, then stops.
    for p in parts[:2]:
        shutil.copy(p, source)
    start_ingest(read_topic_files(spark, str(source), max_files_per_trigger=1), root,
                 with_rollup=True).awaitTermination()
    # Forget the last commit, as if the job died after writing its output.
    commit_dir = os.path.join(root, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commit_dir) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commit_dir, name)):
            os.remove(os.path.join(commit_dir, name))
    for p in parts[2:]:
        shutil.copy(p, source)
    start_ingest(read_topic_files(spark, str(source), max_files_per_trigger=1), root,
                 with_rollup=True).awaitTermination()
    got = read_clean_events(spark, root)
    want = clean_events(spark, sf001)
    assert got.count() == want.count() == got.select("event_id").distinct().count()
    assert got.select(want.columns).exceptAll(want).count() == 0
    rollup = read_rollup(spark, root)
    _same_totals(rollup, want)
    assert read_quarantine(spark, root).count() > 0


def _same_totals(rollup, events):
    got = {(r.customer_id, r.day, r.kind): r for r in rollup.collect()}
    want = {(r.customer_id, r.day, r.kind): r for r in daily_rollup(events).collect()}
    assert got.keys() == want.keys()
    for key, r in want.items():
        assert (got[key].events, got[key].roaming_events) == (r.events, r.roaming_events)
        assert (got[key].units, got[key].charge) == pytest.approx((r.units, r.charge), abs=1e-6)


def test_ingest_gives_the_same_tables_for_files_in_any_order(spark, sf0001, tmp_path):
    """The feed in shuffled files, then one file that only repeats records."""
    feed = pq.read_table(f"{sf0001}/usage_feed.parquet")
    order = np.random.default_rng(3).permutation(len(feed))
    for i, rows in enumerate([*np.array_split(order, 4), order[:50]]):
        pq.write_table(feed.take(rows), tmp_path / f"part-{i}.parquet")
        os.utime(tmp_path / f"part-{i}.parquet", (1e9 + i, 1e9 + i))
    root = run_folder(spark, "ingest_test")
    start_ingest(read_topic_files(spark, str(tmp_path), max_files_per_trigger=1), root, with_rollup=True).awaitTermination()
    got, want = read_clean_events(spark, root), clean_events(spark, sf0001)
    assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()
    _same_totals(read_rollup(spark, root), want)


def test_ingest_of_a_feed_without_valid_events_is_empty(spark, sf0001, tmp_path):
    feed = pq.read_table(f"{sf0001}/usage_feed.parquet").slice(0, 3)
    # made-up broken payloads
    feed = feed.set_column(feed.schema.get_field_index("value"), "value", [[b"{", None, b"[]"]])
    pq.write_table(feed, tmp_path / "part-0.parquet")
    root = run_folder(spark, "ingest_test")
    start_ingest(read_topic_files(spark, str(tmp_path)), root, with_rollup=True).awaitTermination()
    assert read_clean_events(spark, root).count() == read_rollup(spark, root).count() == 0
    assert read_quarantine(spark, root).count() == 3


def test_watermark_counts_never_exceed_full_counts(spark, sf001, tmp_path):
    from churnlab.plans.usage import clean_events, hourly_counts
    from churnlab.streaming.windows import start_watermark_counts

    source = tmp_path / "topic"
    source.mkdir()
    _split_feed(f"{sf001}/usage_feed.parquet", str(source), 6)
    root = run_folder(spark, "watermark_test")
    start_watermark_counts(read_topic_files(spark, str(source), max_files_per_trigger=1),
                           f"{root}/counts", f"{root}/_checkpoint").awaitTermination()
    emitted = {(r.window_start, r.kind): r.events for r in spark.read.parquet(f"{root}/counts").collect()}
    full = {(r.window_start, r.kind): r.events for r in hourly_counts(clean_events(spark, sf001)).collect()}
    assert emitted
    assert all(n <= full[k] for k, n in emitted.items())
    latest = max(r.event_ts for r in clean_events(spark, sf001).select("event_ts").collect())
    assert all(k[0] <= latest for k in emitted)


def test_batch_scores_are_deterministic_and_thresholded(spark, sf001):
    from churnlab.plans.modeling import score_subscribers

    scores = score_subscribers(spark, sf001)
    rows = scores.collect()
    assert rows and all(0 <= r.p_churn <= 1 for r in rows)
    assert all(r.prediction == (1 if r.p_churn > 0.5 else 0) for r in rows)
    again = {(r.customer_id, r.as_of_ts): r.p_churn for r in score_subscribers(spark, sf001).collect()}
    assert again == {(r.customer_id, r.as_of_ts): r.p_churn for r in rows}


def test_scoring_checks_the_saved_input_schema(spark, trained):
    with pytest.raises(ValueError):
        trained.model.transform(trained.split.drop("gender"))
    with pytest.raises(TypeError):
        trained.model.transform(trained.split.withColumn("dependents", F.col("dependents").cast("string")))
