"""How the churn model would have done in the past: trained on what was known, tested on what came next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.time import MICROS_PER_DAY, ts_literal, utc
from churnlab.operators import metrics as M
from churnlab.operators.forest import DEFAULT_FOREST
from churnlab.operators.model import fit_churn_model
from churnlab.plans import features as FT
from churnlab.plans.labels import HORIZON_DAYS, derive_churn_labels
from churnlab.plans.subscriptions import distinct_changes
from churnlab.sources.tables import read_table
from churnlab.workspace import materialize, run_folder

BACKTEST_SNAPSHOTS = (utc(2025, 7, 1), utc(2025, 10, 1), utc(2026, 1, 1), utc(2026, 4, 1))
SCORE_SCHEMA = "as_of_ts TIMESTAMP, churned INT, p_churn DOUBLE"


def backtest(rows: DataFrame, snapshots=BACKTEST_SNAPSHOTS, horizon_days: int = HORIZON_DAYS, numeric=FT.NUMERIC_FEATURES,
             categorical=FT.CATEGORICAL_FEATURES, forest=DEFAULT_FOREST) -> DataFrame:
    """For each snapshot, train on the snapshots whose outcomes were known by then, and score all its rows.

    A snapshot without rows to train on or to score is left out."""
    spark = rows.sparkSession
    counts = {r["t"]: (r["n"], r["positives"]) for r in rows.groupBy(F.unix_micros("as_of_ts").alias("t")).agg(
        F.count("*").alias("n"), F.count_if(F.col(FT.LABEL_COL) == 1).alias("positives")).collect()}
    micros = {s: int(s.timestamp()) * 1_000_000 for s in snapshots}
    trained, scores = [], run_folder(spark, "backtest_scores")
    spark.createDataFrame([], SCORE_SCHEMA).write.parquet(f"{scores}/run=0")
    for s in snapshots:
        known = [e for e in snapshots if micros[e] + horizon_days * MICROS_PER_DAY <= micros[s] and micros[e] in counts]
        if not known or micros[s] not in counts:
            continue
        train = rows.where(F.col("as_of_ts").isin([ts_literal(e) for e in known]))
        model = fit_churn_model(train, FT.KEY_COLS, FT.LABEL_COL, numeric, categorical, forest)
        scored = model.transform(rows.where(F.col("as_of_ts") == ts_literal(s)))
        trained.append((micros[s], *[sum(counts[micros[e]][i] for e in known) for i in (0, 1)]))
        scored.select("as_of_ts", FT.LABEL_COL, model.chance(1).alias("p_churn")).write.parquet(f"{scores}/run={len(trained)}")
    scored = spark.read.schema(SCORE_SCHEMA).parquet(scores)
    auc = M.roc_auc(scored, FT.LABEL_COL, "p_churn", ["as_of_ts"], one_class="null")
    loss = M.log_loss(scored, FT.LABEL_COL, "p_churn", ["as_of_ts"])
    runs = spark.createDataFrame(trained, "t BIGINT, train_rows BIGINT, train_positives BIGINT")
    return runs.withColumn("as_of_ts", F.timestamp_micros("t")).join(auc, "as_of_ts").join(loss, "as_of_ts").select(
        "as_of_ts", "train_rows", "train_positives", F.col("rows").alias("test_rows"),
        F.col("positives").alias("test_positives"), "auc", "log_loss")


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels derived from the change log at every snapshot, with the features known at that time."""
    labels = derive_churn_labels(distinct_changes(read_table(spark, data_dir, "plan_history")), BACKTEST_SNAPSHOTS)
    rows = FT.build_training_set(labels, FT.feature_tables(spark, data_dir))
    return backtest(materialize(rows, "backtest_rows"))
