"""Model jobs on the full training set: fit with lookups, inspect the fitted
model, predict, save and reload, multiclass reasons, scoring and retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.time import ts_literal, utc
from churnlab.operators import metrics as M
from churnlab.operators.feature_store import read_feature_table, write_feature_table
from churnlab.operators.forest import DEFAULT_FOREST, tree_summary
from churnlab.operators.importance import permutation_importance
from churnlab.operators.lookup import check_key_types, training_set as apply_lookups
from churnlab.operators.model import ChurnModel, fit_churn_model
from churnlab.operators.registry import ModelRegistry
from churnlab.operators.split import stratified_split
from churnlab.plans import features as FT
from churnlab.plans.profile import profile_feature_table
from churnlab.plans.subscriptions import plan_feature_table
from churnlab.plans.training import TrainConfig, TrainResult, labelled_profiles, run_training
from churnlab.sources.tables import read_table
from churnlab.workspace import materialize, run_folder

LOOKUP_CONFIG = TrainConfig(numeric=FT.NUMERIC_FEATURES, categorical=FT.CATEGORICAL_FEATURES)

# Snapshot scored by the batch scoring job.
SCORING_SNAPSHOT = utc(2026, 1, 1)
# Churn reasons, the classes of the reason model, in label order.
REASON_METRICS = ("train_count", "test_count", "test_accuracy_score", "test_log_loss", "test_roc_auc_score")


def publish_and_load_feature_tables(spark: SparkSession, data_dir: str, database: str):
    """Write every feature table, then read them back by name with their key metadata."""
    root = run_folder(spark, "feature_tables")
    loaded = {}
    for name, table in FT.feature_tables(spark, data_dir).items():
        full = f"{database}.{name}_features"
        write_feature_table(type(table)(name=full, df=table.df, primary_keys=table.primary_keys,
                                        timestamp_key=table.timestamp_key,
                                        description=table.description), f"{root}/{name}")
        loaded[name] = read_feature_table(spark, full)
    return loaded


def train_lookup_model(spark: SparkSession, data_dir: str) -> TrainResult:
    """Publish the feature tables, train on point-in-time lookups of them and save the model with its lookup specs."""
    tables = publish_and_load_feature_tables(spark, data_dir, "churn_features")
    labels = read_table(spark, data_dir, "churn_labels")
    for t in tables.values():
        check_key_types(labels, t, list(t.primary_keys))
    rows = FT.build_training_set(labels, tables)
    specs = [tables[n].spec(features) for n, features in FT.LOOKUP_FEATURES.items()]
    return run_training(rows, LOOKUP_CONFIG, run_folder(spark, "models"), specs)


def train_churn_model_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job whose rows come from point-in-time lookups of stored feature tables."""
    return train_lookup_model(spark, data_dir).metrics


def _fit(spark: SparkSession, data_dir: str, forest=DEFAULT_FOREST, tables=None):
    """The split training set and the model fitted on its training rows."""
    rows = FT.split_training_rows(spark, data_dir, tables)
    train = rows.where(F.col("split") == "train")
    model = fit_churn_model(train, FT.KEY_COLS, FT.LABEL_COL, FT.NUMERIC_FEATURES,
                            FT.CATEGORICAL_FEATURES, forest)
    return rows, model


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, nodes and leaves of each fitted tree."""
    _, model = _fit(spark, data_dir)
    return tree_summary(spark, model.forest)


def model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted feature map: one row per slot of the feature vector."""
    _, model = _fit(spark, data_dir)
    importance = model.forest.featureImportances.toArray().tolist()
    rows = [(i, c, cat, fill, float(importance[i]))
            for i, (c, cat, fill) in enumerate(model.feature_slots())]
    return spark.createDataFrame(
        rows, "slot INT, column_name STRING, category STRING, fill_value DOUBLE, importance DOUBLE")


def _test_scores(rows: DataFrame, model: ChurnModel) -> DataFrame:
    test = rows.where(F.col("split") == "test")
    return model.transform(test)


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _fit(spark, data_dir)
    scored = _test_scores(rows, model)
    return scored.select(*FT.KEY_COLS, FT.LABEL_COL, "probability",
                         F.element_at("probability", 2).alias("p_churn"))


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, model = _fit(spark, data_dir)
    scored = _test_scores(rows, model)
    return scored.select(*FT.KEY_COLS, FT.LABEL_COL,
                         F.col("prediction_label").cast("int").alias("prediction"))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test rows, save the model with lookup specs and example rows,
    reload it from its folder alone and score again."""
    tables = FT.feature_tables(spark, data_dir)
    rows, model = _fit(spark, data_dir, tables=tables)
    model.meta["lookups"] = [tables[n].spec(features) for n, features in FT.LOOKUP_FEATURES.items()]
    path = run_folder(spark, "models")
    model.save(path, rows.drop("split"))
    loaded = ChurnModel.load(spark, path)
    test = rows.where(F.col("split") == "test")
    before = model.transform(test).select(*FT.KEY_COLS, F.element_at("probability", 2).alias("p_saved"))
    after = loaded.transform(test).select(*FT.KEY_COLS, F.element_at("probability", 2).alias("p_loaded"))
    return before.join(after, list(FT.KEY_COLS))


def train_churn_reason_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass forest for the churn reason of churned customers."""
    rows = FT.training_rows(spark, data_dir, extra_label_cols=["churn_reason"])
    rows = rows.where((F.col("churned") == 1) & F.col("churn_reason").isNotNull()).drop("churned")
    cfg = TrainConfig(numeric=FT.NUMERIC_FEATURES, categorical=FT.CATEGORICAL_FEATURES,
                      key_cols=FT.KEY_COLS, label_col="churn_reason")
    metrics = run_training(rows, cfg, run_folder(spark, "models")).metrics
    return metrics.where(F.col("metric").isin(*REASON_METRICS))


# Columns that the downgrade model is configured with.
DOWNGRADE_FEATURES = {"profile": ("segment", "payment_method", "paperless_billing"),
                      "plan": ("contract_type", "internet_service", "monthly_charge", "addon_count")}


def train_downgrade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on complete rows of the configured columns, both classes weighing the same.

    Only the feature tables that hold these columns are built."""
    tables = {"profile": profile_feature_table(spark, data_dir), "plan": plan_feature_table(spark, data_dir)}
    labels = read_table(spark, data_dir, "churn_labels").select(*FT.KEY_COLS, "downgraded")
    rows = apply_lookups(labels, "as_of_ts", [(tables[name], columns) for name, columns in DOWNGRADE_FEATURES.items()])
    cfg = TrainConfig(columns=[c for columns in DOWNGRADE_FEATURES.values() for c in columns], drop_missing=True,
                      numeric=None, categorical=None, label_col="downgraded", rare_classes=True,
                      forest={**DEFAULT_FOREST, "class_weight": "balanced"})
    result = run_training(rows, cfg, run_folder(spark, "models"), [tables[name].spec(columns) for name, columns in DOWNGRADE_FEATURES.items()])
    predicted = result.scored.agg(F.count_if((F.col("split") == "test") & (F.col("prediction") == 1)).cast("double").alias("value"))
    return result.metrics.unionByName(predicted.select(F.lit("test_predicted_count").alias("metric"), "value"))


def stage_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the snapshots known so far, one after the other, and let each new model take over the scoring.

    Scores are written with the version that gave them."""
    registry = ModelRegistry(spark, run_folder(spark, "registry"))
    rows = materialize(labelled_profiles(spark, data_dir), "labelled_profiles")
    snapshots = [r[0] for r in rows.groupBy("as_of_ts").agg(F.unix_micros("as_of_ts").alias("t")).select("t").orderBy("t").collect()]
    at = lambda t: F.timestamp_micros(F.lit(t))
    trained, scores = [], run_folder(spark, "scores")
    for t in snapshots:
        known = rows.where(F.col("as_of_ts") <= at(t))
        cfg = TrainConfig(rare_classes=True)
        split = materialize(stratified_split(known, cfg.key_cols, cfg.label_col, cfg.test_size, cfg.seed, rare_classes=True), "split")
        train = split.where(F.col("split") == "train").drop("split")
        model = fit_churn_model(train, cfg.key_cols, cfg.label_col, cfg.numeric, cfg.categorical, cfg.forest)
        trained.append((registry.stage(model, known), t, train.count()))
        latest = rows.where(F.col("as_of_ts") == at(snapshots[-1])).drop(cfg.label_col)
        score_staged(registry, latest).write.parquet(f"{scores}/run={len(trained)}")
    report = spark.createDataFrame(trained, "version INT, t BIGINT, train_count BIGINT")
    if not trained:
        return report.select("version", at(0).alias("as_of_ts"), "train_count", F.lit("").alias("stage"), F.lit(0).cast("bigint").alias("scored_rows"))
    scored = spark.read.parquet(scores).groupBy(F.col("model_version").alias("version")).agg(F.count("*").alias("scored_rows"))
    return report.join(registry.stages(), "version").join(scored, "version", "left").select(
        "version", F.timestamp_micros("t").alias("as_of_ts"), "train_count", "stage", F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"))


def score_staged(registry: ModelRegistry, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with whatever version is staged, and name it in ``model_version``."""
    version = registry.staged()
    model = registry.load(version)
    return model.transform(rows).select(*FT.KEY_COLS, model.chance(1).alias("p_churn"), F.lit(version).alias("model_version"))


def score_subscribers(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Load the churn model saved at ``model_path`` and score every subscriber
    labelled at the scoring snapshot; scores are written to a table and read
    back.  Only without a path is a model trained first."""
    if model_path is None:
        model_path = run_training(labelled_profiles(spark, data_dir), TrainConfig(),
                                  run_folder(spark, "models")).model_path
    model = ChurnModel.load(spark, model_path)
    rows = labelled_profiles(spark, data_dir).where(
        F.col("as_of_ts") == ts_literal(SCORING_SNAPSHOT)).drop("churned")
    scored = model.transform(rows).select(
        "customer_id", "as_of_ts", F.element_at("probability", 2).alias("p_churn"))
    scored = scored.withColumn("prediction", (F.col("p_churn") > 0.5).cast("int"))
    out = run_folder(spark, "scores")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def retrain_on_new_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a staged model on the earlier snapshot and a candidate on the
    latest one, compare them on the latest snapshot's held-out rows, and
    promote the candidate only if its ROC AUC is at least the staged one's."""
    rows = materialize(FT.training_rows(spark, data_dir), "training_set")
    latest = rows.agg(F.max("as_of_ts")).first()[0]
    new = rows.where(F.col("as_of_ts") == F.lit(latest))
    old = rows.where(F.col("as_of_ts") < F.lit(latest))
    new_split = materialize(stratified_split(new, FT.KEY_COLS, FT.LABEL_COL, 0.25, 42), "split")
    holdout = new_split.where(F.col("split") == "test")
    staged = fit_churn_model(old, FT.KEY_COLS, FT.LABEL_COL, FT.NUMERIC_FEATURES,
                             FT.CATEGORICAL_FEATURES)
    candidate = fit_churn_model(new_split.where(F.col("split") == "train").drop("split"),
                                FT.KEY_COLS, FT.LABEL_COL, FT.NUMERIC_FEATURES,
                                FT.CATEGORICAL_FEATURES)
    registry = run_folder(spark, "registry")
    staged.save(f"{registry}/staged", old)
    candidate.save(f"{registry}/candidate", new)
    scored = None
    for name, model in (("staged", staged), ("candidate", candidate)):
        s = model.transform(holdout).select(
            F.lit(name).alias("model"), FT.LABEL_COL,
            F.element_at("probability", 2).alias("p"), F.col("prediction_label").alias("pred"))
        scored = s if scored is None else scored.unionByName(s)
    auc = M.roc_auc(scored, FT.LABEL_COL, "p", ["model"], one_class="null")
    ll = M.log_loss(scored, FT.LABEL_COL, "p", ["model"])
    acc = M.accuracy(scored, FT.LABEL_COL, "pred", ["model"])
    report = (auc.join(ll.select("model", "log_loss"), "model")
              .join(acc.select("model", "accuracy"), "model"))
    report = materialize(report, "retrain_report")
    by_model = {r["model"]: r["auc"] for r in report.collect()}
    promote = (by_model.get("candidate") or 0.0) >= (by_model.get("staged") or 0.0)
    winner = "candidate" if promote else "staged"
    spark.createDataFrame([(f"{registry}/{winner}", winner)], "path STRING, model STRING") \
        .write.mode("overwrite").parquet(f"{registry}/production")
    return report.select(
        "model", F.when(F.col("model") == "candidate", F.lit(latest)).otherwise(F.lit(None))
        .cast("timestamp").alias("trained_on_snapshot"),
        F.col("positives").alias("holdout_positives"), F.col("negatives").alias("holdout_negatives"),
        F.col("auc").alias("test_roc_auc_score"), F.col("log_loss").alias("test_log_loss"),
        F.col("accuracy").alias("test_accuracy_score"),
        (F.col("model") == F.lit(winner)).alias("promoted"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the lookup model loses on its test rows when a feature's values are shuffled."""
    result = train_lookup_model(spark, data_dir)
    test = result.split.where(F.col("split") == "test").drop("split")
    return permutation_importance(result.model, test, [c for c in test.columns if c not in (*FT.KEY_COLS, FT.LABEL_COL)])
