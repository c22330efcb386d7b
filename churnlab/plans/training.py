"""Training jobs for the churn model.

The flow of a run: load labelled rows -> optional point-in-time feature
lookups -> exact stratified split -> fit imputation, encoding and forest on
training rows -> score both sides -> standard metrics with ``training_`` and
``test_`` prefixes -> save the model with its schema, lookup specs and five
example rows.  The split table and the scored table are checkpointed to the
shared checkpoint folder, so later stages neither recompute the split nor
lose it with an executor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import metrics as M
from churnlab.operators.forest import DEFAULT_FOREST
from churnlab.operators.model import ChurnModel, fit_churn_model
from churnlab.operators.prep import drop_missing, select_columns
from churnlab.operators.split import stratified_split
from churnlab.sources.tables import read_table
from churnlab.sources.warehouse import load_query
from churnlab.workspace import materialize, run_folder

KEY_COLS = ("customer_id", "as_of_ts")
LABEL_COL = "churned"

# Labelled rows: every label row whose customer has a profile.
LABELLED_PROFILE_QUERY = (
    "SELECT l.customer_id, l.as_of_ts, s.segment, s.payment_method, s.paperless_billing, "
    "s.has_partner, s.dependents, s.birth_year, s.gender, s.region_code, l.churned "
    "FROM {labels} l JOIN {subscribers} s ON l.customer_id = s.customer_id")


@dataclass(frozen=True)
class TrainConfig:
    """What one training run reads and how it splits and fits.

    ``columns`` limits the features to some of the table's columns;
    ``drop_missing`` leaves out rows with a missing feature or label.  Features
    are chosen by type where ``numeric`` or ``categorical`` is ``None``.  With
    ``rare_classes`` a class may have a single row, or be the only one left."""

    columns: Sequence[str] | None = None
    drop_missing: bool = False
    numeric: Sequence[str] | None = ("paperless_billing", "dependents", "birth_year")
    categorical: Sequence[str] | None = ("segment", "payment_method", "has_partner", "gender", "region_code")
    key_cols: Sequence[str] = KEY_COLS
    label_col: str = LABEL_COL
    test_size: float = 0.25
    seed: int = 42
    forest: Mapping = field(default_factory=lambda: dict(DEFAULT_FOREST))
    fit_partitions: int | None = None
    rare_classes: bool = False


@dataclass
class TrainResult:
    model: ChurnModel
    split: DataFrame
    scored: DataFrame
    metrics: DataFrame
    model_path: str


def labelled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured profile columns and the label, straight from the warehouse tables."""
    return load_query(
        spark, LABELLED_PROFILE_QUERY,
        ["customer_id", "as_of_ts", "segment", "payment_method", "paperless_billing",
         "has_partner", "dependents", "birth_year", "gender", "region_code"],
        LABEL_COL,
        tables={"labels": read_table(spark, data_dir, "churn_labels"),
                "subscribers": read_table(spark, data_dir, "subscribers")})


def _prefix() -> F.Column:
    return F.when(F.col("split") == "train", F.lit("training_")).otherwise(F.lit("test_"))


def prepare_rows(rows: DataFrame, cfg: TrainConfig) -> DataFrame:
    """The rows and columns that ``cfg`` trains on."""
    if cfg.columns is not None:
        rows = select_columns(rows, [*cfg.key_cols, *cfg.columns, cfg.label_col])
    return drop_missing(rows, rows.columns) if cfg.drop_missing else rows


def _chosen(listed: Sequence[str] | None, cfg: TrainConfig) -> list[str] | None:
    return None if listed is None else [c for c in listed if cfg.columns is None or c in cfg.columns]


def run_training(rows: DataFrame, cfg: TrainConfig, model_path: str,
                 lookups: Sequence[Mapping] = ()) -> TrainResult:
    """Split, fit on training rows, score, evaluate and save."""
    rows = materialize(prepare_rows(rows, cfg), "training_rows")
    split = materialize(stratified_split(rows, cfg.key_cols, cfg.label_col, cfg.test_size, cfg.seed,
                                         rare_classes=cfg.rare_classes), "split")
    train = split.where(F.col("split") == "train").drop("split")
    model = fit_churn_model(train, cfg.key_cols, cfg.label_col, _chosen(cfg.numeric, cfg), _chosen(cfg.categorical, cfg),
                            cfg.forest, cfg.fit_partitions, lookups)
    # Labels 0 and 1 keep their meaning when training rows hold only one of them.
    classes = (0, 1) if set(model.labels) <= {0, 1} else tuple(model.labels)
    positive = classes[-1]
    scored = (model.transform(split)
              .select(*cfg.key_cols, cfg.label_col, "split", "probability",
                      model.chance(positive).alias("p_pos"),
                      F.col("prediction_label").alias("prediction")))
    scored = materialize(scored, "scores")
    model.save(model_path, rows)
    evaluated = scored.withColumn("prefix", _prefix())
    if len(classes) > 2:
        metric_rows = M.multiclass_metric_set(evaluated, cfg.label_col, "probability", "prediction", "prefix",
                                              classes=classes)
    else:
        metric_rows = M.binary_metric_set(evaluated, cfg.label_col, "p_pos", "prediction", "prefix",
                                          positive_value=positive, classes=classes,
                                          one_class="null" if cfg.rare_classes else "error")
    counts = split.agg(F.count_if(F.col("split") == "train").cast("double").alias("train_count"),
                       F.count_if(F.col("split") == "test").cast("double").alias("test_count"))
    count_rows = counts.select(F.explode(F.array(
        F.struct(F.lit("train_count").alias("metric"), F.col("train_count").alias("value")),
        F.struct(F.lit("test_count").alias("metric"), F.col("test_count").alias("value")))).alias("m")
    ).select("m.*")
    return TrainResult(model, split, scored, count_rows.unionByName(metric_rows), model_path)


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job on the profile columns; returns one row per metric."""
    cfg = TrainConfig()
    result = run_training(labelled_profiles(spark, data_dir), cfg, run_folder(spark, "models"))
    return result.metrics
