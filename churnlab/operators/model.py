"""The churn model: median imputation, one-hot encoding and a random forest,
fitted together on training rows and stored as one MLlib ``PipelineModel``.

Fitted state is small and lives in built-in stages: medians as literals in a
``SQLTransformer``, vocabularies in a ``StringIndexerModel``, then
``OneHotEncoderModel``, ``VectorAssembler`` and the forest.  A saved model is
one folder holding the pipeline, a JSON description (resolved input schema,
feature roles, fitted values, lookup specs) and five example input rows; it
reloads from that folder alone and scores identically.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.encode import NULL_TOKEN, collect_vocabulary, vocabulary
from churnlab.operators.forest import DEFAULT_FOREST, class_weights, make_forest
from churnlab.operators.impute import collect_medians, exact_medians, fill_sql
from churnlab.operators.prep import categorical_columns, check_feature_types, numeric_columns
from churnlab.operators.split import class_counts

EXAMPLE_ROWS = 5


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _token_sql(column: str) -> str:
    return f"coalesce(concat('v', CAST({_q(column)} AS STRING)), '{NULL_TOKEN}')"


def _natural_sorted(values):
    return sorted(values, key=lambda v: (isinstance(v, str), v))


class ChurnModel:
    """A fitted pipeline plus the description needed to use and audit it."""

    def __init__(self, pipeline: PipelineModel, meta: dict):
        self.pipeline = pipeline
        self.meta = meta

    @property
    def labels(self) -> list:
        return self.meta["labels"]

    @property
    def forest(self):
        return self.pipeline.stages[-1]

    def feature_slots(self) -> list[tuple[str, str | None, float | None]]:
        """(column_name, category, fill_value) of each slot of the feature vector."""
        slots = [(c, None, self.meta["medians"][c]) for c in self.meta["numeric_kept"]]
        for c in self.meta["categorical"]:
            slots += [(c, v, None) for v in self.meta["vocabulary"][c]]
        return slots

    def check_input(self, df: DataFrame) -> None:
        """Fail, naming the columns, when ``df`` lacks a feature column of the
        saved input schema or holds it with another type."""
        saved = {f["name"]: f["type"] for f in self.meta["input_schema"]["fields"]}
        have = {f.name: f.dataType.jsonValue() for f in df.schema.fields}
        features = [*self.meta["numeric"], *self.meta["categorical"]]
        missing = [c for c in features if c not in have]
        if missing:
            raise ValueError(f"input lacks model feature columns {missing}")
        changed = [c for c in features if have[c] != saved[c]]
        if changed:
            raise TypeError(f"input columns {changed} differ in type from the model's input schema")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (array in label order) and ``prediction_label``
        in the original label values, after checking the input schema."""
        self.check_input(df)
        out = self.pipeline.transform(df)
        labels = F.array(*[F.lit(v) for v in self.labels])
        probs = vector_to_array("probability")
        keep = [c for c in df.columns]
        return out.select(*keep, probs.alias("probability"),
                          F.element_at(labels, F.col("prediction").cast("int") + 1).alias("prediction_label"))

    def chance(self, label) -> F.Column:
        """The probability of one label in :meth:`transform`'s output; 0 for a label without training rows."""
        return F.element_at("probability", self.labels.index(label) + 1) if label in self.labels else F.lit(0.0)

    def save(self, path: str, examples: DataFrame) -> None:
        spark = examples.sparkSession
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark.createDataFrame([(json.dumps(self.meta),)], "value STRING").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")
        keys = self.meta["key_cols"]
        examples.orderBy(*keys).limit(EXAMPLE_ROWS).write.mode("overwrite").parquet(f"{path}/examples")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        return cls(PipelineModel.load(f"{path}/pipeline"), meta)

    @staticmethod
    def examples(spark: SparkSession, path: str) -> DataFrame:
        return spark.read.parquet(f"{path}/examples")


@dataclass
class PreparedRows:
    """Training rows turned into feature vectors, and the fitted steps that did it.

    Several forests can be grown on the same preparation."""

    stages: list
    meta: dict
    rows: DataFrame  # features, _label_idx and the key columns
    counts: dict

    def grow(self, forest: Mapping = DEFAULT_FOREST) -> ChurnModel:
        """``class_weight`` in ``forest`` is ``"balanced"`` or a weight per label; a
        ``min_samples_leaf`` below 1 is a share of the rows, rounded up."""
        labels = self.meta["labels"]
        weights = class_weights(forest.get("class_weight"), self.counts)
        params = {k: v for k, v in forest.items() if k != "class_weight"}
        leaf = params.get("min_samples_leaf", 1)
        if 0 < leaf < 1:
            params["min_samples_leaf"] = math.ceil(leaf * sum(self.counts.values()))
        weight = F.element_at(F.array(*[F.lit(weights[v]) for v in labels]), F.col("_label_idx").cast("int") + 1)
        rows = self.rows.withColumn("_weight", weight)
        if sum(self.counts.values()) == 1:  # trees need two rows; a copy changes none of them
            rows = rows.unionByName(rows)
        fitted = make_forest(params).setWeightCol("_weight").fit(rows)
        return ChurnModel(PipelineModel([*self.stages, fitted]), {**self.meta, "forest": dict(forest)})


def prepare_rows(train: DataFrame, key_cols: Sequence[str], label_col: str,
                 numeric: Sequence[str] | None = None, categorical: Sequence[str] | None = None,
                 fit_partitions: int | None = None, lookups: Sequence[Mapping] = ()) -> PreparedRows:
    """Fit medians and vocabularies on ``train`` only.

    Columns that aren't listed are chosen by type among all but the key and the label."""
    spark = train.sparkSession
    known = [*key_cols, label_col]
    numeric = [c for c, _ in numeric_columns(train, known)] if numeric is None else numeric
    categorical = [c for c, _ in categorical_columns(train, known)] if categorical is None else categorical
    check_feature_types(train, [*numeric, *categorical])
    medians = collect_medians(exact_medians(train, numeric)) if numeric else {}
    kept = [c for c in numeric if medians.get(c) is not None]
    vocab = collect_vocabulary(vocabulary(train, categorical), categorical) if categorical else {}
    counts = class_counts(train, label_col)
    labels = _natural_sorted(counts)

    select = ", ".join(["*"]
                       + [f"{fill_sql(c, medians[c])} AS {_q(c + '__imp')}" for c in kept]
                       + [f"{_token_sql(c)} AS {_q(c + '__tok')}" for c in categorical])
    stages = [SQLTransformer(statement=f"SELECT {select} FROM __THIS__")]
    for c in categorical:
        # One indexer per column: a multi-column indexer pads short vocabularies.
        tokens = [NULL_TOKEN if v is None else f"v{v}" for v in vocab[c]]
        stages.append(StringIndexerModel.from_labels(
            tokens, inputCol=c + "__tok", outputCol=c + "__idx", handleInvalid="keep"))
    prep = PipelineModel(stages)
    if categorical:
        encoder = OneHotEncoder(inputCols=[c + "__idx" for c in categorical],
                                outputCols=[c + "__oh" for c in categorical],
                                dropLast=True, handleInvalid="error").fit(prep.transform(train.limit(0)))
        stages.append(encoder)
    stages.append(VectorAssembler(inputCols=[c + "__imp" for c in kept] + [c + "__oh" for c in categorical],
                                  outputCol="features"))
    prep = PipelineModel(stages)

    n = fit_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    label_idx = (F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(label_col)) - 1)
    rows = (prep.transform(train)
            .withColumn("_label_idx", label_idx.cast("double"))
            .select(*key_cols, "features", "_label_idx")
            .repartition(n, *key_cols).sortWithinPartitions(*key_cols))
    meta = {
        "key_cols": list(key_cols), "label_col": label_col, "labels": labels,
        "numeric": list(numeric), "numeric_kept": kept, "categorical": list(categorical),
        "medians": medians, "vocabulary": vocab,
        "input_schema": json.loads(train.select(*key_cols, *numeric, *categorical).schema.json()),
        "lookups": [dict(x) for x in lookups],
    }
    return PreparedRows(stages, meta, rows, counts)


def fit_churn_model(train: DataFrame, key_cols: Sequence[str], label_col: str,
                    numeric: Sequence[str] | None = None, categorical: Sequence[str] | None = None,
                    forest: Mapping = DEFAULT_FOREST, fit_partitions: int | None = None,
                    lookups: Sequence[Mapping] = ()) -> ChurnModel:
    """Fit medians, vocabularies and the forest on ``train`` only; see :func:`prepare_rows` and :meth:`PreparedRows.grow`."""
    return prepare_rows(train, key_cols, label_col, numeric, categorical, fit_partitions, lookups).grow(forest)
