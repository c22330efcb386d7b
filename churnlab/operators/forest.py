"""Random-forest classifier configured from the training job's parameter set.

Parameter names follow the job configuration (``n_estimators``, ``max_depth``
...) and map onto MLlib's ``RandomForestClassifier``.  An unknown name is an
error rather than silently ignored.  Trees are grown by MLlib on the
executors; only the fitted trees reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

# The job's default forest: 100 trees, depth 4, one row per leaf, square-root
# feature subsets, seed 42.
DEFAULT_FOREST = {
    "n_estimators": 100,
    "max_depth": 4,
    "min_samples_leaf": 1,
    "max_features": "auto",
    "random_state": 42,
}

# MLlib's deepest tree.
MAX_DEPTH_LIMIT = 30


def forest_params(params: Mapping) -> dict:
    """Translate job parameters into ``RandomForestClassifier`` keyword arguments."""
    out = {"impurity": "gini", "bootstrap": True}
    for name, value in params.items():
        if name == "n_estimators":
            out["numTrees"] = int(value)
        elif name == "max_depth":
            if value is not None and int(value) > MAX_DEPTH_LIMIT:
                raise ValueError(f"max_depth {value} is above {MAX_DEPTH_LIMIT}, the deepest tree that MLlib grows")
            out["maxDepth"] = MAX_DEPTH_LIMIT if value is None else int(value)
        elif name == "min_samples_leaf":
            if isinstance(value, float) and value < 1:
                out["minWeightFractionPerNode"] = value
            else:
                out["minInstancesPerNode"] = int(value)
        elif name == "max_features":
            if value in ("auto", "sqrt"):
                out["featureSubsetStrategy"] = "sqrt"
            elif value == "log2":
                out["featureSubsetStrategy"] = "log2"
            elif value is None:
                out["featureSubsetStrategy"] = "all"
            elif isinstance(value, float):
                out["featureSubsetStrategy"] = repr(value)
            else:
                out["featureSubsetStrategy"] = str(int(value))
        elif name == "random_state":
            out["seed"] = int(value)
        elif name == "criterion":
            out["impurity"] = {"gini": "gini", "entropy": "entropy"}[value]
        elif name == "bootstrap":
            out["bootstrap"] = bool(value)
        elif name == "max_samples":
            out["subsamplingRate"] = float(value)
        elif name == "max_bins":
            out["maxBins"] = int(value)
        else:
            raise ValueError(f"unknown forest parameter {name!r}")
    return out


def class_weights(wanted: str | Mapping | None, counts: Mapping) -> dict[object, float]:
    """Weight of a row by its label: all 1, as given, or ``"balanced"``, which
    gives every class the same total weight."""
    if wanted is None:
        return dict.fromkeys(counts, 1.0)
    if wanted == "balanced":
        return {label: sum(counts.values()) / (len(counts) * n) for label, n in counts.items()}
    unknown = set(wanted) - set(counts)
    if unknown:
        raise ValueError(f"class_weight names labels that don't occur: {sorted(unknown, key=str)}")
    return {label: float(wanted.get(label, 1.0)) for label in counts}


def make_forest(params: Mapping, features_col: str = "features",
                label_col: str = "_label_idx") -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=features_col, labelCol=label_col,
                                  **forest_params(params))


def tree_summary(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per fitted tree: tree_index, depth, nodes, leaves."""
    rows = []
    for i, tree in enumerate(model.trees):
        nodes = int(tree.numNodes)
        rows.append((i, int(tree.depth), nodes, (nodes + 1) // 2))
    return spark.createDataFrame(rows, "tree_index INT, depth INT, nodes INT, leaves INT")
