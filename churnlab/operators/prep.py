"""Column selection, missing-row removal and column roles of a labelled table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType, T.BooleanType)
CATEGORICAL_TYPES = (T.StringType, T.DateType, T.CharType, T.VarcharType)
KEY_ONLY_TYPES = (T.TimestampType, T.TimestampNTZType)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only ``columns``, in that order; naming an absent column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*columns)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null (or NaN) in ``columns``; blank strings are values."""
    return select_columns(df, columns).na.drop("any", subset=list(columns))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_categorical(dtype: T.DataType) -> bool:
    return isinstance(dtype, CATEGORICAL_TYPES)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[tuple[str, int]]:
    """(name, 1-based position) of numeric columns, in table order."""
    return [(f.name, i + 1) for i, f in enumerate(df.schema.fields)
            if f.name not in exclude and is_numeric(f.dataType)]


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[tuple[str, int]]:
    """(name, 1-based position) of categorical (string or date) columns, in table order."""
    return [(f.name, i + 1) for i, f in enumerate(df.schema.fields)
            if f.name not in exclude and is_categorical(f.dataType)]


def check_feature_types(df: DataFrame, features: Sequence[str]) -> None:
    """Fail, naming the column, for a feature that is neither numeric nor categorical."""
    types = {f.name: f.dataType for f in df.schema.fields}
    bad = [c for c in features if not (is_numeric(types[c]) or is_categorical(types[c]))]
    if bad:
        raise TypeError(f"columns cannot be used as features (timestamps, binary or nested): {bad}")


def column_roles(spark: SparkSession, df: DataFrame, key_cols: Sequence[str],
                 label_col: str) -> DataFrame:
    """One row per column of ``df``: column_name, ordinal, role (key, label, feature)."""
    if label_col not in df.columns:
        raise ValueError(f"label column {label_col!r} is not in the table")
    rows = [(c, i + 1, "key" if c in key_cols else "label" if c == label_col else "feature")
            for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, "column_name STRING, ordinal INT, role STRING")


def column_list(spark: SparkSession, columns: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(columns), "column_name STRING, ordinal INT")


def as_double(df: DataFrame, column: str) -> F.Column:
    """A numeric feature as double (booleans as 0/1); NaN becomes null."""
    v = F.col(column).cast("double")
    return F.when(~F.isnan(v), v)
