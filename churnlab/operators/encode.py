"""One-hot encoding of categorical features over a vocabulary learned on
training rows.

Categories sort by code point; a missing value seen at fit is its own
category, placed last; a value not seen at fit encodes as all zeros.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Token of the missing value: it sorts after every 'v'-prefixed value token.
NULL_TOKEN = "~"


def category_token(col: Column | str) -> Column:
    """Text used to index a category: 'v' + value, or ``NULL_TOKEN`` for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat(F.lit("v"), c.cast("string")), F.lit(NULL_TOKEN))


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, category (null for the missing value), position, train_rows.

    Every category seen is kept, however many there are."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias("category"))
        for i, c in enumerate(columns)])).alias("x")).select("x.*")
    counts = long.groupBy("ordinal", "column_name", "category").agg(F.count("*").alias("train_rows"))
    order = Window.partitionBy("column_name").orderBy(F.col("category").isNull(), "category")
    return counts.select("ordinal", "column_name", "category",
                         (F.row_number().over(order) - 1).cast("int").alias("position"), "train_rows")


def collect_vocabulary(vocab: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Fitted vocabulary on the driver: sorted categories per column (None last)."""
    out: dict[str, list] = {c: [] for c in columns}
    for r in vocab.orderBy("ordinal", "position").collect():
        out[r["column_name"]].append(r["category"])
    return out


def one_hot(column: str, categories: Sequence) -> Column:
    """Array of 0/1 over ``categories``; null matches the None category only."""
    if not categories:
        return F.array().cast("array<double>")
    known = F.array(*[F.lit(v) for v in categories]).cast("array<string>")
    return F.transform(known, lambda v: F.col(column).cast("string").eqNullSafe(v).cast("double"))


def one_hot_long(df: DataFrame, id_cols: Sequence[str], vocab: Mapping[str, list]) -> DataFrame:
    """One row per input row and categorical column: id columns, column_name, onehot."""
    return df.select(*id_cols, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), one_hot(c, cats).alias("onehot"))
        for c, cats in vocab.items()])).alias("o")).select(*id_cols, "o.*")
