"""One-hot positions over vocabularies of any size.

The vocabulary is a table: no category is held by the driver or written into a plan.
Rows find their positions by a join, and keep only those, not a vector as wide as the
vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.ranks import with_ranks
from churnlab.workspace import materialize

# A category with more than one row in FREQUENT is looked up in each task, all others
# in a shuffle: at most FREQUENT categories per column are sent to the tasks.
FREQUENT = 1000


def _values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, F.posexplode(F.array(*[F.struct(F.col(c).cast("string").alias("value")) for c in columns])).alias("column", "v")).select(
        *keep, "column", "v.value")


def build_dictionary(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, position, frequent)``: every category of the training rows.

    Positions count from 0 through the columns in order; within one, categories sort
    by code point, null last."""
    found = _values(train, columns).groupBy("column", "value").agg(F.count("*").alias("n"))
    # One order over all columns; the null category sorts after the others of its column.
    ranked = with_ranks(found, [], ["column", F.col("value").asc_nulls_last()])
    rows = train.count()
    return materialize(ranked.select("column", "value", (F.col("rank") - 1).cast("bigint").alias("position"),
                                     (F.col("n") * FREQUENT > rows).alias("frequent")), "dictionary")


def encode_positions(rows: DataFrame, id_cols: Sequence[str], columns: Sequence[str], dictionary: DataFrame) -> DataFrame:
    """``id_cols`` and ``positions``, ascending, of each row's categories; unknown ones have none."""
    tagged = materialize(rows.select(*id_cols, *columns).withColumn("_row", F.monotonically_increasing_id()), "encoded_rows")
    # A null category is looked up under a text that no value has.
    name = lambda c: F.coalesce(F.concat(F.lit("v"), c), F.lit("null"))
    values = _values(tagged, columns, ["_row"]).select("_row", "column", name(F.col("value")).alias("name"))
    known = dictionary.select("column", name(F.col("value")).alias("name"), "position", "frequent")
    common = F.broadcast(known.where("frequent").drop("frequent"))
    placed = values.join(common, ["column", "name"], "left")
    rare = placed.where("position is null").drop("position").join(known.where("not frequent").drop("frequent"), ["column", "name"])
    found = placed.where("position is not null").unionByName(rare).groupBy("_row").agg(F.array_sort(F.collect_list("position")).alias("positions"))
    return tagged.join(found, "_row", "left").select(*id_cols, F.coalesce("positions", F.array().cast("array<bigint>")).alias("positions"))
