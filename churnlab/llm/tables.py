"""The corpus tables, and row numbers that stay the same between reads."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.workspace import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TEXTS_AT_ONCE = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def few_at_a_time(column: pa.Array) -> Iterator[list]:
    """The values in short lists, so that a task never holds all texts of a batch a second time."""
    for start in range(0, len(column), TEXTS_AT_ONCE):
        yield column.slice(start, TEXTS_AT_ONCE).to_pylist()


def numbered(df: DataFrame, purpose: str, column: str = "_row") -> DataFrame:
    """``df`` written once with a unique number per row in ``column``.

    Keys of raw tables can be null or repeated.  Numbers given while writing
    are stored with the rows, so every later read agrees on them, also after
    an executor was lost."""
    return materialize(df.withColumn(column, F.monotonically_increasing_id()), purpose)


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``doc``, so that its columns can't clash with a stage's own."""
    return docs.select(F.struct("*").alias("doc"))


def taken_rows(rows: DataFrame, taken: DataFrame, most: int = 1) -> DataFrame:
    """Each of ``rows(_row, ...)`` as often as ``taken(_row, repeats)`` says, up to ``most`` times; not at all without an entry.

    The numbers of neighbouring rows share one integer, a few bits each.  That makes
    ``taken`` so small that up to many million rows it is sent to the rows, and their
    texts aren't shuffled."""
    bits = 1 << (most.bit_length() - 1).bit_length()  # 1, 2, 4, ... so that they fill an integer
    each = 64 // bits
    group = F.shiftright("_row", each.bit_length() - 1)
    place = f"cast(_row & {each - 1} as int) * {bits}"
    packs = taken.groupBy(group.alias("_group")).agg(F.bit_or(F.expr(f"shiftleft(cast(repeats as bigint), {place})")).alias("_pack"))
    packs = materialize(packs, "taken_rows")
    times = F.expr(f"cast(shiftrightunsigned(_pack, {place}) & {(1 << bits) - 1} as int)")
    found = rows.join(packs, group == F.col("_group")).withColumn("_times", times).where("_times > 0")
    if most > 1:
        found = found.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return found.select(*rows.columns)
