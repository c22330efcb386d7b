"""Stages keep a table's columns, whatever their names, and take rows as often as asked."""

import pytest
from pyspark.sql import functions as F

from churnlab.llm import mixing, quality, simhash
from churnlab.llm.tables import numbered, taken_rows

OWN_NAMES = ["_row", "_fp", "_draw", "_copy", "_log_weight", "doc", "fp", "repeats", "_times"]


def test_columns_with_clashing_names_come_back(spark):
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("made up text"), F.sha2(F.col("id").cast("string"), 256)).alias("text"),
                                  F.lit("s").alias("source"), *[F.concat(F.lit(c), F.col("id")).alias(c) for c in OWN_NAMES])
    stages = [simhash.drop_near_duplicates, mixing.mix_sources, lambda d: quality.resample(d, docs.select("doc_id"))]
    for stage in stages:
        done = stage(docs)
        assert done.columns == docs.columns
        rows = done.collect()
        assert len(rows) >= 30 and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in OWN_NAMES)


@pytest.mark.parametrize("most", [1, 2, 3, 5, 100])
def test_rows_are_taken_as_often_as_asked(spark, most):
    rows = numbered(spark.range(300, numPartitions=3), "test_rows").cache()
    asked = {r._row: r.id % (most + 1) for r in rows.collect()}
    taken = rows.select("_row", F.pmod("id", F.lit(most + 1)).cast("int").alias("repeats")).where("repeats > 0")
    got = taken_rows(rows, taken, most).groupBy("_row").count().collect()
    assert {r._row: r["count"] for r in got} == {k: n for k, n in asked.items() if n}
