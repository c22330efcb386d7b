"""Shards: sizes, numbering, mixture and odd rows."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from churnlab.llm import sharding
from churnlab.llm.sharding import interleaved_shards


def made_up_rows():
    rows = [(i, f"text {i} é", "big" if i % 3 else f"s{i % 5}") for i in range(1001)]
    return rows + [(None, None, None), (7, "text 7 é", "big"), (7, "text 7 é", "big"), (None, "", None)]


def test_shards_are_even_gapless_and_match_the_mixture(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = interleaved_shards(docs, ranges=16).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32, r.source) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), s) for i, t, s in rows)
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    totals = Counter(s for _, _, s in rows)
    for (shard, source), n in Counter((r.shard, r.source) for r in got).items():
        assert abs(n - totals[source] / 8) <= 2


def test_placement_does_not_depend_on_partitions(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, source string")
    first = Counter(tuple(r) for r in interleaved_shards(docs.repartition(3)).collect())
    assert first == Counter(tuple(r) for r in interleaved_shards(docs.repartition(7)).collect())


def test_fewer_rows_than_shards_and_none(spark):
    schema = "doc_id long, text string, source string, slot int"
    assert interleaved_shards(spark.createDataFrame([], schema)).count() == 0
    got = interleaved_shards(spark.createDataFrame([(1, "a", "x", 5), (2, "b", "x", 5)], schema)).collect()
    assert [r.slot for r in got] == [0, 0] and len({r.shard for r in got}) == 2


def test_many_small_sources_spread_over_the_order(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "'x' as text", "concat('site', id % 19000) as source")
    placed = sharding.interleaved_shards(docs, shards=100).withColumn("old", F.col("doc_id") < 10000)
    sizes = placed.groupBy("shard").agg(F.count("*").alias("n"), F.count_if("old").alias("old")).collect()
    assert len(sizes) == 100 and {r.n for r in sizes} == {200} and all(60 < r.old < 140 for r in sizes)
    fraction = F.shiftrightunsigned(F.xxhash64(F.lit(sharding.SEED), F.lit("offset"), "source"), 12) / float(1 << 52)
    ranges = docs.groupBy(F.floor(fraction * sharding.RANGES)).count()
    assert ranges.agg(F.max("count")).first()[0] < 30
