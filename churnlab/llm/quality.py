"""Selecting documents that read like a target set, by importance resampling.

Two generative models count hashed n-grams: one over documents marked as good,
one over the whole corpus.  The ratio of a document's likelihoods is its
importance weight.  Adding Gumbel noise to the log weights and keeping the k
largest draws k documents without replacement in proportion to the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import few_at_a_time, packed, read_table
from churnlab.workspace import materialize

BUCKETS = 1 << 16
REMEMBERED_TOKENS = 1 << 17  # by each task, so that most are hashed once
TARGET_SAMPLE = 20000  # good documents that the target model counts at most
SEED = 11
# Log weights are per document up to this many n-grams and scaled down to it
# beyond, so that a long document isn't judged more harshly than a short one.
FULL_LENGTH = 100
# A document is worth a draw if its log weight lies at most SLACK below all but
# LOST_SHARE of the target documents.
LOST_SHARE = 0.002
SLACK = 4.0

_PARTS = re.compile(r"(\w+)|([^\w\s]+)")


class _Tokens(dict):
    """Run without white space -> hash of its words (low half) and of its punctuation (high half)."""

    def __missing__(self, token: str) -> int:
        if len(self) > REMEMBERED_TOKENS:
            self.clear()
        parts = _PARTS.findall(token)
        words, marks = "".join(p[0] for p in parts), "".join(p[1] for p in parts)
        value = self[token] = (zlib.crc32(marks.encode()) >> 1) << 32 | zlib.crc32(words.encode())
        return value


def ngrams(text: str | None, tokens: _Tokens) -> np.ndarray:
    """Buckets of a text's n-grams: words, punctuation marks and pairs of words.

    A word that follows itself gives the same bucket whatever the word."""
    found = text.split() if text else []
    values = np.fromiter(map(tokens.__getitem__, found), dtype=np.int64, count=len(found))
    words, marks = values & 0xFFFFFFFF, values >> 32
    pairs = np.where(words[1:] == words[:-1], 1, words[1:] * 31 + words[:-1] * 1000003)
    return np.concatenate([words, marks[marks > 0] * 7 + 3, pairs]) % BUCKETS


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``docs(text, is_target)`` -> ``(bucket, in_all, in_target)`` over every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Tokens()
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, is_target in zip(chain.from_iterable(few_at_a_time(batch.column(0))), batch.column(1).to_pylist()):
                counts = np.bincount(ngrams(text, tokens), minlength=BUCKETS)
                totals[0] += counts
                if is_target:
                    totals[1] += counts
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *map(pa.array, totals[:, used])],
                                         names=["bucket", "in_all", "in_target"])

    counted = docs.select("text", "is_target").mapInArrow(count, "bucket int, in_all long, in_target long")
    return counted.groupBy("bucket").agg(F.sum("in_all").alias("in_all"), F.sum("in_target").alias("in_target"))


@dataclass
class ImportanceModel:
    """Log likelihood ratio of target and corpus by n-gram bucket."""

    ratio: np.ndarray

    @classmethod
    def fit(cls, counts: DataFrame) -> ImportanceModel:
        table = counts.toPandas()  # one row a bucket at most
        in_all, in_target = np.zeros(BUCKETS), np.zeros(BUCKETS)
        in_all[table["bucket"]], in_target[table["bucket"]] = table["in_all"], table["in_target"]
        expected = in_all * (in_target.sum() / max(1.0, in_all.sum()))
        return cls(np.log((in_target + 1.0) / (expected + 1.0)))

    def log_weights(self, texts: Iterable[str | None]) -> np.ndarray:
        tokens, result = _Tokens(), []
        for text in texts:
            found = ngrams(text, tokens)
            result.append(self.ratio[found].sum() * min(1.0, FULL_LENGTH / max(1, len(found))))
        return np.array(result, dtype=float)


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The exact ``k``-th largest of a column of finite doubles.

    Narrows the range that holds it by counts of 1024 parts at a time, so only
    counts reach the driver."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1024
        inside = values.where(F.col(column).between(low, high))
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(1023)) if width > 0 else F.lit(0)
        parts = inside.groupBy(part.alias("part")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(parts, key=lambda r: -r.part):
            if k <= row.n:
                break
            k -= row.n
        if len(parts) == 1 and (row.low, row.high) == (low, high):
            return float(inside.select(column).distinct().orderBy(F.desc(column)).first()[0])
        low, high = row.low, row.high
    return low


def weigh(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``docs`` with ``_log_weight``.

    ``target_ids(doc_id)`` names the good documents; at most ``TARGET_SAMPLE``
    of them, those with the smallest id hash, make the target model.  Null and
    empty texts have log weight 0."""
    chosen = target_ids.where("doc_id is not null").select("doc_id").distinct().orderBy(
        F.xxhash64(F.lit(SEED), "doc_id")).limit(TARGET_SAMPLE)
    chosen = materialize(chosen, "quality_target").select(F.col("doc_id").alias("_target_id"))
    # The sample's size is fixed, so the documents needn't be shuffled.
    marked = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_target_id"), "left").withColumn(
        "_is_target", F.col("_target_id").isNotNull()).drop("_target_id")
    model = ImportanceModel.fit(count_ngrams(marked.select("text", F.col("_is_target").alias("is_target"))))

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        return pa.array(model.log_weights(chain.from_iterable(few_at_a_time(texts))))

    return marked.drop("_is_target").withColumn("_log_weight", log_weight("text"))


def with_draws(weighed: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``_draw``: log weight plus Gumbel noise from a hash of the row's id and text."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    return weighed.withColumn("_draw", F.col("_log_weight") - F.log(-F.log(uniform)))


def draw_bound(drawn: DataFrame, target_ids: DataFrame, k: int | None = None) -> float:
    """The smallest ``_draw`` among the ``k`` largest.

    Without ``k``, as many are drawn as there are documents whose weight is in
    the range of the weights of all target documents, also those the model never counted."""
    if k is None:
        cut = drawn.join(target_ids.select("doc_id"), "doc_id", "left_semi").approxQuantile("_log_weight", [LOST_SHARE], LOST_SHARE / 4)
        k = drawn.where(F.col("_log_weight") >= (cut[0] if cut else 0.0) - SLACK).count()
    return kth_largest(drawn, "_draw", k) if 0 < k <= drawn.count() else float("-inf") if k else float("inf")


def resample(docs: DataFrame, target_ids: DataFrame, k: int | None = None) -> DataFrame:
    """The drawn rows of ``docs``, columns unchanged.  Rows that tie with the last one drawn stay too."""
    drawn = with_draws(weigh(packed(docs).select("doc", "doc.doc_id", "doc.text"), target_ids)).select("doc", "_log_weight", "_draw")
    drawn = materialize(drawn, "quality_draws")
    bound = draw_bound(drawn.select("doc.doc_id", "_log_weight", "_draw"), target_ids, k)
    return drawn.where(F.col("_draw") >= bound).select("doc.*")


def good_documents(labels: DataFrame) -> DataFrame:
    """Ids that ``labels(doc_id, quality)`` marks as good."""
    return labels.where("quality = 1").select("doc_id")


def corpus_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn by importance resampling, with log weight and noisy draw."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = good_documents(read_table(spark, data_dir, "labels"))
    drawn = materialize(with_draws(weigh(docs, good)).select("doc_id", "_log_weight", "_draw"), "quality_draws")
    kept = drawn.where(F.col("_draw") >= draw_bound(drawn, good))
    return kept.select("doc_id", F.col("_log_weight").alias("log_weight"), F.col("_draw").alias("draw"))
