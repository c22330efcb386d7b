"""Toxic text from confirmed examples and unlabelled text.

Only toxic examples are taken as labelled; everything else is a mixture of
clean and toxic text.  With the share of toxic text (the class prior) known,
the risk on clean text follows from the mixture minus the toxic part.  That
estimate can fall below zero when a model fits the examples too well, so its
gradient is only followed while it is not negative.

The classifier is linear over which words, and which word beginnings, a text
holds; word beginnings carry over to inflected and compounded forms.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.tables import few_at_a_time, numbered, read_table
from churnlab.workspace import materialize

# Texts that a model is fitted on at most; scores cover every text.
TOXIC_SAMPLE = 3000
UNLABELLED_SAMPLE = 9000
BEGINNINGS = (4, 5)
ID_MARKS = 1 << 20
COUNTED_AT_ONCE = 1 << 19  # features that a task counts before it passes the counts on
COUNTING_TASKS = 2  # for each core
REMEMBERED_TOKENS = 1 << 17  # by each task, so that most are hashed once
LEAST_EVIDENCE = 4.0  # standard errors by which a feature is over-represented in toxic text
STEPS = 400
PENALTY = 6e-4

_WORD = re.compile(r"\w+")


def features_of_token(token: str) -> list[int]:
    """Hashes of the words in a run without white space, and of their beginnings."""
    features = []
    for word in _WORD.findall(token):
        features.append(zlib.crc32(word.encode()))
        features.extend(zlib.crc32(f"{word[:n]}-".encode()) for n in BEGINNINGS if len(word) >= n)
    return features


def features_of(text: str | None) -> np.ndarray:
    """Distinct feature hashes of a text, sorted."""
    tokens = set((text or "").lower().split())
    return np.array(sorted({f for token in tokens for f in features_of_token(token)}), dtype=np.int64)


class _TokenFeatures(dict):
    """Run without white space -> its number; the features of all numbered runs lie in two plain arrays."""

    def __init__(self):
        super().__init__()
        self.flat, self.stops = array("I", [0]), array("q", [1])

    def __missing__(self, token: str) -> int:
        number = self[token] = len(self)
        self.flat.extend(features_of_token(token))
        self.stops.append(len(self.flat))
        return number

    def of_texts(self, texts: Sequence[str | None]) -> np.ndarray:
        """The distinct features of each text, one text after the other."""
        tokens = [set(text.lower().split()) if text else () for text in texts]
        used = np.fromiter(map(self.__getitem__, chain.from_iterable(tokens)), dtype=np.int64)
        flat, stops = np.frombuffer(self.flat, dtype=np.uint32), np.frombuffer(self.stops, dtype=np.int64)
        sizes = stops[used + 1] - stops[used]
        places = np.arange(sizes.sum()) + np.repeat(stops[used] - np.cumsum(sizes) + sizes, sizes)
        text = np.repeat(np.repeat(np.arange(len(tokens)), list(map(len, tokens))), sizes)
        return np.unique(text << 32 | flat[places]) & 0xFFFFFFFF


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    """Weights by feature hash."""

    weights: dict[int, float]
    bias: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        known: dict[str, tuple[int, ...]] = {}
        result = []
        for text in texts:
            if len(known) > REMEMBERED_TOKENS:
                known.clear()
            found: set[int] = set()
            for token in set(text.lower().split()) if text else ():
                own = known.get(token)
                if own is None:
                    own = known[token] = tuple(f for f in features_of_token(token) if f in self.weights)
                if own:
                    found.update(own)
            result.append(self.bias + sum(map(self.weights.__getitem__, sorted(found))))
        return _logistic(np.array(result, dtype=float))


def fit(rows: np.ndarray, columns: np.ndarray, names: np.ndarray, n_toxic: int, n_rest: int, prior: float) -> ToxicityModel:
    """Minimise ``prior * loss(toxic, 1) + max(0, loss(unlabelled, 0) - prior * loss(toxic, 0))``.

    Text ``rows[i]`` holds the feature ``names[columns[i]]``; the first
    ``n_toxic`` texts are the toxic ones.  Without texts or features, every text
    scores the prior."""
    prior = min(max(prior, 1e-4), 0.9)
    bias = float(np.log(prior / (1 - prior)))
    if not n_toxic or not n_rest or not len(names):
        return ToxicityModel({}, bias)
    weights, first, second = np.zeros((3, len(names) + 1))
    weights[-1] = bias
    for step in range(1, STEPS + 1):
        chance = _logistic(np.bincount(rows, weights[columns], n_toxic + n_rest) + weights[-1])
        t, u = chance[:n_toxic], chance[n_toxic:]
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(t, 1 - 1e-12)).mean()
        # Derivatives of the losses by the text's sum of weights.
        slope = np.concatenate([prior * (t - 1) / n_toxic, np.zeros(n_rest)])
        clean_slope = np.concatenate([-prior * t / n_toxic, u / n_rest])
        slope = slope + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(columns, slope[rows], len(names)), slope.sum())
        gradient[:-1] += PENALTY * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return ToxicityModel(dict(zip(names.tolist(), weights.tolist())), float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """True for every fifth id by CRC-32: rows whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``labels(doc_id, toxic)`` outside the held-out fold.

    Features are chosen by their counts in all texts.  Their weights are fitted on
    at most ``TOXIC_SAMPLE`` toxic and ``UNLABELLED_SAMPLE`` other texts, those
    with the smallest id hash.  Null labels and labels without a document are
    ignored; the class prior is the toxic share of the labelled rows."""
    learnt = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    learnt = learnt.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = learnt.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    order = F.xxhash64(F.lit(1), "doc_id")
    open_docs = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "text")
    toxic_docs = materialize(rows_of(open_docs, learnt.where("toxic = 1").select("doc_id")), "toxic_texts")
    toxic_ids = toxic_docs.select("doc_id").distinct().orderBy(order).limit(TOXIC_SAMPLE)
    open_ids = open_docs.select("doc_id").orderBy(order).limit(UNLABELLED_SAMPLE)
    toxic_counts = materialize(count_features(toxic_docs).where("n >= 3"), "toxic_counts")
    chosen = materialize(telling_features(
        toxic_counts, count_features(open_docs, toxic_counts), toxic_docs.count(), open_docs.count()), "toxicity_features")

    @F.pandas_udf("array<long>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([features_of(t) for t in texts])

    def sample(rows: DataFrame, ids: DataFrame, toxic: bool) -> DataFrame:
        # Both samples have a fixed size, so the documents needn't be shuffled.
        texts = rows.join(F.broadcast(ids.distinct()), "doc_id")
        return texts.select(F.lit(toxic).alias("toxic"), features("text").alias("features"))

    texts = numbered(sample(toxic_docs, toxic_ids, True).unionByName(sample(open_docs, open_ids, False)), "toxicity_sample")
    n_toxic, n_rest = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    held = texts.select("_row", "toxic", F.explode("features").alias("feature"))
    found = held.join(chosen, "feature").toArrow()
    names, columns = np.unique(found["feature"].to_numpy(), return_inverse=True)
    is_toxic, own_rows = found["toxic"].to_numpy(), found["_row"].to_numpy()
    rows = np.zeros(len(own_rows), dtype=np.int64)
    for toxic, start in ((True, 0), (False, n_toxic)):
        rows[is_toxic == toxic] = start + np.unique(own_rows[is_toxic == toxic], return_inverse=True)[1]
    return fit(rows, columns, names, n_toxic, n_rest, prior)


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, without moving the texts of all others.

    At most ``ID_MARKS`` marks, hashes of the ids, go to every task and leave out most
    documents; those left meet the ids themselves."""
    ids = materialize(ids, "wanted_ids")
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(ID_MARKS))
    marks = ids.select(mark.alias("_mark")).distinct()
    return docs.join(F.broadcast(marks), mark == F.col("_mark"), "left_semi").join(ids, "doc_id", "left_semi")


def add_up(features: np.ndarray, counts: np.ndarray, found: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts by feature, with one more for each time that a feature is in ``found``."""
    fresh, times = np.unique(np.concatenate([np.zeros(0, dtype=np.uint32), *found]), return_counts=True)
    every, place = np.unique(np.concatenate([features, fresh.astype(np.int64)]), return_inverse=True)
    total = np.zeros(len(every), dtype=np.int64)
    np.add.at(total, place, np.concatenate([counts, times]))
    return every, total


def count_features(texts: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """``texts(text, ...)`` -> ``(feature, n)``: the number of texts that hold each feature, or each one ``among(feature)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, fresh, held = _TokenFeatures(), [], 0
        features, counts = np.zeros((2, 0), dtype=np.int64)
        for batch in batches:
            for few in few_at_a_time(batch.column(0)):
                fresh.append(known.of_texts(few).astype(np.uint32))
                held += len(fresh[-1])
                if len(known) > REMEMBERED_TOKENS:
                    known = _TokenFeatures()
                if held > COUNTED_AT_ONCE:
                    features, counts = add_up(features, counts, fresh)
                    fresh, held = [], 0
                if len(features) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(features), pa.array(counts)], names=["feature", "n"])
                    features, counts = np.zeros((2, 0), dtype=np.int64)
        features, counts = add_up(features, counts, fresh)
        yield pa.RecordBatch.from_arrays([pa.array(features), pa.array(counts)], names=["feature", "n"])

    # Every task passes on most features once, so few tasks, each over more texts, shuffle less.
    tasks = COUNTING_TASKS * texts.sparkSession.sparkContext.defaultParallelism
    counts = texts.select("text").coalesce(tasks).mapInArrow(count, "feature long, n long")
    if among is not None:  # before the counts are shuffled
        counts = counts.join(among, "feature", "left_semi")
    return counts.groupBy("feature").agg(F.sum("n").alias("n"))


def telling_features(toxic: DataFrame, every: DataFrame, n_toxic: int, n_rest: int) -> DataFrame:
    """The features that are clearly more frequent in toxic texts, from ``(feature, n)`` counts of toxic and of all texts."""
    toxic = toxic.withColumnRenamed("n", "t")
    pooled = (F.col("t") + F.col("n") + 1) / (n_toxic + n_rest + 2)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / max(1, n_toxic) + 1 / max(1, n_rest)))
    evidence = (F.col("t") / max(1, n_toxic) - F.col("n") / max(1, n_rest)) / spread
    return toxic.join(every, "feature").where(evidence >= LEAST_EVIDENCE).select("feature")


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that a text is toxic; null and empty texts get the model's base rate."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(chain.from_iterable(few_at_a_time(texts))))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below one half, columns unchanged."""
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
