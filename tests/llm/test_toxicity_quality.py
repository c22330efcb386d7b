"""Classifiers: held-out accuracy on small made-up corpora, and odd rows.

The sentences and the words "vexgrub" and "sludgeon" are made up for the tests."""

import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlab.llm import quality, toxicity

SCHEMA = "doc_id long, text string, score double"


def made_up_corpus(n=900):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("mor", "tal", "ven", "sil", "rup") for b in ("a", "en", "is", "om", "ut", "ey")]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 120))]
        kind = i % 6
        if kind == 0:  # toxic: forms of two made-up insults
            for _ in range(3):
                text[rng.randrange(len(text))] = rng.choice(("vexgrub", "sludgeon")) + rng.choice(("", "s", "ish", ","))
        elif kind == 1:  # junk
            text = [w + "%%%" for w in text]
        rows.append((i, " ".join(text), kind))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows] + [(None, None, 1.0), (None, "", 1.0)], SCHEMA)
    labels = [(i, int(k != 1), int(k == 0)) for i, _, k in rows if i % 2 or i % 3 == 0]
    labels += [(None, 1, 1), (5, None, None), (10**9, 1, 1)]
    return docs.cache(), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: k for i, _, k in rows}


def test_toxic_documents_are_found_in_the_held_out_fold(corpus):
    docs, labels, kinds = corpus
    model = toxicity.train(docs, labels)
    rows = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("out"),
                       toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert len(rows) == docs.count() and all(0 <= r.s <= 1 for r in rows)
    judged = [(r.s >= 0.5) == (kinds[r.doc_id] == 0) for r in rows if r.out]
    assert sum(judged) / len(judged) > 0.97
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {None}


def test_copies_of_a_long_toxic_text_do_not_hide_other_toxic_words(spark):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    long_text = " ".join("".join(rng.choices(letters, k=9)) for _ in range(2500))  # made up, like the other texts
    rows = [(i, long_text if i % 10 < 2 else t + " vexgrub" * (i % 10 == 2), 1.0) for i, t, _ in made_up_corpus(1200) if i % 6 > 1]
    labels = [(i, int(i % 10 <= 2)) for i, _, _ in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    dropped = {i for i, _, _ in rows} - {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert dropped == {i for i, toxic in labels if toxic}


def test_features_are_counted_in_few_tasks(spark):
    """However many partitions the texts have, so that the counts to shuffle don't grow with them."""
    docs = spark.createDataFrame([(f"made up {i % 7}",) for i in range(400)], "text string").repartition(200)
    counts = toxicity.count_features(docs)
    tasks = toxicity.COUNTING_TASKS * spark.sparkContext.defaultParallelism
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert tasks < 200 and f"Coalesce {tasks}" in plan
    found = {r.feature: r.n for r in counts.collect()}
    assert all(found[f] == 400 for f in toxicity.features_of_token("made"))


def test_remembered_features_take_little_memory():
    """Made-up words: the features of 20,000 of them take less than the words themselves."""
    known = toxicity._TokenFeatures()
    texts = [" ".join(f"word{i}made{j}," for j in range(200)) for i in range(100)] + [None, ""]
    tracemalloc.start()
    found = known.of_texts(texts)
    held = tracemalloc.get_traced_memory()[0] - found.nbytes
    tracemalloc.stop()
    assert sorted(found.tolist()) == sorted(f for t in texts for f in toxicity.features_of(t).tolist())
    assert len(known) == 20_000 and held < 200 * len(known)


def test_counts_passed_on_in_parts_add_up(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "COUNTED_AT_ONCE", 50)
    monkeypatch.setattr(toxicity, "REMEMBERED_TOKENS", 10)
    texts = [f"made{i % 13}up text{i % 7} again again" for i in range(300)] + [None, ""]
    counts = toxicity.count_features(spark.createDataFrame([(t,) for t in texts], "text string"))
    expected = Counter(f for t in texts for f in toxicity.features_of(t).tolist())
    assert {r.feature: r.n for r in counts.collect()} == expected


def test_toxicity_without_labels_or_rows(corpus):
    docs, labels, _ = corpus
    model = toxicity.train(docs.limit(0), labels.limit(0))
    assert model.weights == {} and toxicity.drop_toxic(docs, model).count() == docs.count()


def test_junk_is_not_drawn_and_clean_documents_are(corpus):
    docs, labels, kinds = corpus
    kept = quality.resample(docs, quality.good_documents(labels))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    clean = [i for i, k in kinds.items() if k != 1]
    assert len(set(ids) & set(clean)) > 0.99 * len(clean)
    assert not [i for i in ids if i is not None and kinds[i] == 1]


def test_good_documents_outside_the_fit_count_for_the_number_drawn(spark, monkeypatch):
    monkeypatch.setattr(quality, "TARGET_SAMPLE", 4)
    # Made-up texts: every good document has words of its own, so those outside the fit weigh less.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60)), 1.0) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert quality.resample(docs, docs.select("doc_id")).count() == 200


def test_a_given_number_is_drawn(corpus):
    docs, labels, _ = corpus
    assert quality.resample(docs.where("doc_id is not null"), quality.good_documents(labels), k=100).count() == 100
    assert quality.resample(docs.limit(0), quality.good_documents(labels)).count() == 0


@pytest.mark.parametrize("k", [1, 2, 50, 499, 500])
def test_kth_largest_with_ties(spark, k):
    rng = random.Random(k)
    values = [rng.choice((rng.gauss(0, 1), 0.25, -1e300, 7.0)) for _ in range(500)]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    assert quality.kth_largest(frame, "x", k) == sorted(values, reverse=True)[k - 1]


def test_remembered_tokens_are_bounded_and_change_nothing(monkeypatch):
    """Texts made up for the test, with more words than a task may remember."""
    texts = [" ".join(f"made{i * j % 97}up, vile{j}" for j in range(30)) for i in range(20)] + [None, ""]
    model = toxicity.ToxicityModel({f: 0.1 for j in range(0, 30, 3) for f in toxicity.features_of_token(f"vile{j}")}, -1.0)
    scores, tokens = model.scores(texts), quality._Tokens()
    grams = [quality.ngrams(t, tokens).tolist() for t in texts]
    monkeypatch.setattr(toxicity, "REMEMBERED_TOKENS", 10)
    monkeypatch.setattr(quality, "REMEMBERED_TOKENS", 10)
    few = quality._Tokens()
    assert model.scores(texts).tolist() == scores.tolist()
    assert [quality.ngrams(t, few).tolist() for t in texts] == grams and len(few) <= 11 < len(tokens)
