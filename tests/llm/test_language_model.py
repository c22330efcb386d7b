"""Language model: counts against a plain restatement, the gradient against differences, held-out gain, odd rows.

All texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm import language_model as lm


def made_up_texts(n=300):
    """Texts in two made-up languages, so that the words before tell much about the next one."""
    rng = random.Random(4)
    words = [[f"{a}{b}{end}" for a in ("mor", "tal", "ven", "sil") for b in ("a", "en", "is", "om")] for end in ("ka", "lo")]
    return [" ".join(rng.choice(words[i % 2]) for _ in range(rng.randrange(5, 200))) for i in range(n)]


def test_gradient_equals_differences(monkeypatch):
    rng = np.random.default_rng(1)
    network = lm.RecurrentNetwork.start(np.ones(5), seed=2)
    network.weights = rng.normal(0, 0.4, len(network.weights))
    ids = rng.integers(0, 5, (6, 3))
    state = np.zeros((3, lm.HIDDEN))
    flat, _ = network.gradient(ids, state)

    def loss():
        # A document's end sets the state back, so every lane is one stream of documents.
        return -sum(network.log_chances([ids[:, lane]])[0] for lane in range(3)) / ids.size

    for i in rng.choice(np.flatnonzero(np.abs(flat) > 1e-3), 12):
        at, step = network.weights[i], 1e-2
        network.weights[i] = at + step
        up = loss()
        network.weights[i] = at - step
        down = loss()
        network.weights[i] = at
        assert (up - down) / (2 * step) == pytest.approx(flat[i], rel=0.05, abs=2e-4)


def test_scores_counts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 20)
    texts = made_up_texts()
    odd = [None, "", " \t\n", "Unseen " * 30, "x" * 500, texts[0] + " " + "x" * 500, " ".join(texts[:40])]
    rows = [(i, t, 1.0) for i, t in enumerate(texts + odd)] + [(None, "morka", 1.0), (3, texts[3], 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    training = docs.where("doc_id % 5 > 0").select("doc_id", "text")
    counts = lm.WordCounts.of(training)
    network = lm.train_network(training, counts)
    got = lm.score_documents(docs.select("doc_id", "text"), counts, network).collect()

    tokens = lambda t: [w.lower() for w in (t or "").split()] + [""]
    known = Counter(w for i, t, _ in rows if i is not None and i % 5 for w in tokens(t))
    total = known.total()
    assert (counts.tokens, counts.distinct, len(got)) == (total, len(known), len(rows))
    by_id = {i: t for i, t, _ in rows}
    gains = []
    for r in got:
        own = tokens(by_id[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in known for w in own))
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in own)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0
        if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < len(texts):
            gains.append((r.score - r.base_score) / len(own))
    # Knowing the language halves the choice of words.
    assert np.mean(gains) > 0.6 * math.log10(2)


def test_every_document_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(lm, "TRAINER_WORDS", 500)
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    counts = lm.WordCounts.of(docs)
    rows, parts = lm.learning_parts(docs, counts, 3)
    found = rows.collect()
    assert parts == 3 and {r.part for r in found} == {0, 1, 2} and len({r.trainer for r in found}) > 1
    assert len(found) == docs.count() and sum(len(r.ids) // 2 for r in found) == counts.tokens


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr(lm, "REMEMBERED_WORDS", 10)
    frequent = {b"mor": 1.0, b"tal": 0.5}
    classes = lm.WordClasses.choose([(b"mor", 9), (b"tal", 3)])
    numbers = lm._Numbers(classes, frequent)
    for i in range(100):
        word = b"made-up-%d" % i
        assert numbers[word] == len(frequent) + classes.of(word) and len(numbers) <= 13
    assert (numbers[b"mor"], numbers[b"tal"]) == (0, 1)


def test_classes_of_a_text_are_those_of_its_words():
    """Texts made up for the test, with white space, long words and zero bytes in odd places."""
    rng = random.Random(6)
    words = [b"a", b"a\0", b"b", b"the", b"eight888", b"nine99999", b"x" * 64, b"y" * 65, b"z" * 300, "\u00e4\u00f6".encode(), b"\xff", b"Mor", b"morka"]
    words += [bytes(rng.choices(b"abcXYZ", k=rng.randrange(1, 12))) for _ in range(200)]
    texts = [None, b"", b" ", b"a", b"\n\na\r", *words]
    texts += [b"".join(rng.choice(words) + bytes(rng.choices(b" \t\n\v\f\r", k=rng.randrange(1, 4))) for _ in range(100)) for _ in range(50)]
    counts = Counter(w for t in texts for w in lm.tokens_of(t))
    for common in ([], [(w, 9) for w in words[:8]], counts.most_common()):
        classes = lm.WordClasses.choose(common + counts.most_common() if common else [])
        reader = lm.TextClasses(classes)
        for text in texts:
            assert reader.of(text).tolist() == [classes.of(w) for w in lm.tokens_of(text)]


def test_scores_do_not_depend_on_neighbours():
    network = lm.RecurrentNetwork.start(np.arange(1.0, 10.0))
    network.weights = np.random.default_rng(3).normal(0, 0.5, len(network.weights)).astype(np.float32)
    rng = np.random.default_rng(4)
    documents = [np.append(rng.integers(1, 9, n), 0) for n in (0, 3, 2000, 17, *range(400))]
    assert network.log_chances(documents) == pytest.approx([network.log_chances([d])[0] for d in documents], rel=1e-4)
    assert network.log_chances([]) == []


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    counts = lm.WordCounts.of(docs.limit(0))
    rows = lm.score_documents(docs, counts, lm.train_network(docs.limit(0), counts)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.base_score) for r in rows] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert lm.score_documents(docs.limit(0), counts, lm.train_network(docs, counts)).count() == 0
