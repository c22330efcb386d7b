"""Mixing: targets against a plain restatement, balance, repeats and odd rows."""

import random

import numpy as np
import pytest

from churnlab.llm import mixing
from churnlab.llm.tables import numbered


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, share, target = set(order), 1.5 * sum(sizes.values()), {}
    while True:
        level = share / sum(weight[s] for s in left)
        above = {s for s in left if weight[s] * level > 2 * sizes[s]}
        if not above:
            return target | {s: weight[s] * level for s in left}
        target |= {s: 2 * sizes[s] for s in above}
        share -= sum(2 * sizes[s] for s in above)
        left -= above


def made_up_docs(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" for _ in range(rng.randrange(1, 90))), rng.choice(["a", "a", "b", "é", "Z", None]), 0)
            for i in range(1500)]
    rows += [(None, None, "a", 0), (3, "", "empty", 0), (5, "x y", "b", 0), (5, "x y", "b", 0), (None, None, None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_mixture_meets_targets_and_repeats_agree(spark, monkeypatch):
    docs = made_up_docs(spark)
    got = mixing.mixture(numbered(docs, "test")).collect()
    assert len(got) == docs.count() and all(r.repeats in (0, 1, 2) for r in got)
    sizes = {r.source: 0 for r in got}
    taken = dict(sizes)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.repeats
    expected = plain_targets(sizes)
    assert {r.source: r.target for r in got} == pytest.approx(expected)
    assert taken == pytest.approx(expected, abs=2)
    again = mixing.mixture(numbered(docs.repartition(5), "test")).collect()
    assert sorted((str(r.doc_id), r["size"], r.repeats) for r in got) == sorted(
        (str(r.doc_id), r["size"], r.repeats) for r in again)


def test_small_blocks_settle_over_several_levels(spark):
    rows = [(i, i, "s", i % 50 + 1, 3000, 0.4) for i in range(3000)]
    frame = spark.createDataFrame(rows, "_row long, _key long, source string, size long, source_rows long, ratio double")
    got = {r._row: r.repeats for r in mixing.balanced_repeats(frame, block_rows=50).collect()}
    assert len(got) == 3000
    assert sum(got.values()) == pytest.approx(1200, abs=3)
    assert sum((i % 50 + 1) * n for i, n in got.items()) == pytest.approx(0.4 * sum(r[3] for r in rows), abs=3)


def test_flight_keeps_both_totals():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 500) for _ in range(400)]
    chances = mixing.settle(sizes, [0.3] * 400, rng)
    assert ((chances > 0) & (chances < 1)).sum() <= 2
    assert chances.sum() == pytest.approx(120, abs=1e-3)
    assert chances @ np.array(sizes) == pytest.approx(0.3 * sum(sizes), abs=1e-3)


def test_documents_come_back_repeated_with_their_columns(spark):
    docs = made_up_docs(spark)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0
