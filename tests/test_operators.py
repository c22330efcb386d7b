"""Edge cases of the building blocks, on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import encode, impute
from churnlab.operators import lookup as lookup_module
from churnlab.operators import metrics as M
from churnlab.operators.cumulative import running_totals
from churnlab.operators.feature_store import FeatureTable
from churnlab.operators.forest import forest_params
from churnlab.operators.lookup import lookup, lookup_asof
from churnlab.operators.split import class_quotas, stratified_split
from churnlab.workspace import materialize


def test_asof_lookup_is_inclusive_and_keeps_nulls_inside_the_row(spark):
    feats = spark.createDataFrame([(1, 10, 5.0), (1, 20, None)], "k BIGINT, t BIGINT, v DOUBLE")
    feats = feats.select("k", F.timestamp_seconds("t").alias("ft"), "v")
    table = FeatureTable("t.f", feats, ("k",), "ft")
    left = spark.createDataFrame([(1, 9), (1, 10), (1, 15), (1, 20), (2, 15), (None, 15), (1, 15)],
                                 "k BIGINT, t BIGINT").select("k", F.timestamp_seconds("t").alias("t"))
    out = lookup_asof(left, table, "t", matched_col="m").orderBy("k", "t").collect()
    got = sorted([(r.k, r.t.timestamp() if r.t else None, r.v) for r in out],
                 key=lambda x: (x[0] is None, x[0] or 0, x[1]))
    assert got == [(1, 9, None), (1, 10, 5.0), (1, 15, 5.0), (1, 15, 5.0), (1, 20, None),
                   (2, 15, None), (None, 15, None)]


def test_asof_lookup_carries_one_state_a_day(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(lookup_module, "materialize", lambda df, purpose: kept.append(materialize(df, purpose)) or kept[-1])
    rows = [(1, 86400 * (i % 4) + 3600 * (i % 20) + i, i) for i in range(60)]
    feats = spark.createDataFrame(rows, "k INT, t INT, v INT").select("k", F.timestamp_seconds("t").alias("ft"), "v")
    times = [2 * 86400, 86400 + 5 * 3600 + 30]
    left = spark.createDataFrame([(1, t) for t in times], "k INT, s INT").select("k", "s", F.timestamp_seconds("s").alias("t"))
    found = {r.s: r.v for r in lookup_asof(left, FeatureTable("t.f", feats, ("k",), "ft"), "t").collect()}
    assert found == {s: max((t, v) for _, t, v in rows if t <= s)[1] for s in times}
    assert kept[0].count() == 4 + 2


def test_asof_matches_brute_force_on_random_rows(spark):
    rng = np.random.default_rng(7)
    f_rows = {(int(k), int(t)): float(rng.normal()) for k, t in zip(rng.integers(0, 5, 200),
                                                                   rng.integers(0, 1000, 200))}
    l_rows = [(int(k), int(t)) for k, t in zip(rng.integers(0, 6, 100), rng.integers(0, 1000, 100))]
    feats = spark.createDataFrame([(k, t, v) for (k, t), v in f_rows.items()], "k BIGINT, ft BIGINT, v DOUBLE")
    table = FeatureTable("t.f", feats, ("k",), "ft")
    left = spark.createDataFrame(l_rows, "k BIGINT, t BIGINT")
    got = sorted((r.k, r.t, r.v) for r in lookup_asof(left, table, "t").collect())
    want = []
    for k, t in l_rows:
        cands = [(ft, v) for (kk, ft), v in f_rows.items() if kk == k and ft <= t]
        want.append((k, t, max(cands)[1] if cands else None))
    assert got == sorted(want)


def test_lookup_rejects_type_mismatch_and_name_clash(spark):
    feats = spark.createDataFrame([(1, "a")], "k BIGINT, seg STRING")
    table = FeatureTable("t.f", feats, ("k",))
    with pytest.raises(TypeError):
        lookup(spark.createDataFrame([(1,)], "k INT"), table)
    with pytest.raises(ValueError):
        lookup(spark.createDataFrame([(1, "x")], "k BIGINT, seg STRING"), table)


def test_class_quotas_follow_the_largest_remainder_rule(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 3), ("c", 2)], "y string, count long")
    assert dict(map(tuple, class_quotas(counts, "y", 0.25).collect())) == {"a": 4, "b": 2, "c": 1}
    with pytest.raises(ValueError, match="at least 2 rows"):
        class_quotas(spark.createDataFrame([("a", 5), ("b", 1)], "y string, count long"), "y", 0.25)


def test_split_of_twenty_thousand_classes(spark):
    rows = spark.range(80_000).select("id", (F.col("id") % 20_000).alias("y"))
    sides = stratified_split(rows, ["id"], "y").groupBy("y", "split").count().groupBy("split", "count").count()
    assert {tuple(r) for r in sides.collect()} == {("train", 3, 20_000), ("test", 1, 20_000)}


def test_one_hot_of_five_thousand_categories(spark):
    rows = spark.range(5_000).select(F.format_string("c%04d", "id").alias("c")).unionByName(
        spark.createDataFrame([(None,)], "c string"))
    categories = encode.collect_vocabulary(encode.vocabulary(rows, ["c"]), ["c"])["c"]
    assert len(categories) == 5_001 and categories[-1] is None
    hot = rows.unionByName(spark.createDataFrame([("new",)], "c string")).select(
        "c", encode.one_hot("c", categories).alias("v")).select(
        "c", F.aggregate("v", F.lit(0.0), lambda a, x: a + x).alias("n"), F.array_position("v", 1.0).alias("at")).collect()
    assert {r.c: (r.n, r.at) for r in hot} == {c: (1.0, i + 1) for i, c in enumerate(categories)} | {"new": (0.0, 0)}


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(i, "x" if i % 3 else "y") for i in range(1, 301)]
    df = spark.createDataFrame(rows, "id BIGINT, label STRING")
    a = stratified_split(df, ["id"], "label", 0.25, 42)
    b = stratified_split(df.repartition(11).orderBy(F.rand(3)), ["id"], "label", 0.25, 42)
    sa = {r.id: r.split for r in a.collect()}
    sb = {r.id: r.split for r in b.collect()}
    assert sa == sb
    counts = a.groupBy("label", "split").count().collect()
    got = {(r.label, r.split): r["count"] for r in counts}
    n_test = math.ceil(0.25 * 300)
    assert got[("x", "test")] + got[("y", "test")] == n_test
    assert got == {("x", "train"): 150, ("x", "test"): 50, ("y", "train"): 75, ("y", "test"): 25}
    with pytest.raises(ValueError):
        stratified_split(spark.createDataFrame([(1, None), (2, "a")], "id BIGINT, label STRING"),
                         ["id"], "label")


@pytest.mark.parametrize("values,median", [([1, 2, 3, 10, None], 2.5), ([1.0, 2.0, float("nan")], 1.5),
                                           ([None, None], None), ([7], 7.0)])
def test_exact_median(spark, values, median):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x DOUBLE")
    assert impute.exact_medians(df, ["x"]).first().median == median


def test_exact_median_matches_numpy_on_many_values(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 50, 2001).astype(float)
    b = rng.normal(size=1000)
    df = spark.createDataFrame([(float(x), float(y) if i < 1000 else None)
                                for i, (x, y) in enumerate(zip(a, np.resize(b, 2001)))], "a DOUBLE, b DOUBLE")
    got = {r.column_name: r.median for r in impute.exact_medians(df, ["a", "b"]).collect()}
    assert got["a"] == float(np.median(a))
    assert abs(got["b"] - float(np.median(b))) < 1e-12


def test_impute_fills_with_doubles_and_rejects_infinity(spark):
    df = spark.createDataFrame([(1,), (None,)], "x INT")
    assert [r.x_imp for r in impute.impute(df, {"x": 2.5}).collect()] == [1.0, 2.5]
    bad = spark.createDataFrame([(float("inf"),)], "x DOUBLE")
    with pytest.raises(Exception):
        impute.impute(bad, {"x": 1.0}).collect()


def test_one_hot_vocabulary_puts_null_last_and_unseen_as_zeros(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "c STRING")
    vocab = encode.collect_vocabulary(encode.vocabulary(fit, ["c"]), ["c"])
    assert vocab == {"c": ["a", "b", None]}
    apply = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "id INT, c STRING")
    out = {r.id: r.onehot for r in encode.one_hot_long(apply, ["id"], vocab).collect()}
    assert out == {1: [1.0, 0.0, 0.0], 2: [0.0, 1.0, 0.0], 3: [0.0, 0.0, 0.0], 4: [0.0, 0.0, 1.0]}


def _scores(spark):
    pos = [0.9, 0.8, 0.6, 0.4]
    neg = [0.8, 0.5, 0.3, 0.3, 0.1, 0.1]
    rows = [(1, s, int(s > 0.5)) for s in pos] + [(0, s, int(s > 0.5)) for s in neg]
    return spark.createDataFrame(rows, "y INT, s DOUBLE, p INT")


def test_hand_computed_auc_accuracy_and_log_loss(spark):
    df = _scores(spark)
    assert M.roc_auc(df, "y", "s").first().auc == pytest.approx(41 / 48)
    assert M.accuracy(df, "y", "p").first().accuracy == pytest.approx(0.8)
    assert M.log_loss(df, "y", "s").first().log_loss == pytest.approx(0.498228, abs=1e-6)
    assert M.roc_auc_binned(df, "y", "s").first().auc == pytest.approx(41 / 48, abs=0.01)


def test_binned_auc_of_bunched_scores(spark):
    rows = [(i % 2, (i + 300 * (i % 2)) * 1e-8) for i in range(1000)]
    df = spark.createDataFrame(rows, "y int, s double")
    assert M.roc_auc_binned(df, "y", "s").first().auc == pytest.approx(M.roc_auc(df, "y", "s").first().auc, abs=0.01)


def test_auc_edge_cases(spark):
    ties = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.5)], "y INT, s DOUBLE")
    assert M.roc_auc(ties, "y", "s").first().auc == 0.5
    one = spark.createDataFrame([(1, 0.5), (1, 0.7)], "y INT, s DOUBLE")
    with pytest.raises(Exception):
        M.roc_auc(one, "y", "s").collect()
    df = _scores(spark)
    shifted = df.withColumn("s", F.exp(F.col("s") * 3) + 1)
    assert M.roc_auc(shifted, "y", "s").first().auc == pytest.approx(41 / 48)


def test_never_predicted_class_has_zero_precision(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (1, 0)], "y INT, p INT")
    r = M.weighted_prf(df, "y", "p", (0, 1)).first()
    # class 0: precision 1/3, recall 1, f1 0.5; class 1: all zero; weights 1/3 and 2/3
    assert r.precision == pytest.approx(1 / 9)
    assert r.recall == pytest.approx(1 / 3)
    assert r.f1 == pytest.approx(0.5 / 3)


def test_one_vs_one_auc_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    k, n = 4, 300
    labels = rng.integers(0, k, n)
    raw = rng.random((n, k)) + np.eye(k)[labels] * 0.3
    probs = raw / raw.sum(axis=1, keepdims=True)
    probs = np.round(probs, 2)
    probs[:, -1] = 1 - probs[:, :-1].sum(axis=1)
    classes = ["a", "b", "c", "d"]
    df = spark.createDataFrame([(classes[y], [float(x) for x in p]) for y, p in zip(labels, probs)],
                               "y STRING, p ARRAY<DOUBLE>")
    got = M.roc_auc_one_vs_one(df, "y", "p", classes).first()

    def auc(pos, neg):
        return np.mean([1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg])

    num = den = 0.0
    for a in range(k):
        for b in range(a + 1, k):
            ia, ib = labels == a, labels == b
            v = (auc(probs[ia, a], probs[ib, a]) + auc(probs[ib, b], probs[ia, b])) / 2
            num += v * (ia.sum() + ib.sum())
            den += ia.sum() + ib.sum()
    assert got.classes_present == 4
    assert got.auc == pytest.approx(num / den, abs=1e-12)


def test_running_totals_match_a_plain_cumulative_sum(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), float(x), int(w)) for g, x, w in
            zip(rng.integers(0, 3, 3000), rng.normal(size=3000).round(2), rng.integers(1, 5, 3000))]
    df = spark.createDataFrame(rows, "g INT, x DOUBLE, w BIGINT").groupBy("g", "x").agg(F.sum("w").alias("w"))
    got = {(r.g, r.x): r.w_below for r in running_totals(df, ["g"], "x", ["w"], buckets=16).collect()}
    for (g, x), below in got.items():
        assert below == sum(w for gg, xx, w in rows if gg == g and xx < x)


def test_forest_parameters_map_and_reject_unknown_names():
    p = forest_params({"n_estimators": 100, "max_depth": 4, "min_samples_leaf": 1,
                       "max_features": "auto", "random_state": 42})
    assert p == {"impurity": "gini", "bootstrap": True, "numTrees": 100, "maxDepth": 4,
                 "minInstancesPerNode": 1, "featureSubsetStrategy": "sqrt", "seed": 42}
    with pytest.raises(ValueError):
        forest_params({"n_jobs": 4})


def test_window_sums_match_brute_force_with_a_hot_key(spark):
    from churnlab.operators.cumulative import window_sums

    rng = np.random.default_rng(9)
    # Key 0 holds about a third of the rows.
    keys = np.where(rng.random(3000) < 0.34, 0, rng.integers(1, 40, 3000))
    times = rng.integers(0, 100_000_000, 3000)  # about three years, many 7-day ranges
    weights = rng.integers(1, 4, 3000)
    ev = spark.createDataFrame([(int(k), int(t), int(w)) for k, t, w in zip(keys, times, weights)],
                               "k BIGINT, s BIGINT, w BIGINT").select(
        "k", F.timestamp_seconds("s").alias("t"), "w")
    got = {(r.k, int(r.t.timestamp())): r.w for r in
           window_sums(ev, ["k"], "t", ["w"], ev.select("k", "t"), "t", 5_000_000 * 1_000_000).collect()}
    for (k, q), v in list(got.items())[:300]:
        assert v == sum(int(w) for kk, tt, w in zip(keys, times, weights)
                        if kk == k and q - 5_000_000 < tt <= q)
    total = {(r.k, int(r.t.timestamp())): r.w for r in
             window_sums(ev, ["k"], "t", ["w"], ev.select("k", "t"), "t", None).collect()}
    for (k, q), v in list(total.items())[:300]:
        assert v == sum(int(w) for kk, tt, w in zip(keys, times, weights) if kk == k and tt <= q)


def test_window_sums_exceed_the_width_of_a_decimal_input(spark):
    from churnlab.operators.cumulative import window_sums

    ev = spark.range(3).select(F.lit(1).alias("k"), F.timestamp_seconds("id").alias("t"),
                               F.lit("9999999999.99").cast("decimal(12,2)").alias("w"))
    got = window_sums(ev, ["k"], "t", ["w"], ev.select("k", "t"), "t", None)
    assert got.schema["w"].dataType.simpleString() == "decimal(22,2)"
    assert str(got.agg(F.max("w")).first()[0]) == "29999999999.97"


def test_running_extremes_match_brute_force(spark):
    from churnlab.operators.cumulative import running_extremes

    rng = np.random.default_rng(4)
    rows = {(int(g), float(x)): (int(a), int(b)) for g, x, a, b in
            zip(rng.integers(0, 3, 2000), rng.integers(0, 5000, 2000), rng.integers(0, 10**6, 2000),
                rng.integers(0, 10**6, 2000))}
    df = spark.createDataFrame([(g, x, a, b) for (g, x), (a, b) in rows.items()],
                               "g INT, x DOUBLE, a BIGINT, b BIGINT")
    got = running_extremes(df, ["g"], "x", max_cols=["a"], min_cols=["b"], buckets=8).collect()
    for r in got[:300]:
        prior = [v for (g, x), v in rows.items() if g == r.g and x <= r.x]
        assert r.a_upto == max(v[0] for v in prior)
        assert r.b_upto == min(v[1] for v in prior)


def test_approximate_medians_are_within_one_percent_of_the_middle_rank(spark):
    rng = np.random.default_rng(21)
    a = rng.lognormal(size=5000)
    b = rng.integers(0, 7, 5000).astype(float)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a DOUBLE, b DOUBLE")
    for r in impute.approx_medians(df, ["a", "b"]).collect():
        xs = a if r.column_name == "a" else b
        n = len(xs)
        below, at_most = int((xs < r.median).sum()), int((xs <= r.median).sum())
        assert below <= n / 2 + 0.01 * n and at_most >= n / 2 - 0.01 * n
        assert r.present == n


def test_missing_addons_have_no_count_with_ansi_mode_off(spark):
    from churnlab.plans.subscriptions import plan_feature_rows

    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        changes = spark.sql("""
            SELECT id AS change_id, id AS customer_id, timestamp_seconds(id) AS effective_ts,
                   timestamp_seconds(id) AS recorded_ts, 'activate' AS change_type, 'P' AS plan_code,
                   'one_year' AS contract_type, 'dsl' AS internet_service, 1.0D AS monthly_charge,
                   IF(id = 1, array('a', 'b'), NULL) AS addons
            FROM range(1, 3)""")
        assert {r.customer_id: r.addon_count for r in plan_feature_rows(changes).collect()} == {1: 2, 2: None}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_training_takes_chosen_columns_and_complete_rows(spark):
    from churnlab.plans.training import TrainConfig, run_training
    from churnlab.workspace import run_folder

    rows = spark.range(80).select(
        F.col("id").alias("k"), F.when(F.col("id") % 8 != 0, F.col("id") % 5).alias("a"), (F.col("id") % 3).alias("b"),
        F.when(F.col("id") % 2 == 0, F.lit("x")).alias("c"), (F.col("id") % 2).cast("int").alias("y"))
    cfg = TrainConfig(columns=["a", "b"], drop_missing=True, numeric=None, categorical=None, key_cols=["k"], label_col="y",
                      forest={"n_estimators": 2, "max_depth": 2})
    result = run_training(rows, cfg, run_folder(spark, "models"))
    assert result.model.meta["numeric"] == ["a", "b"] and result.model.meta["categorical"] == []
    assert result.split.count() == 70
