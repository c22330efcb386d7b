"""Classification metrics over a table of labels, scores and predictions.

Every metric is an aggregate grouped by caller-chosen columns (model version,
snapshot, split, ...).  Exact ROC AUC and the curves need running totals over
distinct scores; those come from :func:`running_totals`, which never sorts a
whole group in one task.  Pair counts are summed as ``decimal(38,0)`` so they
cannot overflow at any realistic row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.operators.cumulative import running_totals

EPS = 1e-15


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def valid_scores(df: DataFrame, score_col: str) -> DataFrame:
    """Rows with a usable score: not null, not NaN."""
    s = F.col(score_col)
    return df.where(s.isNotNull() & ~F.isnan(s))


def _auc_parts(df: DataFrame, group_cols: Sequence[str], positive: Column,
               score: Column) -> DataFrame:
    """Per group: positives, negatives and the tie-aware pair numerator."""
    g = list(group_cols)
    per_score = (df.select(*g, score.cast("double").alias("_s"),
                           positive.cast("boolean").alias("_p"))
                 .groupBy(*g, "_s")
                 .agg(F.count_if(F.col("_p")).alias("_pos"),
                      F.count_if(~F.col("_p")).alias("_neg")))
    ranked = running_totals(per_score, g, "_s", ["_neg"])
    pairs = (F.col("_pos").cast("decimal(38,0)")
             * (F.col("_neg_below").cast("decimal(38,0)") * 2 + F.col("_neg")))
    return ranked.groupBy(*g).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(pairs).alias("_pairs"))


def _auc_value(parts: DataFrame) -> Column:
    return (F.col("_pairs").cast("double")
            / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")))


def roc_auc(df: DataFrame, label_col: str, score_col: str,
            group_cols: Sequence[str] = (), positive_value=1,
            one_class: str = "error") -> DataFrame:
    """Exact binary ROC AUC per group, ties counting one half.

    AUC = sum over distinct scores of pos * (2 * negatives_below + neg) / (2 P N).
    ``one_class="error"`` fails the job for a group with only one class;
    ``"null"`` returns a null AUC instead.
    """
    parts = _auc_parts(df, group_cols, F.col(label_col) == F.lit(positive_value),
                       F.col(score_col))
    degenerate = (F.col("positives") == 0) | (F.col("negatives") == 0)
    if one_class == "error":
        auc = F.when(degenerate, F.raise_error(F.lit(
            "ROC AUC needs both classes in every group"))).otherwise(_auc_value(parts))
    else:
        auc = F.when(~degenerate, _auc_value(parts))
    return parts.select(*group_cols, "positives", "negatives", auc.cast("double").alias("auc"))


def roc_auc_binned(df: DataFrame, label_col: str, score_col: str,
                   group_cols: Sequence[str] = (), bins: int = 10_000,
                   positive_value=1) -> DataFrame:
    """Approximate ROC AUC from scores cut into ``bins`` ranges at each group's approximate quantiles.

    Scores in one range count as ties; a score that is itself a cut point has a
    range of its own, so a frequent score isn't mixed with its neighbours.  One
    aggregation plus a window over at most ``2 * bins`` rows per group; the
    error is about one in ``bins``, however the scores are distributed.
    """
    g = list(group_cols)
    rows = df.select(*g, F.col(score_col).cast("double").alias("_score"),
                     (F.col(label_col) == F.lit(positive_value)).alias("_p"))
    shares = F.expr(f"array({', '.join(f'{i / bins!r}D' for i in range(1, max(2, bins)))})")
    cuts = rows.groupBy(*g).agg(F.percentile_approx("_score", shares, 4 * bins).alias("_cuts"))
    cuts = cuts.select(*[F.col(c).alias(f"_cut_{c}") for c in g], "_cuts")
    same = F.lit(True)
    for c in g:
        same = same & F.col(c).eqNullSafe(F.col(f"_cut_{c}"))
    # Binary search for the number of cut points at or below the score.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(bins.bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get("_cuts", n + step - 1) <= F.col("_score"), n + step).otherwise(n))
    placed = rows.join(cuts, same).withColumn("_n", below)
    on_cut = F.coalesce(F.get("_cuts", F.col("_n") - 1) == F.col("_score"), F.lit(False))
    binned = (placed.select(*g, (2 * F.col("_n") - on_cut.cast("int")).alias("_s"), "_p")
              .groupBy(*g, "_s")
              .agg(F.count_if(F.col("_p")).alias("_pos"), F.count_if(~F.col("_p")).alias("_neg")))
    w = Window.partitionBy(*g).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = binned.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    pairs = (F.col("_pos").cast("decimal(38,0)")
             * (F.col("_neg_below").cast("decimal(38,0)") * 2 + F.col("_neg")))
    parts = ranked.groupBy(*g).agg(F.sum("_pos").alias("positives"),
                                   F.sum("_neg").alias("negatives"),
                                   F.sum(pairs).alias("_pairs"))
    degenerate = (F.col("positives") == 0) | (F.col("negatives") == 0)
    auc = F.when(degenerate, F.raise_error(F.lit(
        "ROC AUC needs both classes in every group"))).otherwise(_auc_value(parts))
    return parts.select(*g, "positives", "negatives", auc.cast("double").alias("auc"))


def roc_auc_one_vs_one(df: DataFrame, label_col: str, probs_col: str,
                       classes: Sequence, group_cols: Sequence[str] = ()) -> DataFrame:
    """Multiclass one-vs-one ROC AUC (Hand and Till), weighted by pair size.

    For classes a != b, A(a, b) is the binary AUC of class a against class b
    on ``probs[a]``, over rows of either class.  A pair's value is
    (A(a, b) + A(b, a)) / 2 and its weight n_a + n_b.  Each row is expanded to
    2 (K - 1) (pair, score, role) rows, so all pairs are computed by one
    grouped AUC.  Returns group columns, classes_present and auc (null when
    fewer than two classes are present).
    """
    g = list(group_cols) or ["_all"]
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
    k = len(classes)
    cls_idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label_col)) - 1
    probs = F.col(probs_col)
    bad_row = ((F.size(probs) != k)
               | (F.abs(F.aggregate(probs, F.lit(0.0), lambda acc, x: acc + x) - 1.0) > 1e-3))
    checked = df.select(
        *g, cls_idx.cast("int").alias("_y"),
        F.when(bad_row, F.raise_error(F.lit(
            "class probabilities must have one entry per class and sum to 1")))
        .otherwise(probs).alias("_probs"))
    checked = checked.where(F.col("_y") >= 0)
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda j: j != F.col("_y"))
    # As positive of A(y, b): score probs[y].  As negative of A(a, y): score probs[a].
    expanded = checked.select(*g, F.explode(F.concat(
        F.transform(others, lambda b: F.struct(
            F.col("_y").alias("a"), b.alias("b"), F.lit(True).alias("pos"),
            F.element_at("_probs", F.col("_y") + 1).alias("score"))),
        F.transform(others, lambda a: F.struct(
            a.alias("a"), F.col("_y").alias("b"), F.lit(False).alias("pos"),
            F.element_at("_probs", a + 1).alias("score"))),
    )).alias("e")).select(*g, "e.a", "e.b", "e.pos", "e.score")
    parts = _auc_parts(expanded, [*g, "a", "b"], F.col("pos"), F.col("score"))
    pair_auc = parts.where((F.col("positives") > 0) & (F.col("negatives") > 0)).select(
        *g, "a", "b", _auc_value(parts).alias("_pair_auc"),
        (F.col("positives") + F.col("negatives")).alias("w"))
    lo = pair_auc.where(F.col("a") < F.col("b")).alias("x")
    hi = pair_auc.where(F.col("a") > F.col("b")).alias("y")
    pairs = lo.join(hi, [*[F.col(f"x.{c}") == F.col(f"y.{c}") for c in g],
                         F.col("x.a") == F.col("y.b"), F.col("x.b") == F.col("y.a")])
    pairs = pairs.select(*[F.col(f"x.{c}").alias(c) for c in g],
                         ((F.col("x._pair_auc") + F.col("y._pair_auc")) / 2).alias("v"), F.col("x.w").alias("w"))
    weighted = pairs.groupBy(*g).agg(
        (F.sum(F.col("v") * F.col("w")) / F.sum("w")).alias("auc"))
    present = checked.groupBy(*g).agg(F.count_distinct("_y").cast("int").alias("classes_present"))
    out = present.join(weighted, g, "left")
    return out.select(*group_cols, "classes_present",
                      F.when(F.col("classes_present") >= 2, F.col("auc")).cast("double").alias("auc"))


def roc_curve(df: DataFrame, label_col: str, score_col: str,
              group_cols: Sequence[str] = (), positive_value=1) -> DataFrame:
    """One point per group and distinct score t: fpr and tpr counting score >= t."""
    ranked = _curve_counts(df, label_col, score_col, group_cols, positive_value)
    return ranked.select(*group_cols, F.col("_s").alias("threshold"),
                         _ratio(F.col("_neg_ge"), F.col("_N")).alias("fpr"),
                         _ratio(F.col("_pos_ge"), F.col("_P")).alias("tpr"))


def pr_curve(df: DataFrame, label_col: str, score_col: str,
             group_cols: Sequence[str] = (), positive_value=1) -> DataFrame:
    """One point per group and distinct score t: precision and recall counting score >= t."""
    ranked = _curve_counts(df, label_col, score_col, group_cols, positive_value)
    return ranked.select(*group_cols, F.col("_s").alias("threshold"),
                         _ratio(F.col("_pos_ge"), F.col("_pos_ge") + F.col("_neg_ge")).alias("precision"),
                         _ratio(F.col("_pos_ge"), F.col("_P")).alias("recall"))


def _curve_counts(df, label_col, score_col, group_cols, positive_value):
    g = list(group_cols)
    per_score = (df.select(*g, F.col(score_col).cast("double").alias("_s"),
                           (F.col(label_col) == F.lit(positive_value)).alias("_p"))
                 .groupBy(*g, "_s")
                 .agg(F.count_if(F.col("_p")).alias("_pos"), F.count_if(~F.col("_p")).alias("_neg")))
    ranked = running_totals(per_score, g, "_s", ["_pos", "_neg"], with_group_totals=True)
    return ranked.select(*g, "_s", F.col("_pos_all").alias("_P"), F.col("_neg_all").alias("_N"),
                         (F.col("_pos_all") - F.col("_pos_below")).alias("_pos_ge"),
                         (F.col("_neg_all") - F.col("_neg_below")).alias("_neg_ge"))


def accuracy(df: DataFrame, label_col: str, pred_col: str,
             group_cols: Sequence[str] = ()) -> DataFrame:
    ok = F.col(label_col) == F.col(pred_col)
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("rows"), F.count_if(ok).alias("correct"),
        _ratio(F.count_if(ok), F.count("*")).alias("accuracy"))


def weighted_prf(df: DataFrame, label_col: str, pred_col: str, classes: Sequence,
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 per class, weighted by true-class support.

    Every listed class takes part, also when absent; zero denominators give 0.
    """
    counts = df.groupBy(*group_cols).agg(*_class_counts(label_col, pred_col, classes))
    return counts.select(*group_cols, *_weighted_prf(len(classes)))


def _class_counts(label_col: str, pred_col: str, classes: Sequence) -> list[Column]:
    """Aggregates: rows, and per class its true positives, predictions and true rows."""
    y, p = F.col(label_col), F.col(pred_col)
    aggs = [F.count("*").alias("_n")]
    for i, c in enumerate(classes):
        aggs += [F.count_if((y == F.lit(c)) & (p == F.lit(c))).alias(f"_tp{i}"),
                 F.count_if(p == F.lit(c)).alias(f"_pp{i}"),
                 F.count_if(y == F.lit(c)).alias(f"_sp{i}")]
    return aggs


def _weighted_prf(classes: int) -> list[Column]:
    """``precision``, ``recall`` and ``f1`` from the aggregates of :func:`_class_counts`."""
    prec, rec, f1 = [], [], []
    for i in range(classes):
        pi = _ratio(F.col(f"_tp{i}"), F.col(f"_pp{i}"))
        ri = _ratio(F.col(f"_tp{i}"), F.col(f"_sp{i}"))
        fi = _ratio(2 * pi * ri, pi + ri)
        w = F.col(f"_sp{i}").cast("double")
        prec.append(pi * w)
        rec.append(ri * w)
        f1.append(fi * w)

    def total(parts):
        out = parts[0]
        for x in parts[1:]:
            out = out + x
        return _ratio(out, F.col("_n"))

    return [total(prec).alias("precision"), total(rec).alias("recall"), total(f1).alias("f1")]


def log_loss(df: DataFrame, label_col: str, score_col: str,
             group_cols: Sequence[str] = (), positive_value=1) -> DataFrame:
    """Mean negative natural-log probability of the true class, p clipped to [1e-15, 1 - 1e-15]."""
    loss = row_loss(label_col, score_col, positive_value)
    return df.groupBy(*group_cols).agg(F.count("*").alias("rows"), F.avg(loss).alias("log_loss"))


def row_loss(label_col: str, score_col: str, positive_value=1) -> Column:
    """One row's part of :func:`log_loss`."""
    p = F.least(F.greatest(F.col(score_col), F.lit(EPS)), F.lit(1 - EPS))
    return F.when(F.col(label_col) == F.lit(positive_value), -F.log(p)).otherwise(-F.log(1 - p))


def multiclass_log_loss(df: DataFrame, label_col: str, probs_col: str, classes: Sequence,
                        group_cols: Sequence[str] = ()) -> DataFrame:
    """Log loss over class-probability arrays: rows are clipped, renormalised,
    and the true class's share is scored."""
    loss = _multiclass_row_loss(label_col, probs_col, classes)
    return df.groupBy(*group_cols).agg(F.count("*").alias("rows"), F.avg(loss).alias("log_loss"))


def _multiclass_row_loss(label_col: str, probs_col: str, classes: Sequence) -> Column:
    clipped = F.transform(probs_col, lambda x: F.least(F.greatest(x, F.lit(EPS)), F.lit(1 - EPS)))
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label_col))
    p_true = F.element_at(clipped, idx.cast("int")) / F.aggregate(clipped, F.lit(0.0), lambda a, x: a + x)
    return -F.log(p_true)


def confusion_matrix(df: DataFrame, label_col: str, pred_col: str, classes: Sequence,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Counts per (label, predicted) cell for every pair of listed classes, zero
    cells included, with the share of the label's rows."""
    y, p = F.col(label_col), F.col(pred_col)
    cells = [(a, b) for a in classes for b in classes]
    counts = df.groupBy(*group_cols).agg(
        *[F.count_if((y == F.lit(a)) & (p == F.lit(b))).alias(f"_c{i}") for i, (a, b) in enumerate(cells)],
        *[F.count_if(y == F.lit(a)).alias(f"_t{j}") for j, a in enumerate(classes)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted"),
                 F.col(f"_c{i}").alias("rows"),
                 _ratio(F.col(f"_c{i}"), F.col(f"_t{classes.index(a)}")).alias("row_share"))
        for i, (a, b) in enumerate(cells)]))
    return counts.select(*group_cols, rows.alias("cell")).select(*group_cols, "cell.*")


# Metric names of the standard set, each reported under a prefix.
METRIC_NAMES = ("accuracy_score", "score", "precision_score", "recall_score",
                "f1_score", "log_loss", "roc_auc_score")


def binary_metric_set(df: DataFrame, label_col: str, score_col: str, pred_col: str,
                      prefix_col: str, positive_value=1, classes=(0, 1), one_class: str = "error") -> DataFrame:
    """The standard metric set as (metric, value) rows, one block per value of
    ``prefix_col`` (for example ``training_`` and ``test_``).  ``one_class`` as in :func:`roc_auc`."""
    auc = roc_auc(df, label_col, score_col, [prefix_col], positive_value, one_class)
    return _metric_rows(df, label_col, pred_col, row_loss(label_col, score_col, positive_value), classes, auc, prefix_col)


def multiclass_metric_set(df: DataFrame, label_col: str, probs_col: str, pred_col: str,
                          prefix_col: str, classes: tuple) -> DataFrame:
    """The standard metric set for more than two classes: one-vs-one ROC AUC and
    multiclass log loss over the class probabilities."""
    auc = roc_auc_one_vs_one(df, label_col, probs_col, classes, [prefix_col])
    return _metric_rows(df, label_col, pred_col, _multiclass_row_loss(label_col, probs_col, classes), classes, auc, prefix_col)


def _metric_rows(df: DataFrame, label_col: str, pred_col: str, loss: Column, classes: Sequence, auc: DataFrame,
                 prefix_col: str) -> DataFrame:
    """Everything but the AUC comes from one grouped aggregate."""
    right = F.count_if(F.col(label_col) == F.col(pred_col)).alias("_right")
    counts = df.groupBy(prefix_col).agg(*_class_counts(label_col, pred_col, classes), right, F.avg(loss).alias("log_loss"))
    wide = counts.select(prefix_col, _ratio(F.col("_right"), F.col("_n")).alias("accuracy"), *_weighted_prf(len(classes)),
                         "log_loss").join(auc.select(prefix_col, "auc"), prefix_col)
    return wide.select(
        F.explode(F.array(*[
            F.struct(F.concat(F.col(prefix_col), F.lit(name)).alias("metric"),
                     F.col(src).cast("double").alias("value"))
            for name, src in [("accuracy_score", "accuracy"), ("score", "accuracy"),
                              ("precision_score", "precision"), ("recall_score", "recall"),
                              ("f1_score", "f1"), ("log_loss", "log_loss"),
                              ("roc_auc_score", "auc")]])).alias("m")).select("m.*")
