"""Monitoring of deployed churn models from their score log.

Scores are joined to the official labels on (customer_id, as_of_ts) and the
metric operators run grouped by model version (and snapshot).  Nothing is
collected: every result is an aggregate over the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.time import ts_literal, utc
from churnlab.operators import metrics as M
from churnlab.sources.tables import read_table

# Churn reasons scored by reason_probs, in array order.
REASON_CLASSES = ("competitor", "price", "relocation", "service")


def scored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-log rows that have an official label, with the label columns."""
    scores = read_table(spark, data_dir, "score_log")
    labels = read_table(spark, data_dir, "churn_labels").select(
        "customer_id", "as_of_ts", "churned", "churn_reason", "downgraded")
    return scores.join(labels, ["customer_id", "as_of_ts"], "inner")


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored labels with a usable churn probability."""
    return M.valid_scores(scored_labels(spark, data_dir), "p_churn")


def _with_prediction(spark, data_dir):
    return scored_labels(spark, data_dir).where(F.col("predicted").isNotNull())


def roc_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of p_churn against churned per model version."""
    return M.roc_auc(labelled_scores(spark, data_dir), "churned", "p_churn", ["model_version"])


def roc_auc_binned_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned (fast, approximate) ROC AUC per model version."""
    return M.roc_auc_binned(labelled_scores(spark, data_dir), "churned", "p_churn", ["model_version"])


def reason_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-one AUC of the churn-reason probabilities on churned customers."""
    rows = (scored_labels(spark, data_dir)
            .where((F.col("churned") == 1) & F.col("churn_reason").isNotNull()
                   & F.col("reason_probs").isNotNull()))
    return M.roc_auc_one_vs_one(rows, "churn_reason", "reason_probs", REASON_CLASSES,
                                ["model_version"])


def multilabel_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of churned (by p_churn) and downgraded (by p_downgrade), weighted by positives."""
    rows = labelled_scores(spark, data_dir)
    both = rows.select("model_version", F.explode(F.array(
        F.struct(F.lit("churned").alias("target"), F.col("churned").alias("y"),
                 F.col("p_churn").alias("s")),
        F.struct(F.lit("downgraded").alias("target"), F.col("downgraded").alias("y"),
                 F.col("p_downgrade").alias("s")))).alias("t")).select("model_version", "t.*")
    per = M.roc_auc(both, "y", "s", ["model_version", "target"])
    c, d = F.col("target") == "churned", F.col("target") == "downgraded"
    out = per.groupBy("model_version").agg(
        F.max(F.when(c, F.col("auc"))).alias("auc_churned"),
        F.max(F.when(d, F.col("auc"))).alias("auc_downgraded"),
        (F.sum(F.col("auc") * F.col("positives")) / F.sum("positives")).alias("auc"))
    return out


def accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(_with_prediction(spark, data_dir), "churned", "predicted", ["model_version"])


def weighted_prf_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.weighted_prf(_with_prediction(spark, data_dir), "churned", "predicted", (0, 1),
                          ["model_version"])


def log_loss_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.log_loss(labelled_scores(spark, data_dir), "churned", "p_churn", ["model_version"])


def confusion_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(_with_prediction(spark, data_dir), "churned", "predicted", [0, 1],
                              ["model_version"])


def roc_curve_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(labelled_scores(spark, data_dir), "churned", "p_churn", ["model_version"])


def pr_curve_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_curve(labelled_scores(spark, data_dir), "churned", "p_churn", ["model_version"])


def evaluate_snapshot_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard metric set of model v3: the 2025-10-01 snapshot as ``training_``
    rows and the 2026-01-01 snapshot as ``test_`` rows."""
    rows = (labelled_scores(spark, data_dir)
            .where((F.col("model_version") == "v3") & F.col("predicted").isNotNull()))
    prefix = (F.when(F.col("as_of_ts") == ts_literal(utc(2025, 10, 1)), F.lit("training_"))
              .when(F.col("as_of_ts") == ts_literal(utc(2026, 1, 1)), F.lit("test_")))
    rows = rows.withColumn("prefix", prefix).where(F.col("prefix").isNotNull())
    return M.binary_metric_set(rows, "churned", "p_churn", "predicted", "prefix")


def metrics_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring table: per model version and snapshot, rows, positives, AUC,
    log loss, accuracy and the number of score rows without a label."""
    g = ["model_version", "as_of_ts"]
    scores = read_table(spark, data_dir, "score_log")
    labels = read_table(spark, data_dir, "churn_labels").select(
        "customer_id", "as_of_ts", "churned", F.lit(True).alias("_labelled"))
    joined = scores.join(labels, ["customer_id", "as_of_ts"], "left")
    valid = F.col("_labelled").isNotNull() & F.col("p_churn").isNotNull() & ~F.isnan("p_churn")
    counts = joined.groupBy(*g).agg(
        F.count_if(valid).alias("rows"), F.count_if(valid & (F.col("churned") == 1)).alias("positives"),
        F.count_if(valid & (F.col("churned") == F.col("predicted"))).alias("_right"),
        F.count(F.when(valid, F.col("predicted"))).alias("_predicted"),
        F.avg(F.when(valid, M.row_loss("churned", "p_churn"))).alias("log_loss"),
        F.count_if(F.col("_labelled").isNull()).alias("unmatched"))
    auc = M.roc_auc(joined.where(valid), "churned", "p_churn", g, one_class="null").select(*g, "auc")
    return counts.join(auc, g, "left").select(
        *g, "rows", "positives", "auc", "log_loss",
        F.try_divide(F.col("_right").cast("double"), F.col("_predicted")).alias("accuracy"), "unmatched")


# Reference SQL (DuckDB) over views named after the tables.

_SCORED = """
scored AS (
  SELECT s.model_version, s.as_of_ts, s.p_churn, s.predicted, s.reason_probs, s.p_downgrade,
         l.churned, l.churn_reason, l.downgraded
  FROM score_log s JOIN churn_labels l
    ON s.customer_id = l.customer_id AND s.as_of_ts = l.as_of_ts),
valid AS (SELECT * FROM scored WHERE p_churn IS NOT NULL AND NOT isnan(p_churn))"""

# Mann-Whitney form: AUC from the mid-ranks of the positives.
ROC_AUC_BY_VERSION_SQL = f"""
WITH {_SCORED},
ranked AS (
  SELECT model_version, churned,
         (rank() OVER w + rank() OVER w + count(*) OVER (PARTITION BY model_version, p_churn) - 1) / 2.0 AS r
  FROM valid WINDOW w AS (PARTITION BY model_version ORDER BY p_churn))
SELECT model_version,
       CAST(sum(CASE WHEN churned = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CAST(sum(CASE WHEN churned = 1 THEN 0 ELSE 1 END) AS BIGINT) AS negatives,
       (sum(CASE WHEN churned = 1 THEN r ELSE 0 END)
         - sum(CASE WHEN churned = 1 THEN 1 ELSE 0 END) * (sum(CASE WHEN churned = 1 THEN 1 ELSE 0 END) + 1) / 2.0)
       / (sum(CASE WHEN churned = 1 THEN 1 ELSE 0 END) * 1.0 * sum(CASE WHEN churned = 1 THEN 0 ELSE 1 END)) AS auc
FROM ranked GROUP BY model_version
"""

ACCURACY_BY_VERSION_SQL = f"""
WITH {_SCORED}
SELECT model_version, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN predicted = churned THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN predicted = churned THEN 1 ELSE 0 END) * 1.0 / count(*) AS accuracy
FROM scored WHERE predicted IS NOT NULL GROUP BY model_version
"""

WEIGHTED_PRF_BY_VERSION_SQL = f"""
WITH {_SCORED},
base AS (SELECT * FROM scored WHERE predicted IS NOT NULL),
classes AS (SELECT DISTINCT model_version, c FROM base, (VALUES (0), (1)) t(c)),
per AS (
  SELECT k.model_version, k.c,
         count(*) FILTER (WHERE b.churned = k.c AND b.predicted = k.c) AS tp,
         count(*) FILTER (WHERE b.predicted = k.c) AS pp,
         count(*) FILTER (WHERE b.churned = k.c) AS sp
  FROM classes k JOIN base b ON b.model_version = k.model_version GROUP BY 1, 2),
prf AS (
  SELECT model_version, sp,
         CASE WHEN pp = 0 THEN 0 ELSE tp * 1.0 / pp END AS p,
         CASE WHEN sp = 0 THEN 0 ELSE tp * 1.0 / sp END AS r FROM per)
SELECT model_version,
       sum(p * sp) / sum(sp) AS precision, sum(r * sp) / sum(sp) AS recall,
       sum(CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END * sp) / sum(sp) AS f1
FROM prf GROUP BY model_version
"""

LOG_LOSS_BY_VERSION_SQL = f"""
WITH {_SCORED},
clipped AS (SELECT model_version, churned, least(greatest(p_churn, 1e-15), 1 - 1e-15) AS p FROM valid)
SELECT model_version, CAST(count(*) AS BIGINT) AS rows,
       avg(CASE WHEN churned = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS log_loss
FROM clipped GROUP BY model_version
"""

CONFUSION_BY_VERSION_SQL = f"""
WITH {_SCORED},
base AS (SELECT * FROM scored WHERE predicted IS NOT NULL),
cells AS (SELECT DISTINCT model_version, a AS label, b AS predicted
          FROM base, (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(b)),
cnt AS (
  SELECT c.model_version, c.label, c.predicted,
         count(b.churned) AS rows
  FROM cells c LEFT JOIN base b
    ON b.model_version = c.model_version AND b.churned = c.label AND b.predicted = c.predicted
  GROUP BY 1, 2, 3)
SELECT model_version, label, predicted, CAST(rows AS BIGINT) AS rows,
       coalesce(rows * 1.0 / nullif(sum(rows) OVER (PARTITION BY model_version, label), 0), 0) AS row_share
FROM cnt
"""

ROC_CURVE_BY_VERSION_SQL = f"""
WITH {_SCORED},
t AS (SELECT DISTINCT model_version, p_churn AS threshold FROM valid),
tot AS (SELECT model_version, sum(CASE WHEN churned = 1 THEN 1 ELSE 0 END) AS P,
               sum(CASE WHEN churned = 1 THEN 0 ELSE 1 END) AS N FROM valid GROUP BY 1)
SELECT t.model_version, t.threshold,
       coalesce((SELECT count(*) FROM valid v WHERE v.model_version = t.model_version
                 AND v.p_churn >= t.threshold AND v.churned <> 1) * 1.0 / nullif(tot.N, 0), 0) AS fpr,
       coalesce((SELECT count(*) FROM valid v WHERE v.model_version = t.model_version
                 AND v.p_churn >= t.threshold AND v.churned = 1) * 1.0 / nullif(tot.P, 0), 0) AS tpr
FROM t JOIN tot USING (model_version)
"""

PR_CURVE_BY_VERSION_SQL = f"""
WITH {_SCORED},
t AS (SELECT DISTINCT model_version, p_churn AS threshold FROM valid),
tot AS (SELECT model_version, sum(CASE WHEN churned = 1 THEN 1 ELSE 0 END) AS P FROM valid GROUP BY 1),
c AS (
  SELECT t.model_version, t.threshold,
         count(*) FILTER (WHERE v.churned = 1) AS tp, count(*) AS k
  FROM t JOIN valid v ON v.model_version = t.model_version AND v.p_churn >= t.threshold
  GROUP BY 1, 2)
SELECT c.model_version, c.threshold, c.tp * 1.0 / c.k AS precision,
       coalesce(c.tp * 1.0 / nullif(tot.P, 0), 0) AS recall
FROM c JOIN tot USING (model_version)
"""

SCORE_METRICS_BY_SNAPSHOT_SQL = """
WITH j AS (
  SELECT s.model_version, s.as_of_ts, s.p_churn, s.predicted, l.churned, l.customer_id IS NOT NULL AS labelled
  FROM score_log s LEFT JOIN churn_labels l ON s.customer_id = l.customer_id AND s.as_of_ts = l.as_of_ts),
g AS (SELECT model_version, as_of_ts, CAST(count(*) FILTER (WHERE NOT labelled) AS BIGINT) AS unmatched
      FROM j GROUP BY 1, 2),
v AS (SELECT * FROM j WHERE labelled AND p_churn IS NOT NULL AND NOT isnan(p_churn)),
r AS (SELECT *, (rank() OVER w + rank() OVER w
                 + count(*) OVER (PARTITION BY model_version, as_of_ts, p_churn) - 1) / 2.0 AS mid
      FROM v WINDOW w AS (PARTITION BY model_version, as_of_ts ORDER BY p_churn)),
m AS (
  SELECT model_version, as_of_ts, count(*) AS n, sum(churned) AS pos,
         sum(CASE WHEN churned = 1 THEN mid ELSE 0 END) AS rank_sum,
         avg(CASE WHEN churned = 1 THEN -ln(least(greatest(p_churn, 1e-15), 1 - 1e-15))
                  ELSE -ln(1 - least(greatest(p_churn, 1e-15), 1 - 1e-15)) END) AS log_loss,
         avg(CASE WHEN predicted = churned THEN 1.0 ELSE 0.0 END) FILTER (WHERE predicted IS NOT NULL) AS accuracy
  FROM r GROUP BY 1, 2)
SELECT g.model_version, g.as_of_ts, CAST(coalesce(m.n, 0) AS BIGINT) AS rows,
       CAST(coalesce(m.pos, 0) AS BIGINT) AS positives,
       CASE WHEN m.pos > 0 AND m.pos < m.n
            THEN (m.rank_sum - m.pos * (m.pos + 1) / 2.0) / (m.pos * 1.0 * (m.n - m.pos)) END AS auc,
       m.log_loss, m.accuracy, g.unmatched
FROM g LEFT JOIN m ON g.model_version = m.model_version AND g.as_of_ts = m.as_of_ts
"""

EVALUATE_SPLITS_SQL = """
WITH v AS (
  SELECT CASE WHEN s.as_of_ts = TIMESTAMPTZ '2025-10-01 00:00:00+00' THEN 'training_' ELSE 'test_' END AS prefix,
         s.p_churn AS p, s.predicted AS pred, l.churned AS y
  FROM score_log s JOIN churn_labels l ON s.customer_id = l.customer_id AND s.as_of_ts = l.as_of_ts
  WHERE s.model_version = 'v3' AND s.p_churn IS NOT NULL AND NOT isnan(s.p_churn) AND s.predicted IS NOT NULL
    AND s.as_of_ts IN (TIMESTAMPTZ '2025-10-01 00:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00')),
r AS (SELECT *, (rank() OVER w + rank() OVER w + count(*) OVER (PARTITION BY prefix, p) - 1) / 2.0 AS mid
      FROM v WINDOW w AS (PARTITION BY prefix ORDER BY p)),
per_class AS (
  SELECT prefix, c, count(*) FILTER (WHERE y = c AND pred = c) AS tp,
         count(*) FILTER (WHERE pred = c) AS pp, count(*) FILTER (WHERE y = c) AS sp
  FROM v, (VALUES (0), (1)) t(c) GROUP BY 1, 2),
prf AS (
  SELECT prefix, sum(CASE WHEN pp = 0 THEN 0 ELSE tp * 1.0 / pp END * sp) / sum(sp) AS precision,
         sum(CASE WHEN sp = 0 THEN 0 ELSE tp * 1.0 / sp END * sp) / sum(sp) AS recall,
         sum(CASE WHEN pp = 0 OR sp = 0 OR tp = 0 THEN 0
                  ELSE 2 * (tp * 1.0 / pp) * (tp * 1.0 / sp) / ((tp * 1.0 / pp) + (tp * 1.0 / sp)) END * sp) / sum(sp) AS f1
  FROM per_class GROUP BY 1),
m AS (
  SELECT prefix, avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) AS acc,
         avg(CASE WHEN y = 1 THEN -ln(least(greatest(p, 1e-15), 1 - 1e-15))
                  ELSE -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END) AS ll,
         (sum(CASE WHEN y = 1 THEN mid ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0)
           / (sum(y) * 1.0 * (count(*) - sum(y))) AS auc
  FROM r GROUP BY 1)
SELECT prefix || name AS metric, value FROM (
  SELECT m.prefix, x.name, x.value
  FROM m JOIN prf USING (prefix),
  LATERAL (VALUES ('accuracy_score', m.acc), ('score', m.acc), ('precision_score', prf.precision),
                  ('recall_score', prf.recall), ('f1_score', prf.f1), ('log_loss', m.ll),
                  ('roc_auc_score', m.auc)) x(name, value))
"""
