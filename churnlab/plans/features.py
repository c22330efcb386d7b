"""The labelled training set and its preparation steps.

Labels are joined to the profile table by customer_id and, as of each label
snapshot, to the plan, usage, billing and care feature tables.  The
preparation jobs (medians, vocabularies, one-hot, assembled vectors, null
profile) run on that set with its exact stratified split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.time import whole_days_between
from churnlab.operators import encode, impute
from churnlab.operators.dictionary import build_dictionary, encode_positions
from churnlab.operators.feature_store import FeatureTable
from churnlab.operators.lookup import asof_matches, training_set as apply_lookups
from churnlab.operators.split import stratified_split
from churnlab.plans.billing import BILLING_FEATURES_SQL, billing_feature_table
from churnlab.plans.care import care_feature_table
from churnlab.plans.profile import PROFILE_FEATURES_SQL, profile_feature_table
from churnlab.plans.subscriptions import plan_feature_table
from churnlab.plans.usage import usage_feature_table
from churnlab.sources.tables import read_table
from churnlab.workspace import materialize

KEY_COLS = ("customer_id", "as_of_ts")
LABEL_COL = "churned"
TEST_SIZE = 0.25
SEED = 42

# Features taken from each table, in lookup order (None = all its features).
LOOKUP_FEATURES = {
    "profile": None,
    "plan": ("contract_type", "internet_service", "monthly_charge", "addon_count"),
    "usage": ("events_30d", "data_kb_30d", "charge_30d"),
    "billing": ("late_6m", "unpaid_now"),
    "care": ("tickets_90d", "cancel_requests_90d"),
}

NUMERIC_FEATURES = ("dependents", "birth_year", "total_charges", "monthly_charge", "addon_count",
                    "events_30d", "data_kb_30d", "charge_30d", "late_6m", "unpaid_now",
                    "tickets_90d", "cancel_requests_90d", "has_partner", "paperless_billing")
CATEGORICAL_FEATURES = ("gender", "region_code", "segment", "payment_method", "contract_type",
                        "internet_service")


def feature_tables(spark: SparkSession, data_dir: str) -> dict[str, FeatureTable]:
    """The five feature tables, as DataFrames with their key metadata."""
    return {"profile": profile_feature_table(spark, data_dir),
            "plan": plan_feature_table(spark, data_dir),
            "usage": usage_feature_table(spark, data_dir),
            "billing": billing_feature_table(spark, data_dir),
            "care": care_feature_table(spark, data_dir)}


def build_training_set(labels: DataFrame, tables: dict[str, FeatureTable],
                       extra_label_cols: Sequence[str] = ()) -> DataFrame:
    left = labels.select(*KEY_COLS, LABEL_COL, *extra_label_cols)
    lookups = [(tables[name], feats) for name, feats in LOOKUP_FEATURES.items()]
    return apply_lookups(left, "as_of_ts", lookups)


def training_rows(spark: SparkSession, data_dir: str,
                  extra_label_cols: Sequence[str] = ()) -> DataFrame:
    labels = read_table(spark, data_dir, "churn_labels")
    return build_training_set(labels, feature_tables(spark, data_dir), extra_label_cols)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with profile features and as-of plan, usage, billing and care features."""
    return training_rows(spark, data_dir)


def split_training_rows(spark: SparkSession, data_dir: str, tables: dict[str, FeatureTable] | None = None) -> DataFrame:
    """The training set with its exact stratified split (test share 0.25, seed 42).

    ``tables`` are the feature tables, where the caller has them already.

    The assembled set is checkpointed once, so the split's class counts, the
    fit statistics and the final rows all read it instead of re-running every
    lookup."""
    labels = read_table(spark, data_dir, "churn_labels")
    rows = materialize(build_training_set(labels, tables or feature_tables(spark, data_dir)), "training_set")
    return materialize(stratified_split(rows, KEY_COLS, LABEL_COL, TEST_SIZE, SEED), "split")


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training medians of the numeric features (booleans as 0/1)."""
    meds = impute.exact_medians(_train(split_training_rows(spark, data_dir)), NUMERIC_FEATURES)
    return meds.select("column_name", "present", "median")


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate training medians (percentile_approx), the option for very large columns."""
    meds = impute.approx_medians(_train(split_training_rows(spark, data_dir)), NUMERIC_FEATURES)
    return meds.select("column_name", "present", "median")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training-set row with numeric features filled by training medians."""
    rows = split_training_rows(spark, data_dir)
    medians = impute.collect_medians(impute.exact_medians(_train(rows), NUMERIC_FEATURES))
    filled = impute.impute(rows, medians)
    return filled.select(*KEY_COLS, "split", *[f"{c}_imp" for c in NUMERIC_FEATURES
                                               if medians[c] is not None])


def categorical_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted training categories of each categorical feature, with row counts."""
    vocab = encode.vocabulary(_train(split_training_rows(spark, data_dir)), CATEGORICAL_FEATURES)
    return vocab.select("column_name", "category", "position", "train_rows")


def _fitted(rows: DataFrame):
    train = _train(rows)
    medians = impute.collect_medians(impute.exact_medians(train, NUMERIC_FEATURES))
    vocab = encode.collect_vocabulary(encode.vocabulary(train, CATEGORICAL_FEATURES),
                                      CATEGORICAL_FEATURES)
    return medians, vocab


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training-set row and categorical column, the 0/1 vector over the training vocabulary."""
    rows = split_training_rows(spark, data_dir)
    _, vocab = _fitted(rows)
    return encode.one_hot_long(rows, KEY_COLS, vocab)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed numeric values followed by the one-hot blocks, as one dense array."""
    rows = split_training_rows(spark, data_dir)
    medians, vocab = _fitted(rows)
    numeric = [impute.fill_expression(c, m) for c, m in medians.items() if m is not None]
    blocks = [F.array(*numeric)] + [encode.one_hot(c, cats) for c, cats in vocab.items()]
    return rows.select(*KEY_COLS, "split", LABEL_COL, F.concat(*blocks).alias("features"))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per feature and split, and rows with no missing feature."""
    rows = split_training_rows(spark, data_dir)
    feats = [c for c in rows.columns if c not in (*KEY_COLS, LABEL_COL, "split")]
    types = dict(rows.dtypes)

    def missing(c):
        m = F.col(c).isNull()
        return m | F.isnan(F.col(c)) if types[c] in ("double", "float") else m

    complete = F.lit(True)
    for c in feats:
        complete = complete & ~missing(c)
    counts = rows.groupBy("split").agg(
        F.count("*").alias("rows"), F.count_if(complete).alias("complete_rows"),
        *[F.count_if(missing(c)).alias(f"_m{i}") for i, c in enumerate(feats)])
    long = counts.select("split", "rows", "complete_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(feats)])).alias("x"))
    return long.select("x.column_name", "split", "rows", "x.missing",
                       (F.col("x.missing") / F.col("rows")).alias("missing_share"), "complete_rows")


def lookup_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per time-series feature table: label rows, matches, matches from after
    the snapshot (must be 0) and the oldest match's age in days."""
    labels = read_table(spark, data_dir, "churn_labels").select(*KEY_COLS)
    probes = labels.dropna().distinct()
    tables = feature_tables(spark, data_dir)
    parts = []
    for name in ("plan", "usage", "billing", "care"):
        t = tables[name]
        m = asof_matches(probes, t, "as_of_ts", [], matched_col="matched_ts")
        per_row = labels.join(m, list(KEY_COLS), "left")
        audit = per_row.agg(
            F.count("*").alias("label_rows"),
            F.count_if(F.col("matched_ts").isNotNull()).alias("matched"),
            F.count_if(F.col("matched_ts") > F.col("as_of_ts")).alias("future_used"),
            F.max(whole_days_between("as_of_ts", "matched_ts")).alias("max_age_days"))
        parts.append(audit.select(F.lit(f"{name}_features").alias("feature_table"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feature_table", "label_rows", "matched", "future_used", "max_age_days")


# Candidate keys of raw tables checked before publishing them as feature tables.
KEY_CANDIDATES = (
    ("plan_history", ("change_id",)),
    ("invoices", ("customer_id", "period_start")),
    ("churn_labels", ("customer_id", "as_of_ts")),
    ("support_tickets", ("customer_id", "opened_ts")),
)


def feature_table_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null keys, repeated keys and surplus rows of each candidate key."""
    out = None
    for name, keys in KEY_CANDIDATES:
        df = read_table(spark, data_dir, name)
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        per_key = df.groupBy(*keys).agg(F.count("*").alias("_n"), F.max(any_null).alias("_null"))
        row = per_key.agg(
            F.sum("_n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_keys"),
            F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("repeated_keys"),
            F.coalesce(F.sum(F.when(~F.col("_null"), F.col("_n") - 1)), F.lit(0)).alias("extra_rows"))
        row = row.select(F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                         F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                         F.col("null_keys").cast("bigint"), F.col("repeated_keys").cast("bigint"),
                         F.col("extra_rows").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out


FEATURE_TABLE_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{",".join(keys)}' AS key_columns, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {" OR ".join(f"{k} IS NULL" for k in keys)}) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT {", ".join(keys)} FROM {name}
             WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)}
             GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST(count(*) FILTER (WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)})
            - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(keys)} FROM {name}
               WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)})) AS BIGINT) AS extra_rows
FROM {name}""" for name, keys in KEY_CANDIDATES)


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with profile features looked up by customer_id."""
    from churnlab.operators.lookup import lookup

    labels = read_table(spark, data_dir, "churn_labels").select(*KEY_COLS, LABEL_COL)
    table = profile_feature_table(spark, data_dir)
    return lookup(labels, table, ["segment", "payment_method", "paperless_billing", "total_charges"])


def feature_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with the latest billing feature row at or before each snapshot."""
    from churnlab.operators.lookup import lookup_asof

    labels = read_table(spark, data_dir, "churn_labels").select(*KEY_COLS, LABEL_COL)
    table = billing_feature_table(spark, data_dir)
    return lookup_asof(labels, table, "as_of_ts",
                       ["bills_6m", "late_6m", "amount_due_6m", "unpaid_now"], matched_col="matched_ts")


FEATURE_LOOKUP_SQL = f"""
WITH pf AS ({PROFILE_FEATURES_SQL})
SELECT l.customer_id, l.as_of_ts, l.churned, pf.segment, pf.payment_method, pf.paperless_billing,
       pf.total_charges
FROM churn_labels l LEFT JOIN pf ON pf.customer_id = l.customer_id
"""

FEATURE_LOOKUP_ASOF_SQL = f"""
WITH bf AS ({BILLING_FEATURES_SQL})
SELECT l.customer_id, l.as_of_ts, l.churned, bf.feature_ts AS matched_ts, bf.bills_6m, bf.late_6m,
       bf.amount_due_6m, bf.unpaid_now
FROM churn_labels l ASOF LEFT JOIN bf ON bf.customer_id = l.customer_id AND l.as_of_ts >= bf.feature_ts
"""


# Text columns of the subscribers, in the order of their positions.
TEXT_COLUMNS = ("account_code", "gender", "has_partner", "region_code", "postal_code", "segment",
                "payment_method", "total_charges_text")


def encode_large_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled subscribers with the one-hot positions of their text columns.

    Categories are those of all snapshots before the latest one."""
    labels = read_table(spark, data_dir, "churn_labels").select(*KEY_COLS)
    rows = labels.join(read_table(spark, data_dir, "subscribers").select("customer_id", *TEXT_COLUMNS), "customer_id")
    latest = rows.agg(F.max("as_of_ts").alias("latest"))
    train = rows.join(latest, F.col("as_of_ts") < F.col("latest")).drop("latest")
    dictionary = build_dictionary(train, TEXT_COLUMNS)
    return encode_positions(rows, KEY_COLS, TEXT_COLUMNS, dictionary).select(
        *KEY_COLS, F.lit(dictionary.count()).cast("bigint").alias("size"), "positions")


ENCODE_LARGE_VOCABULARIES_SQL = f"""
WITH r AS (SELECT l.customer_id, l.as_of_ts, {", ".join(TEXT_COLUMNS)} FROM churn_labels l JOIN subscribers USING (customer_id)),
x AS ({" UNION ALL ".join(f"SELECT customer_id, as_of_ts, {i} AS i, {c} AS v FROM r" for i, c in enumerate(TEXT_COLUMNS))}),
d AS (SELECT i, v, row_number() OVER (ORDER BY i, v NULLS LAST) - 1 AS p
      FROM (SELECT DISTINCT i, v FROM x WHERE as_of_ts < (SELECT max(as_of_ts) FROM r))),
f AS (SELECT customer_id, as_of_ts, list(p ORDER BY p) AS p FROM x JOIN d ON x.i = d.i AND x.v IS NOT DISTINCT FROM d.v GROUP BY ALL)
SELECT r.customer_id, r.as_of_ts, (SELECT count(*) FROM d) AS size, coalesce(f.p, []) AS positions
FROM r LEFT JOIN f ON f.customer_id = r.customer_id AND f.as_of_ts = r.as_of_ts
"""
