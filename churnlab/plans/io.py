"""Source, sink and preparation jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import prep
from churnlab.operators.feature_store import FeatureTable, read_feature_table, write_feature_table
from churnlab.operators.split import bernoulli_sample, stratified_split
from churnlab.sources import files
from churnlab.sources.tables import SCHEMAS, read_stored, read_table, table_path
from churnlab.sources.warehouse import load_query
from churnlab.workspace import run_folder

# Formats exercised by the write-and-read-back check.
CHECK_FORMATS = ("parquet", "orc", "json", "csv")

# Configured warehouse columns and label of the training source.
SOURCE_COLUMNS = ("customer_id", "as_of_ts", "segment", "payment_method", "paperless_billing",
                  "has_partner", "dependents", "birth_year")
SOURCE_LABEL = "churned"
SOURCE_QUERY = ("SELECT l.customer_id, l.as_of_ts, s.segment, s.payment_method, s.paperless_billing, "
                "s.has_partner, s.dependents, s.birth_year, l.churned "
                "FROM {labels} l JOIN {subscribers} s ON l.customer_id = s.customer_id")
KEY_COLS = ("customer_id", "as_of_ts")


def _subscriber_count(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "subscribers").count()


def source_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids 0 .. n - 1, n being the number of subscriber rows."""
    return files.id_range(spark, 0, _subscriber_count(spark, data_dir))


def write_readback_check(spark: SparkSession, data_dir: str,
                         configs: tuple[files.OutputConfig, ...] | None = None) -> DataFrame:
    """Write the id range twice in overwrite mode per configured output, read
    it back in the same format and summarise.  By default: parquet, orc, json
    and csv, each in a new folder."""
    ids = source_range(spark, data_dir)
    root = run_folder(spark, "readback")
    configs = configs or tuple(files.OutputConfig(fmt, f"{root}/{fmt}") for fmt in CHECK_FORMATS)
    out = None
    for cfg in configs:
        fmt, path = cfg.output_format, cfg.output_path or f"{root}/{cfg.output_format}"
        files.overwrite(ids, path, fmt, cfg.options)
        files.overwrite(ids, path, fmt, cfg.options)
        back = files.load(spark, path, fmt, schema="id BIGINT")
        row = back.agg(F.lit(fmt).alias("format"), F.count("*").alias("rows"),
                       F.coalesce(F.sum("id"), F.lit(0)).cast("bigint").alias("id_sum"),
                       F.min("id").alias("id_min"), F.max("id").alias("id_max"))
        out = row if out is None else out.unionByName(row)
    return out


def source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscribers table read with its declared schema, exactly as stored."""
    return files.load(spark, table_path(data_dir, "subscribers"), "parquet", SCHEMAS["subscribers"])


def sink_overwrite(spark: SparkSession, data_dir: str,
                   config: files.OutputConfig | None = None) -> DataFrame:
    """Overwrite the configured path twice (other rows first, then the labels)
    and read it back; Parquet in a new folder by default."""
    labels = read_table(spark, data_dir, "churn_labels")
    config = config or files.OutputConfig()
    path = config.output_path or run_folder(spark, "sink") + "/churn_labels"
    fmt = config.output_format
    files.overwrite(labels.where(F.col("churned") == 1).limit(1), path, fmt, config.options)
    files.overwrite(labels, path, fmt, config.options)
    return files.load(spark, path, fmt, SCHEMAS["churn_labels"])


def source_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured columns and label from the warehouse query."""
    return load_query(spark, SOURCE_QUERY, SOURCE_COLUMNS, SOURCE_LABEL,
                      tables={"labels": read_table(spark, data_dir, "churn_labels"),
                              "subscribers": read_table(spark, data_dir, "subscribers")})


def feature_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store segment and payment method as a keyed feature table and read it back."""
    subs = read_table(spark, data_dir, "subscribers").select("customer_id", "segment", "payment_method")
    table = FeatureTable(name="churn_features.subscriber_segments", df=subs,
                         primary_keys=("customer_id",),
                         description="Segment and payment method as stored, per customer")
    write_feature_table(table, run_folder(spark, "feature_tables") + "/subscriber_segments")
    return read_feature_table(spark, table.name).df


def feature_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profile, usage, billing and care tables and list them with key metadata."""
    from churnlab.plans.modeling import publish_and_load_feature_tables

    tables = publish_and_load_feature_tables(spark, data_dir, "churn_features")
    out = None
    for name in ("profile", "usage", "billing", "care"):
        t = tables[name]
        row = t.df.agg(F.count("*").alias("row_count")).select(
            F.lit(t.name).alias("table_name"),
            F.array(*[F.lit(k) for k in t.primary_keys]).alias("primary_keys"),
            F.lit(t.timestamp_key).cast("string").alias("timestamp_key"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def prep_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.select_columns(read_table(spark, data_dir, "subscribers"),
                               ["customer_id", "segment", "payment_method", "birth_year"])


def prep_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.drop_missing(read_table(spark, data_dir, "subscribers"),
                             ["customer_id", "gender", "birth_year", "dependents",
                              "payment_method", "paperless_billing"])


def split_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = {"labels": read_stored(spark, data_dir, "churn_labels"),
              "subscribers": read_stored(spark, data_dir, "subscribers")}
    rows = load_query(spark, SOURCE_QUERY, SOURCE_COLUMNS, SOURCE_LABEL, tables=stored)
    return prep.column_roles(spark, rows, KEY_COLS, SOURCE_LABEL)


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = read_stored(spark, data_dir, "subscribers")
    return prep.column_list(spark, prep.numeric_columns(subs, exclude=["customer_id"]))


def select_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = read_stored(spark, data_dir, "subscribers")
    return prep.column_list(spark, prep.categorical_columns(subs, exclude=["customer_id"]))


def stratified_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse rows with their exact stratified split (0.25 test, seed 42)."""
    rows = stratified_split(source_query(spark, data_dir), KEY_COLS, SOURCE_LABEL, 0.25, 42)
    return rows.select(*KEY_COLS, SOURCE_LABEL, "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stratified_split_rows(spark, data_dir)
    return rows.agg(F.count_if(F.col("split") == "train").alias("train_count"),
                    F.count_if(F.col("split") == "test").alias("test_count"))


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and class, zero cells included."""
    per_class = stratified_split_rows(spark, data_dir).groupBy(SOURCE_LABEL).agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"))
    return per_class.select(SOURCE_LABEL, F.explode(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train").alias("rows")),
        F.struct(F.lit("test").alias("split"), F.col("test").alias("rows")))).alias("x")
    ).select("x.split", SOURCE_LABEL, "x.rows")


def stratified_sample_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded per-class sample of the labels: 25% of non-churners, 75% of churners."""
    labels = read_table(spark, data_dir, "churn_labels")
    return bernoulli_sample(labels, KEY_COLS, SOURCE_LABEL, {0: 0.25, 1: 0.75}, seed=42)


SOURCE_RANGE_SQL = "SELECT range AS id FROM range(0, (SELECT count(*) FROM subscribers))"

WRITE_READBACK_CHECK_SQL = """
WITH n AS (SELECT count(*) AS n FROM subscribers)
SELECT f AS format, CAST(n AS BIGINT) AS rows, CAST(n * (n - 1) / 2 AS BIGINT) AS id_sum,
       CAST(CASE WHEN n > 0 THEN 0 END AS BIGINT) AS id_min, CAST(CASE WHEN n > 0 THEN n - 1 END AS BIGINT) AS id_max
FROM n, (VALUES ('parquet'), ('orc'), ('json'), ('csv')) t(f)
"""

SOURCE_LOAD_SQL = "SELECT * FROM subscribers"

SINK_OVERWRITE_SQL = "SELECT * FROM churn_labels"

SOURCE_QUERY_SQL = """
SELECT l.customer_id, l.as_of_ts, s.segment, s.payment_method, s.paperless_billing,
       s.has_partner, s.dependents, s.birth_year, l.churned
FROM churn_labels l JOIN subscribers s ON l.customer_id = s.customer_id
"""

FEATURE_TABLE_WRITE_SQL = "SELECT customer_id, segment, payment_method FROM subscribers"

PREP_SELECT_COLUMNS_SQL = "SELECT customer_id, segment, payment_method, birth_year FROM subscribers"

PREP_DROP_MISSING_SQL = """
SELECT customer_id, gender, birth_year, dependents, payment_method, paperless_billing FROM subscribers
WHERE customer_id IS NOT NULL AND gender IS NOT NULL AND birth_year IS NOT NULL
  AND dependents IS NOT NULL AND payment_method IS NOT NULL AND paperless_billing IS NOT NULL
"""

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM usage_feed"

# The quota rule restated: floor of n_c * n_train / n, leftover slots to the
# largest remainders, ties to the smaller label.
_QUOTAS = """
src AS (SELECT l.churned FROM churn_labels l JOIN subscribers s ON l.customer_id = s.customer_id),
tot AS (SELECT count(*) AS n, count(*) - CAST(ceil(0.25 * count(*)) AS BIGINT) AS n_train FROM src),
cls AS (SELECT churned, count(*) AS n_c FROM src GROUP BY churned),
q AS (SELECT churned, n_c, (n_c * n_train) // n AS base, (n_c * n_train) % n AS rem, n, n_train FROM cls, tot),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, churned) AS pos,
             n_train - sum(base) OVER () AS leftover FROM q),
quota AS (SELECT churned, n_c, base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END AS n_tr FROM r)"""

SPLIT_COUNTS_SQL = f"""
WITH {_QUOTAS}
SELECT CAST(sum(n_tr) AS BIGINT) AS train_count, CAST(sum(n_c - n_tr) AS BIGINT) AS test_count FROM quota
"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH {_QUOTAS}
SELECT 'train' AS split, churned, CAST(n_tr AS BIGINT) AS rows FROM quota
UNION ALL
SELECT 'test' AS split, churned, CAST(n_c - n_tr AS BIGINT) AS rows FROM quota
"""
