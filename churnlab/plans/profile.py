"""Subscriber profile: cleaning rules and the static profile feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions import text as T
from churnlab.operators.feature_store import FeatureTable, read_feature_table, write_feature_table
from churnlab.sources.tables import read_table
from churnlab.workspace import run_folder

PROFILE_COLUMNS = ("customer_id", "gender", "has_partner", "dependents", "birth_year",
                   "region_code", "segment", "payment_method", "paperless_billing",
                   "total_charges")


def clean_profiles(subscribers: DataFrame) -> DataFrame:
    """One cleaned row per subscriber (see :mod:`churnlab.functions.text`)."""
    return subscribers.select(
        "customer_id",
        T.clean_gender("gender").alias("gender"),
        T.clean_yes_no("has_partner").alias("has_partner"),
        F.col("dependents").cast("int").alias("dependents"),
        T.clean_birth_year("birth_year").cast("int").alias("birth_year"),
        T.norm("region_code").alias("region_code"),
        T.norm("segment").alias("segment"),
        T.clean_payment_method("payment_method").alias("payment_method"),
        F.col("paperless_billing").cast("boolean").alias("paperless_billing"),
        T.parse_amount_text("total_charges_text").alias("total_charges"),
    )


def profile_feature_table(spark: SparkSession, data_dir: str,
                          name: str = "churn_features.profile_features") -> FeatureTable:
    return FeatureTable(name=name, df=clean_profiles(read_table(spark, data_dir, "subscribers")),
                        primary_keys=("customer_id",),
                        description="Cleaned subscriber profile, one row per customer")


def publish_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the profiles, check keys, overwrite the profile feature table and
    return what it stores."""
    table = profile_feature_table(spark, data_dir)
    write_feature_table(table, run_folder(spark, "feature_tables") + "/profile_features")
    return read_feature_table(spark, table.name).df


def profile_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of the profile categories with row counts and cleaned value."""
    subs = read_table(spark, data_dir, "subscribers")
    rules = {"gender": T.clean_gender, "has_partner": T.clean_yes_no,
             "segment": T.norm, "payment_method": T.clean_payment_method}
    long = subs.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 rule(c).cast("string").alias("clean_value"))
        for c, rule in rules.items()])).alias("x")).select("x.*")
    return long.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("rows"), F.first("clean_value").alias("clean_value"))


PROFILE_FEATURES_SQL = """
WITH s AS (SELECT *, lower(trim(gender)) g, lower(trim(has_partner)) hp,
                  trim(regexp_replace(trim(total_charges_text), '^(?i)EUR\\s*', '')) t
           FROM subscribers)
SELECT customer_id,
       CASE WHEN g IN ('female', 'f') THEN 'female' WHEN g IN ('male', 'm') THEN 'male' END AS gender,
       CASE WHEN hp IN ('yes', 'y') THEN true WHEN hp IN ('no', 'n') THEN false END AS has_partner,
       dependents,
       CASE WHEN birth_year BETWEEN 1905 AND 2010 THEN birth_year END AS birth_year,
       lower(trim(region_code)) AS region_code,
       lower(trim(segment)) AS segment,
       regexp_replace(lower(trim(payment_method)), '\\s+', '_', 'g') AS payment_method,
       paperless_billing,
       CASE WHEN regexp_full_match(t, '-?[0-9]+(,[0-9]+)+\\.[0-9]+') THEN TRY_CAST(replace(t, ',', '') AS DOUBLE)
            WHEN regexp_full_match(t, '-?[0-9]+,[0-9]+') THEN TRY_CAST(replace(t, ',', '.') AS DOUBLE)
            WHEN regexp_full_match(t, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS total_charges
FROM s
"""

PROFILE_VALUE_AUDIT_SQL = """
WITH v AS (
  SELECT 'gender' AS column_name, gender AS raw_value,
         CASE WHEN lower(trim(gender)) IN ('female', 'f') THEN 'female'
              WHEN lower(trim(gender)) IN ('male', 'm') THEN 'male' END AS clean_value FROM subscribers
  UNION ALL
  SELECT 'has_partner', has_partner,
         CASE WHEN lower(trim(has_partner)) IN ('yes', 'y') THEN 'true'
              WHEN lower(trim(has_partner)) IN ('no', 'n') THEN 'false' END FROM subscribers
  UNION ALL
  SELECT 'segment', segment, lower(trim(segment)) FROM subscribers
  UNION ALL
  SELECT 'payment_method', payment_method,
         regexp_replace(lower(trim(payment_method)), '\\s+', '_', 'g') FROM subscribers)
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS rows, any_value(clean_value) AS clean_value
FROM v GROUP BY column_name, raw_value
"""
