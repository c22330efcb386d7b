"""Keyed feature tables: catalog tables whose keys are stored as table metadata.

A feature table has primary keys, at most one timestamp key (a time-series
table read point-in-time), an optional description and an optional label
column that is stored but never offered as a feature.  Writing checks that
keys are non-null and unique in one aggregation over the written rows and
replaces the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.workspace import checkpoint_root

PROP_KEYS = "churnlab.primary_keys"
PROP_TS = "churnlab.timestamp_key"
PROP_LABEL = "churnlab.label_col"
PROP_DESCRIPTION = "comment"


@dataclass(frozen=True)
class FeatureTable:
    """A feature table's rows and key metadata."""

    name: str
    df: DataFrame = field(compare=False)
    primary_keys: tuple[str, ...]
    timestamp_key: str | None = None
    description: str | None = None
    label_col: str | None = None

    @property
    def key_columns(self) -> list[str]:
        return [*self.primary_keys, *([self.timestamp_key] if self.timestamp_key else [])]

    @property
    def feature_columns(self) -> list[str]:
        skip = set(self.key_columns) | ({self.label_col} if self.label_col else set())
        return [c for c in self.df.columns if c not in skip]

    def spec(self, features: Sequence[str] | None = None) -> dict:
        """Lookup spec saved with a model: table, keys, timestamp key, features taken (``None`` = all)."""
        return {"table": self.name, "primary_keys": list(self.primary_keys), "timestamp_key": self.timestamp_key,
                "features": self.feature_columns if features is None else list(features)}


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows with a null key column, and key values held by more than one row."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_n"), F.max(any_null).alias("_null"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_rows"),
                       F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("repeated_keys"))


def validate_keys(df: DataFrame, keys: Sequence[str]) -> None:
    row = key_violations(df, keys).first()
    if row["null_rows"]:
        raise ValueError(f"feature table keys {list(keys)} have {row['null_rows']} null rows")
    if row["repeated_keys"]:
        raise ValueError(f"feature table keys {list(keys)} repeat for {row['repeated_keys']} values")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_feature_table(table: FeatureTable, location: str) -> None:
    """Write the rows once to ``location``, check their keys there, then
    create or replace the catalog table over that folder.

    The rows are computed once; a table whose keys are null or repeated is
    never registered.  ``location`` must be a new folder (each run takes one),
    so the table it replaces keeps its files until the new one is in place.
    """
    if table.timestamp_key and table.timestamp_key in table.primary_keys:
        raise ValueError("the timestamp key must not also be a primary key")
    spark = table.df.sparkSession
    table.df.write.parquet(location)
    validate_keys(spark.read.parquet(location), table.key_columns)
    database = table.name.split(".")[0] if "." in table.name else None
    if database:
        where = f"{checkpoint_root(spark)}/churnlab/databases/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_text(where)}")
    spark.sql(f"DROP TABLE IF EXISTS {table.name}")
    spark.sql(f"CREATE TABLE {table.name} USING parquet LOCATION {_sql_text(location)}")
    props = {PROP_KEYS: ",".join(table.primary_keys), PROP_TS: table.timestamp_key or "",
             PROP_LABEL: table.label_col or ""}
    if table.description:
        props[PROP_DESCRIPTION] = table.description
    body = ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in props.items())
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ({body})")


def merge_feature_rows(spark: SparkSession, name: str, rows: DataFrame, location: str) -> None:
    """Replace the stored rows that share a key with ``rows`` and add the others; key metadata stays.

    The merged table is written whole to ``location``, a new folder, so readers of the old
    one are not disturbed and merging the same rows again changes nothing."""
    table = read_feature_table(spark, name)
    kept = table.df.join(rows.select(*table.key_columns), table.key_columns, "left_anti")
    write_feature_table(replace(table, df=kept.select(*table.df.columns).unionByName(rows)), location)


def read_feature_table(spark: SparkSession, name: str) -> FeatureTable:
    """Load a feature table by ``database.table`` name with its key metadata."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    keys = tuple(k for k in props.get(PROP_KEYS, "").split(",") if k)
    if not keys:
        raise ValueError(f"{name} is not a feature table: no primary keys recorded")
    return FeatureTable(name=name, df=spark.table(name), primary_keys=keys,
                        timestamp_key=props.get(PROP_TS) or None,
                        description=props.get(PROP_DESCRIPTION) or None,
                        label_col=props.get(PROP_LABEL) or None)
