"""Loading the labelled training rows from a SQL warehouse.

The query runs through Spark SQL, with tables passed in as DataFrames, or
against an external database over JDBC.  Only the configured columns and the
label are read, so Spark prunes every other column at the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators.prep import select_columns
from churnlab.sources.broker import Secret


def load_query(spark: SparkSession, query: str, columns: Sequence[str], label_col: str,
               tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run ``query`` (``{name}`` placeholders refer to ``tables``) and keep the
    configured columns followed by the label."""
    result = spark.sql(query, **dict(tables or {}))
    return select_columns(result, [*columns, label_col])


def key_ranges(column: str, low: int, high: int, ranges: int) -> list[str]:
    """Conditions that cut a key column into ``ranges`` parts which hold every row once.

    ``low`` and ``high`` only balance the parts: the first takes all smaller keys and
    null ones, the last all greater keys."""
    cuts = sorted({low + (high - low) * i // ranges for i in range(1, ranges)})
    if not cuts:
        return ["1 = 1"]
    middle = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *middle, f"{column} >= {cuts[-1]}"]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, conditions: Sequence[str],
                     properties: Mapping[str, str | Secret]) -> DataFrame:
    """A warehouse table read by one query per condition, side by side.

    Passwords come as :class:`Secret`, which no log shows; they are revealed to the reader only."""
    plain = {k: v.reveal() if isinstance(v, Secret) else v for k, v in properties.items()}
    return spark.read.jdbc(url, table, predicates=list(conditions), properties=plain)


def read_table_ranges(table: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """A stored table read range by range, for tables that stand in for a warehouse's."""
    return reduce(DataFrame.unionByName, [table.where(c) for c in conditions])


def jdbc_options(url: str, query: str, properties: Mapping[str, str] | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None) -> dict[str, str]:
    """Reader options for a query.  A partitioned read takes the query as a
    derived table, since the source allows no ``query`` option there."""
    options = {"url": url, **(properties or {})}
    if not partition_column:
        return options | {"query": query}
    return options | {"dbtable": f"({query}) source_query", "partitionColumn": partition_column,
                      "lowerBound": str(lower_bound), "upperBound": str(upper_bound),
                      "numPartitions": str(num_partitions)}


def load_jdbc_query(spark: SparkSession, url: str, query: str, columns: Sequence[str],
                    label_col: str, **options) -> DataFrame:
    """The same over JDBC; with a numeric ``partition_column``, its bounds and
    ``num_partitions`` the read runs as parallel range queries."""
    reader = spark.read.format("jdbc").options(**jdbc_options(url, query, **options))
    return select_columns(reader.load(), [*columns, label_col])
