"""Median imputation of numeric features, fitted on training rows only.

Exact medians are order statistics.  ``F.median`` keeps every distinct value
of a column in one aggregation buffer, which does not scale; instead the
numeric columns are unpivoted to (column, value) counts and the middle ranks
are found with :func:`running_totals`, which spreads the work over value
ranges.  Approximate medians (``percentile_approx``) are an explicit option.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.operators.cumulative import running_totals
from churnlab.operators.prep import as_double

APPROX_ACCURACY = 10_000


def _present_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, ordinal, present (non-null, non-NaN values) for every column."""
    agg = df.agg(*[F.count(as_double(df, c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ordinal"),
                 F.col(f"_n{i}").alias("present")) for i, c in enumerate(columns)])).alias("p")
                      ).select("p.*")


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every present numeric value."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_double(df, c).alias("value"))
        for c in columns])).alias("x")).select("x.*")
    return long.where(F.col("value").isNotNull())


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, ordinal, present, median (average of the two middle values
    for an even count; null when the column has no value), from value counts
    and running totals over value ranges."""
    counts = (unpivot_values(df, columns).groupBy("column_name", "value")
              .agg(F.count("*").alias("cnt")))
    ranked = running_totals(counts, ["column_name"], "value", ["cnt"])
    present = _present_counts(df, columns)
    with_n = ranked.join(present, "column_name")
    lo_rank = F.floor((F.col("present") + 1) / 2)
    hi_rank = F.floor(F.col("present") / 2) + 1
    holds = lambda k: (F.col("cnt_below") < k) & (k <= F.col("cnt_below") + F.col("cnt"))
    middle = with_n.groupBy("column_name").agg(
        F.max(F.when(holds(lo_rank), F.col("value"))).alias("_lo"),
        F.max(F.when(holds(hi_rank), F.col("value"))).alias("_hi"))
    out = present.join(middle, "column_name", "left")
    return out.select("column_name", "ordinal", "present",
                      ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def approx_medians(df: DataFrame, columns: Sequence[str],
                   accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """column_name, present (exact), median from ``percentile_approx`` (rank
    error at most 1/accuracy of the present values)."""
    agg = df.agg(*[F.percentile_approx(as_double(df, c), 0.5, accuracy).alias(f"_m{i}")
                   for i, c in enumerate(columns)])
    meds = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("median"))
        for i, c in enumerate(columns)])).alias("m")).select("m.*")
    present = _present_counts(df, columns)
    return present.join(meds, "column_name").select(
        "column_name", "ordinal", "present",
        F.when(F.col("present") > 0, F.col("median")).alias("median"))


def collect_medians(medians: DataFrame) -> dict[str, float | None]:
    """Fitted medians on the driver: one number per column, in column order."""
    rows = medians.orderBy("ordinal").collect()
    return {r["column_name"]: r["median"] for r in rows}


def fill_expression(column: str, median: float) -> Column:
    """The column as double with null/NaN replaced by the median; infinity fails."""
    v = F.col(column).cast("double")
    return (F.when(F.abs(v) == float("inf"), F.raise_error(
                F.lit(f"infinite value in numeric feature {column}")))
            .when(v.isNull() | F.isnan(v), F.lit(float(median)))
            .otherwise(v))


def fill_sql(column: str, median: float) -> str:
    """SQL text of :func:`fill_expression`, for a saved ``SQLTransformer`` stage."""
    q = f"`{column.replace('`', '``')}`"
    return (f"CASE WHEN abs(CAST({q} AS DOUBLE)) = double('inf') "
            f"THEN raise_error('infinite value in numeric feature {column}') "
            f"WHEN CAST({q} AS DOUBLE) IS NULL OR isnan(CAST({q} AS DOUBLE)) "
            f"THEN CAST({float(median)!r} AS DOUBLE) ELSE CAST({q} AS DOUBLE) END")


def impute(df: DataFrame, medians: Mapping[str, float | None], suffix: str = "_imp") -> DataFrame:
    """Add ``<column><suffix>`` for each column with a fitted median; columns
    whose median is null (no value at fit) are left out."""
    return df.select("*", *[fill_expression(c, m).alias(f"{c}{suffix}")
                            for c, m in medians.items() if m is not None])
