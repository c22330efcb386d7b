"""Feature lookups: key joins and point-in-time (as-of) joins.

Both keep exactly one output row per input row; a miss, or a null key or
time, gives null features.  Key types must match exactly (Spark would
otherwise coerce silently), and a feature name that already exists on the
input is an error.

The as-of join finds, for each distinct (key, time) probe, the feature row
with the greatest timestamp at or before the probe time.  Feature rows and
probes lie on one time axis per key, cut into days, and the latest row so far
is carried along it: within a day by a window, between days by the days'
latest rows.  A key with a huge history is therefore spread over as many tasks
as it has days.  The whole feature row travels as one struct, so nulls inside
it are kept rather than filled from older rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from churnlab.operators.cumulative import TIME_RANGE_MICROS
from churnlab.operators.feature_store import FeatureTable, read_feature_table
from churnlab.workspace import materialize


def check_key_types(left: DataFrame, table: FeatureTable, keys: Sequence[str]) -> None:
    lt = {f.name: f.dataType for f in left.schema.fields}
    rt = {f.name: f.dataType for f in table.df.schema.fields}
    for k in keys:
        if k not in lt:
            raise ValueError(f"lookup key {k!r} is not a column of the input")
        if lt[k] != rt[k]:
            raise TypeError(f"lookup key {k!r}: input type {lt[k].simpleString()} does not match "
                            f"{table.name} type {rt[k].simpleString()}")


def _features(left: DataFrame, table: FeatureTable, features: Sequence[str] | None) -> list[str]:
    chosen = list(features) if features is not None else table.feature_columns
    unknown = [c for c in chosen if c not in table.feature_columns]
    if unknown:
        raise ValueError(f"{table.name} has no feature columns {unknown}")
    clash = [c for c in chosen if c in left.columns]
    if clash:
        raise ValueError(f"feature names {clash} of {table.name} already exist on the input")
    return chosen


def lookup(left: DataFrame, table: FeatureTable, features: Sequence[str] | None = None) -> DataFrame:
    """Left join on the table's primary keys (keys are unique in a feature table)."""
    keys = list(table.primary_keys)
    check_key_types(left, table, keys)
    chosen = _features(left, table, features)
    return left.join(table.df.select(*keys, *chosen), keys, "left")


def _latest_rows(probes: DataFrame, time_col: str, tables: Sequence[tuple[FeatureTable, Sequence[str]]]) -> DataFrame:
    """Per distinct (keys, time) probe, the latest row of each table at or before time, as struct ``_m0``, ``_m1``, ...

    All tables share the primary keys of the first one.  Their rows and the probes lie
    on one time axis, so a single pass carries the latest row of every table along it.
    Of each day only its last state and its probes are kept, and only the days that hold
    probes meet the state that the days before left behind."""
    keys = list(tables[0][0].primary_keys)

    def at(df: DataFrame, column: str) -> Column:
        return (F.unix_micros(column) if isinstance(df.schema[column].dataType, TimestampType) else F.col(column)).cast("double").alias("_t")

    points = probes.select(*keys, at(probes, time_col), F.col(time_col).alias("_probe"))
    names = [f"_m{i}" for i in range(len(tables))]
    for name, (table, features) in zip(names, tables):
        ts = table.timestamp_key
        row = F.struct(*[F.col(c) for c in features]) if features else F.struct(F.lit(True).alias("_hit"))
        known = table.df.select(*keys, at(table.df, ts), F.struct(F.col(ts).alias("_fts"), row.alias("_row")).alias(name))
        points = points.unionByName(known, allowMissingColumns=True)
    points = points.dropna(subset=[*keys, "_t"]).withColumn("_day", F.floor(F.col("_t") / TIME_RANGE_MICROS))
    so_far = Window.partitionBy(*keys, "_day").orderBy("_t")  # rows of the same instant included
    states = points.select(*keys, "_day", "_probe", *[F.max(name).over(so_far).alias(name) for name in names],
                           F.max("_probe").over(so_far).isNotNull().alias("_probed"),
                           F.lead("_t").over(so_far).isNull().alias("_ends_day"))
    states = materialize(states.where("_ends_day or _probe is not null"), "daily_states")
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = states.where("_ends_day").select(
        *keys, "_day", "_probed", *[F.max(name).over(before).alias(f"{name}_before") for name in names]).where("_probed").drop("_probed")
    return states.where("_probe is not null").join(earlier, [*keys, "_day"]).select(
        *keys, F.col("_probe").alias(time_col), *[F.coalesce(name, f"{name}_before").alias(name) for name in names])


def asof_matches(probes: DataFrame, table: FeatureTable, time_col: str,
                 features: Sequence[str], matched_col: str | None = None) -> DataFrame:
    """Per distinct (keys, time) probe with a match: the latest feature row at or before time."""
    best = _latest_rows(probes, time_col, [(table, features)]).where(F.col("_m0").isNotNull())
    matched = [F.col("_m0._fts").alias(matched_col)] if matched_col else []
    return best.select(*table.primary_keys, time_col, *matched, *[F.col(f"_m0._row.{c}").alias(c) for c in features])


def _check_asof(left: DataFrame, table: FeatureTable, time_col: str) -> None:
    check_key_types(left, table, list(table.primary_keys))
    if left.schema[time_col].dataType != table.df.schema[table.timestamp_key].dataType:
        raise TypeError(f"time column {time_col!r} type does not match {table.name}")


def lookup_asof(left: DataFrame, table: FeatureTable, time_col: str,
                features: Sequence[str] | None = None,
                matched_col: str | None = None) -> DataFrame:
    """Point-in-time lookup of a time-series feature table, inclusive of
    ``feature_ts == time``, with unlimited lookback."""
    if not table.timestamp_key:
        raise ValueError(f"{table.name} has no timestamp key; use lookup()")
    keys = list(table.primary_keys)
    _check_asof(left, table, time_col)
    chosen = _features(left, table, features)
    probes = left.select(*keys, time_col).dropna().distinct()
    matches = asof_matches(probes, table, time_col, chosen, matched_col)
    return left.join(matches, [*keys, time_col], "left")


def training_set(left: DataFrame, time_col: str,
                 lookups: Sequence[tuple[FeatureTable, Sequence[str] | None]]) -> DataFrame:
    """Apply key lookups and as-of lookups; output keeps the input columns followed
    by each table's features, in order.  As-of lookups with the same keys share one pass."""
    out, columns, by_keys = left, list(left.columns), {}
    for table, features in lookups:
        if table.timestamp_key:
            _check_asof(left, table, time_col)
            chosen = _features(left.select("*", *[F.lit(None).alias(c) for c in columns if c not in left.columns]), table, features)
            by_keys.setdefault(table.primary_keys, []).append((table, chosen))
            columns += chosen
        else:
            joined = lookup(out, table, features)
            columns += [c for c in joined.columns if c not in out.columns]
            out = joined
    for keys, tables in by_keys.items():
        probes = left.select(*keys, time_col).dropna().distinct()
        found = _latest_rows(probes, time_col, tables).select(*keys, time_col, *[
            F.col(f"_m{i}._row.{c}").alias(c) for i, (_, chosen) in enumerate(tables) for c in chosen])
        out = out.join(found, [*keys, time_col], "left")
    return out.select(*columns)


def fetch_features(left: DataFrame, time_col: str, specs: Sequence[Mapping], few_keys: bool = False) -> DataFrame:
    """Add the features named in a model's saved lookup specs, from the stored feature tables.

    With ``few_keys`` only the feature rows of the keys in ``left`` enter the lookups; this
    pays when ``left`` holds a small part of the tables' keys."""
    lookups = []
    for spec in specs:
        table = read_feature_table(left.sparkSession, spec["table"])
        if few_keys:
            keys = list(table.primary_keys)
            check_key_types(left, table, keys)
            table = replace(table, df=table.df.join(left.select(*keys).distinct(), keys, "left_semi"))
        lookups.append((table, spec["features"]))
    return training_set(left, time_col, lookups)
