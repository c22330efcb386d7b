"""The refreshed usage feature table equals one published from all events."""

from pyspark.sql import functions as F

from churnlab.functions.time import ts_literal
from churnlab.operators.feature_store import read_feature_table, write_feature_table
from churnlab.plans import refresh, usage
from churnlab.workspace import materialize

KEYS = ("customer_id", "feature_ts")


def _rows(df):
    return {(r.customer_id, r.feature_ts): tuple(round(v, 3) for v in r[-6:]) for r in df.collect()}


def _published(spark, events, path):
    table = usage.usage_features(events, "refresh_test.usage_features")
    write_feature_table(table, str(path))
    return table.name


def test_changed_rows_and_refreshed_table(spark, odd):
    changes = refresh.refresh_usage_features(spark, odd)
    events = usage.clean_events(spark, odd)
    early = events.where(F.col("broker_ts") < ts_literal(refresh.REFRESH_CUT))
    before, after = _rows(usage.usage_feature_rows(early)), _rows(usage.usage_feature_rows(events))
    stored = read_feature_table(spark, "churn_features.usage_features")
    assert _rows(stored.df) == after and stored.key_columns == list(KEYS)
    # Brute force: the new event lies in the 30 days before the row's time.
    late = [(r.customer_id, r.event_ts) for r in events.join(early, "event_id", "left_anti").collect()]
    touched = {k for k in after if any(c == k[0] and 0 < (k[1] - t).total_seconds() <= 30 * 86400 for c, t in late)}
    got = {(r.customer_id, r.feature_ts): r.change for r in changes.collect()}
    assert got == {k: "updated" if k in before else "inserted" for k in touched} and got
    assert _rows(changes) == {k: after[k] for k in touched}


def test_pieces_in_any_order_and_replays(spark, sf0001, tmp_path):
    events = materialize(usage.clean_events(spark, sf0001), "clean_events")
    part = F.pmod(F.xxhash64("event_id"), F.lit(3))
    name = _published(spark, events.where(part == 0), tmp_path / "table")
    stored = events.where(part == 0)
    for piece in (2, 1):
        arrived = events.where(part == piece)
        refresh.refresh_feature_table(spark, name, stored, arrived)
        refresh.refresh_feature_table(spark, name, stored, arrived)  # cut off before the events were stored
        stored = stored.unionByName(arrived)
        assert refresh.refresh_feature_table(spark, name, stored, arrived).isEmpty()
    assert _rows(read_feature_table(spark, name).df) == _rows(usage.usage_feature_rows(events))
