import collections

import pytest

from churnlab.plans import usage
from tests import usage_reference as ref


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_and_quarantine_match_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = ref.distinct_records(f"{data_dir}/usage_feed.parquet")
    expected = {(r["topic"], r["partition"], r["offset"]): ref.classify(r["value"])[0] for r in records}
    parsed = {(r.topic, r.partition, r.offset): None
              for r in usage.usage_feed_parse(spark, data_dir).collect()}
    quarantined = {(r.topic, r.partition, r.offset): r.reason
                   for r in usage.usage_feed_quarantine(spark, data_dir).collect()}
    assert not set(parsed) & set(quarantined)
    assert {**parsed, **quarantined} == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_events_match_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = ref.clean_events(f"{data_dir}/usage_feed.parquet")
    got = {r.event_id: r for r in usage.clean_events(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g.customer_id == e["customer_id"] and g.kind == e["kind"]
        assert abs(g.units - e["units"]) < 1e-9
        assert g.event_ts.replace(tzinfo=None) == e["event_ts"].replace(tzinfo=None)
        assert g.broker_ts.replace(tzinfo=None) == e["broker_ts"].replace(tzinfo=None)


def test_rollup_and_windows_count_every_clean_event(spark, sf001):
    expected = ref.clean_events(f"{sf001}/usage_feed.parquet")
    rollup = usage.usage_daily_rollup(spark, sf001)
    assert rollup.agg({"events": "sum"}).first()[0] == len(expected)
    on_time = usage.usage_window_counts(spark, sf001).agg({"events": "sum"}).first()[0]
    late = usage.usage_late_arrivals(spark, sf001).count()
    assert on_time + late == len(expected)


def test_top_consumers_and_redeliveries(spark, sf001):
    expected = ref.clean_events(f"{sf001}/usage_feed.parquet")
    totals = collections.defaultdict(float)
    for e in expected.values():
        if e["kind"] == "data":
            totals[e["customer_id"]] += e["units"]
    best = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = usage.top_data_consumers(spark, sf001).orderBy("rank").collect()
    assert [r.customer_id for r in got] == [c for c, _ in best]
    assert [r.rank for r in got] == list(range(1, len(best) + 1))
    report = usage.usage_redelivery_report(spark, sf001).collect()
    assert all(r.copies >= 2 and r.first_broker_ts <= r.last_broker_ts for r in report)


def test_approximate_aggregates_within_bounds(spark, sf001):
    expected = ref.clean_events(f"{sf001}/usage_feed.parquet")
    by_kind = collections.defaultdict(list)
    for e in expected.values():
        by_kind[e["kind"]].append(e["units"])
    for r in usage.approx_usage_quantiles(spark, sf001).collect():
        xs = sorted(by_kind[r.kind])
        n = len(xs)
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in xs)
            at_most = sum(x <= v for x in xs)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_rolling_usage_features_match_plain_python(spark, sf001):
    import datetime

    events = ref.clean_events(f"{sf001}/usage_feed.parquet").values()
    by_customer_day = collections.defaultdict(list)
    for e in events:
        by_customer_day[(e["customer_id"], e["event_ts"].date())].append(e)
    got = {(r.customer_id, r.feature_ts.date()): r
           for r in usage.usage_feature_table(spark, sf001).df.collect()}
    assert len(got) == len(by_customer_day)
    for (cust, day), _ in list(by_customer_day.items())[:400]:
        window = [e for d in range(30) for e in by_customer_day.get((cust, day - datetime.timedelta(days=d)), [])]
        r = got[(cust, day + datetime.timedelta(days=1))]
        assert r.events_30d == len(window)
        assert r.data_kb_30d == pytest.approx(sum(e["units"] for e in window if e["kind"] == "data"))
        assert r.voice_s_30d == pytest.approx(sum(e["units"] for e in window if e["kind"] == "voice"))
        assert r.sms_30d == sum(1 for e in window if e["kind"] == "sms")


def test_distinct_cells_match_plain_python(spark, sf001):
    import json

    exact = collections.defaultdict(set)
    for r in ref.distinct_records(f"{sf001}/usage_feed.parquet"):
        reason, f = ref.classify(r["value"])
        if reason is None:
            cell = json.loads(r["value"]).get("cell")
            if cell is not None:
                exact[f["customer_id"]].add(cell)
    got = {r.customer_id: r.cells for r in usage.approx_distinct_cells(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert got == {c: len(v) for c, v in exact.items()}
