"""Merging the files of ingested batches leaves the events as they are."""

import glob

from churnlab.plans.usage import clean_events
from churnlab.sources.tables import read_table
from churnlab.streaming import ingest, jobs


def test_job_matches_the_batch_result(spark, sf0001):
    rows = jobs.compact_usage_events(spark, sf0001).collect()
    expected = {r.event_day: (r.rows_x, round(r.units_x, 3)) for r in jobs.day_totals(clean_events(spark, sf0001), "x").collect()}
    assert {r.event_day: (r.rows_before, round(r.units_before, 3)) for r in rows} == expected
    assert {r.event_day: (r.rows_after, round(r.units_after, 3)) for r in rows} == expected


def test_a_large_batch_arrives_in_several_files(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "TOPIC_FILE_ROWS", 20)
    monkeypatch.setattr(jobs, "run_folder", lambda _, purpose: f"{tmp_path}/{purpose}")
    jobs.compact_usage_events(spark, sf0001, batches=2)
    assert len(glob.glob(f"{tmp_path}/usage_topic/records/*.parquet")) > 4


def test_merges_keep_events_also_when_cut_off(spark, sf0001, tmp_path):
    root = str(tmp_path)
    feed = read_table(spark, sf0001, "usage_feed")
    parts = feed.randomSplit([1.0] * 5, seed=3)
    load = ingest.UsageIngest(ingest.IngestPaths(root))
    every = lambda: sorted(map(str, ingest.read_clean_events(spark, root).collect()))
    for number, part in enumerate(parts[:4]):
        load(part, number)
    before = every()
    (tmp_path / "compacted" / "upto=9").mkdir(parents=True)  # left by a merge that was cut off
    assert every() == before
    assert ingest.compact_events(spark, root) == 3 and every() == before
    assert len(glob.glob(f"{root}/compacted/upto=3/*.parquet")) == 1
    assert ingest.compact_events(spark, root) == 3 and every() == before
    load(parts[0], 4)  # delivered again after the merge
    assert every() == before
    load(parts[4], 5)
    assert every() == sorted(map(str, clean_events(spark, sf0001).collect()))
