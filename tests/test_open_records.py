"""Streams that report records at once and withdraw them: equal to the batch, and bounded in state."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from runledger.operators import lifecycle
from runledger.schemas import LIFECYCLE_EVENTS, column_names
from runledger.sources.tables import read_parquet_table
from runledger.streaming.open_records import app_start_stream, job_stream
from runledger.streaming.sources import stream_parquet
from tests.conftest import data_dir
from tests.events import ev, frame
from tests.oracle import norm_rows


def same(a, b) -> bool:
    return norm_rows([tuple(r) for r in a.collect()]) == norm_rows([tuple(r) for r in b.collect()])


@pytest.fixture
def root(scratch):
    return f"{scratch}/open-{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("make,batch", [(app_start_stream, lifecycle.app_start_records), (job_stream, lifecycle.job_metrics)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_equal_the_batch_across_restarts(spark, root, make, batch, folder):
    events = read_parquet_table(spark, data_dir(folder), "lifecycle_events").select(*column_names(LIFECYCLE_EVENTS))
    part = F.pmod(F.xxhash64("event_time_ms"), F.lit(2))
    for run in range(2):
        events.where(part == run).repartition(2).write.parquet(f"{root}/source/run-{run}")
        stream = stream_parquet(spark, f"{root}/source/run-*", LIFECYCLE_EVENTS, max_files_per_trigger=2)
        records = make(spark, f"{root}/records")  # a new process would start with a new object
        records.start(stream, f"{root}/checkpoint").awaitTermination()
    assert same(records.current(), batch(events))


def test_start_is_reported_at_once_and_withdrawn(spark, root):
    starts = app_start_stream(spark, root)
    starts.apply_batch(frame(spark, [ev("a", "APP_START", 50, name="late\none"), ev("b", "APP_START", 5)]), 0)
    assert sorted(map(tuple, starts.current().collect())) == [("a", "late one", 50), ("b", "unknown", 5)]
    starts.apply_batch(frame(spark, [ev("a", "APP_END", 40), ev("b", "APP_START", 5)]), 1)
    assert [tuple(r) for r in starts.current().collect()] == [("b", "unknown", 5)]
    assert [(r.app_id, r.change) for r in starts.changes().where("batch_id = 1").collect()] == [("a", -1)]
    starts.apply_batch(frame(spark, [ev("a", "APP_START", 45)]), 2)  # after the end: ignored
    assert starts.current().count() == 1


def test_repeated_micro_batch_counts_once(spark, root):
    starts = app_start_stream(spark, root)
    starts.apply_batch(frame(spark, [ev("a", "APP_START", 1, name="x")]), 0)
    for _ in range(2):
        starts.apply_batch(frame(spark, [ev("b", "APP_START", 2, name="y"), ev("a", "APP_START", 3, name="x")]), 1)
    assert starts.current().count() == 3


def test_lateness_releases_ended_jobs(spark, root):
    """Jobs of ten seconds, one of which never ends; each batch brings the jobs of a minute."""
    jobs = job_stream(spark, f"{root}/bounded", lateness=dt.timedelta(seconds=60))
    unbounded = job_stream(spark, f"{root}/all")
    everything, sizes = [], []
    for batch in range(5):
        rows = []
        for job in range(batch * 6, batch * 6 + 6):
            rows.append(ev("a", "JOB_START", job * 10_000, job=job, stage_ids=[job]))
            if job != 2:
                rows.append(ev("a", "JOB_END", job * 10_000 + 9_000, job=job, result="JobSucceeded"))
        everything += rows
        for stream in (jobs, unbounded):
            stream.apply_batch(frame(spark, rows), batch)
        sizes.append(jobs.state().count())
    assert sizes[-1] == sizes[-2] < unbounded.state().count() == len(everything)
    assert jobs.state().where("job_id = 2").count() == 1
    jobs.apply_batch(frame(spark, [ev("a", "JOB_END", 300_000, job=2, result="JobFailed")]), 5)  # open jobs may end at any time
    everything.append(ev("a", "JOB_END", 300_000, job=2, result="JobFailed"))
    assert same(jobs.current(), lifecycle.job_metrics(frame(spark, everything)))
