"""Edge cases of the lifecycle fold, on small events built here."""

from __future__ import annotations

import datetime as dt

import pytest

from runledger.operators import lifecycle
from tests.events import ev, frame, metrics

T0 = 1_704_067_200_000  # 2024-01-01 00:00 UTC


def ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        # app-1: a normal application with a retried stage, a stage listed by two jobs,
        # a repeated job start, a job with no start, a job with no end, and late events.
        ev("app-1", "APP_START", T0, name="night\r\nly\tjob"),
        ev("app-1", "JOB_START", T0 + 1000, job=0, stage_ids=[0, 1]),
        ev("app-1", "JOB_START", T0 + 1500, job=0, stage_ids=[0, 1, 2]),
        ev("app-1", "STAGE_COMPLETED", T0 + 2000, stage=0, attempt=0, tasks=4, stage_name="map", m=metrics(10)),
        ev("app-1", "STAGE_COMPLETED", T0 + 2500, stage=0, attempt=1, tasks=4, stage_name=None, m=None),
        ev("app-1", "STAGE_COMPLETED", T0 + 2500, stage=0, attempt=1, tasks=4, stage_name=None, m=None),
        ev("app-1", "JOB_START", T0 + 2600, job=1, stage_ids=[1, 3]),
        ev("app-1", "STAGE_COMPLETED", T0 + 2700, stage=1, attempt=0, tasks=2, stage_name="reduce", m=metrics(5)),
        ev("app-1", "JOB_END", T0 + 3000, job=0, result="JobSucceeded"),
        ev("app-1", "JOB_END", T0 + 3100, job=0, result="JobFailed"),
        ev("app-1", "JOB_END", T0 + 3200, job=7, result="JobFailed"),
        ev("app-1", "JOB_START", T0 + 3300, job=2, stage_ids=[]),
        ev("app-1", "APP_END", T0 + 4000),
        ev("app-1", "APP_END", T0 + 4500),
        ev("app-1", "JOB_END", T0 + 5000, job=1, result="JobSucceeded"),
        ev("app-1", "STAGE_COMPLETED", T0 + 5000, stage=3, attempt=0, tasks=1, stage_name="late", m=metrics(99)),
        # app-2: end with no start and no jobs.
        ev("app-2", "APP_END", T0 + 100),
        # app-3: still running; a job start with no end and one finished job.
        ev("app-3", "APP_START", T0 + 10, name=None),
        ev("app-3", "JOB_START", T0 + 20, job=0, stage_ids=[0]),
        ev("app-3", "JOB_END", T0 + 30, job=0, result=None),
        ev("app-3", "JOB_START", T0 + 40, job=1, stage_ids=[1]),
    ]
    return frame(spark, rows)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_gate_drops_events_after_first_end(events):
    kept = lifecycle.drop_after_app_end(events).collect()
    assert not [r for r in kept if r.spark_app_id == "app-1" and r.event_time_ms > T0 + 4000]
    late = by_key(lifecycle.late_event_report(events).collect(), "spark_app_id", "kind")
    assert late[("app-1", "APP_END")].max_late_ms == 500
    assert late[("app-1", "JOB_END")].dropped_rows == 1
    assert late[("app-1", "STAGE_COMPLETED")].max_late_ms == 1000
    assert ("app-3", "JOB_START") not in late


def test_job_pairing(events):
    jobs = by_key(lifecycle.job_metrics(events).collect(), "spark_app_id", "spark_job_id")
    j0 = jobs[("app-1", 0)]
    # Earliest end wins; the latest start (repeated start) is used with its stage list.
    assert j0.status == "SUCCEEDED" and j0.end_time == ts(T0 + 3000) and j0.start_time == ts(T0 + 1500)
    assert j0.duration_ms == 1500 and j0.num_stages == 3 and j0.created_at == j0.end_time
    # An end with no start: start = end, duration 0, no stage count.
    j7 = jobs[("app-1", 7)]
    assert j7.duration_ms == 0 and j7.num_stages is None and j7.status == "FAILED"
    # Job 1 ends after the application end, so it gives no row; job 2 never ends.
    assert ("app-1", 1) not in jobs and ("app-1", 2) not in jobs
    # A NULL result is a failure.
    assert jobs[("app-3", 0)].status == "FAILED"


def test_open_jobs(events):
    open_jobs = by_key(lifecycle.open_jobs_report(events).collect(), "spark_app_id", "job_id")
    assert set(open_jobs) == {("app-1", 1), ("app-1", 2), ("app-3", 1)}
    assert open_jobs[("app-1", 2)].listed_stages == 0 and open_jobs[("app-1", 2)].app_ended is True
    assert open_jobs[("app-3", 1)].app_ended is False


def test_stage_records(events):
    stages = lifecycle.stage_metrics(events).collect()
    # Repeated delivery counts once; the late stage is gated; both attempts of stage 0 stay.
    assert sorted((r.stage_id, r.stage_attempt) for r in stages) == [(0, 0), (0, 1), (1, 0)]
    s01 = [r for r in stages if (r.stage_id, r.stage_attempt) == (0, 1)][0]
    assert s01.stage_name == "unknown" and s01.executor_run_time == 0 and s01.disk_spilled == 0
    # Stage 1 is listed by jobs 0 and 1: it goes to the lower job id.
    s1 = [r for r in stages if r.stage_id == 1][0]
    assert s1.spark_job_id == 0 and s1.memory_spilled == metrics(5)["memory_spilled"]
    links = by_key(lifecycle.stage_job_links(events).collect(), "spark_app_id", "stage_id")
    assert links[("app-1", 3)].spark_job_id == 1  # listed but never completed (before the end)


def test_application_records(events):
    apps = by_key(lifecycle.application_metrics(events).collect(), "spark_app_id")
    assert set(apps) == {("app-1",), ("app-2",)}  # app-3 is still running
    a1 = apps[("app-1",)]
    assert a1.app_name == "night ly\tjob"  # CR removed, LF a space, tab kept
    assert a1.end_time == ts(T0 + 4000) and a1.duration_ms == 4000 and a1.success_flag is True
    assert a1.total_jobs == 4  # job starts, a repeated start counted again
    assert a1.total_stages == 3
    assert a1.total_executor_run_time == 15
    assert a1.total_disk_spilled == metrics(10)["disk_spilled"] + metrics(5)["disk_spilled"]
    a2 = apps[("app-2",)]
    assert a2.app_name == "unknown" and a2.start_time == ts(0) and a2.duration_ms == 0
    assert a2.total_jobs == 0 and a2.total_stages == 0 and a2.total_executor_cpu_time == 0


def test_context_and_counts(events):
    ctx = by_key(lifecycle.app_context(events).collect(), "spark_app_id")
    assert ctx[("app-3",)].app_name == "unknown" and ctx[("app-3",)].start_time_ms == T0 + 10
    assert ctx[("app-2",)].start_time_ms == 0
    counts = by_key(lifecycle.app_activity_counts(events).collect(), "spark_app_id")
    assert (counts[("app-3",)].total_jobs, counts[("app-3",)].total_stages) == (2, 0)
    starts = lifecycle.app_start_records(events).collect()
    assert sorted((r.app_id, r.app_name) for r in starts) == [("app-1", "night ly\tjob"), ("app-3", "unknown")]


def test_skipped_stages(events):
    report = by_key(lifecycle.skipped_stage_report(events).collect(), "spark_app_id", "job_id")
    j0 = report[("app-1", 0)]  # lists 0, 1 and (repeated start) 2; stage 2 never completes
    assert (j0.listed_stages, j0.completed_stages, j0.skipped_stages, j0.job_ended) == (3, 2, 1, True)
    j1 = report[("app-1", 1)]  # stage 3 completes only after the application end
    assert (j1.listed_stages, j1.completed_stages, j1.skipped_stages, j1.job_ended) == (2, 1, 1, False)
    assert ("app-1", 2) not in report  # lists no stage
    assert report[("app-3", 0)].skipped_stages == 1
