"""Reading landing folders and log files from disk keeps paths and line numbers."""

from __future__ import annotations

import os
import uuid

from runledger.plans import loads
from runledger.sources.eventlog import read_eventlog_events, read_log_files
from runledger.sources.landing import read_landing_files
from runledger.sources.tables import MetricStore


def test_landing_folder(spark, scratch):
    root = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    os.makedirs(f"{root}/jobs")
    # Made-up landing records; the file ends with CR LF and an empty line in the middle.
    with open(f"{root}/jobs/batch-00000001.jsonl", "w", newline="") as fh:
        fh.write('{"spark_app_id":"a","spark_job_id":1,"created_at":5}\r\n\r\n{"spark_app_id":"a","spark_job_id":2}\r\n')
    lines = read_landing_files(spark, root)
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("jobs/batch-00000001.jsonl", 1, '{"spark_app_id":"a","spark_job_id":1,"created_at":5}'),
        ("jobs/batch-00000001.jsonl", 2, ""),
        ("jobs/batch-00000001.jsonl", 3, '{"spark_app_id":"a","spark_job_id":2}'),
    ]
    store = MetricStore(spark, f"f_{uuid.uuid4().hex[:8]}", f"{root}-store")
    store.create_tables()
    report = {r.table_name: r for r in loads.load_landing_lines(store, lines).collect()}
    assert report["spark_job_metrics"].rows_inserted == 2 and report["spark_job_metrics"].rows_rejected == 0


def test_missing_landing_folder_loads_nothing(spark, scratch):
    lines = read_landing_files(spark, f"{scratch}/no-such-folder-{uuid.uuid4().hex[:8]}")
    assert lines.count() == 0 and lines.columns == ["file_name", "line_no", "line"]


def test_event_log_files(spark, scratch):
    folder = f"{scratch}/logs-{uuid.uuid4().hex[:8]}/eventlog_v2_app-7"
    os.makedirs(folder)
    # A made-up rolled log in two files.
    with open(f"{folder}/events_1_app-7", "w") as fh:
        fh.write('{"Event":"SparkListenerApplicationStart","App Name":"demo","App ID":"app-7","Timestamp":10}\n')
        fh.write('{"Event":"SparkListenerJobStart","Job ID":0,"Submission Time":11,"Stage IDs":[0]}\n')
    with open(f"{folder}/events_2_app-7", "w") as fh:
        fh.write('{"Event":"SparkListenerJobEnd","Job ID":0,"Completion Time":15,"Job Result":{"Result":"JobSucceeded"}}\n')
        fh.write('{"Event":"SparkListenerApplicationEnd","Timestamp":20')
    lines = read_log_files(spark, f"{folder}/*")
    got = sorted((r.log_path.rsplit("/", 1)[1], r.line_no) for r in lines.collect())
    assert got == [("events_1_app-7", 1), ("events_1_app-7", 2), ("events_2_app-7", 1), ("events_2_app-7", 2)]
    events = {r.kind: r for r in read_eventlog_events(lines).collect()}
    assert set(events) == {"APP_START", "JOB_START", "JOB_END"}  # the cut-off last line is not an event
    assert events["APP_START"].spark_app_id == "app-7" and events["JOB_END"].event_time_ms == 15
