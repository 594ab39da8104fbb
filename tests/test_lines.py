"""Typing rules and rejects of landing lines, driver-log lines and the metric log."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from runledger.functions import is_one_json_object, parse_epoch_or_iso
from runledger.schemas import LANDING_LINES, LOG_LINES
from runledger.sources import landing
from runledger.sources.eventlog import read_eventlog_events
from tests.events import frame


def landing_frame(spark, lines):
    return spark.createDataFrame(lines, LANDING_LINES)


def test_landing_types_and_rejects(spark):
    # Made-up landing records covering each accepted and rejected form.
    rows = [
        ("jobs/batch-1.jsonl", 1, json.dumps({"spark_app_id": "a", "spark_job_id": "7", "start_time": 1704067200000,
                                              "end_time": "1704067201000", "duration_ms": "+5", "num_stages": 2.5,
                                              "status": "SUCCEEDED", "created_at": "2024-01-01T00:00:02Z", "extra": 1})),
        ("jobs/batch-1.jsonl", 2, json.dumps({"spark_app_id": "b", "spark_job_id": -3, "start_time": "2024-01-01 01:00:00",
                                              "end_time": "2024-01-01T02:00:00+01:00", "duration_ms": "n/a",
                                              "created_at": "yesterday"})),
        ("jobs/batch-1.jsonl", 3, '{"spark_app_id": null, "spark_job_id": 1}'),
        ("jobs/batch-1.jsonl", 4, '{"spark_app_id": "c", "spark_job_id": 1'),
        ("jobs/batch-1.jsonl", 5, "   "),
        ("jobs/batch-1.jsonl", 6, "[SPARK_METRICS][ERROR] onJobEnd: boom"),
        ("jobs/batch-1.jsonl", 7, '{"spark_job_id": 4}'),
        ("applications/batch-1.jsonl", 1, json.dumps({"spark_app_id": "a", "success_flag": "TRUE", "total_jobs": 3})),
        ("applications/batch-1.jsonl", 2, json.dumps({"spark_app_id": "b", "success_flag": "yes"})),
    ]
    lines = landing_frame(spark, rows)
    jobs = {r.line_no: r for r in landing.normalize_jobs(lines).collect()}
    assert set(jobs) == {1, 2, 3, 7}
    j1 = jobs[1]
    assert j1.spark_job_id == 7 and j1.duration_ms == 5 and j1.num_stages is None
    assert j1.start_time == dt.datetime(2024, 1, 1) and j1.end_time == dt.datetime(2024, 1, 1, 0, 0, 1)
    assert j1.created_at == dt.datetime(2024, 1, 1, 0, 0, 2)
    j2 = jobs[2]
    assert j2.spark_job_id == -3 and j2.duration_ms is None and j2.created_at is None
    assert j2.start_time == dt.datetime(2024, 1, 1, 1) and j2.end_time == dt.datetime(2024, 1, 1, 1)
    apps = {r.spark_app_id: r for r in landing.normalize_applications(lines).collect()}
    assert apps["a"].success_flag is True and apps["a"].total_jobs == 3 and apps["b"].success_flag is None
    rejects = {(r.line_no, r.reason, r.table_name) for r in landing.landing_rejects(lines).collect()}
    assert rejects == {
        (3, "null_key", "spark_job_metrics"),
        (4, "malformed", "spark_job_metrics"),
        (6, "malformed", "spark_job_metrics"),
        (7, "null_key", "spark_job_metrics"),
    }


def test_only_whole_json_objects_count(spark):
    # Made-up lines: several objects on a line, text after an object, and valid objects of another shape.
    bad = ['{"a":1}{"a":2}', '{"a":1} {"a":2}', '{"a":1} garbage }', '{"a":1},{"a":2}', '{"a":1}],[{"a":2}', '{"a":1},"v":{"a":2}', '{"a":1', "[1]", "7", "", None]
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} ', "{}", '{"a":"}{"}', '{"Event":"Other","Stage Info":"text"}']
    frame = spark.createDataFrame([(x,) for x in bad + good], "line string")
    found = [r[0] for r in frame.select(is_one_json_object("line")).collect()]
    assert found == [False] * len(bad) + [True] * len(good)


def test_times_never_stop_a_load(spark):
    cases = {
        "1706000000000000000": None,
        "12:30": None,
        "2024": dt.datetime(1970, 1, 1, 0, 0, 2, 24000),
        "-1000": dt.datetime(1969, 12, 31, 23, 59, 59),
        "1.7e12": dt.datetime(2023, 11, 14, 22, 13, 20),
        "2024-01-02": dt.datetime(2024, 1, 2),
        "2024-01-02T03:04:05+01:00": dt.datetime(2024, 1, 2, 2, 4, 5),
        "99999999999999999999999999999999999999999999": None,
        "2024-13-45": None,
    }
    frame = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_epoch_or_iso("t").alias("at"))
    assert {r.t: r.at for r in frame.collect()} == cases


@pytest.mark.parametrize("text,valid", [('{"a":1}', True), ("{'a':1}", False), ('{"a":NaN}', False), ('{"a":[Infinity]}', False), ('{"a":"NaN \'x\'"}', True)])
def test_only_text_that_every_json_reader_accepts_is_valid(spark, text, valid):
    df = spark.createDataFrame([(text,)], "line string")
    assert df.select(is_one_json_object("line")).first()[0] is valid


def test_events_are_decoded_once_and_found_behind_escapes(spark):
    """Made-up event-log lines: one name is written with an escape, one stands in another event's text."""
    rows = [
        '{"Event":"SparkListenerApplicationEnd","Timestamp":5}',
        r'{"Event":"\u0053parkListenerApplicationEnd","Timestamp":6}',
        '{"Event":"Other","Timestamp":7,"App Name":"SparkListenerApplicationEnd"}',
        '{"Event":"SparkListenerApplicationEnd","Timestamp":8} and more',
    ]
    lines = spark.createDataFrame([("/logs/eventlog_v2_a/events_1_a", i, line) for i, line in enumerate(rows)], LOG_LINES)
    events = read_eventlog_events(lines)
    assert sorted(r.event_time_ms for r in events.collect()) == [5, 6]
    assert events._jdf.queryExecution().optimizedPlan().toString().count("StructField(Event,") == 1
