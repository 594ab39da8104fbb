"""Streams over files arriving in several runs equal the batch results."""

from __future__ import annotations

import json
import os
import uuid

import pytest
import zstandard

from pyspark.sql import functions as F
from runledger.plans import loads
from runledger.schemas import LANDING_LINES, LIFECYCLE_EVENTS, LOG_LINES, METRIC_TABLES, column_names
from runledger.sources.tables import MetricStore, read_parquet_table
from runledger.streaming import file_loads
from runledger.streaming.batch_output import read_batches, write_batch
from runledger.streaming.file_loads import DriverLogFileLoad, LandingFileLoad
from runledger.streaming.sources import stream_parquet, stream_text_files
from tests.events import ev, frame
from tests.conftest import data_dir
from tests.oracle import norm_rows

SMALL = data_dir("sf0.001")


def same(a, b) -> bool:
    return norm_rows([tuple(r) for r in a.collect()]) == norm_rows([tuple(r) for r in b.collect()])


def test_landing_stream_matches_ordered_batch_load(spark, scratch):
    root = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    lines = read_parquet_table(spark, SMALL, "landing_lines").select(*column_names(LANDING_LINES))
    streamed = MetricStore(spark, f"l_{uuid.uuid4().hex[:8]}", f"{root}/store")
    streamed.create_tables()
    loader = LandingFileLoad(streamed)
    batches = sorted({r.n for r in lines.select(loads.batch_number(F.col("file_name")).alias("n")).collect()})
    for n in batches:
        lines.filter(loads.batch_number(F.col("file_name")) == n).write.parquet(f"{root}/source/run-{n}")
        stream = stream_parquet(spark, f"{root}/source/run-*", LANDING_LINES, max_files_per_trigger=1)
        loader.start(stream, f"{root}/checkpoint").awaitTermination()
    direct = MetricStore(spark, f"d_{uuid.uuid4().hex[:8]}", f"{root}/direct")
    direct.create_tables()
    report = loads.load_landing_files_in_order(direct, lines)
    assert same(loader.report(), report)
    for t in ("spark_application_metrics", "spark_job_metrics", "spark_stage_metrics"):
        assert same(streamed.read(t), direct.read(t))


def test_text_files_keep_line_numbers(spark, scratch):
    folder = f"{scratch}/text-{uuid.uuid4().hex[:8]}/eventlog_v2_app-9"
    os.makedirs(folder)
    # Made-up log lines, the last one without a final line feed.
    with open(f"{folder}/events_1_app-9", "w") as fh:
        fh.write('{"Event":"SparkListenerLogStart"}\r\n\n{"Event":"SparkListenerApplicationEnd","Timestamp":5}')
    archive = f"{folder}-archive"
    query = (
        stream_text_files(spark, f"{folder}/*", archive_dir=archive)
        .writeStream.format("memory")
        .queryName("text_lines_probe")
        .option("checkpointLocation", f"{folder}-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = sorted((r.line_no, r.line) for r in spark.table("text_lines_probe").collect())
    assert rows == [(1, '{"Event":"SparkListenerLogStart"}'), (2, ""), (3, '{"Event":"SparkListenerApplicationEnd","Timestamp":5}')]


@pytest.mark.parametrize("make,table,columns", [(LandingFileLoad, "landing_lines", LANDING_LINES), (DriverLogFileLoad, "driver_log_lines", LOG_LINES)])
@pytest.mark.parametrize("stop", ["before an append", "before the report"])
def test_stopped_load_reports_the_same_counts_when_repeated(spark, scratch, monkeypatch, make, table, columns, stop):
    lines = read_parquet_table(spark, SMALL, table).select(*column_names(columns))
    reports = []
    for stopped in (False, True):
        name = f"t_{uuid.uuid4().hex[:8]}"
        store = MetricStore(spark, name, f"{scratch}/{name}")
        store.create_tables()
        loader = make(store)
        if stopped:
            with monkeypatch.context() as patch:
                target = (MetricStore, "append") if stop == "before an append" else (file_loads, "write_batch")
                patch.setattr(*target, lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError, match="stopped"):
                    loader.apply_batch(lines, 0)
        loader.apply_batch(lines, 0)
        reports.append((loader.report(), [store.read(t) for t in METRIC_TABLES]))
    (plain, tables), (repeated, repeated_tables) = reports
    assert plain.agg(F.sum("rows_inserted")).first()[0] > 0
    assert same(plain, repeated) and all(map(same, tables, repeated_tables))


def test_state_of_a_stream_needs_no_python_workers_and_no_shuffle(spark, scratch):
    """Reading what a stream wrote before, or nothing yet, is a plain scan of the finished folders."""
    root = f"{scratch}/batches-{uuid.uuid4().hex[:8]}"
    read = lambda *parts: read_batches(spark, root, LIFECYCLE_EVENTS, parts)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan(read()) and read().collect() == []
    write_batch(frame(spark, [ev("a", "APP_END", 5), ev("a", "JOB_END", 4, job=1)]), root, 0, partition_by="kind")
    write_batch(frame(spark, [ev("a", "APP_END", 6)]), root, 0, partition_by="kind")  # the batch again
    write_batch(frame(spark, [ev("b", "APP_END", 7), ev("b", "JOB_END", 3, job=2)]), root, 1, partition_by="kind")
    os.makedirs(f"{root}/batch_id=1/attempt=9999999999999999999")  # a write that was stopped
    assert sorted((r.spark_app_id, r.event_time_ms, r.batch_id) for r in read().collect()) == [("a", 6, 0), ("b", 3, 1), ("b", 7, 1)]
    assert sorted((r.event_time_ms, r.kind) for r in read("kind=APP_END").collect()) == [(6, "APP_END"), (7, "APP_END")]
    assert read("kind=APP_START").collect() == []
    assert "Exchange" not in plan(read())
