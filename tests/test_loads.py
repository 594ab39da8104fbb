"""Insert-only loads, merges and table maintenance, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from runledger import reference_sql
from runledger.operators.lifecycle import stage_job_links
from runledger.plans import loads
from runledger.schemas import (
    APPLICATION_TABLE,
    JOB_TABLE,
    LOG_LINES,
    METRIC_TABLES,
    STAGE_TABLE,
    TABLE_KEYS,
    TABLE_SCHEMAS,
    column_names,
)
from runledger.sources import landing
from runledger.sources.tables import MetricStore, read_parquet_table
from tests.conftest import data_dir
from tests.events import ev, frame
from tests.oracle import assert_same_rows

SF = data_dir("sf0.01")


def fresh_store(spark, scratch, seed=True) -> MetricStore:
    store = MetricStore(spark, f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/store-{uuid.uuid4().hex[:8]}")
    store.create_tables()
    if seed:
        for t in METRIC_TABLES:
            store.seed(t, read_parquet_table(spark, SF, t))
    return store


def as_pandas(df, cols):
    return df.select(*cols).toPandas()


def rows_set(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(None if pd.isna(v) else v for v in r) for r in pdf.itertuples(index=False)), key=repr)


def expected_merge(stored: pd.DataFrame, records: pd.DataFrame, table: str) -> pd.DataFrame:
    keys = TABLE_KEYS[table]
    cols = column_names(TABLE_SCHEMAS[table])
    recs = records.dropna(subset=keys).copy()
    recs["_null"] = recs["created_at"].isna()
    recs = recs.sort_values(["_null", "created_at", "file_name", "line_no"], kind="mergesort")
    first = recs.drop_duplicates(subset=keys, keep="first")
    known = stored.dropna(subset=keys)[keys].drop_duplicates()
    new = first.merge(known, on=keys, how="left", indicator=True)
    new = new[new["_merge"] == "left_only"][cols]
    return pd.concat([stored[cols], new], ignore_index=True)


@pytest.mark.parametrize("table", METRIC_TABLES)
def test_merge_matches_brute_force_and_is_idempotent(spark, scratch, table):
    store = fresh_store(spark, scratch)
    lines = read_parquet_table(spark, SF, "landing_lines")
    cols = column_names(TABLE_SCHEMAS[table])
    stored = as_pandas(store.read(table), cols)
    records = landing.normalize_records(lines, table).toPandas()
    after = as_pandas(loads.merge_landing_records(store, table, lines), cols)
    assert rows_set(after) == rows_set(expected_merge(stored, records, table))
    again = as_pandas(loads.merge_landing_records(store, table, lines), cols)
    assert len(again) == len(after)


def test_landing_load_report(spark, scratch):
    store = fresh_store(spark, scratch)
    lines = read_parquet_table(spark, SF, "landing_lines")
    before = {t: store.read(t).count() for t in METRIC_TABLES}
    report = {r.table_name: r for r in loads.load_landing_lines(store, lines).collect()}
    rejects = landing.landing_rejects(lines).groupBy("table_name").count().collect()
    for r in rejects:
        assert report[r["table_name"]].rows_rejected == r["count"]
    for t in METRIC_TABLES:
        assert report[t].rows_read == landing.normalize_records(lines, t).count()
        assert store.read(t).count() == before[t] + report[t].rows_inserted
    second = {r.table_name: r for r in loads.load_landing_lines(store, lines).collect()}
    assert all(second[t].rows_inserted == 0 for t in METRIC_TABLES)
    # Rejected lines are kept aside once, even after two loads.
    kept = store.rejects("landing")
    assert kept.count() == kept.select("file_name", "line_no").distinct().count() == sum(r["count"] for r in rejects)


def test_incremental_landing_does_not_depend_on_grouping(spark, scratch):
    lines = read_parquet_table(spark, SF, "landing_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    whole = fresh_store(spark, scratch)
    report_whole = loads.load_landing_files_in_order(whole, lines).collect()
    one_by_one = fresh_store(spark, scratch)
    by_batch = sorted(files, key=lambda f: int(f.split("batch-")[1].split(".")[0]))
    report_parts = []
    for f in by_batch:
        report_parts += loads.load_landing_files_in_order(one_by_one, lines.filter(F.col("file_name") == f)).collect()
    assert sorted(map(tuple, report_whole)) == sorted(map(tuple, report_parts))
    for t in METRIC_TABLES:
        cols = column_names(TABLE_SCHEMAS[t])
        assert rows_set(as_pandas(whole.read(t), cols)) == rows_set(as_pandas(one_by_one.read(t), cols))


def test_lifecycle_load_second_run_inserts_nothing(spark, scratch):
    store = fresh_store(spark, scratch)
    events = read_parquet_table(spark, SF, "lifecycle_events")
    first = {r.table_name: r for r in loads.load_lifecycle_events(store, events).collect()}
    assert first[JOB_TABLE].rows_inserted > 0
    second = {r.table_name: r for r in loads.load_lifecycle_events(store, events).collect()}
    assert all(second[t].rows_inserted == 0 for t in METRIC_TABLES)
    assert all(second[t].rows_read == first[t].rows_read for t in METRIC_TABLES)


def test_dedupe_and_backfill(spark, scratch):
    store = fresh_store(spark, scratch)
    cols = column_names(TABLE_SCHEMAS[STAGE_TABLE])
    keys = TABLE_KEYS[STAGE_TABLE]
    original = as_pandas(store.read(STAGE_TABLE), cols)
    deduped = as_pandas(loads.dedupe_stored_stages(store), cols)
    assert not deduped[keys].isna().any().any()
    assert len(deduped) == len(original.dropna(subset=keys)[keys].drop_duplicates())
    # Brute force: earliest created_at, then most non-NULL columns, then smallest job id.
    o = original.dropna(subset=keys).copy()
    o["_null"] = o["created_at"].isna()
    o["_filled"] = -o[cols].notna().sum(axis=1)
    o["_jnull"] = o["spark_job_id"].isna()
    o = o.sort_values(["_null", "created_at", "_filled", "_jnull", "spark_job_id"], kind="mergesort")
    best = o.drop_duplicates(subset=keys, keep="first")
    merged = deduped.merge(best[keys + ["created_at"]], on=keys, suffixes=("", "_b"))
    assert (merged["created_at"].isna() == merged["created_at_b"].isna()).all()
    again = as_pandas(loads.dedupe_stored_stages(store), cols)
    assert rows_set(again) == rows_set(deduped)

    events = read_parquet_table(spark, SF, "lifecycle_events")
    before = as_pandas(store.read(STAGE_TABLE), cols)
    filled = as_pandas(loads.backfill_stored_stage_job_ids(store, events), cols)
    assert len(filled) == len(before)
    was_set = before.dropna(subset=["spark_job_id"])
    assert rows_set(filled.dropna(subset=["spark_job_id"]).merge(was_set, how="inner")) == rows_set(was_set)
    links = stage_job_links(events).count()
    assert links > 0 and filled["spark_job_id"].notna().sum() >= before["spark_job_id"].notna().sum()
    assert rows_set(as_pandas(loads.backfill_stored_stage_job_ids(store, events), cols)) == rows_set(filled)


def test_application_table_round_trip_types(spark, scratch):
    store = fresh_store(spark, scratch, seed=False)
    read_fields = [(f.name, f.dataType) for f in store.read(APPLICATION_TABLE).schema.fields]
    assert read_fields == [(f.name, f.dataType) for f in TABLE_SCHEMAS[APPLICATION_TABLE].fields]
    assert {r.tableName for r in store.spark.sql(f"SHOW TABLES IN `{store.namespace}`").collect()} == set(METRIC_TABLES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lost_starts_are_repaired_once(spark, scratch, folder):
    base = data_dir(folder)
    store = fresh_store(spark, scratch, seed=False)
    store.seed(APPLICATION_TABLE, read_parquet_table(spark, base, APPLICATION_TABLE))
    events = read_parquet_table(spark, base, "lifecycle_events")
    for _ in range(2):
        assert_same_rows(loads.repair_stored_starts(store, events), reference_sql.statement("repair_lost_starts"), base)


def test_repaired_start_sets_name_and_duration(spark, scratch):
    """Rows made up for this test: only missing starts change, and only missing names."""
    cols = "spark_app_id string, app_name string, start_time timestamp, end_time timestamp, duration_ms long"
    at = lambda ms: dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
    rows = [
        ("a", "unknown", at(0), at(5000), 0),
        ("a", "kept", None, at(1000), 7),
        ("a", None, None, None, 7),
        ("a", "unknown", at(1), at(5000), 4999),
        ("b", "unknown", None, at(5000), 0),
        (None, None, None, at(5000), 0),
    ]
    events = frame(spark, [ev("a", "APP_START", 2000, name="n"), ev("b", "APP_START", 0, name="n"), ev("b", "JOB_START", 9)])
    store = fresh_store(spark, scratch, seed=False)
    table = TABLE_SCHEMAS[APPLICATION_TABLE]
    given = spark.createDataFrame(rows, cols)
    store.seed(APPLICATION_TABLE, given.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in table.fields if f.name not in given.columns]))
    got = loads.repair_stored_starts(store, events).select("spark_app_id", "app_name", F.unix_millis("start_time"), "duration_ms")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [("a", "n", 2000, 3000), ("a", "kept", 2000, -1000), ("a", "n", 2000, 7), ("a", "unknown", 1, 4999), ("b", "unknown", None, 0), (None, None, None, 0)], key=repr
    )


def test_driver_logs_are_read_once_per_load(spark, scratch):
    """Lines may come from an expensive source, so a load reads them once (the log lines are made up)."""
    name = f"once_{uuid.uuid4().hex[:8]}"
    store = MetricStore(spark, name, f"{scratch}/{name}")
    store.create_tables()
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    tag = '[SPARK_METRICS][JOB] {"spark_app_id": "a", "spark_job_id": %d, "created_at": 5}'
    lines = spark.createDataFrame([("/driver-logs/a/stdout", i, tag % i) for i in range(6)], LOG_LINES)
    report = loads.load_driver_logs(store, lines.mapInArrow(counted, lines.schema))
    assert {r.table_name: r.rows_inserted for r in report.collect()}["spark_job_metrics"] == 6
    assert read.value == 6
