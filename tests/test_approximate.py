"""Approximate and model-based queries, checked against brute force over the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from runledger import jobs
from runledger.plans import analytics, workloads
from runledger.sources.tables import read_parquet_table
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def rank_ok(values: list[int], got: int, q: float) -> bool:
    """The value's 1-based ascending rank r satisfies |r - q*n| <= 0.01*n + 1 for some r."""
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_job_duration_percentiles(spark, folder):
    base = data_dir(folder)
    rows = read_parquet_table(spark, base, "spark_job_metrics").dropDuplicates().filter("duration_ms IS NOT NULL").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.status, []).append(r.duration_ms)
    out = jobs.job_duration_percentiles(spark, base).collect()
    assert {r.status for r in out} == set(groups)
    for r in out:
        vals = groups[r.status]
        assert r.jobs == len(vals)
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert rank_ok(vals, got, q), (r.status, q, got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stage_runtime_quantiles(spark, folder):
    base = data_dir(folder)
    rows = (
        read_parquet_table(spark, base, "spark_stage_metrics")
        .dropDuplicates()
        .filter("stage_name IS NOT NULL AND executor_run_time IS NOT NULL")
        .collect()
    )
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.stage_name, []).append(r.executor_run_time)
    out = jobs.stage_runtime_quantiles(spark, base).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[r.stage_name]
        assert r.attempts == len(vals)
        assert rank_ok(vals, r.p50_run_time, 0.5) and rank_ok(vals, r.p95_run_time, 0.95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_active_apps_within_five_percent(spark, folder):
    base = data_dir(folder)
    rows = read_parquet_table(spark, base, "spark_job_metrics").filter("spark_app_id IS NOT NULL AND end_time IS NOT NULL").collect()
    exact: dict = {}
    counts: dict = {}
    for r in rows:
        day = r.end_time.date()
        exact.setdefault(day, set()).add(r.spark_app_id)
        counts[day] = counts.get(day, 0) + 1
    out = jobs.daily_active_apps_approx(spark, base).collect()
    assert {r.day for r in out} == set(exact)
    for r in out:
        assert r.jobs == counts[r.day]
        assert abs(r.applications - len(exact[r.day])) <= 0.05 * len(exact[r.day])


def test_workload_clusters_assign_nearest_centre(spark):
    apps = read_parquet_table(spark, data_dir("sf0.01"), "spark_application_metrics")
    out = workloads.workload_clusters(apps, k=4).collect()
    feats = workloads.workload_features(apps).collect()
    assert len(out) == len(feats) and len({r.spark_app_id for r in out}) == len(out)
    assert {r.cluster for r in out} <= set(range(4))
    # Brute force: rebuild the scaled features and centres, check each row's centre is nearest.
    x = np.array([[math.log1p(max(getattr(r, c), 0.0)) for c in workloads.FEATURES] for r in out])
    mu, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = (x - mu) / np.where(sd == 0, 1, sd)
    labels = np.array([r.cluster for r in out])
    centres = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    for i, row in enumerate(z):
        d = {c: float(np.sum((row - m) ** 2)) for c, m in centres.items()}
        assert d[labels[i]] <= min(d.values()) + 1e-6
    again = workloads.workload_clusters(apps, k=4).collect()
    assert sorted((r.spark_app_id, r.cluster) for r in again) == sorted((r.spark_app_id, r.cluster) for r in out)


def test_job_concurrency_peak_brute_force(spark):
    jobs_df = read_parquet_table(spark, data_dir("sf0.01"), "spark_job_metrics")
    rows = (
        jobs_df.dropDuplicates()
        .filter("spark_app_id IS NOT NULL AND spark_job_id IS NOT NULL AND end_time > start_time")
        .collect()
    )
    per_app: dict = {}
    for r in rows:
        per_app.setdefault(r.spark_app_id, []).append((r.start_time, r.end_time))
    out = {r.spark_app_id: r for r in analytics.job_concurrency_peak(jobs_df).collect()}
    assert set(out) == set(per_app)
    for app, spans in per_app.items():
        instants = sorted({s for s, _ in spans})
        best, at = 0, None
        for t in instants:
            n = sum(1 for s, e in spans if s <= t < e)
            if n > best:
                best, at = n, t
        assert (out[app].peak_jobs, out[app].peak_at) == (best, at), app


def test_run_duration_regression_hot_name(spark):
    """Many runs of one name spread over partitions; previous-five medians checked by brute force."""
    import datetime as dt

    from runledger.schemas import APPLICATION_METRICS

    base = dt.datetime(2024, 1, 1)
    rows = []
    durations = {}
    # Made-up runs: one hot name with 300 runs, two small names, one name with too few runs.
    for name, n in (("hot", 300), ("  Small ", 7), ("small", 4), ("rare", 3)):
        for i in range(n):
            app = f"{name.strip().lower()}-{n}-{i:04d}"
            d = (i * 7919) % 1000 + (5000 if i % 50 == 49 else 0)
            start = base + dt.timedelta(minutes=i * 10)
            end = start + dt.timedelta(milliseconds=d)
            rows.append((app, name, start, end, d) + (None,) * 10 + (True, end))
            durations.setdefault(name.strip().lower(), []).append((end, app, d))
    apps = spark.createDataFrame(rows, APPLICATION_METRICS).repartition(8)
    out = {r.spark_app_id: r for r in analytics.run_duration_regression(apps).collect()}
    expected = {}
    for name, runs in durations.items():
        runs.sort()
        for i, (end, app, d) in enumerate(runs):
            prev = [x[2] for x in runs[max(0, i - 5):i]]
            if len(prev) >= 3:
                base_ms = float(np.median(prev))
                expected[app] = (base_ms, None if base_ms == 0 else d / base_ms)
    assert set(out) == set(expected)
    for app, (base_ms, ratio) in expected.items():
        assert out[app].baseline_ms == base_ms and out[app].ratio == ratio
        assert out[app].regressed == (None if ratio is None else ratio >= 2)
    assert any(r.regressed for r in out.values())
