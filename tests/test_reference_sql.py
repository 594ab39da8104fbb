"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from runledger import jobs, reference_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

FOLDERS = ["sf0.01", "odd"]
NAMES = sorted(n for n in reference_sql.available() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, reference_sql.statement(name), base)


WINDOWED = ["application_summary", "job_status_distribution", "stage_performance", "failed_job_details"]
NOW_MINUS_HOUR = "CAST(current_timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 1 HOUR"


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", WINDOWED)
def test_windowed_reports_with_explicit_as_of(spark, name, folder):
    """The recency window with a fixed as_of and a seven-day window, including the strict bound."""
    import datetime as dt

    from runledger.plans import analytics, monitoring
    from runledger.sources.tables import read_parquet_table

    base = data_dir(folder)
    as_of = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
    window = dt.timedelta(days=7)
    t = {n: read_parquet_table(spark, base, n) for n in ("spark_application_metrics", "spark_job_metrics", "spark_stage_metrics")}
    df = {
        "application_summary": lambda: monitoring.application_summary(t["spark_application_metrics"], window, as_of),
        "job_status_distribution": lambda: monitoring.job_status_distribution(t["spark_job_metrics"], window, as_of),
        "stage_performance": lambda: monitoring.stage_performance(t["spark_stage_metrics"], window, as_of),
        "failed_job_details": lambda: analytics.failed_job_details(
            t["spark_job_metrics"], t["spark_application_metrics"], t["spark_stage_metrics"], window, as_of
        ),
    }[name]()
    sql = reference_sql.statement(name).replace(NOW_MINUS_HOUR, "TIMESTAMP '2024-01-24 00:00:00'")
    assert NOW_MINUS_HOUR not in sql
    assert df.count() > 0
    assert_same_rows(df, sql, base)
