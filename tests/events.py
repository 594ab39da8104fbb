"""Small hand-built lifecycle events for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

from runledger.schemas import LIFECYCLE_EVENTS, STAGE_METRIC_NAMES


def metrics(run_time: int, scale: int = 1) -> dict:
    """Twelve distinct metric values derived from a run time."""
    return {name: run_time * (i + 1) * scale for i, name in enumerate(STAGE_METRIC_NAMES)}


def ev(app, kind, t, name=None, job=None, result=None, stage_ids=None, stage=None, attempt=None,
       tasks=None, stage_name=None, m=None):
    return (app, kind, t, name, job, result, stage_ids, stage, attempt, tasks, stage_name, m)


def frame(spark, rows):
    return spark.createDataFrame(rows, LIFECYCLE_EVENTS)
