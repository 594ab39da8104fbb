"""Event-log reports against plain versions, over given logs and small made-up ones."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict
from statistics import median

import pytest

from runledger.operators.running import exact_medians
from runledger.plans import eventlog_reports
from runledger.sources.tables import read_parquet_table
from tests.conftest import data_dir

APP_A, APP_B, APP_C = ("/logs/eventlog_v2_%s/events_1_%s" % (a, a) for a in "abc")


def refuse(name):
    raise ValueError(name)


def whole(x):
    return int(x) if x is not None and re.fullmatch(r"-?\d+", str(x)) else None


def made_up_lines():
    """Two runs of one application and one of another; every value is made up for this test."""
    start = lambda t, name="Report ": {"Event": "SparkListenerApplicationStart", "App Name": name, "Timestamp": t}
    task = lambda i, a, b, stage=1: {"Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": 0, "Task Info": {"Task ID": i, "Launch Time": a, "Finish Time": b}}
    job = lambda j, t, stages, **p: {"Event": "SparkListenerJobStart", "Job ID": j, "Submission Time": t, "Stage IDs": stages, "Properties": p}
    query = lambda q, d=None: {"spark.sql.execution.id": q, "spark.job.description": d}
    end = lambda j, t, r="JobSucceeded": {"Event": "SparkListenerJobEnd", "Job ID": j, "Completion Time": t, "Job Result": {"Result": r}}
    settings = lambda pairs: {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": pairs}
    metric = [{"Name": "internal.metrics.executorRunTime", "Value": "70"}, {"Name": "internal.metrics.diskBytesSpilled", "Value": 5}]
    stage = lambda s, t, name="n": {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": s, "Stage Attempt ID": 0, "Stage Name": name, "Completion Time": t, "Accumulables": metric}}
    executor = lambda e, t, n=None: {"Event": f"SparkListenerExecutor{'Added' if n else 'Removed'}", "Timestamp": t, "Executor ID": e, "Executor Info": {"Total Cores": n}}
    hour = 3_600_000
    logs = {
        APP_A: [start(1000), settings([["x", "1"], ["x", "2"], ["gone", "y"], ["null", None], ["spark.app.id", "a"]]), executor("1", 1500, 4), executor("1", 1200), job(0, 2000, [1, 2], **query("7", "first")),
                job(1, 2500, [2, 3], **query("7", "second")), end(0, 4000), end(1, 3000, "JobFailed"), job(2, 5 * hour, [4]), stage(1, 3900), stage(1, 3900), stage(2, 3950), stage(9, 3960), task(1, 0, 10), task(2, 0, 10), task(3, 0, 41), task(3, 0, 40), task(4, 5, 5), task(5, 0, None)],
        APP_B: [start(9000, "report"), settings({"x": "1", "null": "set", "spark.app.id": "b"}), {"Event": "SparkListenerApplicationEnd", "Timestamp": 9500}, task(1, 7, 7), end(3, 9400), executor("2", 9100, 2), executor("2", 9300)],
        APP_C: [start(9000, None), settings([])],
    }
    rows = [(path, i, json.dumps(e)) for path, events in logs.items() for i, e in enumerate(events, 1)]
    torn = json.dumps(task(9, 0, 99_999))
    rows += [(APP_A, 90, torn[:-1]), (APP_A, 91, torn.replace('"', "'")), (APP_A, 92, torn.replace("99999", "NaN")), (APP_A, 93, torn + torn)]
    return rows


@pytest.fixture(scope="module", params=["made up", "sf0.01", "odd"])
def logs(request, spark):
    """The lines as a table, and the valid events of each application in order."""
    if request.param == "made up":
        lines = spark.createDataFrame(made_up_lines(), "log_path string, line_no long, line string")
    else:
        lines = read_parquet_table(spark, data_dir(request.param), "eventlog_lines")
    apps = defaultdict(list)
    number = lambda path: int(re.search(r"/events_(\d+)_", path)[1])
    for path, _, line in sorted(map(tuple, lines.select("log_path", "line_no", "line").collect()), key=lambda r: (number(r[0]), r[1])):
        try:
            event = json.loads(line, parse_constant=refuse)
        except ValueError:
            continue
        if isinstance(event, dict):
            apps[re.search("eventlog_v2_([^/]*)", path)[1]].append(event)
    return lines, apps


def named(events, name):
    return [e for e in events if e.get("Event") == "SparkListener" + name]


def found(df, n_keys):
    rows = [tuple(r) for r in df.collect()]
    out = {r[:n_keys]: r[n_keys:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_task_skew(logs):
    lines, apps = logs
    tasks, names, expected = defaultdict(dict), defaultdict(list), {}
    for app, events in apps.items():
        for e in named(events, "TaskEnd"):
            info = e.get("Task Info") or {}
            ids = [whole(x) for x in (e.get("Stage ID"), e.get("Stage Attempt ID"), info.get("Task ID"), info.get("Launch Time"), info.get("Finish Time"))]
            if None not in ids:
                of_attempt = tasks[app, ids[0], ids[1]]
                of_attempt[ids[2]] = max(of_attempt.get(ids[2], -(10**18)), ids[4] - ids[3])
        for e in named(events, "StageCompleted"):
            names[app, e["Stage Info"]["Stage ID"], e["Stage Info"]["Stage Attempt ID"]].append(e["Stage Info"].get("Stage Name"))
    for key, times in tasks.items():
        longest, middle = max(times.values()), median(times.values())
        slowest = min(i for i, t in times.items() if t == longest)
        name = min((n for n in names[key] if n is not None), default=None)
        expected[key] = (name, len(times), middle, longest, slowest, longest / middle if middle else None)
    assert expected and found(eventlog_reports.task_skew(lines), 3) == expected


def jobs_of(events):
    """Latest start and earliest end of each job."""
    starts, ends = {}, {}
    for e in named(events, "JobStart"):
        if e["Job ID"] not in starts or e["Submission Time"] > starts[e["Job ID"]]["Submission Time"]:
            starts[e["Job ID"]] = e
    for e in named(events, "JobEnd"):
        if e["Job ID"] not in ends or e["Completion Time"] < ends[e["Job ID"]]["Completion Time"]:
            ends[e["Job ID"]] = e
    return starts, ends


def test_sql_execution_costs(logs):
    lines, apps = logs
    expected = {}
    for app, events in apps.items():
        starts, ends = jobs_of(events)
        prop = lambda j, name: (starts[j].get("Properties") or {}).get(name)
        owner = {}
        for e in named(events, "JobStart"):
            for s in e["Stage IDs"]:
                owner[s] = min(owner.get(s, e["Job ID"]), e["Job ID"])
        stages = {json.dumps(e, sort_keys=True): e["Stage Info"] for e in named(events, "StageCompleted")}.values()
        for query in {prop(j, "spark.sql.execution.id") for j in starts}:
            jobs = [j for j in starts if prop(j, "spark.sql.execution.id") == query]
            ended = [ends[j] for j in jobs if j in ends]
            own = [s for s in stages if owner.get(s["Stage ID"]) in jobs]

            def total(*suffixes):
                out = 0
                for s in own:
                    first = {a["Name"]: a["Value"] for a in reversed(s.get("Accumulables") or [])}
                    read = [whole(first.get(f"internal.metrics.shuffle.read.{x}BytesRead")) for x in ("local", "remote")]
                    first["internal.metrics.read"] = None if None in read else sum(read)
                    out += sum(whole(first.get("internal.metrics." + x)) or 0 for x in suffixes)
                return out

            expected[app, query] = (
                prop(min(jobs), "spark.job.description"),
                len(jobs),
                sum((e.get("Job Result") or {}).get("Result") != "JobSucceeded" for e in ended),
                min(starts[j]["Submission Time"] for j in jobs),
                max((e["Completion Time"] for e in ended), default=None),
                len(own),
                total("executorRunTime"),
                total("read", "shuffle.write.bytesWritten"),
                total("memoryBytesSpilled", "diskBytesSpilled"),
            )
    assert expected and found(eventlog_reports.sql_execution_costs(lines), 2) == expected


def test_config_changes(logs):
    lines, apps = logs
    runs = defaultdict(list)
    for app, events in apps.items():
        starts, ends, updates = (named(events, n) for n in ("ApplicationStart", "ApplicationEnd", "EnvironmentUpdate"))
        if starts and updates:
            start = max(starts, key=lambda e: e["Timestamp"])
            values = {}
            for e in updates:
                properties = e["Spark Properties"]
                values.update(properties.items() if isinstance(properties, dict) else properties)
            values = {k: v for k, v in values.items() if k not in eventlog_reports.RUN_SETTINGS}
            took = min(e["Timestamp"] for e in ends) - start["Timestamp"] if ends else None
            runs[(start.get("App Name") or "").strip().lower() or "unknown"].append((start["Timestamp"], app, values, took))
    expected = {}
    for name, of_name in runs.items():
        of_name.sort(key=lambda r: r[:2])
        for (_, before, old, took_before), (_, app, new, took) in zip(of_name, of_name[1:]):
            for p in old.keys() | new.keys():
                if old.get(p) != new.get(p):
                    expected[name, app, before, p] = (old.get(p), new.get(p), took, took_before)
    assert expected and found(eventlog_reports.config_changes(lines), 4) == expected


def test_tuning_report(logs):
    lines, apps = logs
    expected = {}
    for app, events in apps.items():
        fields = ("Timestamp", "Submission Time", "Completion Time")
        times = [t for e in events for x in (e, e.get("Stage Info") or {}) for f in fields if (t := whole(x.get(f))) is not None]
        if not times:
            continue
        first, last = min(times), max(times)

        def spans(begun, ended, key, begin="Timestamp", end="Timestamp"):
            for k in {e[key] for e in begun}:
                start = min((e for e in begun if e[key] == k), key=lambda e: e[begin])
                yield start, start[begin], min((e[end] for e in ended if e[key] == k and e[end] >= start[begin]), default=last)

        jobs = spans(named(events, "JobStart"), named(events, "JobEnd"), "Job ID", "Submission Time", "Completion Time")
        covered, reached = 0, first
        for _, a, b in sorted(jobs, key=lambda s: s[1:]):
            covered += max(0, b - max(a, reached))
            reached = max(reached, b)
        executors = spans(named(events, "ExecutorAdded"), named(events, "ExecutorRemoved"), "Executor ID")
        reserved = sum(e["Executor Info"]["Total Cores"] * (b - a) for e, a, b in executors)
        stages = {json.dumps(e, sort_keys=True): e["Stage Info"] for e in named(events, "StageCompleted")}.values()
        run_time = lambda s: next((whole(a["Value"]) for a in s.get("Accumulables") or [] if a["Name"] == "internal.metrics.executorRunTime"), None)
        used = sum(run_time(s) or 0 for s in stages)
        expected[app,] = (last - first, last - first - covered, reserved, used, used / reserved if reserved else None)
    assert expected and found(eventlog_reports.tuning_report(lines), 1) == expected


def test_exact_medians(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None]), draw.choice([draw.randint(-9, 9), draw.randint(-20_000, 20_000), 10**12])) for _ in range(301)] + [("one", 7), ("two", 1), ("two", 4)]
    groups = defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    medians = exact_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v")
    assert {r.k: (r.n, r["median"]) for r in medians.collect()} == {k: (len(v), median(v)) for k, v in groups.items()}
