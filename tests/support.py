"""Test helpers for building small tables and comparing results with DuckDB."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from playledger.sources.files import Folder
from playledger.sources.readers import inline_table
from playledger.sources.schemas import EVENTS, FEEDS, TABLES

START = datetime(2025, 3, 3)


def at(seconds=0, **timedelta_kwargs):
    """Return a timestamp offset from `START`, which is midnight on a Monday."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def event(event_type, seconds=0, **values):
    return {
        "user_id": 1,
        "session_id": 1,
        "event_type": event_type,
        "event_time": at(seconds),
    } | values


def user(user_id, plan="Free", **values):
    return {
        "user_id": user_id,
        "signup_datetime": at(days=-30),
        "age_group": "25-34",
        "region": "West",
        "current_plan": plan,
        "is_active": True,
    } | values


def session(session_id, start=0, end=600, **values):
    return {
        "session_id": session_id,
        "user_id": 1,
        "session_start": at(start),
        "session_end": at(end),
        "device_type": "TV",
        "session_duration_seconds": end - start,
    } | values


def film(content_id, **values):
    return {
        "content_id": content_id,
        "title": f"Film {content_id}",
        "genre": "Drama",
        "release_year": 2020,
        "duration_minutes": 100,
    } | values


def make_plan_change(
    plan_change_id, seconds, from_plan="Free", to_plan="Premium", user_id=1
):
    return {
        "plan_change_id": plan_change_id,
        "user_id": user_id,
        "change_time": at(seconds),
        "from_plan": from_plan,
        "to_plan": to_plan,
    }


def assign_ids(rows, column="event_id"):
    """Return the rows with sequential IDs starting at 1, preserving any existing IDs."""
    return [{column: row_id} | row for row_id, row in enumerate(rows, 1)]


def make_df(spark, spec, rows):
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    schema = spec.schema.toNullable()
    return inline_table(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def log(spark, *events):
    return make_df(spark, EVENTS, assign_ids(events))


def write_rows(path, spec, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(spec.schema)), path)


def write_tables(data_dir, **rows_by_dataset):
    """Write all nine datasets to `data_dir` and return its path. Omitted datasets are empty."""
    for spec in (*TABLES, *FEEDS):
        write_rows(
            f"{data_dir}/{spec.dataset}.parquet",
            spec,
            rows_by_dataset.pop(spec.dataset, []),
        )
    assert not rows_by_dataset, f"unknown datasets: {list(rows_by_dataset)}"
    return str(data_dir)


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query over the datasets in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for dataset in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(dataset)).create_view(dataset.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with nulls first."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_results_equal(actual, expected):
    """Assert that columns, types and rows match, comparing doubles with a small tolerance."""
    actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"got {actual_row}, wanted {expected_row}"


def get_physical_plan(df):
    """Return the physical plan as text. After an action on `df`, this is the plan that ran."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark, tmp_dir, action):
    """Run `action` and count the input rows read by all its jobs, using Spark's event log."""
    context = spark.sparkContext._jsc.sc()
    log_dir = Path(tmp_dir, uuid4().hex)
    log_dir.mkdir()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = getattr(spark._jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        "log",
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    lines = (log_dir / "log").read_text().splitlines()
    tasks = (json.loads(line) for line in lines if '"SparkListenerTaskEnd"' in line)
    metrics = (task["Task Metrics"] for task in tasks if "Task Metrics" in task)
    return sum(
        task_metrics["Input Metrics"]["Records Read"] for task_metrics in metrics
    )


class Stop(Exception):
    """Raised to simulate a crash."""


def inject_failure(monkeypatch, target, method_name, call):
    """Patch a method to raise `Stop` instead of running on its `call`-th invocation (1-based)."""
    original = getattr(target, method_name)
    call_counter = iter(range(1, 10**6))

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop(method_name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def run_with_injected_crashes(job, *crash_points):
    """Crash a job once per crash point, then run it to completion.

    A crash point of n fails the run just before it writes its n-th version or marker file.
    """
    for crash_point in crash_points:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
            inject_failure(patch, Folder, "create_text", crash_point)
            job()
    return job()
