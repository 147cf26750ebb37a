"""Test that streaming jobs match batch results across micro-batches, crashes and restarts."""

import os
from collections import namedtuple

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playledger.functions.times import timestamp_literal
from playledger.sources.readers import read_stream, read_table
from playledger.sources.schemas import (
    CONTENT,
    EVENT_FEED,
    EVENTS,
    PLAN_HISTORY,
    SESSIONS,
    USERS,
)
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse
from playledger.streaming import batches, duckdb_sql, reports
from playledger.streaming.ingest import EventIngest, PlanHistoryRecorder
from tests.support import (
    Stop,
    assert_results_equal,
    at,
    run_duckdb_query,
    count_rows_read,
    inject_failure,
    to_sorted_tuples,
    write_rows,
)

NUM_FILES = 4


@pytest.fixture
def feed_roughly(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a function that streams a dataset to a job in four micro-batches with three restarts.

    The job crashes after writing its second batch, and again partway through its third. The
    final file arrives after it has processed the backlog.
    """
    monkeypatch.setattr(batches, "MAX_SMALL_PARTS", 2)

    def run_with_restarts(job, spec, order_by):
        rows = run_duckdb_query(
            awkward_dir, f"FROM {spec.dataset} ORDER BY {order_by}"
        ).to_pylist()

        def write_input_file(file_index):
            path = (
                tmp_path / "inbox" / f"{spec.dataset}.parquet" / f"{file_index}.parquet"
            )
            rows_per_file = len(rows) // NUM_FILES + 1
            write_rows(
                path,
                spec,
                rows[file_index * rows_per_file : (file_index + 1) * rows_per_file],
            )
            os.utime(path, (1_700_000_000 + file_index,) * 2)

        def process_available_files():
            job.follow(
                read_stream(spark, str(tmp_path / "inbox"), spec, 1)
            ).awaitTermination()

        def run_until_crash(failing_batch_id, after_writing):
            original_handle = job.handle
            with monkeypatch.context() as patch:

                def handle_with_failure(batch_df, batch_id):
                    if batch_id == failing_batch_id and not after_writing:
                        inject_failure(patch, Table, "publish", call=2)
                    original_handle(batch_df, batch_id)
                    if batch_id == failing_batch_id:
                        raise Stop("after writing")

                patch.setattr(job, "handle", handle_with_failure)
                with pytest.raises(Exception, match="Stop"):
                    process_available_files()

        for file_index in range(NUM_FILES - 1):
            write_input_file(file_index)
        run_until_crash(1, after_writing=True)
        run_until_crash(2, after_writing=False)
        process_available_files()
        write_input_file(NUM_FILES - 1)
        process_available_files()

    return run_with_restarts


def test_ingest(spark, awkward_dir, tmp_path, feed_roughly):
    ingest = EventIngest(spark, str(tmp_path / "job"))
    feed_roughly(ingest, EVENT_FEED, "feed_id")

    expected = run_duckdb_query(awkward_dir, duckdb_sql.STREAM_EVENT_INGEST)
    assert_results_equal(ingest.log.read().select(expected.column_names), expected)
    quarantine_sql = f"""
        SELECT DISTINCT feed_id, if({duckdb_sql.COMPLETE_EVENT}, 'late', 'missing_value') AS reason
        FROM event_feed WHERE reason <> 'late' OR received_at > event_time + INTERVAL 72 HOUR"""
    assert_results_equal(
        ingest.set_aside.read().select("feed_id", "reason"),
        run_duckdb_query(awkward_dir, quarantine_sql),
    )


def test_plan_history(spark, awkward_dir, tmp_path, feed_roughly):
    history = Warehouse.copy_of(spark, awkward_dir, PLAN_HISTORY).table(PLAN_HISTORY)
    original_df = history.read()
    recorder = PlanHistoryRecorder(history, str(tmp_path / "job"))
    feed_roughly(recorder, EVENTS, "hash(event_id)")

    expected = run_duckdb_query(awkward_dir, duckdb_sql.STREAM_PLAN_HISTORY)
    added_df = recorder.recorded()
    assert to_sorted_tuples(added_df, "plan_change_id") == to_sorted_tuples(
        expected, "plan_change_id"
    )
    assert_results_equal(
        added_df.drop("plan_change_id"), expected.drop_columns("plan_change_id")
    )
    assert to_sorted_tuples(history.read()) == to_sorted_tuples(
        original_df.union(added_df)
    )


Case = namedtuple("Case", "report streamed static sql")


@pytest.mark.parametrize(
    "case",
    [
        Case(
            reports.HourlyEngagement,
            EVENTS,
            [SESSIONS],
            duckdb_sql.STREAM_HOURLY_ENGAGEMENT,
        ),
        Case(reports.SessionProgress, EVENTS, [], duckdb_sql.STREAM_SESSION_FUNNEL),
        Case(reports.AdMatches, EVENTS, [], duckdb_sql.STREAM_AD_EXPOSURE),
        Case(
            reports.TrendingTitles, EVENTS, [CONTENT], duckdb_sql.STREAM_TRENDING_TITLES
        ),
        Case(
            reports.CurrentPlans, PLAN_HISTORY, [USERS], duckdb_sql.STREAM_CURRENT_PLAN
        ),
    ],
    ids=lambda case: case.report.__name__,
)
def test_streaming_reports_match_batch_results(
    spark, awkward_dir, tmp_path, feed_roughly, case
):
    static_dfs = [read_table(spark, awkward_dir, spec) for spec in case.static]
    report = case.report(spark, str(tmp_path / "job"), *static_dfs)
    feed_roughly(report, case.streamed, f"hash({case.streamed.key})")
    expected = run_duckdb_query(awkward_dir, case.sql)
    assert_results_equal(report.read().select(expected.column_names), expected)


def test_report_is_empty_before_first_input_file(spark, tmp_path):
    (tmp_path / "app_events.parquet").mkdir()
    report = reports.SessionProgress(spark, str(tmp_path / "job"))
    query = report.follow(
        read_stream(spark, str(tmp_path), EVENTS), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and report.read().isEmpty()
    finally:
        query.stop()


def test_rows_read_per_batch_stay_bounded_over_50_batches(spark, tmp_path):
    report = reports.SessionProgress(spark, str(tmp_path / "job"))
    sessions_per_batch = 10_000

    def process_batch(batch_id):
        """Process new sessions plus late events for three sessions spread across the history."""
        new_events = spark.range(
            batch_id * sessions_per_batch, (batch_id + 1) * sessions_per_batch, 1, 1
        ).select("id", lit("app_open"))
        late_events = spark.range(0, 3, 1, 1).select(
            col("id") * (batch_id * sessions_per_batch // 3), lit("browse")
        )
        batch_df = new_events.union(late_events).toDF("session_id", "event_type")
        event_columns = {
            "event_time": timestamp_literal(at(batch_id)),
            "event_id": col("session_id"),
        }
        report.handle(batch_df.withColumns(event_columns), batch_id)

    rows_read = {}
    for batch_id in range(50):
        if batch_id in (9, 49):
            rows_read[batch_id] = count_rows_read(
                spark, tmp_path, lambda: process_batch(batch_id)
            )
        else:
            process_batch(batch_id)
    assert rows_read[49] < 1.25 * rows_read[9]
    for state_table in ("condensed", "revisions"):
        assert (
            len(Table(spark, str(tmp_path / "job" / state_table)).parts())
            <= batches.MAX_SMALL_PARTS
        )
    totals = report.read().agg(count("*"), F.sum("events"))
    assert to_sorted_tuples(totals) == [
        (50 * sessions_per_batch, 50 * (sessions_per_batch + 3))
    ]


def test_later_upgrade_batches_avoid_full_history_scan(spark, tmp_path):
    history = Warehouse(spark, str(tmp_path)).table(PLAN_HISTORY)
    existing_df = spark.range(100_000).selectExpr(
        "id AS plan_change_id", "id * 7919 % 100000 AS user_id"
    )
    plan_columns = {"from_plan": lit("Free"), "to_plan": lit("Premium")}
    history.replace(
        existing_df.withColumns(plan_columns | {"change_time": timestamp_literal(at())})
    )
    recorder = PlanHistoryRecorder(history, str(tmp_path / "job"))

    def process_batch(batch_id):
        upgrades = spark.range(0, 100_000, 40_000).select(
            "id", timestamp_literal(at(batch_id)), lit(1)
        )
        recorder.handle(upgrades.toDF("user_id", "event_time", "event_id"), batch_id)

    process_batch(0)
    process_batch(1)
    assert count_rows_read(spark, tmp_path, lambda: process_batch(2)) < 5_000
    assert to_sorted_tuples(recorder.recorded(), "plan_change_id") == [
        (100_000 + n,) for n in range(6)
    ]
