"""Test that loads quarantine invalid rows, write reports and recover from interruptions."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, raise_error

from playledger.plans import event_log, full_run, loading
from playledger.plans.duckdb_sql import WAREHOUSE_FULL_RUN
from playledger.quality.constraints import ConstraintViolation
from playledger.quality.queries import warehouse_integrity
from playledger.sources.schemas import (
    CONTENT,
    EVENT_FEED,
    EVENTS,
    FILM_FEED,
    PLAN_HISTORY,
    SESSION_FEED,
    SESSIONS,
    TABLES,
    USER_FEED,
    USERS,
    SchemaMismatch,
)
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    assert_results_equal,
    at,
    make_plan_change,
    run_duckdb_query,
    event,
    film,
    make_df,
    assign_ids,
    session,
    inject_failure,
    to_sorted_tuples,
    user,
    write_rows,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        films=[film(1), film(2)],
        app_users=[user(1), user(2, is_active=False)],
        app_sessions=[session(1)],
        plan_history=[make_plan_change(1, 0, user_id=2)],
        app_events=assign_ids([event("app_open"), event("content_view", content_id=2)]),
    )


@pytest.fixture
def warehouse(spark, data_dir):
    return Warehouse.copy_of(spark, data_dir, *TABLES)


def deliveries(spark, feed_spec, *rows):
    return make_df(spark, feed_spec, assign_ids(rows, "feed_id"))


def test_create_and_load_is_idempotent(warehouse, data_dir):
    before = to_sorted_tuples(loading.describe_tables(warehouse))
    loading.create_and_load(warehouse, data_dir)
    assert to_sorted_tuples(loading.describe_tables(warehouse)) == before


def test_schema_mismatch_aborts_load_before_dropping_tables(warehouse, tmp_path):
    export_dir = write_tables(tmp_path / "exports")
    write_rows(f"{export_dir}/app_events.parquet", EVENT_FEED, [])
    with pytest.raises(SchemaMismatch):
        loading.create_and_load(warehouse, export_dir)
    assert warehouse.read(USERS).count() == 2


def test_reload_quarantines_invalid_rows_and_writes_reports(spark, warehouse):
    feed = deliveries(
        spark,
        FILM_FEED,
        film(1, title="Old"),
        film(1, title="New"),
        film(1, title="x" * 201),
        film(2, genre=None, release_year=2**31),
        film(3, duration_minutes=0),
    )
    loading.reload_table(warehouse, FILM_FEED, feed.union(feed))

    assert to_sorted_tuples(warehouse.read(CONTENT), "content_id", "title") == [
        (1, "New"),
        (3, "Film 3"),
    ]
    assert to_sorted_tuples(
        warehouse.quarantine(FILM_FEED).read(), "feed_id", "reason", "faulty_column"
    ) == [
        (3, "over_limit", "title"),
        (4, "missing_value", "genre"),
    ]
    assert to_sorted_tuples(warehouse.report("content_orphans").read()) == [
        (2, 1, "events")
    ]
    assert to_sorted_tuples(warehouse.report("content_summary").read()) == [
        (2, 0, 100, 2020, 2020)
    ]
    assert to_sorted_tuples(
        warehouse.report("content_preview").read(), "row_position"
    ) == [(1,), (2,)]


def test_user_reload_reports_orphans_in_all_child_tables(spark, warehouse):
    loading.reload_table(warehouse, USER_FEED, deliveries(spark, USER_FEED, user(3)))
    assert to_sorted_tuples(warehouse.report("users_orphans").read()) == [
        (1, 1, "sessions"),
        (1, 2, "events"),
        (2, 1, "plan_history"),
    ]
    labels = to_sorted_tuples(warehouse.report("users_summary").read(), "label")
    assert labels == [("*",), ("25-34",), ("Free",), ("West",)]


def test_rejected_rows_are_quarantined_once_per_load_name(spark, warehouse):
    feed = deliveries(spark, SESSION_FEED, session(5, user_id=404))
    for load_name in ("monday", "tuesday", "tuesday"):
        loading.load_feed(warehouse, SESSION_FEED, feed, load_name)
    assert (
        to_sorted_tuples(warehouse.quarantine(SESSION_FEED).read(), "reason")
        == [("unknown_parent",)] * 2
    )


def test_failed_reload_preserves_existing_table(spark, warehouse):
    feed = deliveries(spark, FILM_FEED, film(7))
    error_expr = raise_error(lit("unreadable")).cast("string")
    failing_feed = feed.repartition(2).withColumn("title", error_expr)
    with pytest.raises(Exception, match="unreadable"):
        loading.reload_table(warehouse, FILM_FEED, failing_feed)
    assert to_sorted_tuples(warehouse.read(CONTENT), "content_id") == [(1,), (2,)]


def test_upsert_users_is_idempotent(spark, warehouse):
    feed = deliveries(
        spark,
        USER_FEED,
        user(2, "Premium", is_active=None, signup_datetime=at()),
        user(3, is_active=None, signup_datetime=at(0.5)),
    )
    columns = ("user_id", "signup_datetime", "is_active", "action")
    assert to_sorted_tuples(loading.upsert_users(warehouse, feed), *columns) == [
        (1, at(days=-30), True, "unchanged"),
        (2, at(days=-30), False, "updated"),
        (3, at(1), True, "inserted"),
    ]
    assert (
        to_sorted_tuples(loading.upsert_users(warehouse, feed), "action")
        == [("unchanged",)] * 3
    )


def test_insert_applies_default_for_missing_column(spark, warehouse):
    loading.insert_rows(
        warehouse, USERS, make_df(spark, USERS, [user(3)]).drop("is_active")
    )
    stored = to_sorted_tuples(warehouse.read(USERS), "user_id", "is_active")
    assert stored == [(1, True), (2, False), (3, True)]


def test_insert_with_replace_overwrites_table(spark, warehouse):
    loading.insert_rows(
        warehouse, USERS, make_df(spark, USERS, [user(2, "Premium")]), replace=True
    )
    assert to_sorted_tuples(warehouse.read(USERS), "user_id", "current_plan") == [
        (2, "Premium")
    ]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([session(1)], "in sessions already"),
        ([session(2), session(2)], "primary_key on sessions.session_id"),
        ([session(2, user_id=404)], "foreign_key on sessions.user_id"),
        ([session(2, device_type=None)], "not_null on sessions.device_type"),
        ([session(2, device_type="Refrigerator")], "limit on sessions.device_type"),
    ],
)
def test_constraint_violation_aborts_entire_insert(spark, warehouse, rows, complaint):
    with pytest.raises(ConstraintViolation, match=complaint):
        loading.insert_rows(
            warehouse, SESSIONS, make_df(spark, SESSIONS, [session(9), *rows])
        )
    assert warehouse.read(SESSIONS).count() == 1


def test_integrity_report_counts_injected_violations(spark, warehouse):
    invalid_events = [
        event("x" * 31, event_id=2, content_id=404),
        event("browse", event_id=3, user_id=None),
    ]
    warehouse.table(EVENTS).append(make_df(spark, EVENTS, invalid_events))
    report = warehouse_integrity(spark, warehouse.location)
    assert to_sorted_tuples(report.where("violations > 0")) == [
        ("events", "foreign_key", "content_id", 1),
        ("events", "limit", "event_type", 1),
        ("events", "not_null", "user_id", 1),
        ("events", "primary_key", "event_id", 1),
    ]
    constraint_counts = dict(report.groupBy("constraint_name").count().collect())
    assert constraint_counts == {
        "primary_key": 5,
        "foreign_key": 5,
        "not_null": 27,
        "limit": 11,
    }


@pytest.fixture
def event_feed(spark):
    return deliveries(
        spark,
        EVENT_FEED,
        event("browse", event_id=10, session_id=404),
        event("play_start", 0.5, event_id=10, percent_watched=Decimal("7.125")),
        event("browse", event_id=10),
        event("browse", event_id=1),
    )


def test_interrupted_or_repeated_append_writes_events_exactly_once(
    warehouse, event_feed, monkeypatch
):
    inject_failure(monkeypatch, Table, "publish", call=2)
    with pytest.raises(Stop):
        event_log.append_feed_events(warehouse, event_feed)

    event_log.append_feed_events(warehouse, event_feed)
    quarantined = to_sorted_tuples(
        warehouse.quarantine(EVENT_FEED).read(), "feed_id", "outcome"
    )
    assert quarantined == [
        (1, "unknown_parent"),
        (3, "duplicate"),
        (4, "already_stored"),
    ]

    event_log.append_feed_events(warehouse, event_feed)
    assert to_sorted_tuples(
        warehouse.read(EVENTS), "event_id", "event_time", "percent_watched"
    ) == [
        (1, at(), None),
        (2, at(), None),
        (10, at(1), Decimal("7.13")),
    ]


def test_strict_append_is_atomic(warehouse, event_feed):
    with pytest.raises(ConstraintViolation):
        event_log.append_feed_events(warehouse, event_feed, strict=True)
    assert (
        warehouse.read(EVENTS).count() == 2
        and not warehouse.quarantine(EVENT_FEED).exists()
    )

    event_log.append_feed_events(
        warehouse, event_feed.where("feed_id > 1"), strict=True
    )
    assert warehouse.read(EVENTS).count() == 3


def test_rebuild_replaces_event_log_only_on_success(spark, warehouse, monkeypatch):
    warehouse.table(SESSIONS).append(make_df(spark, SESSIONS, [session(0)]))
    inject_failure(monkeypatch, Table, "publish", call=1)
    with pytest.raises(Stop):
        event_log.rebuild_log(warehouse)
    assert warehouse.read(EVENTS).count() == 2

    event_log.rebuild_log(warehouse)
    assert warehouse.read(EVENTS).columns == EVENTS.schema.names
    assert to_sorted_tuples(warehouse.read(EVENTS), "event_id", "session_id") == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]
    counts = to_sorted_tuples(
        warehouse.report("events_summary").read(), "label", "row_count"
    )
    assert counts == [("*", 3), ("app_open", 2), ("content_view", 1)]


def test_deduplicate_events_keeps_lowest_event_id(spark, warehouse):
    repeated_events = [event("app_open", event_id=0), event("app_open", 1, event_id=5)]
    warehouse.table(EVENTS).append(make_df(spark, EVENTS, repeated_events))
    event_log.deduplicate_events(warehouse)
    assert to_sorted_tuples(warehouse.read(EVENTS), "event_id") == [(0,), (2,), (5,)]


def test_missing_completions_are_appended_once(spark, warehouse):
    play_start = event(
        "play_start", event_id=9, content_id=1, percent_watched=Decimal(80)
    )
    warehouse.table(EVENTS).append(
        make_df(spark, EVENTS, [play_start | {"search_query": "owl"}])
    )
    assert event_log.append_missing_completions(warehouse).count() == 1
    assert event_log.append_missing_completions(warehouse).count() == 0
    completions = warehouse.read(EVENTS).where("event_type = 'play_complete'")
    assert to_sorted_tuples(completions, "event_id", "content_id", "search_query") == [
        (10, 1, None)
    ]


def test_build_resumes_after_each_interruption(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    for fail_on_call in (3, 8, 4, 4):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            inject_failure(patch, Table, "publish", fail_on_call)
            full_run.build_warehouse(warehouse, awkward_dir)
    catalog_files = warehouse.table(CONTENT).parts()

    summary = full_run.build_warehouse(warehouse, awkward_dir)
    assert_results_equal(summary, run_duckdb_query(awkward_dir, WAREHOUSE_FULL_RUN))
    assert warehouse.table(CONTENT).parts() == catalog_files
    upgraded = warehouse.read(USERS).join(warehouse.read(PLAN_HISTORY), "user_id")
    assert set(to_sorted_tuples(upgraded, "current_plan")) == {("Premium",)}
    time_columns = ("session_start", "session_end", "session_duration_seconds")
    for start, end, seconds in to_sorted_tuples(
        warehouse.read(SESSIONS), *time_columns
    ):
        assert start.microsecond == 0 and (end - start).total_seconds() == seconds

    # The previous build completed, so the next one starts from scratch instead of resuming.
    full_run.build_warehouse(warehouse, empty_dir)
    assert all(warehouse.read(spec).isEmpty() for spec in TABLES)


def test_build_fails_on_constraint_violation(spark, empty_dir, tmp_path, monkeypatch):
    def inject_orphan_row(warehouse):
        warehouse.table(PLAN_HISTORY).append(
            make_df(spark, PLAN_HISTORY, [make_plan_change(1, 0)])
        )

    monkeypatch.setattr(full_run, "backfill_plan_history", inject_orphan_row)
    with pytest.raises(
        ConstraintViolation, match="foreign_key on plan_history.user_id"
    ):
        full_run.build_warehouse(Warehouse(spark, str(tmp_path)), empty_dir)
