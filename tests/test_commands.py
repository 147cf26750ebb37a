"""Test that warehouse commands with default arguments can be interrupted, rerun and chained."""

from functools import partial
from pathlib import Path

import pytest

from playledger.plans import commands, erasure, nightly
from playledger.quality.constraints import ConstraintViolation
from playledger.sources.readers import read_validated_table
from playledger.sources.schemas import (
    EVENT_FEED,
    EVENTS,
    PLAN_HISTORY,
    SESSIONS,
    TABLES,
    USERS,
)
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse
from playledger.subscriptions import lifecycle
from tests.support import (
    Stop,
    at,
    make_plan_change,
    event,
    film,
    make_df,
    assign_ids,
    session,
    inject_failure,
    run_with_injected_crashes,
    to_sorted_tuples,
    user,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    events = [
        event("play_complete"),
        event("browse", session_id=2),
        event("browse", user_id=2),
        event("browse", user_id=404, session_id=404),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        films=[film(1)],
        app_users=[user(1), user(2, is_active=False)],
        app_sessions=[session(1), session(2, user_id=2)],
        plan_history=[make_plan_change(1, 0, user_id=2)],
        app_events=assign_ids(events),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(data_dir, *TABLES)
    return warehouse


def feeds(feed_dir, **rows_by_feed):
    return write_tables(
        feed_dir,
        **{name: assign_ids(rows_by_feed[name], "feed_id") for name in rows_by_feed},
    )


def list_checkpoints(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return (
        set(Path(checkpoint_dir.removeprefix("file:")).iterdir())
        if checkpoint_dir
        else set()
    )


def test_resumed_upgrade_run_applies_each_upgrade_once(spark, warehouse, monkeypatch):
    checkpoints_before = list_checkpoints(spark)
    inject_failure(monkeypatch, lifecycle, "apply_upgrades", call=1)
    with pytest.raises(Stop):
        commands.run_upgrades(spark, warehouse.location, percent=100)

    assert to_sorted_tuples(
        commands.run_upgrades(spark, warehouse.location), "count"
    ) == [(1,)]
    assert (warehouse.read(EVENTS).count(), warehouse.read(PLAN_HISTORY).count()) == (
        5,
        2,
    )
    assert to_sorted_tuples(warehouse.read(USERS), "user_id", "current_plan") == [
        (1, "Premium"),
        (2, "Free"),
    ]
    assert not Table(spark, f"{warehouse.run_folder('upgrades-1')}/candidates").exists()
    assert list_checkpoints(spark) <= checkpoints_before


def test_resumed_upgrade_run_assigns_ids_after_newly_loaded_events(
    spark, warehouse, monkeypatch
):
    inject_failure(monkeypatch, lifecycle, "upgrade_events", call=1)
    with pytest.raises(Stop):
        commands.run_upgrades(spark, warehouse.location, percent=100)
    warehouse.table(EVENTS).append(
        make_df(spark, EVENTS, [event("browse", event_id=5)])
    )

    commands.run_upgrades(spark, warehouse.location)
    assert to_sorted_tuples(warehouse.read(EVENTS), "event_id") == [
        (n,) for n in range(1, 7)
    ]


def test_rebuilt_events_table_has_only_schema_columns(spark, warehouse, monkeypatch):
    inject_failure(monkeypatch, Table, "publish", call=1)
    with pytest.raises(Stop):
        commands.rebuild_events(spark, warehouse.location)
    assert not any(
        warehouse.report(name).exists() for name in ("events_rebuild", "events_summary")
    )

    commands.rebuild_events(spark, warehouse.location)
    assert read_validated_table(spark, warehouse.location, EVENTS).count() == 6
    id_mapping = to_sorted_tuples(
        warehouse.report("events_rebuild").read(), "event_id", "source_event_id"
    )
    assert id_mapping == [(1, None), (2, None), (3, 3), (4, 2), (5, 4), (6, 1)]


def test_append_quarantines_rejects_across_feeds_and_reports_id_conflicts(
    spark, warehouse, tmp_path
):
    first_feed_dir = feeds(
        tmp_path / "monday", event_feed=[event("browse", event_id=9, session_id=404)]
    )
    resent_events = [event("play_complete", 5, event_id=1), event("search", event_id=2)]
    second_feed_dir = feeds(tmp_path / "tuesday", event_feed=resent_events)
    for feed_dir in (first_feed_dir, second_feed_dir, second_feed_dir):
        summary = commands.append_events(spark, warehouse.location, feed_dir)

    assert to_sorted_tuples(summary) == [
        ("already_stored", False, 1),
        ("already_stored", True, 1),
    ]
    assert to_sorted_tuples(
        warehouse.quarantine(EVENT_FEED).read(), "event_id", "outcome", "id_clash"
    ) == [
        (1, "already_stored", False),
        (2, "already_stored", True),
        (9, "unknown_parent", False),
    ]


def test_nightly_run_is_idempotent_across_crashes_and_reruns(
    spark, warehouse, tmp_path
):
    feed_dir = feeds(
        tmp_path / "feeds",
        film_feed=[film(1, title="Old"), film(1), film(2, genre=None)],
        user_feed=[
            user(2, "Premium", is_active=None, signup_datetime=at()),
            user(3, is_active=None),
        ],
        session_feed=[
            session(3, user_id=3, session_start=at(0.5)),
            session(4, user_id=404),
        ],
        event_feed=[
            event("subscription_upgrade", 7, event_id=9, user_id=3, session_id=3),
            event("browse", event_id=9),
            event("play_complete", 0.4, event_id=1),
            event("search", event_id=2),
        ],
    )
    checkpoints_before = list_checkpoints(spark)
    assert to_sorted_tuples(
        run_with_injected_crashes(
            lambda: nightly.run_nightly(warehouse, feed_dir), 9, 11
        )
    ) == [
        ("event_feed", 1, 9, "inserted"),
        ("event_feed", 2, 9, "superseded"),
        ("event_feed", 3, 1, "unchanged"),
        ("event_feed", 4, 2, "conflict"),
        ("film_feed", 1, 1, "superseded"),
        ("film_feed", 2, 1, "unchanged"),
        ("film_feed", 3, 2, "invalid"),
        ("session_feed", 1, 3, "inserted"),
        ("session_feed", 2, 4, "unknown_parent"),
        ("user_feed", 1, 2, "updated"),
        ("user_feed", 2, 3, "inserted"),
    ]
    assert list_checkpoints(spark) <= checkpoints_before
    snapshot = {spec: to_sorted_tuples(warehouse.read(spec)) for spec in TABLES}
    assert snapshot[USERS][1:] == [
        tuple(user(2, "Premium", is_active=False).values()),
        tuple(user(3).values()),
    ]
    assert snapshot[SESSIONS][2:] == [tuple(session(3, 1, 601, user_id=3).values())]
    recovered_change = (2, 3, at(7), "Free", "Premium", "Recovered From Event Log")
    assert snapshot[PLAN_HISTORY][1:] == [recovered_change]

    rerun_outcomes = to_sorted_tuples(
        commands.run_nightly(spark, warehouse.location, feed_dir), "outcome"
    )
    assert not {("inserted",), ("updated",)} & set(rerun_outcomes)
    assert {spec: to_sorted_tuples(warehouse.read(spec)) for spec in TABLES} == snapshot
    quarantined_rows = to_sorted_tuples(
        warehouse.quarantine(EVENT_FEED).read(), "feed_id", "outcome", "id_clash"
    )
    assert quarantined_rows == [(4, "conflict", True)]


def test_nightly_run_fails_after_writing_orphan_row(
    spark, warehouse, empty_dir, monkeypatch
):
    orphan_df = make_df(spark, PLAN_HISTORY, [make_plan_change(7, 0, user_id=404)])
    monkeypatch.setattr(nightly, "recovered_history", lambda *_: orphan_df)
    with pytest.raises(
        ConstraintViolation, match="foreign_key on plan_history.user_id"
    ):
        nightly.run_nightly(warehouse, empty_dir)


def test_rejects_only_batches_containing_invalid_rows(spark, warehouse, tmp_path):
    feed_dir = feeds(
        tmp_path / "feeds",
        user_feed=[
            user(1, region=None),
            user(3, is_active=None),
            user(4),
            user(5),
            user(4),
        ],
        session_feed=[
            session(3, user_id=3),
            session(4, user_id=4),
            session(5, user_id=5),
        ],
    )
    insert = partial(
        commands.insert_batches, spark, warehouse.location, feed_dir, batch_size=2
    )
    assert to_sorted_tuples(run_with_injected_crashes(insert, 7)) == [
        ("session_feed", False, None, 1),
        ("session_feed", False, "unknown_parent", 1),
        ("session_feed", True, None, 1),
        ("user_feed", False, None, 1),
        ("user_feed", False, "duplicate_key", 1),
        ("user_feed", True, None, 2),
    ]
    user_statuses = to_sorted_tuples(warehouse.read(USERS), "user_id", "is_active")
    assert user_statuses == [(1, True), (2, False), (3, True), (4, True)]
    assert to_sorted_tuples(warehouse.read(SESSIONS), "session_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_erasure_resumes_after_crashes_and_is_idempotent(spark, warehouse):
    assert to_sorted_tuples(
        run_with_injected_crashes(lambda: erasure.erase_accounts(warehouse), 7, 6, 4)
    ) == [
        ("app_events", 1, False, 2, 1, 1),
        ("app_events", 2, True, 1, 1, 0),
        ("app_events", 404, False, 1, 0, 1),
        ("app_sessions", 1, False, 1, 0, 1),
        ("app_sessions", 2, True, 1, 1, 0),
        ("app_users", 1, False, 1, 0, 1),
        ("app_users", 2, True, 1, 1, 0),
        ("plan_history", 2, True, 1, 1, 0),
    ]
    assert not Table(spark, f"{warehouse.run_folder('erasure-1')}/accounts").exists()
    rerun_report = commands.erase_accounts(spark, warehouse.location, user_ids=[2])
    assert set(to_sorted_tuples(rerun_report, "rows_removed")) == {(0,)}
    with pytest.raises(ValueError, match="name the accounts"):
        commands.erase_accounts(spark, warehouse.location)
