import pytest

from playledger.plans import upgrades
from playledger.sources.files import Folder
from playledger.sources.schemas import EVENTS, PLAN_HISTORY, USERS
from playledger.sources.warehouse import Warehouse
from playledger.subscriptions import conversion
from playledger.subscriptions.timeline import PlanTimeline
from tests.support import (
    Stop,
    at,
    make_plan_change,
    event,
    make_df,
    log,
    assign_ids,
    inject_failure,
    to_sorted_tuples,
    user,
    write_tables,
)

UPGRADE = "subscription_upgrade"


def make_timeline(spark, users, history, events=None):
    return PlanTimeline(
        make_df(spark, USERS, users), make_df(spark, PLAN_HISTORY, history), events
    )


def test_plan_change_start_time_is_inclusive(spark):
    events = log(
        spark,
        event("browse", 99),
        event("browse", 100),
        event("browse", user_id=2),
        event("browse", user_id=3),
    )
    timeline = make_timeline(
        spark, [user(1, "Premium"), user(2, "Premium")], [make_plan_change(7, 100)]
    )
    assert to_sorted_tuples(
        timeline.attach(events), "event_id", "plan", "plan_change_id"
    ) == [
        (1, "Free", None),
        (2, "Premium", 7),
        (3, "Premium", None),
        (4, None, None),
    ]


def test_falls_back_to_upgrade_events_only_for_users_without_history(spark):
    events = log(
        spark,
        event("browse", 5),
        event(UPGRADE, 10),
        event(UPGRADE, 10, user_id=2),
    )
    history = [make_plan_change(1, 500, user_id=2)]
    timeline = make_timeline(
        spark, [user(1, "Premium"), user(2, "Premium")], history, events
    )
    plans = to_sorted_tuples(timeline.attach(events), "event_id", "plan")
    assert plans == [(1, "Free"), (2, "Premium"), (3, "Free")]


def test_intervals_ignore_redundant_and_immediately_reverted_changes(spark):
    history = [
        make_plan_change(1, 10),
        make_plan_change(2, 20),
        make_plan_change(3, 30, "Premium", "Free"),
        make_plan_change(4, 40),
        make_plan_change(5, 40, "Premium", "Free"),
    ]
    intervals = make_timeline(spark, [user(1)], history).intervals()
    assert to_sorted_tuples(intervals, "valid_from", "valid_to", "plan") == [
        (at(days=-30), at(10), "Free"),
        (at(10), at(30), "Premium"),
        (at(30), None, "Free"),
    ]


def test_time_to_upgrade_curve_accounts_for_censoring(spark):
    seconds_per_day = 86_400
    events = log(
        spark,
        event("browse"),
        event(UPGRADE, seconds_per_day),
        event(UPGRADE, 4 * seconds_per_day, user_id=2),
    )
    users = [
        user(user_id, signup_datetime=at(days=days))
        for user_id, days in enumerate((0, 0, 0, 2), 1)
    ]
    curve = conversion.time_to_upgrade_curve(
        events, make_timeline(spark, users, [], events)
    )
    assert to_sorted_tuples(curve) == [
        (1, 4, 1, 0, 0.75),
        (2, 3, 0, 1, 0.75),
        (4, 2, 1, 1, 0.375),
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    events = [
        event("play_complete", 10),
        event("play_complete", 10),
        event("play_complete", 20),
        event("play_complete", user_id=2),
        event(UPGRADE, 30, user_id=2),
        event(UPGRADE, 40, user_id=3),
        event(UPGRADE, 40, user_id=3),
    ]
    data_dir = write_tables(
        tmp_path,
        app_users=[user(1), user(2, "Premium"), user(3)],
        plan_history=[make_plan_change(5, 0, user_id=2)],
        app_events=assign_ids(events),
    )
    return Warehouse.copy_of(spark, data_dir, EVENTS, USERS, PLAN_HISTORY)


def read_plan_history(warehouse):
    return to_sorted_tuples(
        warehouse.read(PLAN_HISTORY), "plan_change_id", "user_id", "change_time"
    )


def test_backfill_skips_users_with_history_and_is_idempotent(warehouse):
    for _ in range(2):
        upgrades.backfill_plan_history(warehouse)
        assert read_plan_history(warehouse) == [
            (5, 2, at(0)),
            (6, 3, at(40)),
            (7, 3, at(40)),
        ]


def test_repair_current_plans_is_idempotent(warehouse):
    assert to_sorted_tuples(
        upgrades.repair_current_plans(warehouse).where("changed"), "user_id"
    ) == [(3,)]
    assert upgrades.repair_current_plans(warehouse).where("changed").isEmpty()


@pytest.mark.parametrize(
    "stops",
    [
        pytest.param([], id="unbroken"),
        pytest.param([1, 2, 3, 3, 3, 3, 3, 3], id="before each write"),
        pytest.param([3, 4, 3, 3, 4, 4, 4], id="after each write"),
    ],
)
def test_run_upgrades_is_idempotent_after_partial_failures(
    warehouse, monkeypatch, stops
):
    run_time = at(days=1)
    for calls_until_failure in stops:
        with monkeypatch.context() as patch, pytest.raises(Stop):
            inject_failure(patch, Folder, "create_text", calls_until_failure)
            upgrades.run_upgrades(warehouse, run_time, percent=100)

    for _ in range(2):
        upgrades_df = upgrades.run_upgrades(warehouse, run_time, percent=100)
        assert to_sorted_tuples(
            upgrades_df, "event_id", "plan_change_id", "anchor_time"
        ) == [
            (8, 6, at(10)),
            (9, 7, at(20)),
        ]
    assert warehouse.read(EVENTS).count() == 9
    assert read_plan_history(warehouse) == [
        (5, 2, at(0)),
        (6, 1, run_time),
        (7, 1, run_time),
        (8, 3, at(40)),
        (9, 3, at(40)),
    ]
    plans = to_sorted_tuples(warehouse.read(USERS), "user_id", "current_plan")
    assert plans == [(1, "Premium"), (2, "Premium"), (3, "Free")]
