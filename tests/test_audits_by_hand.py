"""Test feed checks and audits on deliberately invalid data, against hand-computed results."""

from decimal import Decimal

from playledger.quality import audits, constraints
from playledger.sources.schemas import (
    CONTENT,
    EVENT_FEED,
    EVENTS,
    FILM_FEED,
    PLAN_HISTORY,
    SESSIONS,
    USERS,
)
from tests.support import (
    at,
    make_plan_change,
    event,
    film,
    make_df,
    log,
    assign_ids,
    session,
    to_sorted_tuples,
    user,
)


def test_key_violations_distinguishes_replays_from_duplicate_keys(spark):
    rows = assign_ids([film(1), film(2), film(2), film(None), film(3)], "feed_id")
    feed = make_df(spark, FILM_FEED, [*rows, rows[0]])
    assert to_sorted_tuples(constraints.key_violations(feed, CONTENT)) == [
        (1, 1, "replayed", 2, 1),
        (2, 2, "duplicate_key", 2, 2),
        (4, None, "null_key", 1, 1),
    ]


def test_null_counts(spark):
    rows = assign_ids(
        [film(1, title=""), film(2, genre=None), film(None, genre=None)], "feed_id"
    )
    assert to_sorted_tuples(
        constraints.null_counts(make_df(spark, FILM_FEED, rows), CONTENT)
    ) == [
        ("content_id", 3, 1, 1 / 3, 3),
        ("duration_minutes", 3, 0, 0.0, None),
        ("genre", 3, 2, 2 / 3, 2),
        ("release_year", 3, 0, 0.0, None),
        ("title", 3, 0, 0.0, None),
    ]
    empty_feed_counts = constraints.null_counts(make_df(spark, FILM_FEED, []), CONTENT)
    assert (
        to_sorted_tuples(empty_feed_counts, "row_count", "null_rate") == [(0, None)] * 5
    )


def test_limit_violations_at_boundary_values(spark):
    rows = [
        event(
            "🙂" * 30, watch_time_seconds=-(2**31), percent_watched=Decimal("999.994")
        ),
        event("x" * 31, watch_time_seconds=2**31, percent_watched=Decimal("-999.995")),
    ]
    feed = make_df(spark, EVENT_FEED, assign_ids(rows, "feed_id") * 2)
    assert to_sorted_tuples(constraints.limit_violations(feed, EVENTS)) == [
        (2, "event_type", "too_long", 31),
        (2, "percent_watched", "out_of_range", Decimal("-999.995")),
        (2, "watch_time_seconds", "out_of_range", 2**31),
    ]


def test_session_timeline_audit(spark):
    sessions = [
        session(1, 0, 100),
        session(2, 0, 10),
        session(3, 100, 200, session_duration_seconds=93),
        session(4, 50, 40, user_id=404),
    ]
    events = log(
        spark,
        event("browse", -1),
        event("browse", 100),
        event("browse", 103, user_id=2),
        event("browse", 999, session_id=404),
    )
    users = make_df(spark, USERS, [user(1, signup_datetime=at(5))])
    result_df = audits.session_timeline_audit(
        make_df(spark, SESSIONS, sessions), events, users
    )
    assert to_sorted_tuples(result_df) == [
        ("before_signup", 1, 5),
        ("before_signup", 2, 5),
        ("duration_mismatch", 3, 7),
        ("ends_before_start", 4, 10),
        ("event_after_session", 3, 3),
        ("event_before_session", 1, 1),
        ("event_user_mismatch", 3, None),
        ("overlaps_earlier", 2, 100),
    ]


def test_plan_history_audit(spark):
    history = [
        make_plan_change(2, 10),
        make_plan_change(3, 10),
        make_plan_change(1, 20, "Premium", "Free"),
    ]
    history.append(make_plan_change(4, 0, user_id=404))
    users = make_df(spark, USERS, [user(1, "Premium", signup_datetime=at(10))])
    assert to_sorted_tuples(
        audits.plan_history_audit(make_df(spark, PLAN_HISTORY, history), users)
    ) == [
        ("broken_chain", 3, 1),
        ("not_current_plan", 1, 1),
        ("recorded_twice", 3, 1),
        ("same_second", 3, 1),
    ]


def test_event_grammar_audit(spark):
    events = log(
        spark,
        event("search"),
        event("app_open"),
        event("app_open"),
        event("content_view", 5, content_id=1),
        event("play_start", 4, content_id=1),
        event("play_start", 5, content_id=1),
        event("play_start", 6, content_id=2),
        event("play_start", 7),
        event("SEARCH"),
    )
    assert to_sorted_tuples(audits.event_grammar_audit(events)) == [
        ("SEARCH", False, 1, 0, 0, 0),
        ("app_open", True, 2, 0, 0, 1),
        ("content_view", True, 1, 0, 0, 0),
        ("play_start", True, 4, 3, 1, 0),
        ("search", True, 1, 0, 1, 0),
    ]


def test_lateness_buckets_have_inclusive_upper_bounds(spark):
    delays = [(1, 0), (1, 60), (2, 61), (None, -1), (None, None)]
    rows = [
        {
            "event_id": event_id,
            "received_at": at(),
            "event_time": None if delay is None else at(-delay),
        }
        for event_id, delay in delays
    ]
    report = audits.feed_lateness_report(
        make_df(spark, EVENT_FEED, assign_ids(rows, "feed_id") * 2)
    )
    assert [row[1:] for row in to_sorted_tuples(report)] == [
        ("ahead", 1, 0.2, 0),
        ("hour", 1, 0.2, 0),
        ("minute", 2, 0.4, 1),
        ("unknown", 1, 0.2, 0),
    ]
