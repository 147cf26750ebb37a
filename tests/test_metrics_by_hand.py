"""Test the dashboard metrics against hand-calculated results for a small dataset.

Day 0 is Monday 3 March. Users 1 and 2 start on Free and user 3 on Premium. User 1 upgrades on day
0 (recorded only in the event log), and user 3 cancels on day 15. User 9, session 9 and film 9 are
referenced by events but missing from their parent tables.
"""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from playledger.engagement import queries as engagement
from playledger.journeys import queries as journeys
from playledger.plans.review import REVIEW_TABLE, publish_review
from playledger.subscriptions import queries as subscriptions
from tests.support import (
    at,
    make_plan_change,
    event,
    film,
    assign_ids,
    session,
    to_sorted_tuples,
    user,
    write_tables,
)

DAY = 86_400


def day(offset):
    return date(2025, 3, 3) + timedelta(days=offset)


def make_session_events(session_id, user_id, day_offset, *actions):
    """Yield events from (event_type, offset_seconds[, content_id[, percent]]) tuples."""
    for event_type, offset_seconds, *payload in actions:
        content_id, percent = (*payload, None, None)[:2]
        yield event(
            event_type,
            day_offset * DAY + offset_seconds,
            session_id=session_id,
            user_id=user_id,
            content_id=content_id,
            percent_watched=percent and Decimal(percent),
            watch_time_seconds=percent and 60 * percent,
        )


@pytest.fixture(scope="module")
def story(tmp_path_factory):
    events = [
        *make_session_events(
            1,
            1,
            0,
            ("app_open", 0),
            ("browse", 0),
            ("search", 0),
            ("content_view", 5, 1),
        ),
        *make_session_events(
            1,
            1,
            0,
            ("add_watchlist", 10, 1),
            ("play_start", 10, 1, 5),
            ("ad_start", 10, 1),
        ),
        *make_session_events(
            1, 1, 0, ("play_complete", 90, 1, 80), ("subscription_upgrade", 100)
        ),
        *make_session_events(1, 1, 0, ("play_start", 100, 2, 30), ("ad_start", 110, 2)),
        *make_session_events(
            2,
            2,
            1,
            ("app_open", 0),
            ("search", 1),
            ("content_view", 5, 1),
            ("ad_start", 9, 1),
        ),
        *make_session_events(
            2, 2, 1, ("play_start", 10, 1, 79), ("add_watchlist", 20, 9)
        ),
        *make_session_events(9, 9, 1, ("play_start", 0, 9)),
        *make_session_events(3, 2, 29, ("ad_start", 0, 2)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("story"),
        films=[film(1), film(2, genre="Comedy")],
        app_users=[
            user(1, "Premium", signup_datetime=at()),
            user(2, signup_datetime=at(days=1), region="South"),
            user(3, signup_datetime=at(days=-3)),
        ],
        app_sessions=[session(1), session(2, user_id=2, device_type="Web"), session(4)],
        plan_history=[make_plan_change(1, 15 * DAY, "Premium", "Free", user_id=3)],
        app_events=assign_ids(events),
    )


def test_completion_rate(spark, story):
    assert to_sorted_tuples(engagement.completion_rate(spark, story)) == [
        ("all", "all", 4, 1, 0.25),
        ("device", "TV", 2, 1, 0.5),
        ("device", "Web", 1, 0, 0.0),
        ("device", "unknown", 1, 0, 0.0),
        ("genre", "Comedy", 1, 0, 0.0),
        ("genre", "Drama", 2, 1, 0.5),
        ("genre", "unknown", 1, 0, 0.0),
        ("plan", "Free", 2, 1, 0.5),
        ("plan", "Premium", 1, 0, 0.0),
        ("plan", "unknown", 1, 0, 0.0),
    ]


def test_ad_exposure_counts_ads_at_or_after_play_start(spark, story):
    assert to_sorted_tuples(engagement.ad_exposure_rate(spark, story)) == [
        ("all", "all", 2, 1, 0.5),
        ("device", "TV", 1, 1, 1.0),
        ("device", "Web", 1, 0, 0.0),
    ]


def test_upgrade_conversion(spark, story):
    assert to_sorted_tuples(subscriptions.upgrade_conversion(spark, story)) == [
        ("age_group", "25-34", 2, 1, 0.5, 1, 1, 1.0),
        ("all", "all", 2, 1, 0.5, 1, 1, 1.0),
        ("region", "South", 1, 0, 0.0, 0, 0, None),
        ("region", "West", 1, 1, 1.0, 1, 1, 1.0),
    ]


def test_upgrade_attribution(spark, story):
    attributions = to_sorted_tuples(subscriptions.upgrade_attribution(spark, story))
    assert attributions == [(1, at(100), 1, "Drama", 10, 1, 1)]


def test_active_subscription_is_censored_on_last_day(spark, story):
    curve = to_sorted_tuples(subscriptions.premium_tenure_curve(spark, story))
    assert curve == [(18, 2, 1, 0, 0.5), (29, 1, 0, 1, 0.5)]


def test_watchlist_intent(spark, story):
    assert to_sorted_tuples(journeys.watchlist_intent(spark, story)) == [
        ("all", "all", 2, 1, 0.5, 2, 1, 0.5),
        ("genre", "Drama", 2, 1, 0.5, 1, 1, 1.0),
        ("genre", "unknown", 0, 0, None, 1, 0, 0.0),
    ]


def test_engagement_kpis(spark, story):
    assert to_sorted_tuples(engagement.engagement_kpis(spark, story)) == [
        ("day", day(0), 1, 1, 2, 1, 6_600),
        ("day", day(1), 2, 2, 2, 0, 4_740),
        ("day", day(29), 1, 1, 0, 0, 0),
        ("month", day(-2), 3, 3, 4, 1, 11_340),
        ("month", day(29), 1, 1, 0, 0, 0),
        ("week", day(0), 3, 3, 4, 1, 11_340),
        ("week", day(28), 1, 1, 0, 0, 0),
    ]


def test_subscription_growth_includes_days_without_changes(spark, story):
    assert to_sorted_tuples(subscriptions.subscription_growth(spark, story)) == [
        (day(-3), 1, 0, 1, 1),
        *((day(offset), 0, 0, 0, 1) for offset in (-2, -1)),
        (day(0), 1, 0, 1, 2),
        *((day(offset), 0, 0, 0, 2) for offset in range(1, 15)),
        (day(15), 0, 1, -1, 1),
    ]


def test_device_breakdown(spark, story):
    shares = to_sorted_tuples(engagement.device_breakdown(spark, story))
    assert shares == [("TV", 2, 1, 3, 2 / 3), ("Web", 1, 1, 3, 1 / 3)]


def test_monetization_excludes_ads_on_premium_plan(spark, story):
    assert to_sorted_tuples(engagement.monetization_metrics(spark, story)) == [
        (day(0), 1, 1, 1, 1.0, 1),
        (day(1), 1, 1, 1, 1.0, 0),
        (day(29), 1, 1, 0, None, 0),
    ]


def test_weekly_cohort_retention(spark, story):
    assert to_sorted_tuples(engagement.cohort_retention(spark, story)) == [
        *((day(-7), week, 1, 0, 0.0) for week in range(6)),
        (day(0), 0, 2, 2, 1.0),
        *((day(0), week, 2, 0, 0.0) for week in (1, 2, 3)),
        (day(0), 4, 2, 1, 0.5),
    ]


def test_publish_review_writes_weekly_and_monthly_metrics(spark, story, tmp_path):
    published = publish_review(spark, story, str(tmp_path), threshold=30)
    assert to_sorted_tuples(published.read(REVIEW_TABLE)) == [
        ("month", day(-2), 1, 1, 1, 1, 1.0, 2, 2, 2, 1.0),
        ("month", day(29), 1, 0, 0, 1, 0.0, 1, 1, 1, 1.0),
        ("week", day(0), 1, 1, 0, 2, 0.0, 2, 2, 2, 1.0),
        ("week", day(7), 2, 0, 0, 2, 0.0, 0, 0, 0, None),
        ("week", day(14), 2, 0, 1, 1, 0.5, 0, 0, 0, None),
        ("week", day(21), 1, 0, 0, 1, 0.0, 0, 0, 0, None),
        ("week", day(28), 1, 0, 0, 1, 0.0, 1, 1, 1, 1.0),
    ]
    february, march, april = (date(2025, month, 1) for month in (2, 3, 4))
    expected = {
        "subscription_growth_by_month": [(february, 1, 0, 1, 1), (march, 1, 1, 0, 1)],
        "subscription_growth_by_week": [
            *((day(-7), 1, 0, 1, 1), (day(0), 1, 0, 1, 2)),
            *((day(7), 0, 0, 0, 2), (day(14), 0, 1, -1, 1)),
        ],
        "monetization_metrics_by_month": [
            (march, 2, 2, 2, 1.0, 1),
            (april, 1, 1, 0, None, 0),
        ],
        "monetization_metrics_by_week": [
            (day(0), 2, 2, 2, 1.0, 1),
            (day(28), 1, 1, 0, None, 0),
        ],
        "cohort_retention_by_month": [
            *((february, month, 1, 0, 0.0) for month in range(3)),
            *((march, 0, 2, 2, 1.0), (march, 1, 2, 1, 0.5)),
        ],
    }
    assert {
        name: to_sorted_tuples(published.read(name)) for name in expected
    } == expected
    assert to_sorted_tuples(published.read("completion_rate"))[0] == (
        "all",
        "all",
        4,
        3,
        0.75,
    )


def test_rolling_active_users(spark, story):
    assert to_sorted_tuples(engagement.rolling_active_users(spark, story)) == [
        (day(0), 1, 1, 1, 1.0),
        (day(1), 2, 3, 3, 2 / 3),
        *((day(offset), 0, 3, 3, 0.0) for offset in range(2, 7)),
        (day(7), 0, 2, 3, 0.0),
        *((day(offset), 0, 0, 3, 0.0) for offset in range(8, 28)),
        (day(28), 0, 0, 2, 0.0),
        (day(29), 1, 1, 1, 1.0),
    ]


def test_weekly_user_lifecycle(spark, story):
    assert to_sorted_tuples(engagement.weekly_user_lifecycle(spark, story)) == [
        (day(0), 3, 3, 0, 0, 0),
        (day(7), 0, 0, 0, 0, 3),
        (day(14), 0, 0, 0, 0, 0),
        (day(21), 0, 0, 0, 0, 0),
        (day(28), 1, 0, 0, 1, 0),
    ]


def test_watch_depth_excludes_plays_without_progress(spark, story):
    curve = engagement.watch_depth_curve(spark, story).where(
        "segment IN ('all', 'unknown')"
    )
    depth_counts = zip(range(10, 101, 10), (3, 3, 3, 2, 2, 2, 2, 1, 0, 0))
    assert to_sorted_tuples(curve) == [
        ("all", "all", 3, depth, count, count / 3) for depth, count in depth_counts
    ]


def test_discovery_funnel_breaks_timestamp_ties_by_lowest_event_id(spark, story):
    assert to_sorted_tuples(journeys.funnel_by_discovery(spark, story)) == [
        ("browse", 1, 1, 1, 1, 1, 1, 1.0, 1.0),
        ("search", 1, 1, 1, 1, 1, 0, 1.0, 0.0),
    ]
