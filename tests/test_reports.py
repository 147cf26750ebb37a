"""Test report metric definitions on cases small enough to verify by hand."""

from decimal import Decimal
from itertools import product
from random import Random

import pytest

from playledger.engagement import ads, devices, plays, titles
from playledger.engagement.activity import viewing_around_upgrade
from playledger.engagement.event_report import events_by_region
from playledger.journeys import funnels, markov, paths
from playledger.journeys.search import search_conversion
from playledger.journeys.visits import reconstruct_visits
from playledger.operators.sampling import uniform_assign
from playledger.operators.sequences import step_times
from playledger.quality.inspection import catalog_profile
from playledger.sampling.experiments import experiment_readout
from playledger.sources.readers import read_table
from playledger.sources.schemas import CONTENT, EVENTS, PLAN_HISTORY, SESSIONS, USERS
from playledger.sources.scratch import stage
from playledger.subscriptions.timeline import PlanTimeline
from tests.support import (
    at,
    run_duckdb_query,
    event,
    film,
    make_df,
    log,
    get_physical_plan,
    session,
    to_sorted_tuples,
    user,
)

UPGRADE = "subscription_upgrade"
WEEK = 7 * 86_400


def reached(events):
    return [
        sessions
        for _, sessions in to_sorted_tuples(
            funnels.funnel_dropoff(events), "step", "sessions"
        )
    ]


def test_funnel_treats_steps_in_same_second_as_ordered(spark):
    event_types = ("play_complete", "play_start", "content_view", "search", "app_open")
    assert reached(log(spark, *map(event, event_types))) == [1, 1, 1, 1, 1]


def test_funnel_ignores_view_before_browse(spark):
    events = log(spark, event("app_open"), event("content_view", 1), event("browse", 2))
    assert reached(events) == [1, 1, 0, 0, 0]


def test_step_times_rejects_event_type_in_multiple_steps(spark):
    with pytest.raises(ValueError):
        step_times(log(spark), ["session_id"], [["browse"], ["browse"]])


def test_upgrade_funnel_matches_brute_force_search(spark, tiny_pieces):
    rng = Random(2)
    event_types = [step[0] for step in funnels.UPGRADE_STEPS]
    times = [0, 1, WEEK // 2, WEEK, WEEK + 1, 2 * WEEK]
    rows = [
        event(
            rng.choice(event_types),
            rng.choice(times),
            user_id=max(0, rng.randrange(-15, 40)),
        )
        for _ in range(400)
    ]

    def find_longest_chain(user_id):
        times_by_step = [
            {
                r["event_time"]
                for r in rows
                if r["user_id"] == user_id and r["event_type"] == event_type
            }
            for event_type in event_types
        ]
        for length in (4, 3, 2, 1):
            chains = [
                c for c in product(*times_by_step[:length]) if list(c) == sorted(c)
            ]
            if end_times := [
                c[-1] for c in chains if (c[-1] - c[0]).total_seconds() <= WEEK
            ]:
                return user_id, length, min(end_times)
        return user_id, 0, None

    expected = [
        find_longest_chain(user_id)
        for user_id in sorted({row["user_id"] for row in rows})
    ]
    assert {length for _, length, _ in expected} == {0, 1, 2, 3, 4}
    assert to_sorted_tuples(funnels.user_upgrade_funnel(log(spark, *rows))) == expected


def test_completion_threshold_is_exactly_80_percent(spark):
    events = log(
        spark,
        event("play_start", content_id=1, percent_watched=Decimal("79.99")),
        event("play_complete", content_id=1),
        event("play_start", content_id=2, percent_watched=Decimal("80.00")),
        event("play_complete", content_id=3, percent_watched=Decimal("100")),
    )
    assert to_sorted_tuples(plays.build_plays(events), "content_id", "completed") == [
        (1, False),
        (2, True),
    ]


def test_device_engagement_uses_max_watch_time_and_counts_empty_sessions(spark):
    events = log(
        spark,
        event("play_start", content_id=1, watch_time_seconds=600),
        event("play_complete", content_id=1, watch_time_seconds=5_000),
    )
    sessions = make_df(spark, SESSIONS, [session(1), session(2)])
    report = devices.device_engagement(sessions, events, plays.build_plays(events))
    assert to_sorted_tuples(
        report, "sessions", "events_per_session", "watch_seconds"
    ) == [(2, 1.0, 5_000)]


def test_ad_exposure_rate_is_null_without_free_plays(spark):
    events = log(
        spark, event("play_start", content_id=1), event("ad_start", content_id=1)
    )
    users = make_df(spark, USERS, [user(1, "Premium")])
    timeline = PlanTimeline(users, make_df(spark, PLAN_HISTORY, []))
    report = ads.ad_exposure_rate(events, make_df(spark, SESSIONS, []), timeline)
    assert to_sorted_tuples(report) == [("all", "all", 0, 0, None)]


def test_peak_concurrency_counts_multi_day_session_on_each_day(spark):
    day = 86_400
    sessions = [
        session(1, 100, 2 * day),
        session(2, 50, 100),
        session(3, day + 5, day + 10),
    ]
    peaks = devices.peak_concurrent_sessions(make_df(spark, SESSIONS, sessions))
    assert to_sorted_tuples(peaks, "peak_time", "peak_sessions", "open_seconds") == [
        (at(50), 1, day - 50),
        (at(day + 5), 2, day + 5),
    ]


def test_report_parameters_are_treated_as_literals(spark):
    # Both values simulate SQL injection attempts.
    event_type, plan = "it's", "' OR ''='"
    events = log(
        spark,
        event(event_type, 5),
        event(event_type, 5, user_id=2),
        event(event_type, 0),
    )
    users = make_df(spark, USERS, [user(1, plan), user(2)])
    report = events_by_region(events, users, [event_type], plan, at(0), at(5))
    assert to_sorted_tuples(report, "event_type", "events") == [(event_type, 1)]


def test_catalog_profile_reports_count_and_value_ranges(spark):
    films = [
        film(1, duration_minutes=-5),
        film(2, release_year=1),
        film(3, duration_minutes=410),
    ]
    profile = catalog_profile(make_df(spark, CONTENT, films))
    assert profile.first().asDict() == {
        "movie_count": 3,
        "min_duration": -5,
        "max_duration": 410,
        "min_year": 1,
        "max_year": 2020,
    }
    assert to_sorted_tuples(catalog_profile(make_df(spark, CONTENT, []))) == [
        (0, None, None, None, None)
    ]


def test_related_titles_are_grouped_transitively(spark):
    audiences = {30: range(0, 4), 10: range(0, 8), 20: range(4, 8), 5: range(7, 12)}
    play_starts = (
        event("play_start", content_id=content_id, user_id=user_id)
        for content_id, viewers in audiences.items()
        for user_id in viewers
    )
    assert to_sorted_tuples(titles.related_title_groups(log(spark, *play_starts))) == [
        (5, 5, 0, 5, 1),
        (10, 8, 2, 10, 3),
        (20, 4, 1, 10, 3),
        (30, 4, 1, 10, 3),
    ]


@pytest.mark.parametrize("top", [1, 2, 5])
def test_long_paths_are_materialized_when_in_top_n(spark, top):
    journeys = ["ab", "aab", "abb", "ababa", "ababa", "ababc", "b", "abababab"]
    events = (
        event(event_type, second, session_id=session_id)
        for session_id, journey in enumerate(journeys)
        for second, event_type in enumerate(journey)
    )
    top_paths = paths.top_session_paths(log(spark, *events), top, usual_steps=3)
    expected = [("ab", 3), ("ababa", 2), ("abababab", 1), ("ababc", 1), ("b", 1)]
    assert to_sorted_tuples(top_paths) == [
        (rank, ">".join(path), count, count / 8)
        for rank, (path, count) in enumerate(expected[:top], 1)
    ]


def test_distinct_long_paths_of_equal_length_are_not_materialized(spark, tiny_pieces):
    journeys = [["a>b"], ["a", "b"], *([*"ab" * 20, f"end {i}"] for i in range(5))]
    events = (
        event(event_type, second, session_id=session_id)
        for session_id, journey in enumerate(journeys)
        for second, event_type in enumerate(journey)
    )
    top_paths = paths.top_session_paths(log(spark, *events), top=1, usual_steps=3)
    assert to_sorted_tuples(top_paths) == [(1, "a>b", 2, 2 / 7)]
    assert "collect_list" not in get_physical_plan(top_paths)


@pytest.mark.parametrize("tile_size", [5, 1_024])
def test_markov_probabilities_match_iterative_solution(spark, awkward_dir, tile_size):
    journeys_sql = """
        SELECT list(event_type ORDER BY event_time, event_id) FROM app_events GROUP BY session_id"""
    transitions = {}
    for (journey,) in to_sorted_tuples(run_duckdb_query(awkward_dir, journeys_sql)):
        journey = (
            journey[: journey.index(UPGRADE) + 1]
            if UPGRADE in journey
            else [*journey, "left"]
        )
        for state, next_state in zip(["began", *journey], journey):
            transitions.setdefault(state, []).append(next_state)

    def compute_probabilities(removed_state=None):
        probabilities = {UPGRADE: 1.0}
        for _ in range(600):
            for state, targets in transitions.items():
                if state != removed_state:
                    probabilities[state] = sum(
                        probabilities.get(target, 0) for target in targets
                    ) / len(targets)
        return probabilities

    probabilities = compute_probabilities()
    events = read_table(spark, awkward_dir, EVENTS)
    result = to_sorted_tuples(markov.journey_upgrade_probability(events, tile_size))
    assert [row[0] for row in result] == sorted(transitions.keys() - {"began"})
    for state, *metrics in result:
        expected = [
            len(transitions[state]),
            probabilities[state],
            probabilities["began"],
            compute_probabilities(state)["began"],
        ]
        assert metrics == pytest.approx(expected, abs=1e-9)


def test_markov_states_that_never_or_always_lead_to_an_upgrade(spark):
    events = log(
        spark, event("a"), event(UPGRADE, 1), event("z", 2), event("b", session_id=2)
    )
    assert to_sorted_tuples(markov.journey_upgrade_probability(events)) == [
        ("a", 1, 1.0, 0.5, 0.0),
        ("b", 1, 0.0, 0.5, 0.5),
    ]
    assert markov.journey_upgrade_probability(log(spark, event(UPGRADE))).isEmpty()
    assert markov.journey_upgrade_probability(log(spark)).isEmpty()


def test_markov_chain_scales_to_5000_event_types(spark):
    # Each type follows home twice: once returning to home, and once ending in an upgrade or exit.
    # If s is the upgrade probability from home, then s = 2/3 (s/2 + 1/4), so s = 1/4.
    num_types, events = 5_000, []
    for i in range(num_types):
        journeys = (["home", str(i), "home"], ["home", str(i), *[UPGRADE] * (i % 2)])
        for session_id, journey in enumerate(journeys, 2 * i):
            events += [
                event(event_type, n, session_id=session_id)
                for n, event_type in enumerate(journey)
            ]
    *type_rows, home_row = to_sorted_tuples(
        markov.journey_upgrade_probability(stage(log(spark, *events)))
    )

    assert (
        home_row[1:] == pytest.approx((3 * num_types, 1 / 4, 1 / 4, 0))
        and len(type_rows) == num_types
    )
    for state, *metrics in type_rows:
        upgrades = int(state) % 2
        probability_without_state = (num_types / 2 - upgrades) / (2 * num_types + 1)
        assert metrics == pytest.approx(
            [2, 1 / 8 + upgrades / 2, 1 / 4, probability_without_state], abs=1e-12
        )


def test_visit_continues_across_gap_of_exactly_30_minutes(spark, tiny_pieces):
    browse_events = [
        event("browse", 3_601 + second, session_id=2 + second % 2)
        for second in range(100)
    ]
    events = log(
        spark,
        event("b"),
        event("a"),
        event("c", 1_800),
        *browse_events,
        event("d", user_id=2),
    )
    assert to_sorted_tuples(reconstruct_visits(events)) == [
        (1, 1, at(0), at(1_800), "b", "c", 3, 1, None),
        (1, 2, at(3_601), at(3_700), "browse", "browse", 100, 2, 1_801),
        (2, 1, at(0), at(0), "d", "d", 1, 1, None),
    ]


def test_search_attribution_windows_include_upper_bound(spark):
    events = log(
        spark,
        event("content_view", 0),
        event("search", 0, search_query=" Snow  OWL"),
        event("search", 1, search_query="snow owl", user_id=2),
        event("search", 2),
        event("content_view", 121),
        event("play_start", 300),
    )
    assert to_sorted_tuples(search_conversion(events)) == [
        ("", 1, 1, 1, 1, 1.0, 1.0),
        ("snow owl", 2, 2, 1, 1, 0.5, 0.5),
    ]


def test_experiment_readout_with_two_users_per_arm(spark):
    assigned_df = uniform_assign(
        make_df(spark, USERS, map(user, range(20))), "arm", "user_id", 2, "arm"
    )
    sorted_user_ids = [
        user_id for _, user_id in to_sorted_tuples(assigned_df, "arm", "user_id")
    ]
    starts_by_user = dict(
        zip(sorted_user_ids[:2] + sorted_user_ids[-2:], (0, 6, 9, 17))
    )
    events = [
        event("play_start", user_id=u)
        for u, count in starts_by_user.items()
        for _ in range(count)
    ]
    readout = experiment_readout(
        make_df(spark, USERS, map(user, starts_by_user)), log(spark, *events)
    )
    assert to_sorted_tuples(readout) == [
        ("completions", 2, 2, 0.0, 0.0, 0.0, None),
        ("play_starts", 2, 2, 3.0, 13.0, 5.0, 2.0),
        ("sessions", 2, 2, 0.5, 1.0, 0.5, 1.0),
        ("upgraded", 2, 2, 0.0, 0.0, 0.0, None),
    ]


def test_viewing_trend_around_upgrade_is_robust_to_shared_account_outlier(spark):
    plays_by_user = {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (0, 0), 9: (97, 0)}
    events = [event("browse", days * 86_400) for days in (-7, 7)]
    for user_id, (before, after) in plays_by_user.items():
        events.append(event(UPGRADE, user_id=user_id))
        for content_id, days in enumerate([-1] * before + [1] * after):
            id_fields = {
                "user_id": user_id,
                "session_id": user_id,
                "content_id": content_id,
            }
            events.append(event("play_start", days * 86_400, **id_fields))
    events, users = log(spark, *events), make_df(spark, USERS, map(user, plays_by_user))

    def run_report(*shared_account_ids):
        weeks = viewing_around_upgrade(
            events, plays.build_plays(events), users, 1, shared_account_ids
        )
        return to_sorted_tuples(weeks.drop("viewers", "watch_seconds_per_user"))

    assert run_report() == [
        (-1, 5, 0.875, 1.0, 20.0, 0.97),
        (1, 5, 1.125, 3.0, 1.8, 1 / 3),
    ]
    assert run_report(9) == [
        (-1, 4, 0.5, 1.0, 0.75, 1 / 3),
        (1, 4, 1.5, 3.0, 2.25, 1 / 3),
    ]
