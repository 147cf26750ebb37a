"""Test that estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from playledger.engagement import estimates
from playledger.engagement.duckdb_sql import PLAYS
from playledger.engagement.queries import (
    approx_active_users,
    approx_genre_audience_overlap,
    approx_watch_time_quantiles,
)
from playledger.functions.duckdb_sql import SEARCH_TERM
from playledger.journeys.queries import approx_frequent_searches
from playledger.journeys.search import frequent_searches
from playledger.operators import summaries
from playledger.sources.schemas import CONTENT, SESSIONS
from tests.support import run_duckdb_query, film, make_df, to_sorted_tuples


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def several_merge_groups(monkeypatch, settings):
    """Merge sketches in multiple groups and with empty partitions, as on a cluster."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(summaries, "TASKS_PER_MERGE", 2)


def test_active_users(spark, data_dir):
    exact_sql = """
        WITH by_device AS (
            SELECT e.user_id, event_time, unnest([coalesce(device_type, 'unknown'), '*']) AS device
            FROM app_events e LEFT JOIN app_sessions USING (session_id))
        SELECT grain, date_trunc(grain, event_time)::DATE, device, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM by_device) GROUP BY ALL"""
    estimated_rows = to_sorted_tuples(approx_active_users(spark, data_dir))
    exact_rows = to_sorted_tuples(run_duckdb_query(data_dir, exact_sql))
    for (*actual, estimate), (*expected, exact_count) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert actual == expected and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_genre_overlap(spark, data_dir):
    audiences_sql = """
        SELECT genre, list(DISTINCT user_id) FROM app_events JOIN films USING (content_id)
        WHERE event_type = 'play_start' GROUP BY genre"""
    audiences = {
        genre: set(user_ids)
        for genre, user_ids in to_sorted_tuples(
            run_duckdb_query(data_dir, audiences_sql)
        )
    }
    pairs = to_sorted_tuples(approx_genre_audience_overlap(spark, data_dir))
    assert [pair[:2] for pair in pairs] == [
        (a, b) for a in audiences for b in audiences if a < b
    ]
    for a, b, union_size, intersection_size in pairs:
        exact = (len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )


def test_sketch_accuracy_at_high_cardinality(spark):
    """300,000 users start film 0; a day later, a third of them and 200,000 others start film 1."""
    events = spark.range(600_000).selectExpr(
        "id div 300000 AS content_id",
        "id - content_id * 100000 AS user_id",
        "id AS session_id",
        "'play_start' AS event_type",
        "timestampadd(DAY, content_id, TIMESTAMP_NTZ '2025-03-03') AS event_time",
    )

    def estimate_monthly_users(df):
        sketches = estimates.daily_user_sketches(df, make_df(spark, SESSIONS, []))
        assert sketches.agg(F.max(length("users"))).first()[0] < 132_000
        active_users = estimates.estimate_active_users(sketches)
        return (
            active_users.where("grain = 'month' AND device_type = '*'")
            .first()
            .estimated_users
        )

    baseline_estimate = estimate_monthly_users(events)
    assert baseline_estimate == pytest.approx(500_000, rel=0.03)
    assert (
        estimate_monthly_users(events.union(events).repartition(5)) == baseline_estimate
    )

    films = make_df(spark, CONTENT, [film(0, genre="Crime"), film(1)])
    [(_, _, union_size, intersection_size)] = to_sorted_tuples(
        estimates.genre_audience_overlap(events, films)
    )
    assert (union_size, intersection_size) == pytest.approx(
        (500_000, 100_000), abs=15_000
    )


def test_watch_time_quantiles(spark, data_dir):
    watch_times_sql = f"""
        WITH {PLAYS}
        SELECT dimension, segment, list(watch_seconds ORDER BY watch_seconds)
        FROM (SELECT watch_seconds, unnest(['all', 'genre']) AS dimension,
                     unnest(['all', coalesce(genre, 'unknown')]) AS segment
              FROM plays LEFT JOIN films USING (content_id) WHERE watch_seconds IS NOT NULL)
        GROUP BY ALL"""
    groups = {
        row[:2]: row[2]
        for row in to_sorted_tuples(run_duckdb_query(data_dir, watch_times_sql))
    }
    rows = to_sorted_tuples(approx_watch_time_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*g, p) for g in groups for p in (25, 50, 75, 90, 99)
    ]
    for dimension, segment, percentile, plays, seconds in rows:
        values = groups[dimension, segment]
        min_rank = bisect_left(values, seconds) + 1
        max_rank = bisect_right(values, seconds)
        tolerance = 0.005 * plays + 1
        assert plays == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= plays * percentile / 100 <= max_rank + tolerance


def test_frequent_searches(spark, data_dir):
    term_counts_sql = f"""
        SELECT {SEARCH_TERM} AS term, count(*) FROM app_events
        WHERE event_type = 'search' AND term <> '' GROUP BY term"""
    counts = dict(to_sorted_tuples(run_duckdb_query(data_dir, term_counts_sql)))
    total = sum(counts.values())
    estimated_rows = to_sorted_tuples(approx_frequent_searches(spark, data_dir))
    frequent_terms = {term for term, count in counts.items() if count >= 0.005 * total}
    assert frequent_terms <= {row[0] for row in estimated_rows}
    for term, estimate, searches in estimated_rows:
        assert searches == total and counts[term] >= 0.004 * total
        assert abs(estimate - counts[term]) <= 0.001 * total


def test_frequent_searches_when_terms_exceed_sketch_capacity(spark):
    searches = spark.range(400_000).selectExpr(
        "'search' AS event_type",
        """CASE WHEN id % 200 = 0 THEN 'at the line' WHEN id % 256 = 1 THEN 'too rare'
                ELSE string(id) END AS search_query""",
    )
    [(term, estimate, _)] = to_sorted_tuples(frequent_searches(searches))
    assert term == "at the line" and estimate == pytest.approx(2_000, abs=200)
