"""Test that models outperform simple baselines on holdout data and handle small or empty inputs."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_if, lit

from playledger.engagement.duckdb_sql import PLAYS
from playledger.engagement.plays import build_plays
from playledger.functions.times import day_of
from playledger.models import ad_policy, commands, queries, segments
from playledger.models.completion import CompletionModel
from playledger.models.logistic import ProbabilityModel
from playledger.models.recommendations import Recommender
from playledger.models.user_outcomes import churn_risk, user_snapshot
from playledger.sources.readers import inline_table, read_tables
from playledger.sources.schemas import CONTENT, EVENTS, PLAN_HISTORY, SESSIONS, USERS
from playledger.sources.scratch import stage
from playledger.subscriptions.timeline import PlanTimeline
from tests.support import (
    assert_results_equal,
    run_duckdb_query,
    event,
    film,
    make_df,
    log,
    session,
    to_sorted_tuples,
    user,
)

CUTOFF = queries.DEFAULT_CUTOFF

USER_FEATURES_SQL = f"""
    SELECT user_id, user_id % 5 = 0 AS holdout,
           count(*) FILTER (day < 0) AS events,
           count(*) FILTER (day BETWEEN -28 AND -1) AS recent_events,
           count(DISTINCT day) FILTER (day BETWEEN -28 AND -1) AS recent_days,
           count(*) FILTER (day < 0 AND event_type = 'subscription_upgrade') AS upgrades,
           bool_or(day BETWEEN 0 AND 27 AND event_type = 'subscription_upgrade') AS upgraded,
           count(*) FILTER (day BETWEEN 0 AND 27) = 0 AS churned
    FROM (SELECT *, event_time::DATE - DATE '{CUTOFF}' AS day FROM app_events)
    SEMI JOIN app_users USING (user_id) GROUP BY user_id"""


def roc_auc(labels, scores):
    num_positives = labels.sum()
    u_statistic = (
        pd.Series(scores).rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(labels) - num_positives)


def log_loss(labels, scores):
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


@pytest.mark.parametrize(
    ("query", "outcome", "population", "simple_rule"),
    [
        (
            queries.upgrade_propensity,
            "upgraded",
            "events > 0 AND upgrades = 0",
            "recent_events",
        ),
        (queries.churn_risk, "churned", "recent_events > 0", "-recent_days"),
    ],
)
def test_user_models_outperform_baselines(
    spark, large_dir, tmp_path, query, outcome, population, simple_rule
):
    model_path = str(tmp_path / "model")
    scores = query(spark, large_dir, location=model_path)
    reference_sql = (
        f"SELECT *, {simple_rule} AS rule FROM ({USER_FEATURES_SQL}) WHERE {population}"
    )
    reference = run_duckdb_query(large_dir, reference_sql)
    assert_results_equal(
        scores.drop("score"), reference.select(["user_id", "holdout", outcome])
    )

    rows = scores.toArrow().to_pandas().merge(reference.to_pandas())
    holdout = rows[rows.holdout]
    base_rate = rows[~rows.holdout][outcome].mean()
    assert log_loss(holdout[outcome], holdout.score) < log_loss(
        holdout[outcome], base_rate
    )
    assert roc_auc(holdout[outcome], holdout.score) > roc_auc(
        holdout[outcome], holdout.rule
    )

    # Check for leakage: the saved model must reproduce the scores without post-cutoff data.
    events, users = read_tables(spark, large_dir, EVENTS, USERS)
    past_events = events.where(day_of("event_time") < CUTOFF)
    accounts = users.drop("current_plan", "is_active")
    rescored = ProbabilityModel.load(model_path).score(
        user_snapshot(past_events, accounts, CUTOFF)
    )
    assert set(to_sorted_tuples(scores, "user_id", "score")) <= set(
        to_sorted_tuples(rescored, "user_id", "score")
    )
    assert_results_equal(
        commands.score_users(spark, large_dir, model_path, CUTOFF),
        rescored.select("user_id", "score").toArrow(),
    )


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir):
    events, users = read_tables(spark, sample_dir, EVENTS, USERS)
    truncated_events = events.where(
        (day_of("event_time") < CUTOFF) | (col("user_id") % 5 != 0)
    )
    _, scores = churn_risk(events, users, CUTOFF)
    _, rescored = churn_risk(truncated_events, users, CUTOFF)
    assert rescored.where("churned").count() > scores.where("churned").count()
    assert_results_equal(rescored.drop("churned"), scores.drop("churned").toArrow())


def test_completion_model_outperforms_per_film_baseline(spark, large_dir, tmp_path):
    model_path = str(tmp_path / "model")
    scores = queries.play_completion_model(spark, large_dir, location=model_path)
    plays = run_duckdb_query(
        large_dir, f"WITH {PLAYS} SELECT *, play_time >= '{CUTOFF}' AS later FROM plays"
    )
    plays = plays.to_pandas()
    train = plays[~plays.later]
    holdout = plays[plays.later]

    rows = scores.toArrow().to_pandas().merge(holdout)
    assert len(rows) == len(holdout) == scores.count()
    film_rate = rows.content_id.map(train.groupby("content_id").completed.mean())
    baseline_auc = roc_auc(rows.completed, film_rate.fillna(train.completed.mean()))
    assert roc_auc(rows.completed, rows.score) >= baseline_auc + 0.02

    events, sessions, films = read_tables(spark, large_dir, EVENTS, SESSIONS, CONTENT)
    in_progress_plays = build_plays(events).withColumn("completed", lit(False))
    rescored = CompletionModel.load(spark, model_path).score(
        in_progress_plays, sessions, films
    )
    assert set(to_sorted_tuples(scores.drop("completed"))) <= set(
        to_sorted_tuples(rescored.drop("completed"))
    )
    assert_results_equal(
        commands.score_plays(spark, large_dir, model_path, CUTOFF), scores.toArrow()
    )


def validate_and_collect_recommendations(spark, data_dir):
    """Validate recommendations and return them with each user's pre- and post-cutoff films."""
    starts_sql = f"""
        SELECT user_id, content_id, event_time < '{CUTOFF}'
        FROM app_events SEMI JOIN films USING (content_id) WHERE event_type = 'play_start'"""
    catalog = {
        row[0]
        for row in to_sorted_tuples(
            run_duckdb_query(data_dir, "SELECT content_id FROM films")
        )
    }
    seen, holdout, rows_by_user = {}, {}, {}
    for user_id, content_id, before_cutoff in to_sorted_tuples(
        run_duckdb_query(data_dir, starts_sql)
    ):
        (seen if before_cutoff else holdout).setdefault(user_id, set()).add(content_id)
    for user_id, *row in to_sorted_tuples(
        queries.title_recommendations(spark, data_dir)
    ):
        rows_by_user.setdefault(user_id, []).append(row)

    recommendations = {
        user_id: {row[1] for row in rows_by_user.get(user_id, [])} for user_id in seen
    }
    assert rows_by_user.keys() <= seen.keys()
    for user_id, films in recommendations.items():
        unseen = catalog - seen[user_id]
        assert films <= unseen and len(films) == min(10, len(unseen))
    for user_id, (ranks, _, scores) in (
        (user_id, zip(*user_rows)) for user_id, user_rows in rows_by_user.items()
    ):
        assert ranks == tuple(range(1, len(recommendations[user_id]) + 1))
        assert list(scores) == sorted(scores, reverse=True)
    return recommendations, seen, holdout


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    recommendations, seen, holdout = validate_and_collect_recommendations(
        spark, large_dir
    )
    viewer_counts = Counter(
        content_id for films in seen.values() for content_id in films
    )
    ranked_films = sorted(
        viewer_counts, key=lambda content_id: (-viewer_counts[content_id], content_id)
    )
    baseline = {
        u: set([c for c in ranked_films if c not in films][:10])
        for u, films in seen.items()
    }

    def count_hits(films_by_user):
        return sum(
            bool(films & holdout.get(user_id, set()))
            for user_id, films in films_by_user.items()
        )

    assert count_hits(recommendations) >= 1.3 * count_hits(baseline)


def test_recommendations_with_few_unseen_films(spark, awkward_dir):
    recommendations, _, _ = validate_and_collect_recommendations(spark, awkward_dir)
    assert min(map(len, recommendations.values())) < 10


@pytest.mark.parametrize("task_cells", [150, 10**6])
def test_recommender_sums_all_affinities_regardless_of_task_size(spark, task_cells):
    watched = np.random.default_rng(0).random((40, 25)) < 0.4
    interactions = inline_table(
        spark, np.argwhere(watched).tolist(), "user_id long, content_id long"
    )
    model = Recommender.fit(interactions, make_df(spark, CONTENT, map(film, range(25))))

    viewer_counts = watched.sum(axis=0)
    affinities = watched.T.astype(float) @ watched / (viewer_counts[:, None] + 10)
    scores = np.where(
        watched, -1, watched @ affinities + viewer_counts / viewer_counts.sum()
    )
    assert to_sorted_tuples(model.recommend(interactions, 3, task_cells)) == [
        (user_id, rank, content_id, pytest.approx(row[content_id]))
        for user_id, row in enumerate(scores)
        for rank, content_id in enumerate(np.argsort(-row)[:3], 1)
    ]


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, large_dir):
    rows = queries.viewer_segments(spark, large_dir).toArrow().to_pandas()
    points = rows[list(segments.ACTION_SHARE_FEATURES)].to_numpy()

    def compute_inertia(labels):
        return sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 4, replace=False
        )
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        return compute_inertia(labels)

    assert set(rows.segment) == {1, 2, 3, 4}
    assert (
        rows.groupby(list(segments.ACTION_SHARE_FEATURES)).segment.nunique().max() == 1
    )
    assert compute_inertia(rows.segment.to_numpy()) <= 1.1 * min(
        map(run_kmeans, range(20))
    )


@pytest.mark.parametrize("mixes", [1, 4, 5])
def test_segments_with_few_distinct_feature_vectors(spark, mixes):
    event_types = list(segments.ACTION_SHARE_FEATURES.values())[:mixes]
    events = [
        event(event_types[min(user_id, mixes - 1)], user_id=user_id)
        for user_id in range(60)
    ]
    result = segments.viewer_segments(log(spark, *events)).drop("user_id").distinct()
    assert result.count() == mixes
    assert {row[0] for row in to_sorted_tuples(result, "segment")} == set(
        range(1, min(mixes, 4) + 1)
    )


def test_ad_policy_recovers_known_optima_or_keeps_current_load(spark):
    # Retention probability by ad load. On Console, retention is independent of ad load and
    # returning users only browse, so ads have neither a cost nor a benefit there.
    retention_rates = {
        "TV": (0.95, 0.75, 0.55, 0.35, 0.15),
        "Mobile": (0.97, 0.97, 0.97, 0.97, 0.97),
        "Web": (0.97, 0.97, 0.97, 0.55, 0.25),
        "Console": (0.6, 0.6, 0.6, 0.6, 0.6),
    }
    rng = Random(1)
    events = []
    sessions = []
    num_users = 12_000
    for user_id in range(num_users):
        device = list(retention_rates)[user_id % 4]
        ad_load = rng.choice([0, 0, 0, 0, 1, 1, 2, 2, 3, 4])
        event_fields = {"user_id": user_id, "session_id": user_id, "content_id": 1}
        sessions.append(session(user_id, user_id=user_id, device_type=device))
        events += [
            event("play_start", **event_fields),
            *[event("ad_start", 60, **event_fields)] * ad_load,
        ]
        if rng.random() < retention_rates[device][ad_load]:
            event_type = "browse" if device == "Console" else "play_start"
            events.append(
                event(event_type, 10 * 86_400, **event_fields | {"content_id": 2})
            )
    users = make_df(spark, USERS, map(user, range(num_users)))
    timeline = PlanTimeline(users, make_df(spark, PLAN_HISTORY, []))

    tables = stage(log(spark, *events)), stage(make_df(spark, SESSIONS, sessions))
    outcome_values = ad_policy.OutcomeValues(retained_user=15, upgrade=0)
    policy = ad_policy.ad_load_policy(*tables, timeline, CUTOFF, outcome_values)
    assert set(to_sorted_tuples(policy.where("is_present"), "ad_load")) == {(1,)}
    recommended_loads = dict(
        to_sorted_tuples(policy.where("recommended"), "device_type", "ad_load")
    )
    assert recommended_loads == {"TV": 0, "Web": 2, "Mobile": 4, "other": 1}
    unaffected = policy.where("device_type = 'other'")
    assert all(
        low <= 0 <= high
        for low, high in to_sorted_tuples(unaffected, "gain_low", "gain_high")
    )


SCORING_QUERIES = [
    queries.upgrade_propensity,
    queries.churn_risk,
    queries.play_completion_model,
]


@pytest.mark.parametrize("query", SCORING_QUERIES)
def test_scores_are_valid_probabilities_on_edge_case_data(spark, awkward_dir, query):
    scores = to_sorted_tuples(query(spark, awkward_dir), "score")
    assert scores and all(0 <= score <= 1 for (score,) in scores)


def test_ad_policy_recommends_one_load_per_segment_on_edge_case_data(
    spark, awkward_dir
):
    policy = queries.ad_load_policy(spark, awkward_dir)
    per_segment = policy.groupBy("device_type", "usage").agg(
        count_if("recommended").alias("n")
    )
    assert set(to_sorted_tuples(per_segment, "n")) == {(1,)}


@pytest.mark.parametrize(
    "query",
    [
        *SCORING_QUERIES,
        queries.title_recommendations,
        queries.viewer_segments,
        queries.ad_load_policy,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
