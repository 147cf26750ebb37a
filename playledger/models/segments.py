"""Segment users by their action shares using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from playledger.functions.bands import first_match
from playledger.functions.columns import is_event
from playledger.session import run_concurrently
from playledger.sources.scratch import stage
from playledger.vocabulary import (
    ADD_WATCHLIST,
    BROWSE,
    CONTENT_VIEW,
    PLAY_COMPLETE,
    PLAY_START,
    SEARCH,
)

ACTION_SHARE_FEATURES = {
    "browse_share": BROWSE,
    "search_share": SEARCH,
    "view_share": CONTENT_VIEW,
    "watchlist_share": ADD_WATCHLIST,
    "start_share": PLAY_START,
    "complete_share": PLAY_COMPLETE,
}

_PARALLEL_RESTARTS = 4
_MAX_RESTARTS = 40


def action_shares(events: DataFrame) -> DataFrame:
    """Compute the share of each action in `ACTION_SHARE_FEATURES` per user with any such action."""
    actions = events.where(is_event(*ACTION_SHARE_FEATURES.values())).groupBy("user_id")
    return actions.agg(
        *(
            (count_if(is_event(event_type)) / count("*")).alias(name)
            for name, event_type in ACTION_SHARE_FEATURES.items()
        )
    )


def viewer_segments(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's action shares and 1-based `segment`.

    If there are at most `num_segments` distinct feature vectors, each gets its own segment.
    """
    shares = stage(action_shares(events))
    features = array(*ACTION_SHARE_FEATURES)
    distinct_vectors = sorted(
        row[0] for row in shares.select(features).distinct().take(num_segments + 1)
    )
    if len(distinct_vectors) <= num_segments:
        segment = first_match(
            (features == lit(vector), i) for i, vector in enumerate(distinct_vectors, 1)
        )
        return shares.withColumn("segment", segment.cast("int"))

    points = shares.withColumn("features", array_to_vector(features))
    predictions = _fit_best_kmeans(points, num_segments).transform(points)
    return predictions.select(*shares.columns, (col("prediction") + 1).alias("segment"))


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means with multiple restarts to avoid poor local optima and empty clusters."""

    def fit(seed: int) -> KMeansModel | None:
        model = KMeans(k=k, seed=seed, maxIter=30, tol=1e-3).fit(points)
        return model if all(model.summary.clusterSizes) else None

    for first_seed in range(0, _MAX_RESTARTS, _PARALLEL_RESTARTS):
        seeds = range(first_seed, first_seed + _PARALLEL_RESTARTS)
        if models := list(
            filter(None, run_concurrently(points.sparkSession, fit, seeds))
        ):
            return min(models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_RESTARTS} starts"
    )
