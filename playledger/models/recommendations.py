"""Recommend films using item-based collaborative filtering on play starts."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from playledger.engagement.plays import filter_title_events
from playledger.operators.overlap import set_overlaps
from playledger.operators.rows import union_by_name
from playledger.sources.scratch import stage
from playledger.vocabulary import PLAY_START

# Approximate per-task limit on affinity matrix cells, and likewise on user-film interaction rows.
MAX_CELLS_PER_TASK = 4_200_000

# Smoothing pseudo-count added to a film's viewers, so tiny audiences do not inflate affinities.
_PRIOR_VIEWERS = 10


def seen_films(events: DataFrame, films: DataFrame) -> DataFrame:
    """Return the distinct catalog films that each user has started."""
    starts = (
        filter_title_events(events, PLAY_START)
        .select("user_id", "content_id")
        .distinct()
    )
    return starts.join(films, "content_id", "left_semi")


@dataclass(frozen=True)
class Recommender:
    """Item-based recommender using conditional probability (Deshpande and Karypis, 2004).

    `affinities` holds the smoothed share of a film's viewers who also started a `candidate`, for
    every pair of films with a common viewer. `popularity` holds each catalog film's share of all
    interactions; it breaks ties and backfills short recommendation lists.
    """

    affinities: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(cls, interactions: DataFrame, films: DataFrame) -> Recommender:
        """Fit the model on the output of `seen_films`."""
        viewer_counts, overlaps = set_overlaps(interactions, "content_id", "user_id")
        directed_pairs = (
            struct(
                col(source).alias("content_id"),
                col(target).alias("candidate"),
                (col("shared") / (col(f"size_{source}") + _PRIOR_VIEWERS)).alias(
                    "affinity"
                ),
            )
            for source, target in (("a", "b"), ("b", "a"))
        )
        share = coalesce(
            col("size") / viewer_counts.select(F.sum("size")).scalar(), lit(0.0)
        )
        popularity = films.join(viewer_counts, "content_id", "left").select(
            col("content_id").alias("candidate"), share.alias("share")
        )
        return cls(overlaps.select(inline(array(*directed_pairs))), stage(popularity))

    def recommend(
        self,
        interactions: DataFrame,
        top_k: int = 10,
        task_cells: int = MAX_CELLS_PER_TASK,
    ) -> DataFrame:
        """Return up to `top_k` unseen films for each user in `interactions`.

        A candidate's score is its popularity plus the sum of its affinities from every film the
        user has seen. Each task scores one shard of users against one block of candidates and
        emits only the top candidates per user.
        """
        catalog_size = self.popularity.count()
        num_blocks = max(1, ceil(catalog_size * catalog_size / task_cells))
        num_shards = max(1, ceil(interactions.count() / task_cells))

        def hash_partition(num_partitions: int, key: str) -> Column:
            return pmod(F.hash(key), lit(num_partitions))

        def explode_partition_ids(num_partitions: int) -> Column:
            return explode(sequence(lit(0), lit(num_partitions - 1)))

        def score_block(shard: pa.Table, model: pa.Table) -> pa.Table:
            is_affinity = model["content_id"].is_valid().to_numpy()
            popularity = model.filter(~is_affinity).sort_by("candidate")
            affinities = model.filter(is_affinity)
            shard = shard.sort_by(
                [("user_id", "ascending"), ("content_id", "ascending")]
            )
            candidates = popularity["candidate"].to_numpy()
            shares = popularity["share"].to_numpy()
            source_films = np.union1d(affinities["content_id"], shard["content_id"])

            matrix = np.zeros((len(source_films), len(candidates)))
            row_idx = np.searchsorted(source_films, affinities["content_id"])
            matrix[row_idx, np.searchsorted(candidates, affinities["candidate"])] = (
                affinities["affinity"]
            )
            matrix[
                np.intersect1d(source_films, candidates, return_indices=True)[1:]
            ] = -np.inf

            users, offsets = np.unique(shard["user_id"], return_index=True)
            k = min(top_k, len(candidates))
            top_ids = np.zeros((len(users), k), int)
            top_scores = np.zeros((len(users), k))
            histories = np.split(
                np.searchsorted(source_films, shard["content_id"]), offsets
            )[1:]
            for user_idx, history in enumerate(histories if k else ()):
                scores = shares + matrix[history].sum(axis=0)
                top_with_ties = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                top_idx = top_with_ties[
                    np.argsort(-scores[top_with_ties], kind="stable")[:k]
                ]
                top_ids[user_idx], top_scores[user_idx] = (
                    candidates[top_idx],
                    scores[top_idx],
                )
            columns = [users.repeat(k), top_ids.ravel(), top_scores.ravel()]
            return pa.table(columns, ["user_id", "content_id", "score"]).filter(
                columns[2] > -np.inf
            )

        user_shards = interactions.withColumn(
            "shard", hash_partition(num_shards, "user_id")
        )
        model = union_by_name([self.affinities, self.popularity]).withColumn(
            "shard", explode_partition_ids(num_shards)
        )
        model = model.withColumn("block", hash_partition(num_blocks, "candidate"))
        rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "content_id")
        return (
            user_shards.withColumn("block", explode_partition_ids(num_blocks))
            .groupBy("shard", "block")
            .cogroup(model.groupBy("shard", "block"))
            .applyInArrow(score_block, "user_id long, content_id long, score double")
            .withColumn("title_rank", row_number().over(rank_window))
            .where(col("title_rank") <= top_k)
            .select("user_id", "title_rank", "content_id", "score")
        )
