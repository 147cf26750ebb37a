"""Predict whether a play will be completed, using features available when it starts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from playledger.engagement.plays import with_device
from playledger.models.logistic import ProbabilityModel
from playledger.operators.lookup import broadcast_if_small
from playledger.sources.scratch import stage
from playledger.vocabulary import MOBILE, TV, WEB

_DEVICE_FEATURES = {"on_mobile": MOBILE, "on_web": WEB, "on_tv": TV}
_TARGET_ENCODED_FEATURES = {"user_id": "user_record", "content_id": "film_record"}
_FEATURES = (
    *_DEVICE_FEATURES,
    *_TARGET_ENCODED_FEATURES.values(),
    "log_minutes",
    "unknown_film",
)

_NUM_FOLDS = 5

# Smoothing pseudo-count that shrinks keys with few plays toward the global completion rate.
_PRIOR_PLAYS = 10


@dataclass(frozen=True)
class CompletionModel:
    """Logistic regression on device, film duration and target-encoded user and film ids.

    `records` holds the target encodings: the smoothed difference between each user's or film's
    historical completion rate and the global rate.
    """

    regression: ProbabilityModel
    records: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, plays: DataFrame, sessions: DataFrame, films: DataFrame
    ) -> CompletionModel:
        """Fit the model on plays that have ended.

        Training uses out-of-fold target encodings so that a play's own label does not leak into
        its features.
        """
        fold = pmod(xxhash64("session_id"), lit(_NUM_FOLDS))
        play_features = stage(
            _build_features(plays, sessions, films).withColumn("fold", fold)
        )
        global_rate = (
            play_features.agg(avg(col("completed").cast("int"))).first()[0] or 0.0
        )

        examples, encodings = play_features, {}
        for key, feature in _TARGET_ENCODED_FEATURES.items():
            by_fold = stage(_target_encode_by_fold(play_features, key, global_rate))
            out_of_fold = by_fold.select(
                key, "fold", col("from_other_folds").alias(feature)
            )
            examples = examples.join(broadcast_if_small(out_of_fold), [key, "fold"])
            encodings[key] = stage(
                by_fold.groupBy(key).agg(F.max("from_all_folds").alias(feature))
            )
        return cls(ProbabilityModel.fit(examples, _FEATURES, "completed"), encodings)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> CompletionModel:
        encodings = {
            k: spark.read.parquet(f"{location}/{v}")
            for k, v in _TARGET_ENCODED_FEATURES.items()
        }
        return cls(ProbabilityModel.load(f"{location}/regression"), encodings)

    def save(self, location: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(f"{location}/regression")
        for key, feature in _TARGET_ENCODED_FEATURES.items():
            self.records[key].write.parquet(f"{location}/{feature}")

    def score(
        self, plays: DataFrame, sessions: DataFrame, films: DataFrame
    ) -> DataFrame:
        """Return each play with its `score`. Unseen users and films default to the global rate."""
        play_features = _build_features(plays, sessions, films)
        for key, encoding in self.records.items():
            play_features = play_features.join(
                broadcast_if_small(encoding), key, "left"
            )
        scored = self.regression.score(
            play_features.fillna(0.0, list(_TARGET_ENCODED_FEATURES.values()))
        )
        return scored.select("session_id", "content_id", "completed", "score")


def _build_features(
    plays: DataFrame, sessions: DataFrame, films: DataFrame
) -> DataFrame:
    minutes = col("duration_minutes")
    return (
        with_device(plays, sessions)
        .join(films, "content_id", "left")
        .select(
            "session_id",
            "content_id",
            "user_id",
            "completed",
            *(
                col("device_type").eqNullSafe(device).cast("double").alias(name)
                for name, device in _DEVICE_FEATURES.items()
            ),
            log1p(greatest(minutes, lit(0))).alias("log_minutes"),
            minutes.isNull().cast("double").alias("unknown_film"),
        )
    )


def _target_encode_by_fold(plays: DataFrame, key: str, global_rate: float) -> DataFrame:
    def encode(completions: Column, play_count: Column) -> Column:
        return (completions - play_count * global_rate) / (play_count + _PRIOR_PLAYS)

    play_count = col("played")
    completions = col("completions")
    window = Window.partitionBy(key)
    total_plays = F.sum(play_count).over(window)
    total_completions = F.sum(completions).over(window)
    return (
        plays.groupBy(key, "fold")
        .agg(count("*").alias("played"), count_if("completed").alias("completions"))
        .select(
            key,
            "fold",
            encode(total_completions, total_plays).alias("from_all_folds"),
            encode(total_completions - completions, total_plays - play_count).alias(
                "from_other_folds"
            ),
        )
    )
