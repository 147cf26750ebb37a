"""Assign users to A/B test arms and compare metrics between the arms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from playledger.functions.columns import is_event
from playledger.functions.draws import DEFAULT_SEED
from playledger.operators.sampling import uniform_assign
from playledger.vocabulary import PLAY_COMPLETE, PLAY_START, SUBSCRIPTION_UPGRADE

# Percentage of users assigned to each featured genre.
FEATURED_GENRE_WEIGHTS = {
    "Drama": 18,
    "Comedy": 16,
    "Action": 14,
    "Thriller": 12,
    "Sci-Fi": 10,
    "Romance": 9,
    "Horror": 7,
    "Documentary": 6,
    "Animation": 5,
    "Crime": 3,
}

CONTROL, TREATMENT = 1, 2
METRICS = ("sessions", "play_starts", "completions", "upgraded")


def user_metrics(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute `METRICS` per user, defaulting to 0 for users with no events."""
    metrics = events.groupBy("user_id").agg(
        count_distinct("session_id").alias("sessions"),
        count_if(is_event(PLAY_START)).alias("play_starts"),
        count_if(is_event(PLAY_COMPLETE)).alias("completions"),
        bool_or(is_event(SUBSCRIPTION_UPGRADE)).cast("long").alias("upgraded"),
    )
    return (
        users.select("user_id")
        .join(metrics, "user_id", "left")
        .fillna(0, list(METRICS))
    )


def experiment_readout(
    users: DataFrame, events: DataFrame, salt: str = "arm", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each metric's arm means and the standard error and z-score of their difference.

    The user is the unit of analysis, and the two arms are not assumed to have equal variance.
    """

    def compare_arms(metric: str) -> Column:
        control, treatment = (
            when(col("arm") == arm, col(metric)) for arm in (CONTROL, TREATMENT)
        )
        variance = sum(
            try_divide(var_samp(arm), count(arm)) for arm in (control, treatment)
        )
        return struct(
            lit(metric).alias("metric"),
            count(control).alias("control_users"),
            count(treatment).alias("treatment_users"),
            avg(control).alias("control_mean"),
            avg(treatment).alias("treatment_mean"),
            sqrt(variance).alias("standard_error"),
        )

    mean_difference = col("treatment_mean") - col("control_mean")
    return (
        uniform_assign(user_metrics(users, events), "arm", "user_id", 2, salt, seed)
        .agg(array(*map(compare_arms, METRICS)).alias("metrics"))
        .select(inline("metrics"))
        .withColumn("z_score", try_divide(mean_difference, "standard_error"))
    )
