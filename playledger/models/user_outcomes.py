"""Predict user upgrades and churn in the four weeks after a cutoff.

Features use only events before the cutoff and the signup date. `current_plan` and `is_active`
are overwritten later, so using them would cause target leakage.

To score users as of a later date with a saved model::

    ProbabilityModel.load(location).score(user_snapshot(events, users, today))
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    when,
)

from playledger.functions.columns import is_event, sum_or_zero
from playledger.functions.times import day_of
from playledger.models.logistic import ProbabilityModel
from playledger.sources.scratch import stage
from playledger.vocabulary import (
    AD_START,
    PLAY_COMPLETE,
    PLAY_START,
    SUBSCRIPTION_UPGRADE,
)

HORIZON_DAYS = 28

# Users whose id is a multiple of this form the holdout set: scored, but excluded from training.
HOLDOUT_MODULUS = 5

ACTIVITY_FEATURES = (
    "log_days_7",
    "log_days_14",
    "log_days_28",
    "log_days",
    "log_events_28",
    "log_days_since_last",
    "log_days_since_first",
    "log_tenure",
    "log_missed_visits",
    "log_completions",
    "completions_per_start",
    "has_upgraded",
)
AD_FEATURES = ("log_ads", "ads_per_start", "log_ad_free_starts")


def user_snapshot(events: DataFrame, users: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features for every known user with an event before `cutoff`.

    `recent` flags users with an event in the `HORIZON_DAYS` before the cutoff. The `churned` and
    `upgraded` labels come from the events logged in the `HORIZON_DAYS` starting at the cutoff.
    """
    history = _aggregate_user_history(events, cutoff).join(
        users.select("user_id", "signup_datetime"), "user_id"
    )
    starts = col("starts")
    ads = col("ads")
    inactive_days = col("days_since_last") - 1
    visit_rate = col("days") / (col("days_since_first") - inactive_days + 6)
    derived_features = {
        "tenure": greatest(datediff(lit(cutoff), day_of("signup_datetime")), lit(0)),
        # Expected visits since the user's last one, based on their historical visit rate.
        "missed_visits": inactive_days * visit_rate,
        # Many starts with no ads are the only signal that an account began on Premium.
        "ad_free_starts": when(ads == 0, starts).otherwise(0),
    }
    log_features = [
        name for name in (*ACTIVITY_FEATURES, *AD_FEATURES) if name.startswith("log_")
    ]
    return history.withColumns(derived_features).select(
        "user_id",
        (col("days_since_last") <= HORIZON_DAYS).alias("recent"),
        "churned",
        "upgraded",
        *(log1p(name.removeprefix("log_")).alias(name) for name in log_features),
        ((col("completions") + 1) / (starts + 2)).alias("completions_per_start"),
        (col("upgrades") > 0).cast("double").alias("has_upgraded"),
        (ads / (starts + 1)).alias("ads_per_start"),
    )


def upgrade_propensity(
    events: DataFrame, users: DataFrame, cutoff: date
) -> tuple[ProbabilityModel, DataFrame]:
    """Fit an upgrade model on users who have not yet upgraded, and return it with their scores."""
    candidates = user_snapshot(events, users, cutoff).where(col("has_upgraded") == 0)
    return _fit_and_score(candidates, "upgraded")


def churn_risk(
    events: DataFrame, users: DataFrame, cutoff: date
) -> tuple[ProbabilityModel, DataFrame]:
    """Fit a churn model on recently active users, and return it with their scores."""
    return _fit_and_score(
        user_snapshot(events, users, cutoff).where("recent"), "churned"
    )


def _fit_and_score(
    snapshot: DataFrame, label: str
) -> tuple[ProbabilityModel, DataFrame]:
    examples = stage(
        snapshot.withColumn("holdout", col("user_id") % HOLDOUT_MODULUS == 0)
    )
    features = (*ACTIVITY_FEATURES, *AD_FEATURES)
    model = ProbabilityModel.fit(examples.where(~col("holdout")), features, label)
    return model, model.score(examples).select("user_id", "holdout", label, "score")


def _aggregate_user_history(events: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate each user's raw pre-cutoff counts and post-cutoff churn and upgrade labels."""
    event_types = {
        "starts": PLAY_START,
        "completions": PLAY_COMPLETE,
        "ads": AD_START,
        "upgrades": SUBSCRIPTION_UPGRADE,
    }
    days_ago_expr = datediff(lit(cutoff), day_of("event_time")).alias("ago")
    daily_counts = events.groupBy("user_id", days_ago_expr).agg(
        count("*").alias("events"),
        *(
            count_if(is_event(event_type)).alias(name)
            for name, event_type in event_types.items()
        ),
    )
    days_ago = col("ago")
    before_cutoff = days_ago > 0
    in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)

    def sum_in_period(name: str, period: Column) -> Column:
        return sum_or_zero(when(period, col(name)))

    return (
        daily_counts.groupBy("user_id")
        .agg(
            *(
                count_if(days_ago.between(1, lookback)).alias(f"days_{lookback}")
                for lookback in (7, 14, 28)
            ),
            count_if(before_cutoff).alias("days"),
            sum_in_period("events", days_ago.between(1, 28)).alias("events_28"),
            F.min(when(before_cutoff, days_ago)).alias("days_since_last"),
            F.max(days_ago).alias("days_since_first"),
            *(sum_in_period(name, before_cutoff).alias(name) for name in event_types),
            (sum_in_period("events", in_horizon) == 0).alias("churned"),
            (sum_in_period("upgrades", in_horizon) > 0).alias("upgraded"),
        )
        .where(col("days") > 0)
    )
