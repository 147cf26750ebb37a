"""Recommend an ad load (ads per play) for each segment of Free viewers.

Within a play, ad count correlates with completion simply because longer plays reach more ad
breaks. To avoid this reverse causality, ad load is measured per user *before* a cutoff, and the
outcomes (playing, completion, retention and upgrades) in the weeks *after* it. Per segment, each
outcome is regressed on a linear spline with a knot at every integer load, controlling for prior
activity. The predicted outcomes are priced, and every load is compared with the current one.

The best load is selected on half the users and recommended only if its gain is significant on the
holdout half. Loads observed for few users have wide confidence intervals and so fail this check.

This adjusts only for confounders observed in the event log. Treat the policy as a candidate for
an experiment, not as a measured causal effect.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    get,
    greatest,
    least,
    lit,
    log1p,
    mode,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from playledger.engagement.ads import free_plays_with_ad_count
from playledger.engagement.plays import with_device
from playledger.functions.times import day_of, start_of_day
from playledger.models.user_outcomes import HORIZON_DAYS, user_snapshot
from playledger.operators.as_of import TimeKey
from playledger.sources.readers import inline_table
from playledger.sources.scratch import stage
from playledger.subscriptions.timeline import PlanTimeline
from playledger.vocabulary import FREE, MOBILE, TV, WEB

# Segments combine primary device and usage level (light or regular, by play count).
DEVICES = (MOBILE, WEB, TV)
OTHER_DEVICE = "other"
LIGHT, REGULAR = "light", "regular"
REGULAR_VIEWER_MIN_PLAYS = 5

MAX_AD_LOAD = 4

# Z-score for a two-sided 95% confidence interval.
_CONFIDENCE_Z_SCORE = 1.96
_RIDGE_PENALTY = 1e-4

_CONTROLS = (
    "log_days_28",
    "log_days",
    "log_days_since_last",
    "log_tenure",
    "log_watch_seconds",
)
_OUTCOMES = ("played", "finished", "retained", "upgraded")
_RESULT_SCHEMA = """
    device_type string, usage string, ad_load int, users long, observed_users double,
    completion_rate double, retention_rate double, upgrade_rate double, value_per_user double,
    gain double, gain_low double, gain_high double, holdout_gain double, holdout_gain_low double,
    is_present boolean, recommended boolean"""


@dataclass(frozen=True)
class OutcomeValues:
    """The value of each outcome, in ad impressions. Replace the defaults with your own."""

    completed_play: float = 0.5
    retained_user: float = 50.0
    upgrade: float = 500.0


def ad_load_policy(
    events: DataFrame,
    sessions: DataFrame,
    timeline: PlanTimeline,
    cutoff: date,
    prices: OutcomeValues = OutcomeValues(),
    highest_load: int = MAX_AD_LOAD,
) -> DataFrame:
    """Estimate outcomes and value per segment and ad load, and flag the `recommended` load.

    The candidate loads are 0 to `highest_load` plus the current load (the segment's rounded mean).
    Users above `highest_load` contribute their actual load. `gain` is the value per user relative
    to the current load, with a confidence interval. `observed_users` counts the users at or near
    each load; the estimates are null when there are none.
    """
    viewers = stage(_free_viewers(events, sessions, timeline, cutoff))
    products = _cross_products(viewers, highest_load)
    segments = viewers.groupBy("device_type", "usage").agg(
        F.round(avg("ad_load")).cast("int"),
        coalesce(avg(when(col("played"), col("later_plays"))), lit(0.0)),
    )
    rows = [
        (device, usage, *row)
        for device, usage, current_load, avg_plays in segments.collect()
        for row in _evaluate_ad_loads(
            products[device, usage], current_load, avg_plays, prices, highest_load
        )
    ]
    return inline_table(events.sparkSession, rows, _RESULT_SCHEMA)


def _free_viewers(
    events: DataFrame, sessions: DataFrame, timeline: PlanTimeline, cutoff: date
) -> DataFrame:
    """Return segment, ad load and outcomes for users on Free at the cutoff who played before it."""
    day_offset = datediff(day_of("play_time"), lit(cutoff))
    before_cutoff = day_offset < 0
    in_horizon = day_offset.between(0, HORIZON_DAYS - 1)
    device = col("device_type")
    device = when(device.isin(*DEVICES), device).otherwise(OTHER_DEVICE)
    watch_seconds = greatest("watch_seconds", lit(0))
    completion_rate = avg(when(in_horizon, col("completed").cast("double")))
    viewing_stats = (
        with_device(free_plays_with_ad_count(events, timeline), sessions)
        .groupBy("user_id")
        .agg(
            mode(when(before_cutoff, device), deterministic=True).alias("device_type"),
            when(count_if(before_cutoff) < REGULAR_VIEWER_MIN_PLAYS, LIGHT)
            .otherwise(REGULAR)
            .alias("usage"),
            avg(when(before_cutoff, col("ads"))).alias("ad_load"),
            log1p(avg(when(before_cutoff, watch_seconds))).alias("log_watch_seconds"),
            count_if(in_horizon).alias("later_plays"),
            coalesce(completion_rate, lit(0.0)).alias("finished"),
        )
        .where(col("ad_load").isNotNull())
    )
    users_at_cutoff = timeline.users.select(
        "user_id", start_of_day(lit(cutoff)).alias("cutoff")
    )
    plans = timeline.attach(users_at_cutoff, TimeKey("cutoff", "user_id"))
    return (
        viewing_stats.join(plans.where(col("plan") == FREE), "user_id", "left_semi")
        .join(user_snapshot(events, timeline.users, cutoff), "user_id")
        .withColumns({"retained": ~col("churned"), "played": col("later_plays") > 0})
    )


def _cross_products(
    viewers: DataFrame, highest_load: int
) -> dict[tuple[str, str], np.ndarray]:
    """Compute the cross-product matrix per segment and train/holdout split.

    These are the sufficient statistics for least squares. The terms are ordered as the ad load
    terms, then `_CONTROLS`, then `_OUTCOMES`.

    Each load is linearly interpolated between its two adjacent integer knots, and a final load term
    holds `log1p` of any excess over `highest_load`. Only eight segments, with a few hundred sums
    each, are collected to the driver.
    """
    capped_load = least("ad_load", lit(highest_load))
    basis = [
        greatest(1 - F.abs(capped_load - knot), lit(0))
        for knot in range(highest_load + 1)
    ]
    terms = [
        *basis,
        log1p(col("ad_load") - capped_load),
        *map(col, (*_CONTROLS, *_OUTCOMES)),
    ]
    split = pmod(xxhash64("user_id"), lit(2)).alias("half")
    term_array = array(*(term.cast("double") for term in terms)).alias("terms")
    sums = (
        viewers.select("device_type", "usage", split, term_array)
        .select("*", posexplode("terms"))
        .groupBy("device_type", "usage", "half", "pos")
        .agg(array(*(F.sum(col("col") * get("terms", n)) for n in range(len(terms)))))
    )
    products = defaultdict(lambda: np.zeros((2, len(terms), len(terms))))
    for device, usage, split_idx, term_idx, values in sums.collect():
        products[device, usage][split_idx, term_idx] = values
    return products


def _evaluate_ad_loads(
    split_products: np.ndarray,
    current_load: int,
    avg_plays: float,
    prices: OutcomeValues,
    highest_load: int,
) -> Iterator[Sequence[object]]:
    """Yield one segment's result rows. `avg_plays` is the mean play count of users who played."""
    pooled_products = split_products.sum(axis=0)
    num_knots = highest_load + 1
    term_sums = pooled_products[:num_knots].sum(axis=0)[: -len(_OUTCOMES)]
    num_users = round(term_sums[:num_knots].sum())
    loads = sorted({*range(num_knots), current_load})
    baseline_idx = loads.index(current_load)

    # For each load, build the terms for the segment's average user and the value of each outcome.
    terms = np.tile(term_sums / num_users, (len(loads), 1))
    terms[:, :num_knots] = np.eye(num_knots)[np.minimum(loads, highest_load)]
    terms[:, num_knots] = np.log1p(np.maximum(np.array(loads) - highest_load, 0))
    fixed_values = (
        avg_plays * prices.completed_play,
        prices.retained_user,
        prices.upgrade,
    )
    outcome_values = np.array([(avg_plays * load, *fixed_values) for load in loads])
    contrast = terms[:, :, None] * outcome_values[:, None, :]
    contrast = contrast - contrast[baseline_idx]

    def estimate_gains(
        products: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        coefs, gram_inv, residual_cov = _least_squares(products, num_knots)
        variance = np.einsum(
            "lik,ij,km,ljm->l", contrast, gram_inv, residual_cov, contrast
        )
        return (
            terms @ coefs,
            (contrast * coefs).sum(axis=(1, 2)),
            _CONFIDENCE_Z_SCORE * np.sqrt(variance),
        )

    (_, train_gains, train_margins), (_, holdout_gains, holdout_margins) = map(
        estimate_gains, split_products
    )
    best_idx = int(np.argmax(train_gains - train_margins))
    recommended_idx = (
        best_idx
        if holdout_gains[best_idx] > holdout_margins[best_idx]
        else baseline_idx
    )

    rates, gains, margins = estimate_gains(pooled_products)
    for i, load in enumerate(loads):
        played, finished, retained, upgraded = np.clip(rates[i], 0, 1)
        estimates = (
            *(min(finished / played, 1.0) if played else None, retained, upgraded),
            *(
                rates[i] @ outcome_values[i],
                gains[i],
                gains[i] - margins[i],
                gains[i] + margins[i],
            ),
            *(holdout_gains[i], holdout_gains[i] - holdout_margins[i]),
        )
        observed_users = term_sums[min(load, highest_load)]
        metrics = estimates if observed_users else [None] * len(estimates)
        yield load, num_users, observed_users, *metrics, i == baseline_idx, i == recommended_idx


def _least_squares(
    products: np.ndarray, num_knots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ridge coefficients, the inverse Gram matrix and the residual covariance.

    The last two are the Kronecker factors of the coefficient covariance, by term and by outcome.
    """
    inputs = slice(None, -len(_OUTCOMES))
    outputs = slice(-len(_OUTCOMES), None)
    gram = products[inputs, inputs]
    gram_inv = np.linalg.inv(gram + _RIDGE_PENALTY * np.eye(len(gram)))
    coefs = gram_inv @ products[inputs, outputs]
    residual_products = products[outputs, outputs] - products[outputs, inputs] @ coefs
    dof = max(gram[:num_knots, :num_knots].sum() - len(gram), 0)
    # Add one maximum-variance pseudo-observation so that tiny segments keep wide intervals.
    return coefs, gram_inv, (residual_products + np.eye(len(_OUTCOMES)) / 4) / (dof + 1)
