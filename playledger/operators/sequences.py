"""Funnel analysis over the event log.

A funnel is a list of steps, each a set of event types. Steps must occur in time order, and steps
in the same second count as being in order. Each step is one running aggregate over the same sort,
so the log is shuffled once and a key's events are never collected into an array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from playledger.functions.bands import first_match
from playledger.functions.columns import is_event
from playledger.functions.times import seconds_between
from playledger.operators.ordered import OrderedGroups, running_max, group_and_sort

Steps = Sequence[Sequence[str]]


def step_column_name(step: int) -> str:
    """Return the name of the `step_times` output column for a 1-based step number."""
    return f"step_{step}"


def step_times(
    events: DataFrame,
    keys: Sequence[str],
    steps: Steps,
    within_seconds: int | None = None,
) -> DataFrame:
    """Return the earliest time each step was reached, for each key with a funnel event.

    Reaching a step requires a sequence with one event for that step and each one before it. With
    `within_seconds`, the sequence must fit in that conversion window and may start at any
    first-step event. Steps that were not reached are null.
    """
    groups = _order_funnel_events(events, keys, steps)
    event_time = col("event_time")
    # Latest possible start of a sequence ending at this row; null unless it is the current step.
    start_time = when(col("step") == 1, event_time)
    reached_times = [F.min(start_time)]
    for step in range(2, len(steps) + 1):
        groups = groups.earlier(**{f"began_{step}": running_max(start_time)})
        start_time = when(col("step") == step, col(f"began_{step}"))
        if within_seconds is not None:
            start_time = when(
                seconds_between(start_time, event_time) <= within_seconds, start_time
            )
        reached_times.append(F.min(when(start_time.isNotNull(), event_time)))
    return groups.rows.groupBy(*keys).agg(
        *(
            column.alias(step_column_name(step))
            for step, column in enumerate(reached_times, 1)
        )
    )


def furthest_step(steps: Steps) -> list[Column]:
    """Derive `steps_reached` and the furthest step's `reached_time` from `step_times` output."""
    times = [(step, col(step_column_name(step))) for step in range(len(steps), 0, -1)]
    return [
        first_match(((time.isNotNull(), step) for step, time in times), 0).alias(
            "steps_reached"
        ),
        coalesce(*(time for _, time in times)).alias("reached_time"),
    ]


def _order_funnel_events(
    events: DataFrame, keys: Sequence[str], steps: Steps
) -> OrderedGroups:
    event_types = [event_type for step in steps for event_type in step]
    if len(event_types) != len(set(event_types)):
        raise ValueError("an event type can belong to only one step of a funnel")
    step_number = first_match(
        (is_event(*step), step_number) for step_number, step in enumerate(steps, 1)
    )
    funnel_events = events.where(is_event(*event_types)).select(
        *keys, "event_time", step_number.alias("step"), "event_id"
    )
    return group_and_sort(
        funnel_events, keys, ["event_time", "step", "event_id"]
    ).staged()
