"""Path analysis: event transitions within a session and the most common session paths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    floor,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from playledger.functions.columns import is_event
from playledger.functions.times import seconds_between
from playledger.operators.ordered import OrderedGroups, nearest, group_and_sort, total
from playledger.operators.rows import top_n
from playledger.operators.summaries import share_of_total
from playledger.sources.scratch import stage
from playledger.vocabulary import BROWSE, SEARCH

END = "(end)"

_LONG_PATH_THRESHOLD = 1_000


def order_session_events(events: DataFrame) -> OrderedGroups:
    """Group events by session and sort them by time, breaking ties by event ID."""
    return group_and_sort(events, ["session_id"], ["event_time", "event_id"])


def first_action(
    events: DataFrame, event_types: Sequence[str] = (BROWSE, SEARCH)
) -> DataFrame:
    """Return the earliest event and the event count for `event_types`, per session and user."""
    first_event = F.min(struct("event_time", "event_id", "event_type"))
    return (
        events.where(is_event(*event_types))
        .groupBy("session_id", "user_id")
        .agg(
            first_event["event_time"].alias("first_action_time"),
            first_event["event_type"].alias("first_action_type"),
            count("*").alias("actions"),
        )
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Return the count, share and mean time gap of each transition, including to session end."""
    steps = order_session_events(events).later(
        next_type=nearest("event_type"), next_time=nearest("event_time")
    )
    return (
        steps.rows.groupBy(
            col("event_type").alias("from_type"),
            coalesce("next_type", lit(END)).alias("to_type"),
        )
        .agg(
            count("*").alias("transitions"),
            avg(seconds_between("event_time", "next_time")).alias("mean_gap_seconds"),
        )
        .withColumn("share", share_of_total("transitions", "from_type"))
        .select("from_type", "to_type", "transitions", "share", "mean_gap_seconds")
    )


def top_session_paths(
    events: DataFrame, top: int = 50, usual_steps: int = _LONG_PATH_THRESHOLD
) -> DataFrame:
    """Return the most common full session paths, collapsing consecutive events of the same type.

    A device stuck in a loop can produce a path too long to fit in memory. Paths are therefore
    grouped by a prefix of `usual_steps` steps and a 128-bit hash of the remainder, aggregated
    incrementally. Full path strings are built only for top-N candidates, from one session each.
    """
    steps = _path_steps(events)
    pos = col("place")
    in_prefix = col("place") < usual_steps
    hashes = (when(~in_prefix, xxhash64(lit(seed), pos, "step")) for seed in (1, 2))
    prefix = concat(
        _build_path_string(in_prefix),
        when(F.max(pos) >= usual_steps, ">").otherwise(""),
    )
    path_counts = stage(
        steps.groupBy("session_id")
        .agg(prefix.alias("head"), array(*map(bit_xor, hashes)).alias("rest"))
        .groupBy("head", "rest")
        .agg(count("*").alias("sessions"), F.min("session_id").alias("session_id"))
    )

    # Sorting by prefix matches sorting by full path, except among paths that share a prefix.
    top_prefixes = path_counts.orderBy(desc("sessions"), "head").limit(top)
    candidates = stage(
        path_counts.join(broadcast(top_prefixes), ["sessions", "head"], "left_semi")
    )
    truncated = candidates.where(get("rest", 0).isNotNull())
    full_paths = candidates.withColumn("path", col("head"))
    if not truncated.isEmpty():
        suffixes = (
            steps.where(~in_prefix)
            .join(truncated, "session_id", "left_semi")
            .groupBy("session_id", floor(pos / usual_steps).alias("place"))
            .agg(_build_path_string().alias("step"))
            .groupBy("session_id")
            .agg(_build_path_string().alias("tail"))
        )
        path_expr = concat_ws("", "head", "tail")
        full_paths = candidates.join(suffixes, "session_id", "left").withColumn(
            "path", path_expr
        )

    share = col("sessions") / path_counts.select(F.sum("sessions")).scalar()
    top_paths = top_n(full_paths, [desc("sessions"), "path"], top, "path_rank")
    return top_paths.select("path_rank", "path", "sessions", share.alias("share"))


def _path_steps(events: DataFrame) -> DataFrame:
    """Return each session `step` and its position (`place`), splitting event types on `>`."""
    parts = split("event_type", ">")
    return (
        order_session_events(
            events.select("session_id", "event_time", "event_id", "event_type")
        )
        .staged()
        .earlier(previous_type=nearest("event_type"))
        .where(~col("event_type").eqNullSafe(col("previous_type")))
        .earlier(before=total(size(parts)))
        .rows.select("session_id", "before", posexplode(parts).alias("part", "step"))
        .withColumn("place", coalesce("before", lit(0)) + col("part"))
    )


def _build_path_string(condition: Column | None = None) -> Column:
    step = struct("place", "step")
    steps = collect_list(step if condition is None else when(condition, step))
    return array_join(sort_array(steps)["step"], ">")
