"""Search term frequency and conversion."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    when,
)

from playledger.functions.columns import is_event
from playledger.functions.text import normalize_search_term
from playledger.functions.times import seconds_between
from playledger.operators.ordered import group_and_sort, running_min
from playledger.operators.summaries import sketch_merge_salt
from playledger.vocabulary import CONTENT_VIEW, PLAY_START, SEARCH

# Attribution windows (inclusive) for a view or play that follows a search.
VIEW_WINDOW_SECONDS = 119
PLAY_WINDOW_SECONDS = 299


def search_conversion(events: DataFrame) -> DataFrame:
    """Compute same-session view and play rates per search term, within the attribution windows."""
    funnel_events = events.where(is_event(SEARCH, CONTENT_VIEW, PLAY_START))
    funnel_events = funnel_events.withColumn("is_result", ~is_event(SEARCH))
    searches = (
        group_and_sort(
            funnel_events, ["session_id"], ["event_time", "is_result", "event_id"]
        )
        .later(
            next_view=running_min(when(is_event(CONTENT_VIEW), col("event_time"))),
            next_play=running_min(when(is_event(PLAY_START), col("event_time"))),
        )
        .rows.where(~col("is_result"))
    )
    viewed_count = count_if(
        seconds_between("event_time", "next_view") <= VIEW_WINDOW_SECONDS
    )
    played_count = count_if(
        seconds_between("event_time", "next_play") <= PLAY_WINDOW_SECONDS
    )
    return searches.groupBy(normalize_search_term("search_query").alias("term")).agg(
        count("*").alias("searches"),
        count_distinct("user_id").alias("users"),
        viewed_count.alias("viewed_searches"),
        played_count.alias("played_searches"),
        (viewed_count / count("*")).alias("view_rate"),
        (played_count / count("*")).alias("play_rate"),
    )


def frequent_searches(
    events: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find terms that account for at least `share` of all searches, using a frequent-items sketch.

    Count error is bounded by `error` times the total number of searches. There are no false
    negatives, and every reported term has a true share of at least `share - 2 * error`.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    terms = events.where(is_event(SEARCH)).select(
        normalize_search_term("search_query").alias("term")
    )
    # A sketch with m counters has an error of at most 3.5 / m times its input size.
    num_counters = lit(math.ceil(3.5 / error))
    sketch = call_function("approx_top_k_accumulate", col("term"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    estimates = call_function("approx_top_k_estimate", col("sketch"), num_counters)
    return (
        terms.where(col("term") != "")
        .groupBy(sketch_merge_salt())
        .agg(sketch.alias("sketch"), count("*").alias("searches"))
        # Without a key, an empty partition would yield an empty sketch, which Spark cannot combine.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("searches").alias("total_searches"))
        .select(inline(estimates).alias("term", "estimated_searches"), "total_searches")
        .where(col("estimated_searches") >= col("total_searches") * (share - error))
    )
