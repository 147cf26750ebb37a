"""Title and genre popularity, and audience overlap between titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    datediff,
    desc,
    explode,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from playledger.engagement.plays import filter_title_events
from playledger.functions.columns import sum_or_zero
from playledger.functions.times import period_start
from playledger.operators.components import connected_components
from playledger.operators.overlap import set_overlaps
from playledger.operators.summaries import grand_total, running_total
from playledger.sources.scratch import stage
from playledger.vocabulary import PLAY_START


def genre_weights(films: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each catalog genre's `weight`, the total play starts of its films."""
    start_counts = filter_title_events(events, PLAY_START).groupBy("content_id").count()
    by_genre = films.join(start_counts, "content_id", "left").groupBy("genre")
    return by_genre.agg(sum_or_zero("count").alias("weight"))


def genre_running_share(films: DataFrame, events: DataFrame) -> DataFrame:
    """Compute cumulative genre weights in alphabetical order, for use in weighted sampling."""
    return (
        genre_weights(films, events)
        .withColumn("running_weight", running_total("weight", "genre"))
        .withColumn("total_weight", grand_total("weight"))
        .withColumn("running_share", try_divide("running_weight", "total_weight"))
    )


def weekly_top_titles(events: DataFrame, films: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most watched films per genre and week, with their previous week's rank.

    Ranking runs on one row per week and film, so the catalog size bounds its window partitions.
    """
    rank_window = Window.partitionBy("week_start", "genre").orderBy(
        desc("viewers"), desc("play_starts"), "content_id"
    )
    title_window = Window.partitionBy("content_id").orderBy("week_start")
    ranked_previous_week = (
        datediff("week_start", lag("week_start").over(title_window)) == 7
    )
    return (
        filter_title_events(events, PLAY_START)
        .groupBy(period_start("event_time", "week").alias("week_start"), "content_id")
        .agg(
            count_distinct("user_id").alias("viewers"), count("*").alias("play_starts")
        )
        .join(films, "content_id")
        .withColumn("title_rank", row_number().over(rank_window))
        .select(
            "week_start",
            "genre",
            "title_rank",
            "content_id",
            "title",
            "viewers",
            "play_starts",
            when(ranked_previous_week, lag("title_rank").over(title_window)).alias(
                "previous_rank"
            ),
        )
        .where(col("title_rank") <= top_n)
    )


def compute_audience_overlap(
    events: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return each started title's audience `size`, and title pairs (`a`, `b`) sharing viewers.

    `shared` counts the users who started both, and `either` those who started at least one.
    """
    starts = filter_title_events(events, PLAY_START)
    audience_sizes, overlaps = set_overlaps(starts, "content_id", "user_id", min_shared)
    union_size = col("size_a") + col("size_b") - col("shared")
    return audience_sizes, overlaps.withColumn("either", union_size)


def co_watched_titles(
    events: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each title's `top_n` nearest neighbors by Jaccard similarity of their audiences."""
    _, pairs = compute_audience_overlap(events, min_shared)
    symmetric_pairs = explode(create_map("a", "b", "b", "a")).alias(
        "content_id", "other_content_id"
    )
    similarity_window = Window.partitionBy("content_id").orderBy(
        desc("similarity"), desc("shared_viewers"), "other_content_id"
    )
    return (
        pairs.select(
            symmetric_pairs,
            col("shared").alias("shared_viewers"),
            (col("shared") / col("either")).alias("similarity"),
        )
        .withColumn("neighbor_rank", row_number().over(similarity_window))
        .where(col("neighbor_rank") <= top_n)
        .select(
            "content_id",
            "neighbor_rank",
            "other_content_id",
            "shared_viewers",
            "similarity",
        )
    )


def related_title_groups(
    events: DataFrame, min_shared: int = 4, min_percent: int = 10
) -> DataFrame:
    """Group titles into connected components by audience overlap.

    Two titles have an edge if they share at least `min_shared` viewers and their Jaccard
    similarity is at least `min_percent` percent. A group's ID is its lowest `content_id`.
    """
    audience_sizes, pairs = compute_audience_overlap(events, min_shared)
    is_similar = col("shared") * 100 >= col("either") * min_percent
    edges = stage(pairs.where(is_similar).select("a", "b"))
    degrees = (
        edges.select(explode(array("a", "b")).alias("content_id"))
        .groupBy("content_id")
        .agg(count("*").alias("links"))
    )
    components = connected_components(edges, "a", "b").toDF("content_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    connected_titles = components.join(group_sizes, "group_id").join(
        degrees, "content_id"
    )
    return audience_sizes.join(connected_titles, "content_id", "left").select(
        "content_id",
        col("size").alias("viewers"),
        coalesce("links", lit(0)).alias("links"),
        coalesce("group_id", "content_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
