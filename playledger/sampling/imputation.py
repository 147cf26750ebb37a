"""Impute missing data with plausible values that are deterministic across runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from playledger.functions.columns import is_event
from playledger.functions.draws import DEFAULT_SEED, Band
from playledger.functions.text import concat_label, zero_pad
from playledger.operators.rows import last_per_key
from playledger.operators.sampling import impute_from_bands
from playledger.vocabulary import PLAY_START

# Histograms of typical values, as (min, max, weight).
WATCH_SECONDS_BANDS = (Band(300, 1199, 500), Band(900, 2699, 425), Band(1800, 5399, 75))
RELEASE_YEAR_BANDS = (
    Band(2000, 2009, 12),
    Band(2010, 2019, 26),
    Band(2020, 2023, 34),
    Band(2024, 2026, 28),
)
FILM_MINUTES_BANDS = (Band(85, 130, 70), Band(70, 85, 20), Band(130, 180, 10))


def impute_watch_time(events: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the watch time for each play start, filling nulls and flagging them as `imputed`."""
    play_starts = events.where(is_event(PLAY_START)).select(
        "event_id",
        "watch_time_seconds",
        col("watch_time_seconds").isNull().alias("imputed"),
    )
    return impute_from_bands(
        play_starts,
        "watch_time_seconds",
        "event_id",
        WATCH_SECONDS_BANDS,
        ("band", "value"),
        seed,
    )


def fill_catalog_gaps(film_feed: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each film's latest record, with placeholders for a null title, year or duration."""
    films = last_per_key(
        film_feed.dropna(subset="content_id"), ["content_id"], ["feed_id"]
    )
    films = impute_from_bands(
        films,
        "release_year",
        "content_id",
        RELEASE_YEAR_BANDS,
        ("year_band", "year"),
        seed,
    )
    films = impute_from_bands(
        films,
        "duration_minutes",
        "content_id",
        FILM_MINUTES_BANDS,
        ("minutes_band", "minutes"),
        seed,
    )
    title = coalesce("title", concat_label(lit("Movie "), zero_pad("content_id")))
    return films.select(
        "content_id",
        title.alias("title"),
        "release_year",
        "duration_minutes",
        concat_label(title, lit(" / "), "genre").alias("label"),
    )
