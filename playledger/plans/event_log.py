"""Event log jobs: append, deduplicate, rebuild, and derive new events from existing ones."""

import logging
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from playledger.engagement.plays import filter_title_events
from playledger.functions.bands import first_match
from playledger.functions.columns import is_event
from playledger.functions.draws import DEFAULT_SEED, random_int_between
from playledger.functions.times import round_to_second, shift_time
from playledger.operators.lookup import (
    broadcast_if_small,
    matching_rows,
    skew_safe_anti_join,
)
from playledger.operators.numbering import assign_next_ids, add_row_numbers
from playledger.operators.rows import union_by_name
from playledger.operators.summaries import sum_by_key
from playledger.plans.loading import compute_load_name
from playledger.plans.screening import to_table_rows, screen
from playledger.quality.constraints import ConstraintViolation
from playledger.quality.inspection import table_summary
from playledger.session import run_concurrently
from playledger.sources.schemas import EVENT_FEED, EVENTS, SESSIONS, TableSpec
from playledger.sources.scratch import stage
from playledger.sources.warehouse import Warehouse
from playledger.vocabulary import (
    AD_START,
    ADD_WATCHLIST,
    APP_OPEN,
    BROWSE,
    COMPLETION_PERCENT,
    CONTENT_VIEW,
    PLAY_COMPLETE,
    PLAY_START,
    SEARCH,
    SUBSCRIPTION_UPGRADE,
)

logger = logging.getLogger(__name__)

# Possible outcomes for a feed record that passes validation.
APPENDED = "appended"
ALREADY_STORED = "already_stored"
DUPLICATE = "duplicate"

# Event type order for assigning ids in a rebuilt log. Unlisted types sort last.
REBUILD_STAGES = (
    (APP_OPEN,),
    (BROWSE, SEARCH),
    (CONTENT_VIEW,),
    (PLAY_START,),
    (PLAY_COMPLETE,),
    (AD_START,),
    (ADD_WATCHLIST,),
    (SUBSCRIPTION_UPGRADE,),
)

# Delay range, in seconds, between a play's start and its derived completion.
COMPLETION_DELAY = (600, 4199)

_IDENTITY_COLUMNS = ("user_id", "session_id", "event_type")


def is_id_collision(stored_col: str) -> Column:
    """Check whether a record differs in user, session or type from the stored event with its id.

    Jobs that add events assign ids above the log's maximum, which the tracker may also use next.
    The tracker's event then looks like a redelivery; this check distinguishes the two cases.
    """
    mismatches = (col(stored_col)[name] != col(name) for name in _IDENTITY_COLUMNS)
    return first_match(((mismatch, True) for mismatch in mismatches), False)


def classify_feed_events(
    event_feed: DataFrame, events: DataFrame, parents: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Validate the distinct feed records and add the `outcome` of appending each to `events`.

    `id_clash` flags records that are excluded only because a different event has the same id.
    """
    validated = stage(screen(event_feed.distinct(), EVENTS, parents))
    valid = validated.where(col("reason").isNull())
    identities = events.select("event_id", struct(*_IDENTITY_COLUMNS).alias("stored"))
    stored = matching_rows(identities, valid, ["event_id"])
    is_stored = isnotnull("stored")
    id_stats = valid.groupBy("event_id").agg(
        F.min("feed_id").alias("first_feed_id"), (count("*") > 1).alias("is_repeated")
    )
    # Most ids are new and appear once, so only stored or duplicate ids are joined back to the feed.
    duplicate_ids = stage(
        id_stats.join(stored, "event_id", "left").where(is_stored | col("is_repeated"))
    )
    outcome = first_match(
        [
            (col("reason").isNotNull(), col("reason")),
            (is_stored, ALREADY_STORED),
            (col("feed_id") > col("first_feed_id"), DUPLICATE),
        ],
        APPENDED,
    )
    joined = validated.join(broadcast_if_small(duplicate_ids), "event_id", "left")
    collision = (isnull("reason") & is_id_collision("stored")).alias("id_clash")
    return stage(joined.select(*validated.columns, outcome.alias("outcome"), collision))


def append_feed_events(
    warehouse: Warehouse,
    event_feed: DataFrame,
    load: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append a feed's new, valid events to the log and quarantine all other records.

    Returns each record's outcome, plus the stored time and percentage for appended records. With
    `strict`, any invalid record fails the load before anything is written. Duplicates do not
    count as invalid, so a strict load can also be rerun. Id collisions are flagged in the result
    and in the quarantine, and their count is logged as a warning.
    """
    outcomes = classify_feed_events(
        event_feed, warehouse.read(EVENTS), warehouse.parents_of(EVENTS)
    )
    if strict and (invalid_count := outcomes.where(col("reason").isNotNull()).count()):
        raise ConstraintViolation(
            f"{invalid_count} deliveries are invalid, so none was appended"
        )

    is_appended = col("outcome") == APPENDED
    quarantine = warehouse.quarantine(EVENT_FEED)
    events_table = warehouse.table(EVENTS)
    jobs = (
        lambda: quarantine.put(
            outcomes.where(~is_appended), load or compute_load_name(event_feed)
        ),
        lambda: events_table.draft(
            to_table_rows(outcomes.where(is_appended), EVENTS), uuid4().hex
        ),
        outcomes.where("id_clash").count,
    )
    _, (schema, new_parts), collisions = run_concurrently(
        warehouse.spark, lambda job: job(), jobs
    )
    events_table.publish(schema, events_table.parts() | new_parts)
    if collisions:
        logger.warning(
            "%d deliveries were quarantined, as other events have their ids", collisions
        )
    stored_percent = col("percent_watched").try_cast(
        EVENTS.schema["percent_watched"].dataType
    )
    return outcomes.select(
        "feed_id",
        "event_id",
        "outcome",
        when(is_appended, round_to_second("event_time")).alias("event_time"),
        when(is_appended, stored_percent).alias("percent_watched"),
        "id_clash",
    )


def deduplicate_events(warehouse: Warehouse) -> DataFrame:
    """Deduplicate events that differ only by id, keeping the lowest. Returns counts by type."""
    events_table = warehouse.table(EVENTS)
    before = events_table.read()
    events_table.replace(
        before.groupBy(*before.columns[1:]).agg(F.min("event_id").alias("event_id"))
    )
    counts = sum_by_key(
        ["event_type"],
        before.select("event_type", lit(1).alias("logged")),
        events_table.read().select("event_type", lit(1).alias("kept")),
    )
    return counts.withColumn("removed", col("logged") - col("kept"))


def session_open_events(sessions: DataFrame) -> DataFrame:
    """Build an `app_open` event at the start of each session, with no id assigned yet."""
    return sessions.select(
        "user_id",
        "session_id",
        col("session_start").alias("event_time"),
        lit(APP_OPEN).alias("event_type"),
    )


def build_canonical_log(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Build a log with exactly one `app_open` per session, renumbered from 1 by `REBUILD_STAGES`.

    Retained events keep their original id in `source_event_id`.
    """
    retained = events.where(~is_event(APP_OPEN)).withColumnRenamed(
        "event_id", "source_event_id"
    )
    stages = [(is_event(*types), rank) for rank, types in enumerate(REBUILD_STAGES)]
    combined = union_by_name([session_open_events(sessions), retained])
    combined = combined.withColumn("stage", first_match(stages, len(stages)))
    order_by = ["stage", "session_id", "event_time", "source_event_id"]
    numbered = add_row_numbers(combined, "event_id", order_by)
    return numbered.select(*events.columns, "source_event_id")


def rebuild_log(warehouse: Warehouse) -> DataFrame:
    """Overwrite the log with the result of `build_canonical_log` and return that result.

    Only declared columns are written to the log. The id mapping goes to the `events_rebuild` report
    and the counts to `events_summary`. Both are published last, so neither can describe an
    unpublished log.
    """
    rebuilt = stage(
        build_canonical_log(warehouse.read(SESSIONS), warehouse.read(EVENTS))
    )
    outputs = {
        warehouse.table(EVENTS): rebuilt,
        warehouse.report("events_rebuild"): rebuilt.select(
            "event_id", "source_event_id"
        ),
        warehouse.report("events_summary"): table_summary(rebuilt, EVENTS),
    }
    drafts = run_concurrently(
        warehouse.spark, lambda table: table.draft(outputs[table]), outputs
    )
    for table, draft in zip(outputs, drafts):
        table.publish(*draft)
    return rebuilt


def derive_events(
    parent_events: DataFrame,
    events: DataFrame,
    event_type: str,
    delay_range: tuple[int, int],
    salt: str,
    payload_cols: Sequence[str] = ("content_id",),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Derive one follow-up event per parent event, with ids after the maximum in `events`.

    Each event inherits its parent's user, session and `payload_cols`. Its timestamp is offset by
    a deterministic number of seconds sampled from `delay_range`.
    """
    sources = parent_events.select(
        col("event_id").alias("parent_event_id"),
        "user_id",
        "session_id",
        "event_time",
        *payload_cols,
    )
    order_by = ["session_id", "event_time", "parent_event_id"]
    delay_seconds = random_int_between("parent_event_id", salt, *delay_range, seed)
    return assign_next_ids(stage(sources), events, "event_id", order_by).select(
        "parent_event_id",
        "event_id",
        "user_id",
        "session_id",
        shift_time("event_time", "second", delay_seconds).alias("event_time"),
        lit(event_type).alias("event_type"),
        *payload_cols,
    )


def missing_completions(events: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Derive a completion for each start reaching `COMPLETION_PERCENT` whose play has none."""
    starts = filter_title_events(events, PLAY_START).where(
        col("percent_watched") >= COMPLETION_PERCENT
    )
    completions = filter_title_events(events, PLAY_COMPLETE)
    unmatched_starts = skew_safe_anti_join(
        starts, completions, ["session_id", "content_id"]
    )
    payload_cols = ("content_id", "watch_time_seconds", "percent_watched")
    return derive_events(
        unmatched_starts,
        events,
        PLAY_COMPLETE,
        COMPLETION_DELAY,
        "complete",
        payload_cols,
        seed,
    )


def append_missing_completions(
    warehouse: Warehouse, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append `missing_completions` to the log and return them. Idempotent: a rerun adds none."""
    completions = missing_completions(warehouse.read(EVENTS), seed)
    warehouse.table(EVENTS).append(completions)
    return completions
