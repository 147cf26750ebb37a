"""Streaming reports: hourly engagement, session funnel, ad exposure, trending titles and plans."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from playledger.engagement.plays import filter_title_events, with_device
from playledger.functions.columns import is_event, sum_or_zero
from playledger.functions.times import day_of, hour_start, shift_time
from playledger.journeys.funnels import SESSION_STEPS, session_steps
from playledger.operators.lookup import matching_rows
from playledger.operators.ordered import group_and_sort, running_min, total
from playledger.operators.rows import last_per_key, union_by_name
from playledger.operators.sequences import furthest_step
from playledger.operators.summaries import sum_by_key
from playledger.sources.schemas import USERS
from playledger.sources.scratch import stage
from playledger.streaming.live import StreamingReport
from playledger.vocabulary import (
    AD_START,
    PLAY_COMPLETE,
    PLAY_START,
    SUBSCRIPTION_UPGRADE,
    UNKNOWN,
)

# An ad is attributed to a play start if it follows within this many seconds.
AD_WINDOW_SECONDS = 419


class HourlyEngagement(StreamingReport):
    """Counts of events, exact distinct users, plays, ads and upgrades per hour and device type."""

    schema = (
        "hour_start timestamp_ntz, device_type string, events long, users long, "
        "play_starts long, completions long, ads long, upgrades long"
    )
    keys = ("hour_start", "device_type")
    scope = ("day", *keys)

    _COUNTED = {
        "play_starts": PLAY_START,
        "completions": PLAY_COMPLETE,
        "ads": AD_START,
        "upgrades": SUBSCRIPTION_UPGRADE,
    }

    def __init__(self, spark: SparkSession, location: str, sessions: DataFrame):
        super().__init__(spark, location)
        self._sessions = sessions

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour = hour_start("event_time").alias("hour_start")
        return stream.select("session_id", "user_id", "event_type", hour)

    def condense(self, batch: DataFrame) -> DataFrame:
        session_counts = stage(
            batch.groupBy("session_id", "user_id", "hour_start").agg(
                count("*").alias("events"),
                *(
                    count_if(is_event(event_type)).alias(name)
                    for name, event_type in self._COUNTED.items()
                ),
            )
        )
        return (
            with_device(
                session_counts,
                matching_rows(self._sessions, session_counts, ["session_id"]),
            )
            .fillna(UNKNOWN, "device_type")
            .withColumn("day", day_of("hour_start"))
            .drop("session_id")
        )

    def combine(self, state: DataFrame) -> DataFrame:
        return sum_by_key([*self.scope, "user_id"], state)

    def restate(self, state: DataFrame) -> DataFrame:
        return state.groupBy(*self.keys).agg(
            F.sum("events").alias("events"),
            count_distinct("user_id").alias("users"),
            *(F.sum(name).alias(name) for name in self._COUNTED),
        )


class SessionProgress(StreamingReport):
    """The furthest funnel step reached by each session, in event-time order."""

    schema = (
        "session_id long, steps_reached int, reached_time timestamp_ntz, events long, "
        "last_event_time timestamp_ntz"
    )
    keys = scope = ("session_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("session_id", "event_time", "event_type", "event_id")

    def condense(self, batch: DataFrame) -> DataFrame:
        initial_metrics = {
            "events": lit(1).cast("long"),
            "last_event_time": col("event_time"),
        }
        return batch.withColumns(initial_metrics)

    def combine(self, state: DataFrame) -> DataFrame:
        """Compact each session to one row per funnel event type and time, plus one for the rest.

        Funnel events are retained because a late-arriving first step can make any of them match.
        """
        is_step = is_event(
            *(event_type for step in SESSION_STEPS for event_type in step)
        )
        step_keys = (
            when(is_step, col(name)).alias(name)
            for name in ("event_time", "event_type")
        )
        return state.groupBy("session_id", *step_keys).agg(
            F.min("event_id").alias("event_id"), *self._totals()
        )

    @staticmethod
    def _totals() -> list[Column]:
        return [
            F.sum("events").alias("events"),
            F.max("last_event_time").alias("last_event_time"),
        ]

    def restate(self, state: DataFrame) -> DataFrame:
        return (
            state.groupBy("session_id")
            .agg(*self._totals())
            .join(session_steps(state), "session_id", "left")
            .select(
                "session_id", *furthest_step(SESSION_STEPS), "events", "last_event_time"
            )
        )


class AdMatches(StreamingReport):
    """Ad counts per play start, matched on session and title within `AD_WINDOW_SECONDS`."""

    schema = (
        "event_id long, user_id long, session_id long, content_id long, "
        "play_time timestamp_ntz, ads long, first_ad_time timestamp_ntz"
    )
    keys = ("event_id",)
    scope = ("session_id", "content_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_title_events(stream, PLAY_START, AD_START).select(
            "event_id",
            "user_id",
            *self.scope,
            "event_time",
            is_event(AD_START).alias("is_ad"),
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch

    def restate(self, state: DataFrame) -> DataFrame:
        """Count ads per play as the ads remaining at its window start minus those at its end.

        Joining starts to ads would be quadratic in a session that repeatedly plays one title.
        """
        starts = state.where(~col("is_ad")).withColumn("play_time", col("event_time"))
        window_end = shift_time("play_time", "second", AD_WINDOW_SECONDS + 1)
        timeline = union_by_name(
            [
                state.where("is_ad"),
                starts.withColumn("sign", lit(1)),
                starts.withColumns({"sign": lit(-1), "event_time": window_end}),
            ]
        )
        lookahead = group_and_sort(
            timeline, self.scope, ["event_time", "is_ad", "event_id"]
        ).later(
            ads_to_come=total(col("is_ad").cast("int")),
            next_ad=running_min(when(col("is_ad"), col("event_time"))),
        )
        return (
            lookahead.rows.where(~col("is_ad"))
            .groupBy("event_id", "user_id", *self.scope, "play_time")
            .agg(
                sum_or_zero(col("sign") * col("ads_to_come")).alias("ads"),
                F.min(when(col("next_ad") < window_end, col("next_ad"))).alias(
                    "first_ad_time"
                ),
            )
        )


class TrendingTitles(StreamingReport):
    """The top films by play starts in 24-hour windows that slide every six hours.

    Each batch adds its counts per window and film to the stored totals, so the executors hold no
    state. Storage grows with the date range and catalog size, not with event volume.
    """

    schema = (
        "window_start timestamp_ntz, title_rank int, content_id long, title string, "
        "play_starts long"
    )
    keys = ("window_start", "title_rank")
    scope = ("day", "window_start")

    def __init__(
        self, spark: SparkSession, location: str, films: DataFrame, top: int = 10
    ):
        super().__init__(spark, location)
        self._films = films
        self._top = top

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_title_events(stream, PLAY_START).select(
            "event_time", "content_id"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        counts = batch.groupBy(
            window("event_time", "24 hours", "6 hours"), "content_id"
        ).count()
        start = col("window.start")
        return counts.withColumns({"day": day_of(start), "window_start": start}).drop(
            "window"
        )

    def combine(self, state: DataFrame) -> DataFrame:
        return sum_by_key([*self.scope, "content_id"], state)

    def restate(self, state: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("window_start").orderBy(
            desc("play_starts"), "content_id"
        )
        return (
            state.groupBy("window_start", "content_id")
            .agg(F.sum("count").alias("play_starts"))
            .withColumn("title_rank", row_number().over(rank_window))
            .where(col("title_rank") <= self._top)
            .join(self._films, "content_id", "left")
            .select("window_start", "title_rank", "content_id", "title", "play_starts")
        )


class CurrentPlans(StreamingReport):
    """A copy of the user table into which plan changes are merged as they arrive.

    Each batch writes only the affected users, and an older change never overwrites a newer one.
    """

    schema = ", ".join(
        [
            *(
                f"{column.name} {column.type.simpleString()}"
                for column in USERS.columns
            ),
            "last_change_id long, last_change_time timestamp_ntz",
        ]
    )
    keys = scope = ("user_id",)

    def __init__(self, spark: SparkSession, location: str, users: DataFrame):
        super().__init__(spark, location)
        self._users = users

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self._revisions.exists():
            null_change_columns = {
                "last_change_id": lit(None).cast("long"),
                "last_change_time": lit(None).cast("timestamp_ntz"),
            }
            self._revise(self._users.withColumns(null_change_columns), batch_id=-1)
        return super().follow(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "user_id",
            col("to_plan").alias("current_plan"),
            col("plan_change_id").alias("last_change_id"),
            col("change_time").alias("last_change_time"),
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return last_per_key(batch, self.keys, ["last_change_time", "last_change_id"])

    combine = condense

    def restate(self, state: DataFrame) -> DataFrame:
        users = matching_rows(self._users, state, self.keys).drop("current_plan")
        updated_users = users.join(self.condense(state), "user_id")
        return updated_users.select(
            *self._users.columns, "last_change_id", "last_change_time"
        )
