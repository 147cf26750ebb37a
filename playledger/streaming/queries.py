"""Entry points that run each streaming query on a data directory and return its final result.

By default, a query processes the available files and stops. A later call with the same `location`
resumes from its checkpoint. With an `every` interval, such as "1 minute", it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.readers import read_stream, read_table
from playledger.sources.schemas import (
    CONTENT,
    EVENT_FEED,
    EVENTS,
    PLAN_HISTORY,
    SESSIONS,
    USERS,
)
from playledger.sources.scratch import new_scratch_path
from playledger.sources.warehouse import Warehouse
from playledger.streaming import reports
from playledger.streaming.ingest import EventIngest, PlanHistoryRecorder
from playledger.streaming.live import StreamingReport


def stream_event_ingest(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the tracker feed into an event log, excluding duplicate, late and incomplete rows."""
    ingest = EventIngest(spark, location or new_scratch_path(spark, "ingest"))
    ingest.follow(read_stream(spark, data_dir, EVENT_FEED), every).awaitTermination()
    log = ingest.log.read()
    return log.select("event_id", *log.drop("event_id").columns)


def stream_plan_history(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream upgrade events into a copy of the plan history and return the inserted rows."""
    warehouse = Warehouse(spark, location or new_scratch_path(spark, "plan-history"))
    history = warehouse.table(PLAN_HISTORY)
    if not history.exists():
        warehouse.adopt(data_dir, PLAN_HISTORY)
    recorder = PlanHistoryRecorder(history, warehouse.run_folder("record-upgrades"))
    recorder.follow(read_stream(spark, data_dir, EVENTS), every).awaitTermination()
    return recorder.recorded()


def stream_current_plan(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply a stream of plan changes and return each user's current plan and latest change."""
    users = read_table(spark, data_dir, USERS)
    report = reports.CurrentPlans(
        spark, location or new_scratch_path(spark, "plans"), users
    )
    merged = _run(report, read_stream(spark, data_dir, PLAN_HISTORY), every)
    return merged.select(
        "user_id", "current_plan", "last_change_id", "last_change_time"
    )


def stream_hourly_engagement(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count events, users, plays, ads and upgrades per hour and device type."""
    sessions = read_table(spark, data_dir, SESSIONS)
    report = reports.HourlyEngagement(
        spark, location or new_scratch_path(spark, "hourly"), sessions
    )
    return _run(report, read_stream(spark, data_dir, EVENTS), every)


def stream_session_funnel(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return the furthest funnel step reached by each session."""
    report = reports.SessionProgress(
        spark, location or new_scratch_path(spark, "progress")
    )
    return _run(report, read_stream(spark, data_dir, EVENTS), every)


def stream_ad_exposure(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count the ads that follow each play start within seven minutes."""
    report = reports.AdMatches(spark, location or new_scratch_path(spark, "ad-matches"))
    return _run(report, read_stream(spark, data_dir, EVENTS), every)


def stream_trending_titles(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return the top ten films by play starts in each sliding 24-hour window."""
    films = read_table(spark, data_dir, CONTENT)
    report = reports.TrendingTitles(
        spark, location or new_scratch_path(spark, "trending"), films
    )
    return _run(report, read_stream(spark, data_dir, EVENTS), every)


def _run(report: StreamingReport, stream: DataFrame, every: str | None) -> DataFrame:
    report.follow(stream, every).awaitTermination()
    return report.read()
