"""Entry points for the journey reports. Each reads from a data directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from playledger.journeys import funnels, markov, paths, search, visits, watchlist
from playledger.sources.readers import read_table, read_tables
from playledger.sources.schemas import CONTENT, EVENTS, SESSIONS, USERS


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session drop-off at each step from opening the app to completing a film."""
    return funnels.funnel_dropoff(read_table(spark, data_dir, EVENTS))


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the session funnel by device and region, with subtotals."""
    return funnels.funnel_by_segment(
        *read_tables(spark, data_dir, EVENTS, SESSIONS, USERS)
    )


def funnel_by_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion between search-first and browse-first sessions."""
    return funnels.funnel_by_discovery(read_table(spark, data_dir, EVENTS))


def funnel_step_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time between consecutive steps of the session funnel."""
    return funnels.funnel_step_delays(read_table(spark, data_dir, EVENTS))


def title_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view-to-start and start-to-completion rates for each film."""
    return funnels.title_funnel(*read_tables(spark, data_dir, EVENTS, CONTENT))


def user_upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's furthest step in the view-to-upgrade funnel within seven days."""
    return funnels.user_upgrade_funnel(read_table(spark, data_dir, EVENTS))


def first_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first browse or search event of each engaged session."""
    return paths.first_action(read_table(spark, data_dir, EVENTS))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and mean time gap of event transitions within sessions."""
    return paths.event_transitions(read_table(spark, data_dir, EVENTS))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common full session paths."""
    return paths.top_session_paths(read_table(spark, data_dir, EVENTS))


def journey_upgrade_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event type's upgrade probability and the conversion rate if it were removed."""
    return markov.journey_upgrade_probability(read_table(spark, data_dir, EVENTS))


def search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view and play conversion rates for each search term."""
    return search.search_conversion(read_table(spark, data_dir, EVENTS))


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that account for at least 0.5 percent of searches, with estimated counts."""
    return search.frequent_searches(read_table(spark, data_dir, EVENTS))


def watchlist_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watchlist's view-to-add and add-to-play conversion rates."""
    return watchlist.watchlist_intent(*read_tables(spark, data_dir, EVENTS, CONTENT))


def watchlist_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles each user added to their watchlist and has not played since."""
    return watchlist.watchlist_backlog(*read_tables(spark, data_dir, EVENTS, CONTENT))


def visit_reconstruction(
    spark: SparkSession,
    data_dir: str,
    pause_seconds: int = visits.INACTIVITY_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each user's events into visits, for comparison with the reported sessions."""
    return visits.reconstruct_visits(read_table(spark, data_dir, EVENTS), pause_seconds)
