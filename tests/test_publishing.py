"""Tests for publishing the dashboard, the daily activity table and the access path tables."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, mode

from playledger.engagement import duckdb_sql as engagement_sql
from playledger.functions.times import timestamp_literal
from playledger.plans import dashboard
from playledger.plans.access_paths import ACCESS_PATHS, AccessPathStore
from playledger.plans.daily_activity import DailyActivity
from playledger.sources.files import Folder
from playledger.sources.readers import read_table
from playledger.sources.schemas import EVENT_FEED, EVENTS
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse
from playledger.subscriptions.duckdb_sql import SUBSCRIPTION_GROWTH
from tests.support import (
    Stop,
    assert_results_equal,
    run_duckdb_query,
    event,
    make_df,
    assign_ids,
    inject_failure,
    to_sorted_tuples,
    write_tables,
)

DAY = 86_400


def test_dashboard_refresh_is_atomic(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    tables = dashboard.refresh_dashboard(spark, awkward_dir, str(tmp_path))
    for target, attr_name in (
        (dashboard, "monetization_metrics"),
        (Folder, "create_text"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            inject_failure(patch, target, attr_name, call=1)
            dashboard.refresh_dashboard(spark, empty_dir, str(tmp_path))

    sql_by_table = {
        "engagement_kpis": engagement_sql.ENGAGEMENT_KPIS,
        "subscription_growth": SUBSCRIPTION_GROWTH,
        "device_breakdown": engagement_sql.DEVICE_BREAKDOWN,
        "monetization_metrics": engagement_sql.MONETIZATION_METRICS,
    }
    for name, sql in sql_by_table.items():
        assert_results_equal(tables.read(name), run_duckdb_query(awkward_dir, sql))

    # A single file commits all five tables, so a failure on the second write never triggers.
    inject_failure(monkeypatch, Folder, "create_text", call=2)
    dashboard.refresh_dashboard(spark, empty_dir, str(tmp_path))
    assert [tables.read(name).count() for name in tables.names()] == [0] * 5


def test_refresh_rewrites_only_days_with_new_events(spark, tmp_path, monkeypatch):
    events = assign_ids([event("browse"), event("browse", DAY)])
    warehouse = Warehouse.copy_of(
        spark, write_tables(tmp_path / "data", app_events=events), EVENTS
    )
    late_events = [
        event("browse", DAY, event_id=7),
        event("browse", 9 * DAY, event_id=8),
        event("search", event_id=1),
    ]
    feed = make_df(spark, EVENT_FEED, assign_ids(late_events, "feed_id"))
    activity = DailyActivity(spark, str(tmp_path))
    activity.build(warehouse.location)
    initial_parts = activity.table.parts()
    warehouse.table(EVENTS).append(feed.where("event_id = 7"))

    inject_failure(monkeypatch, Table, "replace_parts", call=1)
    with pytest.raises(Stop):
        activity.refresh(feed)
    activity.refresh(feed)
    refreshed_parts = activity.table.parts()
    rewritten_days = {
        day for day in refreshed_parts if refreshed_parts[day] != initial_parts.get(day)
    }
    assert rewritten_days == {"2025-03-04", "2025-03-12"}

    activity.refresh(feed)
    assert activity.table.parts() == refreshed_parts
    counts = to_sorted_tuples(
        activity.table.read(), "day", "events", "users", "added_events"
    )
    assert [row[1:] for row in counts] == [(1, 1, 0), (2, 1, 1), (1, 1, 1)]


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    store = AccessPathStore(spark, str(tmp_path_factory.mktemp("paths")))
    store.write(awkward_dir)
    store.write(awkward_dir, rows_per_bucket=600)
    return store


@pytest.mark.parametrize("name", ACCESS_PATHS)
def test_access_path_preserves_rows_and_prunes_files_on_lookup(
    spark, awkward_dir, store, name
):
    access_path = ACCESS_PATHS[name]
    df = read_table(spark, awkward_dir, access_path.table)
    assert to_sorted_tuples(store.scan(name)) == to_sorted_tuples(df)

    key = df.agg(mode(access_path.key)).first()[0]
    start = datetime(2025, 3, 9, 2)
    end = datetime(2025, 3, 10, 0, 1)
    in_range = (col(access_path.time) >= timestamp_literal(start)) & (
        col(access_path.time) < timestamp_literal(end)
    )
    result = store.lookup(name, key, start, end)
    assert (
        to_sorted_tuples(result)
        == to_sorted_tuples(df.where((col(access_path.key) == key) & in_range))
        != []
    )
    assert len(result.inputFiles()) < len(store.scan(name).inputFiles()) / 2
