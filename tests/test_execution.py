"""Properties of the physical plans that matter at scale."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    md5,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from playledger.engagement import queries as engagement
from playledger.engagement.event_report import events_by_region
from playledger.engagement.plays import starts_with_segment
from playledger.functions.times import shift_time, timestamp_literal
from playledger.journeys import funnels
from playledger.journeys import queries as journeys
from playledger.operators.lookup import matching_rows, skew_safe_anti_join
from playledger.operators.numbering import add_row_numbers
from playledger.operators.skew import MIN_SPLIT_ROWS_SETTING, SPLIT_COLUMN
from playledger.plans.daily_activity import DailyActivity
from playledger.plans.queries import event_log_rebuild, subscription_upgrade_run
from playledger.plans.screening import screen
from playledger.quality import audits
from playledger.quality import queries as quality
from playledger.sampling import queries as sampling
from playledger.sources.readers import read_table
from playledger.sources.schemas import EVENT_FEED, EVENTS, PLAN_HISTORY, SESSIONS, USERS
from playledger.sources.scratch import new_scratch_path
from playledger.sources.warehouse import Warehouse
from playledger.subscriptions import queries as subscriptions
from playledger.subscriptions.lifecycle import upgrade_candidates
from tests.support import (
    at,
    event,
    make_df,
    get_physical_plan,
    count_rows_read,
    to_sorted_tuples,
)

# Mimic an untuned caller session with broadcast joins off and size thresholds scaled to test data.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def test_funnel_pushes_down_filters_and_shuffles_events_once(spark, sample_dir):
    plan = get_physical_plan(journeys.funnel_dropoff(spark, sample_dir))
    assert "PushedFilters: [In(event_type" in plan
    assert "search_query" not in plan and "user_id" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(("hot_session", "passes"), [(False, 2), (True, 3)])
def test_funnel_event_scan_count_across_all_jobs(
    spark, sample_dir, tmp_path, settings, hot_session, passes
):
    events = read_table(spark, sample_dir, EVENTS)
    if hot_session:
        events = events.withColumn(
            "session_id", expr("if(event_id % 3 = 0, 0, session_id)")
        )
    results = []

    def run_report():
        results.append(to_sorted_tuples(funnels.funnel_dropoff(events)))

    run_report()
    settings({MIN_SPLIT_ROWS_SETTING: "5000"})
    assert count_rows_read(spark, tmp_path, run_report) == pytest.approx(
        passes * events.count(), abs=10
    )
    assert results[0] == results[1]


def test_rebuild_scans_source_tables_three_times(spark, sample_dir, tmp_path, settings):
    settings({MIN_SPLIT_ROWS_SETTING: "5000"})
    total_rows = sum(
        read_table(spark, sample_dir, spec).count() for spec in (EVENTS, SESSIONS)
    )
    rows_read = count_rows_read(
        spark, tmp_path, lambda: event_log_rebuild(spark, sample_dir).count()
    )
    assert rows_read == pytest.approx(3 * total_rows, abs=10)


@pytest.mark.parametrize(
    ("query", "passes"),
    [(subscription_upgrade_run, 1), (engagement.monetization_metrics, 2)],
)
def test_query_event_scan_count(spark, sample_dir, tmp_path, query, passes):
    rows_read = count_rows_read(
        spark, tmp_path, lambda: query(spark, sample_dir).toArrow()
    )
    # The tolerance covers rows read from the users and plan history tables.
    assert (
        passes
        <= rows_read / read_table(spark, sample_dir, EVENTS).count()
        < passes + 0.2
    )


def test_add_row_numbers_shuffles_once_into_balanced_partitions(spark, settings):
    settings({MIN_SPLIT_ROWS_SETTING: "1000"})
    numbered = add_row_numbers(spark.range(0, 80_000, 1, 4), "number", ["id"], start=0)
    with_partition_id = numbered.withColumn("task", spark_partition_id())
    rows = with_partition_id.toArrow()
    assert rows["number"].to_pylist() == rows["id"].to_pylist()
    assert max(Counter(rows["task"].to_pylist()).values()) < 1.4 * 80_000 / 8
    final_plan = get_physical_plan(with_partition_id).split("Initial Plan")[0]
    assert len(re.findall(r"\bExchange ", final_plan)) == 1


def test_single_day_warehouse_read_prunes_other_days(spark, sample_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(sample_dir, USERS)
    warehouse.table(EVENTS).replace(read_table(spark, sample_dir, EVENTS))
    max_rows_read = warehouse.read(EVENTS).count() / 20

    def run_report(data_dir):
        period = {"after": at(), "until": at(hours=23)}
        return to_sorted_tuples(
            engagement.parameterized_event_report(spark, data_dir, **period)
        )

    assert run_report(warehouse.location) == run_report(sample_dir) != []
    assert (
        count_rows_read(spark, tmp_path, lambda: run_report(warehouse.location))
        < max_rows_read
    )

    activity = DailyActivity(spark, str(tmp_path / "activity"))
    activity.build(warehouse.location)
    feed = make_df(spark, EVENT_FEED, [event("browse", feed_id=1, event_id=10**12)])
    assert (
        0
        < count_rows_read(spark, tmp_path, lambda: activity.refresh(feed))
        < max_rows_read
    )


USER_JOINS = {
    "upgrade_candidates": lambda t: upgrade_candidates(
        t[EVENTS], t[USERS], percent=100
    ),
    "starts_with_segment": lambda t: starts_with_segment(
        t[EVENTS], t[USERS], t[SESSIONS]
    ),
    "events_by_region": lambda t: events_by_region(
        t[EVENTS], t[USERS], ["play_start"], "Free", at(), at(days=999)
    ),
    "screen": lambda t: screen(t[SESSIONS], SESSIONS, t),
    "funnel_by_segment": lambda t: funnels.funnel_by_segment(
        t[EVENTS], t[SESSIONS], t[USERS]
    ),
    "timeline_audit": lambda t: audits.session_timeline_audit(
        t[SESSIONS], t[EVENTS], t[USERS]
    ),
    "history_audit": lambda t: audits.plan_history_audit(t[PLAN_HISTORY], t[USERS]),
}


@pytest.mark.parametrize("name", USER_JOINS)
def test_hot_user_triggers_skew_join_in_untuned_spark_session(spark, settings, name):
    settings(SHUFFLE_JOIN_CONF | {MIN_SPLIT_ROWS_SETTING: "1000"})
    row_id = col("id")
    defaults = {
        "user_id": when(row_id % 3 == 0, 0).otherwise(row_id % 1_000),
        "event_type": when(row_id % 2 == 0, "play_start").otherwise("play_complete"),
        "timestamp_ntz": shift_time(
            timestamp_literal(at()), "second", pmod(F.hash(row_id), 10**7)
        ),
        "string": lit("Free"),
        "boolean": lit(True),
        "bigint": xxhash64(row_id),
    }

    def make_table(spec, num_rows, **overrides):
        exprs = defaults | overrides
        columns = {
            c.name: exprs.get(c.name, exprs.get(c.type.simpleString(), lit(1)))
            for c in spec.columns
        }
        return spec.conform(spark.range(0, num_rows, 1, 4).withColumns(columns))

    tables = {
        spec: make_table(spec, 24_000) for spec in (EVENTS, SESSIONS, PLAN_HISTORY)
    }
    result = USER_JOINS[name](
        tables | {USERS: make_table(USERS, 1_000, user_id=row_id)}
    )
    assert result.toArrow().num_rows
    assert re.search(r"Join\(skew=true\) \[user_id", get_physical_plan(result))


@pytest.mark.parametrize(
    "query",
    [
        sampling.weighted_user_assignment,
        sampling.uniform_session_groups,
        sampling.session_holdout_sample,
        sampling.mask_event_times,
        sampling.impute_watch_time,
    ],
)
def test_hash_based_sampling_does_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        journeys.funnel_dropoff,
        journeys.title_funnel,
        journeys.user_upgrade_funnel,
        journeys.event_transitions,
        journeys.search_conversion,
        journeys.visit_reconstruction,
        journeys.watchlist_backlog,
        engagement.completion_rate,
        engagement.ad_load_vs_completion,
        engagement.device_switching,
        subscriptions.plan_at_event,
        subscriptions.plan_intervals,
        subscriptions.upgrade_attribution,
        quality.session_timeline_audit,
        quality.event_grammar_audit,
        quality.plan_history_audit,
    ],
)
def test_window_partitions_split_hot_keys(spark, awkward_dir, tiny_pieces, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    windows = re.findall(r"windowspecdefinition\((?:user|session)_id[^)]*", plan)
    assert windows and all(SPLIT_COLUMN in window for window in windows)


def test_anti_join_on_hot_key_triggers_skew_join(spark, settings):
    settings(SHUFFLE_JOIN_CONF | {"spark.sql.shuffle.partitions": "64"})
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 60_000, 1, 8).withColumns(
        {"key": join_key, "text": md5(F.hex("id"))}
    )
    unmatched = skew_safe_anti_join(df, df.where("id < 59997"), ["key"])
    assert len(unmatched.collect()) == 2
    assert "skew=true" in get_physical_plan(unmatched)


def test_lookup_with_outlier_key_avoids_full_table_scan(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.enabled": "false"})
    spark.range(0, 20_000, 1, 20).write.parquet(str(tmp_path / "stored"))
    batch = spark.range(19_990, 20_010).union(spark.range(1))
    matched = matching_rows(spark.read.parquet(str(tmp_path / "stored")), batch, ["id"])
    assert len(matched.collect()) == 11
    scan = matched._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2_000


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")
