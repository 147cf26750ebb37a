import pytest

from playledger.cli import build_parser, main
from tests.support import (
    event,
    film,
    assign_ids,
    session,
    to_sorted_tuples,
    user,
    write_tables,
)


def test_cli_creates_updates_and_queries_warehouse(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        app_users=[user(1)],
        app_sessions=[session(1)],
        app_events=assign_ids([event("play_complete", content_id=4)]),
        film_feed=assign_ids([film(4)], "feed_id"),
        user_feed=assign_ids([user(2)], "feed_id"),
    )
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "output")
    main(["warehouse_create_and_load", data_dir, "--location", warehouse])
    main(["reload_table", warehouse, "content", data_dir])
    main(["merge_users", warehouse, data_dir])
    main(["append_events", warehouse, data_dir, "--strict"])
    main(
        [
            "run_upgrades",
            warehouse,
            "--run-time",
            "2025-04-07T03:00",
            "--percent",
            "100",
        ]
    )
    maintenance = (
        "dedupe_events rebuild_events add_completions backfill_history repair_plans"
    )
    for command in maintenance.split():
        main([command, warehouse])
    assert "Engagement Upgrade" in capsys.readouterr().out

    statement = """
        SELECT event_type FROM events JOIN users USING (user_id) WHERE current_plan = :plan"""
    main(
        [
            "run_sql",
            warehouse,
            statement,
            "--bind",
            '{"plan": "Premium"}',
            "--output",
            output,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(output)) == [
        ("app_open",),
        ("play_complete",),
        ("subscription_upgrade",),
    ]


def test_options_are_parsed_as_their_parameter_types():
    command_line = (
        "parameterized_event_report data --event-types a b --after 2025-01-02"
    )
    args = build_parser().parse_args(command_line.split())
    assert (args.event_types, args.after.day, args.plan) == (["a", "b"], 2, "Free")


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "funnel_dropoff" in capsys.readouterr().out
