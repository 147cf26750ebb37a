"""What each quality check returns, stated in DuckDB SQL. The tests compare the two."""

from collections.abc import Iterable

_PRIMARY_KEYS = {
    "films": "content_id",
    "app_users": "user_id",
    "app_sessions": "session_id",
    "plan_history": "plan_change_id",
    "app_events": "event_id",
}
_PARENT_TABLES = {
    "user_id": "app_users",
    "session_id": "app_sessions",
    "content_id": "films",
}

# The required columns of each feed, its key first.
_REQUIRED_COLUMNS = {
    "film_feed": "content_id title genre release_year duration_minutes",
    "user_feed": "user_id signup_datetime age_group region current_plan is_active",
    "session_feed": "session_id user_id session_start device_type session_duration_seconds",
    "event_feed": "event_id user_id session_id event_time event_type",
}


def _union(selects: Iterable[str]) -> str:
    return " UNION ALL BY NAME ".join(f"({select})" for select in selects)


PRIMARY_KEY_VIOLATIONS = _union(
    f"""SELECT '{feed}' AS table_name, min(feed_id) AS first_feed_id,
               {columns.split()[0]} AS key_value,
               CASE WHEN key_value IS NULL THEN 'null_key'
                    WHEN count(DISTINCT feed_id) = 1 THEN 'replayed'
                    ELSE 'duplicate_key' END AS problem,
               count(*) AS row_count, count(DISTINCT feed_id) AS deliveries
        FROM {feed} GROUP BY key_value HAVING key_value IS NULL OR row_count > 1"""
    for feed, columns in _REQUIRED_COLUMNS.items()
)

REQUIRED_COLUMN_NULLS = _union(
    f"""SELECT '{feed}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               row_count - count({column}) AS null_count,
               null_count / nullif(row_count, 0) AS null_rate,
               min(feed_id) FILTER ({column} IS NULL) AS first_feed_id
        FROM {feed}"""
    for feed, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)

_OUTSIDE_INT_RANGE = "NOT BETWEEN -2147483648 AND 2147483647"

TYPE_LIMIT_VIOLATIONS = _union(
    f"""SELECT DISTINCT '{feed}' AS table_name, feed_id, '{column}' AS column_name,
               '{"too_long" if measure else "out_of_range"}' AS problem,
               {measure}({column})::DECIMAL(22, 3) AS measured
        FROM {feed} WHERE measured {broken}"""
    for feed, column, measure, broken in (
        ("film_feed", "title", "length", "> 200"),
        ("film_feed", "genre", "length", "> 50"),
        ("film_feed", "release_year", "", _OUTSIDE_INT_RANGE),
        ("film_feed", "duration_minutes", "", _OUTSIDE_INT_RANGE),
        ("user_feed", "age_group", "length", "> 20"),
        ("user_feed", "region", "length", "> 50"),
        ("user_feed", "current_plan", "length", "> 10"),
        ("session_feed", "device_type", "length", "> 10"),
        ("session_feed", "session_duration_seconds", "", _OUTSIDE_INT_RANGE),
        ("event_feed", "event_type", "length", "> 30"),
        ("event_feed", "watch_time_seconds", "", _OUTSIDE_INT_RANGE),
        ("event_feed", "percent_watched", "", "NOT BETWEEN -999.994 AND 999.994"),
        ("event_feed", "search_query", "length", "> 200"),
    )
)

FOREIGN_KEY_ORPHANS = _union(
    f"""SELECT '{child}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
               '{_PARENT_TABLES[column]}' AS parent_table, count(*) AS row_count
        FROM {child} ANTI JOIN {_PARENT_TABLES[column]} USING ({column})
        WHERE {column} IS NOT NULL GROUP BY {column}"""
    for child, columns in {
        "app_sessions": ["user_id"],
        "plan_history": ["user_id"],
        "app_events": _PARENT_TABLES,
        "session_feed": ["user_id"],
        "event_feed": _PARENT_TABLES,
    }.items()
    for column in columns
)

ID_HIGH_WATER_MARKS = _union(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
               min({key}) AS lowest_id, coalesce(max({key}), 0) AS high_water_mark
        FROM {table}""" for table, key in _PRIMARY_KEYS.items()
)

FIRST_ROWS_PREVIEW = _union(
    f"""SELECT '{table}' AS table_name,
               row_number() OVER (ORDER BY {_PRIMARY_KEYS[table]})::INT AS row_position, *
        FROM {table} QUALIFY row_position <= 10"""
    for table in ("films", "app_users", "app_sessions")
)

LOAD_INSPECTION_REPORT = _union(
    [
        *(f"""SELECT '{table}' AS table_name, '*' AS column_name, '*' AS label,
                       count(*) AS row_count, row_count / nullif(row_count, 0) AS share,
                       1 AS label_rank
                FROM {table}""" for table in _PRIMARY_KEYS),
        *(
            f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS label,
                       count(*) AS row_count, row_count / sum(row_count) OVER () AS share,
                       row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS label_rank
                FROM {table} GROUP BY {column}"""
            for table, column in (
                ("app_users", "age_group"),
                ("app_users", "region"),
                ("app_users", "current_plan"),
                ("app_sessions", "device_type"),
                ("app_events", "event_type"),
            )
        ),
    ]
)

SESSION_TIMELINE_AUDIT = """
    WITH visits AS (
        SELECT *, max(session_end) OVER (PARTITION BY user_id ORDER BY session_start, session_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy
        FROM app_sessions),
    placed AS (
        SELECT event_id, event_time, session_start, session_end,
               e.user_id <> s.user_id AS foreign_user
        FROM app_events e JOIN app_sessions s USING (session_id)),
    out_of_order (check_name, row_id, earlier, later) AS (
        SELECT 'ends_before_start', session_id, session_end, session_start FROM visits
        UNION ALL SELECT 'overlaps_earlier', session_id, session_start, busy FROM visits
        UNION ALL SELECT 'before_signup', session_id, session_start, signup_datetime
                  FROM visits JOIN app_users USING (user_id)
        UNION ALL SELECT 'event_before_session', event_id, event_time, session_start FROM placed
        UNION ALL SELECT 'event_after_session', event_id, session_end, event_time FROM placed)
    SELECT check_name, row_id, date_diff('second', earlier, later) AS gap_seconds
    FROM out_of_order WHERE earlier < later
    UNION ALL
    SELECT 'duration_mismatch', session_id,
           abs(session_duration_seconds - date_diff('second', session_start, session_end)) AS gap
    FROM visits WHERE gap <> 0
    UNION ALL
    SELECT 'event_user_mismatch', event_id, NULL FROM placed WHERE foreign_user"""

PLAN_HISTORY_AUDIT = """
    WITH checks AS (
        SELECT plan_change_id, user_id,
               from_plan <> lag(to_plan) OVER changes AS broken_chain,
               to_plan = lag(to_plan) OVER changes AS recorded_twice,
               change_time = lag(change_time) OVER changes AS same_second,
               change_time < signup_datetime AS before_signup,
               lead(to_plan) OVER changes IS NULL AND to_plan <> current_plan AS not_current_plan
        FROM plan_history LEFT JOIN app_users USING (user_id)
        WINDOW changes AS (PARTITION BY user_id ORDER BY change_time, plan_change_id))
    SELECT check_name, plan_change_id, user_id
    FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (plan_change_id, user_id))
          INTO NAME check_name VALUE failed)
    WHERE failed"""

EVENT_GRAMMAR_AUDIT = """
    WITH grammar (event_type, parents, same_title) AS (
        VALUES ('app_open', [], false),
               ('browse', ['app_open'], false),
               ('search', ['app_open'], false),
               ('content_view', ['browse', 'search'], false),
               ('add_watchlist', ['content_view'], true),
               ('play_start', ['content_view'], true),
               ('ad_start', ['play_start'], true),
               ('play_complete', ['play_start'], true),
               ('subscription_upgrade', ['play_complete'], false)),
    checked AS (
        SELECT *,
               EXISTS (FROM app_events p
                       WHERE p.session_id = e.session_id AND p.event_time <= e.event_time
                         AND list_contains(parents, p.event_type)
                         AND (NOT same_title OR p.content_id = e.content_id)) AS has_parent,
               row_number() OVER (PARTITION BY user_id, session_id, event_time, event_type,
                                               content_id, watch_time_seconds, percent_watched,
                                               search_query) AS firing
        FROM app_events e LEFT JOIN grammar USING (event_type))
    SELECT event_type, bool_or(parents IS NOT NULL) AS is_known, count(*) AS events,
           count(*) FILTER (len(parents) > 0 AND NOT has_parent) AS without_parent,
           count(*) FILTER (event_type = 'search' AND search_query IS NULL
                            OR (same_title OR event_type = 'content_view') AND content_id IS NULL)
               AS without_payload,
           count(*) FILTER (firing > 1) AS double_fired
    FROM checked GROUP BY event_type"""

FEED_LATENESS_REPORT = """
    WITH arrivals AS (
        SELECT received_at::DATE AS received_day,
               (epoch_us(received_at) - epoch_us(event_time)) / 1000000 AS delay,
               event_id IS NOT NULL AND feed_id > min(feed_id) OVER (PARTITION BY event_id) AS again
        FROM (SELECT DISTINCT * FROM event_feed))
    SELECT received_day,
           CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'ahead'
                WHEN delay <= 60 THEN 'minute' WHEN delay <= 3600 THEN 'hour'
                WHEN delay <= 86400 THEN 'day' WHEN delay <= 259200 THEN 'three_days'
                ELSE 'older' END AS lateness,
           count(*) AS deliveries,
           deliveries / sum(deliveries) OVER (PARTITION BY received_day) AS share,
           count(*) FILTER (again) AS redeliveries
    FROM arrivals GROUP BY received_day, lateness"""
