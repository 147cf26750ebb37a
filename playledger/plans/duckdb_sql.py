"""What each job returns, stated in DuckDB SQL over its inputs. The tests compare the two."""

from playledger.engagement.duckdb_sql import LOG_DAYS, PLAYS
from playledger.functions.duckdb_sql import draw, round_to_second_sql
from playledger.subscriptions.duckdb_sql import (
    FIRST_UPGRADES,
    PLAN_CHANGES,
    UPGRADE_CANDIDATES,
    UPGRADES_WITHOUT_HISTORY,
    plan_at_sql,
)

_FITS_INT = "BETWEEN -2147483648 AND 2147483647"

_VALID_FILM = f"""
    content_id IS NOT NULL AND length(title) <= 200 AND length(genre) <= 50
    AND release_year {_FITS_INT} AND duration_minutes {_FITS_INT}"""

_VALID_USER = """
    user_id IS NOT NULL AND signup_datetime IS NOT NULL
    AND length(age_group) <= 20 AND length(region) <= 50 AND length(current_plan) <= 10"""

_VALID_SESSION = f"""
    session_id IS NOT NULL AND user_id IS NOT NULL AND session_start IS NOT NULL
    AND length(device_type) <= 10 AND session_duration_seconds {_FITS_INT}"""

COMPLETE_EVENT = """(
    event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
    AND event_time IS NOT NULL AND event_type IS NOT NULL)"""

_EVENT_IN_LIMITS = f"""(
    length(event_type) <= 30 AND coalesce(length(search_query), 0) <= 200
    AND coalesce(watch_time_seconds, 0) {_FITS_INT}
    AND coalesce(abs(percent_watched), 0) < 999.995)"""

_MAX_EVENT_ID = "(SELECT coalesce(max(event_id), 0) FROM app_events)"
_MAX_CHANGE_ID = "(SELECT coalesce(max(plan_change_id), 0) FROM plan_history)"


def _latest(key: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY feed_id DESC) = 1"


def _foreign_keys_exist_sql(users: str, sessions: str, films: str) -> str:
    return f"""(
        user_id IN (SELECT user_id FROM {users})
        AND session_id IN (SELECT session_id FROM {sessions})
        AND (content_id IS NULL OR content_id IN (SELECT content_id FROM {films})))"""


# Each table's columns, with "?" after an optional one and the limit after a text column.
_STORED_COLUMNS = {
    ("content", "films"): "content_id title:200 genre:50 release_year duration_minutes",
    ("users", "app_users"): (
        "user_id signup_datetime age_group:20 region:50 current_plan:10 is_active"
    ),
    ("sessions", "app_sessions"): (
        "session_id user_id session_start session_end device_type:10 session_duration_seconds"
    ),
    ("plan_history", "plan_history"): (
        "plan_change_id user_id change_time from_plan:10 to_plan:10 change_reason?:50"
    ),
    ("events", "app_events"): (
        "event_id user_id session_id event_time event_type:30 content_id? watch_time_seconds? "
        "percent_watched? search_query?:200"
    ),
}

WAREHOUSE_CREATE_AND_LOAD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name.rstrip("?")}' AS column_name,
               {position} AS column_position, {position == 1} AS is_key,
               {"?" not in name} AS is_required, {limit or "NULL"}::INT AS max_length,
               count(*) AS row_count, row_count - count({name.rstrip("?")}) AS null_count
        FROM {source}"""
    for (table, source), columns in _STORED_COLUMNS.items()
    for position, (name, _, limit) in enumerate(
        (c.partition(":") for c in columns.split()), 1
    )
)

FILM_CATALOG_RELOAD = f"""
    SELECT content_id, title, genre, release_year::INT AS release_year,
           duration_minutes::INT AS duration_minutes
    FROM (FROM film_feed WHERE {_VALID_FILM} {_latest("content_id")})"""

USER_RELOAD = f"""
    SELECT user_id, {round_to_second_sql("signup_datetime")} AS signup_datetime, age_group, region,
           current_plan, coalesce(is_active, true) AS is_active
    FROM (FROM user_feed WHERE {_VALID_USER} {_latest("user_id")})"""

SESSION_RELOAD = f"""
    SELECT session_id, user_id, began AS session_start,
           began + to_seconds(session_duration_seconds) AS session_end, device_type,
           session_duration_seconds::INT AS session_duration_seconds
    FROM (SELECT *, {round_to_second_sql("session_start")} AS began
          FROM session_feed SEMI JOIN app_users USING (user_id)
          WHERE {_VALID_SESSION} {_latest("session_id")})"""

USER_UPSERT = f"""
    WITH export AS (FROM user_feed WHERE {_VALID_USER} {_latest("user_id")})
    SELECT *, 'unchanged' AS action FROM app_users ANTI JOIN export USING (user_id)
    UNION ALL
    SELECT *, 'inserted' FROM ({USER_RELOAD}) ANTI JOIN app_users USING (user_id)
    UNION ALL
    SELECT user_id, u.signup_datetime, e.age_group, e.region, e.current_plan,
           coalesce(e.is_active, u.is_active),
           CASE WHEN e.age_group <> u.age_group OR e.region <> u.region
                     OR e.current_plan <> u.current_plan OR e.is_active <> u.is_active
                THEN 'updated' ELSE 'unchanged' END
    FROM app_users u JOIN export e USING (user_id)"""

EVENT_LOG_APPEND = f"""
    WITH screened AS (
        SELECT *, CASE WHEN NOT {COMPLETE_EVENT} THEN 'missing_value'
                       WHEN NOT {_EVENT_IN_LIMITS} THEN 'over_limit'
                       WHEN NOT {_foreign_keys_exist_sql("app_users", "app_sessions", "films")}
                           THEN 'unknown_parent'
                       WHEN event_id IN (SELECT event_id FROM app_events) THEN 'already_stored'
                  END AS refusal
        FROM (SELECT DISTINCT * FROM event_feed)),
    outcomes AS (
        SELECT *, coalesce(refusal,
                           if(feed_id = min(feed_id) OVER (PARTITION BY event_id, refusal),
                              'appended', 'duplicate')) AS outcome
        FROM screened)
    SELECT feed_id, event_id, outcome,
           if(outcome = 'appended', {round_to_second_sql("event_time")}, NULL) AS event_time,
           if(outcome = 'appended', round(percent_watched, 2), NULL)::DECIMAL(5, 2)
               AS percent_watched
    FROM outcomes"""

WAREHOUSE_FULL_RUN = f"""
    WITH valid_content AS (FROM film_feed WHERE {_VALID_FILM}),
    valid_users AS (FROM user_feed WHERE {_VALID_USER}),
    valid_sessions AS (
        FROM session_feed SEMI JOIN valid_users USING (user_id) WHERE {_VALID_SESSION}),
    valid_events AS (
        FROM event_feed
        WHERE {COMPLETE_EVENT} AND {_EVENT_IN_LIMITS}
          AND {_foreign_keys_exist_sql("valid_users", "valid_sessions", "valid_content")})
    SELECT 'plan_history' AS table_name, count(*) AS received, 0 AS rejected, 0 AS superseded,
           count(*) AS loaded
    FROM (SELECT arg_min(event_type, feed_id) AS loaded_type FROM valid_events GROUP BY event_id)
    WHERE loaded_type = 'subscription_upgrade'""" + "".join(
    f"""
    UNION ALL
    SELECT '{table}', (SELECT count(DISTINCT feed_id) FROM {feed}),
           (SELECT count(DISTINCT feed_id) FROM {feed} ANTI JOIN valid_{table} USING (feed_id)),
           count(DISTINCT feed_id) - count(DISTINCT {key}), count(DISTINCT {key})
    FROM valid_{table}"""
    for table, feed, key in (
        ("content", "film_feed", "content_id"),
        ("users", "user_feed", "user_id"),
        ("sessions", "session_feed", "session_id"),
        ("events", "event_feed", "event_id"),
    )
)


def _merge_outcomes_sql(
    feed: str, table: str, key: str, valid: str, parented: str, same: str
) -> str:
    counts, differs = (
        ("min", "conflict") if feed == "event_feed" else ("max", "updated")
    )
    return f"""
    SELECT '{feed}' AS table_name, feed_id, f.{key} AS key_value,
           CASE WHEN refusal IS NOT NULL THEN refusal
                WHEN feed_id <> {counts}(feed_id) OVER (PARTITION BY f.{key}, refusal)
                    THEN 'superseded'
                WHEN t.{key} IS NULL THEN 'inserted'
                WHEN {same} THEN 'unchanged' ELSE '{differs}' END AS outcome
    FROM (SELECT DISTINCT *, CASE WHEN ({valid}) IS NOT TRUE THEN 'invalid'
                                  WHEN NOT ({parented}) THEN 'unknown_parent' END AS refusal
          FROM {feed}) f
    LEFT JOIN {table} t ON t.{key} = f.{key}"""


def _columns_equal_sql(*columns: str, **delivered: str) -> str:
    values = {name: f"f.{name}" for name in columns} | delivered
    return " AND ".join(
        f"(t.{name} IS NOT DISTINCT FROM ({v}))" for name, v in values.items()
    )


_SESSION_START = round_to_second_sql("f.session_start")
_SESSION_END = (
    f"{_SESSION_START} + to_seconds(try_cast(f.session_duration_seconds AS INT))"
)

_MERGE_SPECS = (
    (
        *("film_feed", "films", "content_id", _VALID_FILM, "true"),
        _columns_equal_sql("title", "genre", "release_year", "duration_minutes"),
    ),
    (
        *("user_feed", "app_users", "user_id", _VALID_USER, "true"),
        _columns_equal_sql(
            "age_group",
            "region",
            "current_plan",
            is_active="ifnull(f.is_active, t.is_active)",
        ),
    ),
    (
        *(
            "session_feed",
            "app_sessions",
            "session_id",
            _VALID_SESSION,
            "user_id IN (FROM users)",
        ),
        _columns_equal_sql(
            *("user_id", "device_type", "session_duration_seconds"),
            session_start=_SESSION_START,
            session_end=_SESSION_END,
        ),
    ),
    (
        *(
            "event_feed",
            "app_events",
            "event_id",
            f"{COMPLETE_EVENT} AND {_EVENT_IN_LIMITS}",
        ),
        _foreign_keys_exist_sql("users", "sessions", "content"),
        _columns_equal_sql(
            *("user_id", "session_id", "event_type", "content_id"),
            *("watch_time_seconds", "search_query"),
            event_time=round_to_second_sql("f.event_time"),
            percent_watched="round(f.percent_watched, 2)",
        ),
    ),
)

WAREHOUSE_NIGHTLY_RUN = f"""
    WITH content AS (
        SELECT content_id FROM films UNION SELECT content_id FROM film_feed WHERE {_VALID_FILM}),
    users AS (
        SELECT user_id FROM app_users UNION SELECT user_id FROM user_feed WHERE {_VALID_USER}),
    sessions AS (
        SELECT session_id FROM app_sessions
        UNION
        SELECT session_id FROM session_feed SEMI JOIN users USING (user_id) WHERE {_VALID_SESSION})
    {" UNION ALL ".join(_merge_outcomes_sql(*merge) for merge in _MERGE_SPECS)}"""


def _batch_outcomes_sql(
    feed: str, table: str, required: str, valid: str, parented: str = "true"
) -> str:
    key = required.split()[0]
    return f"""
        SELECT *, count(problem) OVER (PARTITION BY batch) = 0 AS inserted
        FROM (SELECT *, '{feed}' AS table_name, {key} AS key_value,
                     floor(feed_id / 20)::BIGINT AS batch,
                     CASE WHEN {" IS NULL OR ".join(required.split())} IS NULL THEN 'missing_value'
                          WHEN NOT ({valid}) THEN 'over_limit'
                          WHEN NOT ({parented}) THEN 'unknown_parent'
                          WHEN feed_id > min(feed_id) OVER (PARTITION BY {key})
                              THEN 'duplicate_key' END AS problem
              FROM (SELECT DISTINCT * FROM {feed} ANTI JOIN {table} USING ({key})))"""


_FILM_REQUIRED_COLUMNS = "content_id title genre release_year duration_minutes"
_USER_REQUIRED_COLUMNS = "user_id signup_datetime age_group region current_plan"
_SESSION_REQUIRED_COLUMNS = (
    "session_id user_id session_start device_type session_duration_seconds"
)
_KNOWN_USER = """
    user_id IN (SELECT user_id FROM app_users UNION SELECT user_id FROM users WHERE inserted)"""

ATOMIC_BATCH_INSERT = f"""
    WITH content AS ({_batch_outcomes_sql("film_feed", "films", _FILM_REQUIRED_COLUMNS, _VALID_FILM)}),
    users AS ({_batch_outcomes_sql("user_feed", "app_users", _USER_REQUIRED_COLUMNS, _VALID_USER)}),
    sessions AS (
        {_batch_outcomes_sql("session_feed", "app_sessions", _SESSION_REQUIRED_COLUMNS, _VALID_SESSION, _KNOWN_USER)})
    SELECT table_name, feed_id, key_value, batch, problem, inserted,
           if(inserted AND table_name = 'user_feed', ifnull(f.is_active, true), NULL) AS is_active,
           if(inserted, {_SESSION_END}, NULL) AS session_end
    FROM (FROM content UNION ALL BY NAME FROM users UNION ALL BY NAME FROM sessions) f"""

ACCOUNT_ERASURE = """
    WITH accounts AS (SELECT user_id FROM app_users WHERE NOT is_active),
    stored AS (
        SELECT 'app_users' AS table_name, user_id, false AS in_erased_session FROM app_users
        UNION ALL SELECT 'app_sessions', user_id, false FROM app_sessions
        UNION ALL SELECT 'plan_history', user_id, false FROM plan_history
        UNION ALL
        SELECT 'app_events', user_id,
               session_id IN (SELECT session_id FROM app_sessions WHERE user_id IN (FROM accounts))
        FROM app_events)
    SELECT table_name, user_id, erased, count(*) AS rows_before,
           count(*) FILTER (erased OR in_erased_session) AS rows_removed,
           rows_before - rows_removed AS rows_after
    FROM (SELECT *, user_id IN (FROM accounts) AS erased FROM stored)
    GROUP BY table_name, user_id, erased"""


def _subscribed_before_sql(boundary: str) -> str:
    moment = f"{boundary} - INTERVAL 1 MICROSECOND"
    return f"(u.signup_datetime <= {moment} AND {plan_at_sql('u.user_id', moment)} = 'Premium')"


BUSINESS_REVIEW = f"""
    WITH {PLAN_CHANGES}, {LOG_DAYS},
    periods AS (
        SELECT DISTINCT grain, date_trunc(grain, day)::TIMESTAMP AS opens, opens + span AS closes
        FROM log_days,
             (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH)) g(grain, span)),
    bases AS (
        SELECT grain, opens, count(*) FILTER (was) AS opening_base,
               count(*) FILTER (stays AND NOT was) AS gained,
               count(*) FILTER (was AND NOT stays) AS lost, count(*) FILTER (stays) AS closing_base
        FROM (SELECT grain, opens, {_subscribed_before_sql("p.opens")} AS was,
                     {_subscribed_before_sql("p.closes")} AS stays
              FROM periods p LEFT JOIN app_users u ON true)
        GROUP BY grain, opens),
    free_events AS (FROM app_events e WHERE {plan_at_sql("e.user_id", "e.event_time")} = 'Free'),
    reach AS (
        SELECT grain, opens, count(DISTINCT user_id) AS free_users,
               count(*) FILTER (event_type = 'ad_start') AS free_ads,
               count(DISTINCT user_id) FILTER (event_type = 'ad_start') AS free_users_reached
        FROM periods LEFT JOIN free_events ON event_time >= opens AND event_time < closes
        GROUP BY grain, opens)
    SELECT grain, opens::DATE AS period_start, opening_base, gained, lost, closing_base,
           lost / nullif(opening_base, 0) AS churn_rate, free_users, free_ads, free_users_reached,
           free_users_reached / nullif(free_users, 0) AS ad_reach
    FROM bases JOIN reach USING (grain, opens)"""

EVENT_LOG_DEDUPE = """
    SELECT event_type, count(*) AS logged,
           count(DISTINCT (user_id, session_id, event_time, content_id, watch_time_seconds,
                           percent_watched, search_query)) AS kept,
           logged - kept AS removed
    FROM app_events GROUP BY event_type"""

EVENT_LOG_REBUILD = """
    WITH combined AS (
        SELECT * EXCLUDE (event_id), event_id AS source_event_id
        FROM app_events WHERE event_type <> 'app_open'
        UNION ALL BY NAME
        SELECT user_id, session_id, session_start AS event_time, 'app_open' AS event_type
        FROM app_sessions)
    SELECT row_number() OVER (
               ORDER BY list_position(['app_open', 'browse', 'content_view', 'play_start',
                                       'play_complete', 'ad_start', 'add_watchlist',
                                       'subscription_upgrade'],
                                      if(event_type = 'search', 'browse', event_type)) NULLS LAST,
                        session_id, event_time, source_event_id) AS event_id,
           *
    FROM combined"""

DERIVE_COMPLETION_EVENTS = f"""
    SELECT e.event_id AS parent_event_id,
           {_MAX_EVENT_ID} + row_number() OVER (ORDER BY session_id, e.event_time, e.event_id)
               AS event_id,
           user_id, session_id,
           e.event_time + to_seconds(600 + {draw("complete", "e.event_id", 3600)}) AS event_time,
           'play_complete' AS event_type, content_id, watch_time_seconds, percent_watched
    FROM app_events e
    ANTI JOIN (FROM app_events WHERE event_type = 'play_complete') USING (session_id, content_id)
    WHERE e.event_type = 'play_start' AND content_id IS NOT NULL AND percent_watched >= 80"""

SUBSCRIPTION_UPGRADE_RUN = f"""
    SELECT {_MAX_EVENT_ID} + number AS event_id, user_id, session_id, anchor_time,
           upgrade_time AS event_time, {_MAX_CHANGE_ID} + number AS plan_change_id,
           TIMESTAMP '2025-04-07 03:00:00' AS change_time,
           'Free' AS from_plan, 'Premium' AS to_plan,
           'Engagement Upgrade' AS change_reason, 'Premium' AS current_plan
    FROM (SELECT *, row_number() OVER (ORDER BY user_id, anchor_time, session_id) AS number
          FROM ({UPGRADE_CANDIDATES}))"""

PLAN_HISTORY_BACKFILL = f"""
    FROM plan_history
    UNION ALL
    SELECT {_MAX_CHANGE_ID} + row_number() OVER (ORDER BY user_id, event_time, event_id),
           user_id, event_time, 'Free', 'Premium', 'Recovered From Event Log'
    FROM ({UPGRADES_WITHOUT_HISTORY})"""

CURRENT_PLAN_REPAIR = """
    WITH clues AS (
        SELECT user_id, to_plan AS plan, 'history' AS source, change_time AS evidence_time,
               plan_change_id
        FROM plan_history
        UNION ALL
        SELECT user_id, 'Premium', 'event', event_time, NULL
        FROM app_events WHERE event_type = 'subscription_upgrade')
    SELECT user_id, u.current_plan AS previous_plan, coalesce(plan, u.current_plan) AS current_plan,
           coalesce(source, 'none') AS evidence, evidence_time,
           coalesce(plan <> u.current_plan, false) AS changed
    FROM app_users u LEFT JOIN clues USING (user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY evidence_time DESC, source = 'event', plan_change_id DESC) = 1"""

DASHBOARD_REFRESH = f"""
    WITH {LOG_DAYS}, {PLAYS}, {FIRST_UPGRADES},
    facts AS (
        SELECT event_time::DATE AS day, user_id, event_type FROM app_events
        UNION ALL BY NAME SELECT session_start::DATE AS day, device_type FROM app_sessions
        UNION ALL BY NAME SELECT signup_datetime::DATE AS day, signup_datetime FROM app_users
        UNION ALL BY NAME SELECT play_time::DATE AS day, completed FROM plays
        UNION ALL BY NAME SELECT upgrade_time::DATE AS day, upgrade_time FROM first_upgrades)
    SELECT day, count(DISTINCT user_id) AS active_users, count(device_type) AS sessions,
           count(*) FILTER (device_type = 'Mobile') AS mobile_sessions,
           count(*) FILTER (device_type = 'Web') AS web_sessions,
           count(*) FILTER (device_type = 'TV') AS tv_sessions,
           count(signup_datetime) AS signups, count(completed) AS plays,
           count(*) FILTER (completed) AS completed_plays,
           completed_plays / nullif(count(completed), 0) AS completion_rate,
           count(*) FILTER (event_type = 'ad_start') AS ads, count(upgrade_time) AS first_upgrades,
           sum(count(upgrade_time)) OVER (ORDER BY day)::BIGINT AS upgraded_to_date
    FROM log_days LEFT JOIN facts USING (day) GROUP BY day"""

INCREMENTAL_KPI_REFRESH = f"""
    WITH new_events AS (
        FROM event_feed ANTI JOIN app_events USING (event_id)
        WHERE {COMPLETE_EVENT}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY feed_id) = 1)
    SELECT event_time::DATE AS day, event_type,
           count(*) AS events, count(DISTINCT user_id) AS users,
           count(DISTINCT session_id) AS sessions, count(feed_id) AS added_events
    FROM (FROM app_events UNION ALL BY NAME FROM new_events)
    GROUP BY day, event_type"""

ACCESS_PATH_LAYOUT = " UNION ALL ".join(
    f"""SELECT '{path}' AS access_path, {time}::DATE AS day, count(*) AS row_count,
               count(DISTINCT {key}) AS key_count,
               min({time}) AS first_time, max({time}) AS last_time
        FROM {table} GROUP BY day"""
    for path, table, key, time in (
        ("sessions_by_user", "app_sessions", "user_id", "session_start"),
        ("history_by_user", "plan_history", "user_id", "change_time"),
        ("events_by_user", "app_events", "user_id", "event_time"),
        ("events_by_session", "app_events", "session_id", "event_time"),
        ("events_by_type", "app_events", "event_type", "event_time"),
    )
)
