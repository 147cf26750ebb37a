"""What each journey report returns, stated in DuckDB SQL. The tests compare the two."""

from playledger.functions.duckdb_sql import SEARCH_TERM


def _build_step_sql(number: int, types: str, keys: str) -> str:
    """The earliest event of a step at or after the step before."""
    after = (
        f"JOIN step_{number - 1} USING ({keys}) WHERE event_time >= t{number - 1} AND"
    )
    return f"""
    step_{number} AS (
        SELECT {keys}, min(event_time) AS t{number}
        FROM app_events {after if number > 1 else "WHERE"} event_type IN ({types})
        GROUP BY {keys})"""


def _build_funnel_sql(keys: str, *steps: str) -> str:
    tables = [
        _build_step_sql(number, types, keys) for number, types in enumerate(steps, 1)
    ]
    joins = " ".join(
        f"LEFT JOIN step_{n} USING ({keys})" for n in range(2, len(steps) + 1)
    )
    return f"{','.join(tables)}, funnel AS (FROM step_1 {joins})"


SESSION_FUNNEL = _build_funnel_sql(
    "session_id",
    "'app_open'",
    "'browse', 'search'",
    "'content_view'",
    "'play_start'",
    "'play_complete'",
)

FUNNEL_DROPOFF = f"""
    WITH {SESSION_FUNNEL},
    counts AS (
        SELECT unnest([1, 2, 3, 4, 5]) AS step,
               unnest(['open', 'discover', 'view', 'start', 'complete']) AS step_name,
               unnest([count(t1), count(t2), count(t3), count(t4), count(t5)]) AS sessions
        FROM funnel)
    SELECT *, lag(sessions) OVER steps - sessions AS dropped,
           dropped / nullif(lag(sessions) OVER steps, 0) AS dropoff_rate,
           sessions / nullif(first(sessions) OVER steps, 0) AS rate_from_top
    FROM counts WINDOW steps AS (ORDER BY step)"""

FUNNEL_BY_SEGMENT = f"""
    WITH {SESSION_FUNNEL},
    labelled AS (
        SELECT device_type AS device, coalesce(region, 'unknown') AS area, t1, t2, t3, t4, t5
        FROM app_sessions LEFT JOIN app_users USING (user_id) LEFT JOIN funnel USING (session_id))
    SELECT ['device_region', 'device', 'region', 'total'][grouping(device, area) + 1] AS level,
           coalesce(device, '*') AS device_type, coalesce(area, '*') AS region,
           count(*) AS sessions, count(t1) AS opened, count(t2) AS discovered, count(t3) AS viewed,
           count(t4) AS started, count(t5) AS completed,
           completed / nullif(opened, 0) AS rate_from_top
    FROM labelled GROUP BY CUBE (device, area) HAVING sessions > 0"""

FUNNEL_BY_DISCOVERY = f"""
    WITH {SESSION_FUNNEL}
    SELECT first_action, count(*) AS sessions, count(t1) AS opened, count(t2) AS discovered,
           count(t3) AS viewed, count(t4) AS started, count(t5) AS completed,
           viewed / nullif(discovered, 0) AS view_rate,
           completed / nullif(discovered, 0) AS finish_rate
    FROM (SELECT session_id, first(event_type ORDER BY event_time, event_id) AS first_action
          FROM app_events WHERE event_type IN ('browse', 'search') GROUP BY session_id)
    LEFT JOIN funnel USING (session_id)
    GROUP BY first_action"""

FUNNEL_STEP_DELAYS = f"""
    WITH {SESSION_FUNNEL},
    delays AS (
        SELECT unnest([2, 3, 4, 5]) AS step,
               date_diff('second', unnest([t1, t2, t3, t4]), unnest([t2, t3, t4, t5])) AS delay
        FROM funnel)
    SELECT step, count(delay) AS sessions, avg(delay) AS mean_seconds,
           list_sort(list(delay))[(sessions * 50 + 99) // 100] AS median_seconds,
           list_sort(list(delay))[(sessions * 90 + 99) // 100] AS p90_seconds,
           max(delay) AS max_seconds
    FROM (SELECT unnest([2, 3, 4, 5]) AS step) LEFT JOIN delays USING (step) GROUP BY step"""

TITLE_FUNNEL = f"""
    WITH {_build_funnel_sql("session_id, content_id", "'content_view'", "'play_start'", "'play_complete'")}
    SELECT content_id, title, genre, count(t1) AS viewed, count(t2) AS started,
           count(t3) AS completed, started / nullif(viewed, 0) AS start_rate,
           completed / nullif(started, 0) AS finish_rate
    FROM films LEFT JOIN funnel USING (content_id) GROUP BY content_id, title, genre"""

USER_UPGRADE_FUNNEL = """
    WITH views AS (
        SELECT user_id, event_time AS t1 FROM app_events WHERE event_type = 'content_view'),
    starts AS (SELECT user_id, event_time AS t2 FROM app_events WHERE event_type = 'play_start'),
    ends AS (SELECT user_id, event_time AS t3 FROM app_events WHERE event_type = 'play_complete'),
    upgrades AS (
        SELECT user_id, event_time AS t4 FROM app_events WHERE event_type = 'subscription_upgrade'),
    chains AS (
        SELECT views.user_id, t1, unnest([1, 2, 3, 4]) AS length, unnest([t1, t2, t3, t4]) AS ended
        FROM views
        ASOF LEFT JOIN starts ON starts.user_id = views.user_id AND t1 <= t2
        ASOF LEFT JOIN ends ON ends.user_id = views.user_id AND t2 <= t3
        ASOF LEFT JOIN upgrades ON upgrades.user_id = views.user_id AND t3 <= t4)
    SELECT user_id, coalesce(max(length), 0) AS steps_reached,
           first(ended ORDER BY length DESC, ended) AS reached_time
    FROM (SELECT DISTINCT user_id FROM app_events)
    LEFT JOIN (FROM chains WHERE ended <= t1 + INTERVAL 7 DAY) USING (user_id)
    GROUP BY user_id"""

FIRST_ENGAGEMENT = """
    SELECT session_id, user_id, event_time AS first_action_time, event_type AS first_action_type,
           count(*) OVER (PARTITION BY session_id, user_id) AS actions
    FROM app_events WHERE event_type IN ('browse', 'search')
    QUALIFY row_number()
        OVER (PARTITION BY session_id, user_id ORDER BY event_time, event_id) = 1"""

EVENT_TRANSITIONS = """
    WITH steps AS (
        SELECT event_type AS from_type, coalesce(lead(event_type) OVER visit, '(end)') AS to_type,
               date_diff('second', event_time, lead(event_time) OVER visit) AS gap
        FROM app_events WINDOW visit AS (PARTITION BY session_id ORDER BY event_time, event_id))
    SELECT from_type, to_type, count(*) AS transitions,
           transitions / sum(transitions) OVER (PARTITION BY from_type) AS share,
           avg(gap) AS mean_gap_seconds
    FROM steps GROUP BY from_type, to_type"""

TOP_SESSION_PATHS = """
    WITH steps AS (
        FROM app_events
        QUALIFY event_type IS DISTINCT FROM
                lag(event_type) OVER (PARTITION BY session_id ORDER BY event_time, event_id)),
    paths AS (
        SELECT string_agg(event_type, '>' ORDER BY event_time, event_id) AS path
        FROM steps GROUP BY session_id)
    SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS path_rank, path,
           count(*) AS sessions, sessions / sum(sessions) OVER () AS share
    FROM paths GROUP BY path QUALIFY path_rank <= 50"""

SEARCH_CONVERSION = f"""
    WITH searches AS (
        SELECT {SEARCH_TERM} AS term, user_id,
               EXISTS (FROM app_events e
                       WHERE e.session_id = s.session_id AND e.event_type = 'content_view'
                         AND date_diff('second', s.event_time, e.event_time) BETWEEN 0 AND 119)
                   AS viewed,
               EXISTS (FROM app_events e
                       WHERE e.session_id = s.session_id AND e.event_type = 'play_start'
                         AND date_diff('second', s.event_time, e.event_time) BETWEEN 0 AND 299)
                   AS played
        FROM app_events s WHERE event_type = 'search')
    SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users,
           count(*) FILTER (viewed) AS viewed_searches, count(*) FILTER (played) AS played_searches,
           viewed_searches / count(*) AS view_rate, played_searches / count(*) AS play_rate
    FROM searches GROUP BY term"""

_USER_TITLES = """
    user_titles AS (
        SELECT *, EXISTS (FROM app_events e
                          WHERE e.user_id = p.user_id AND e.content_id = p.content_id
                            AND e.event_type = 'play_start'
                            AND e.event_time >= first_added) AS played
        FROM (SELECT user_id, content_id, bool_or(event_type = 'content_view') AS viewed,
                     count(*) FILTER (event_type = 'add_watchlist') AS adds,
                     min(event_time) FILTER (event_type = 'add_watchlist') AS first_added
              FROM app_events
              WHERE content_id IS NOT NULL AND event_type IN ('content_view', 'add_watchlist')
              GROUP BY user_id, content_id) p)"""

WATCHLIST_INTENT = f"""
    WITH {_USER_TITLES}
    SELECT if(label IS NULL, 'all', 'genre') AS dimension, coalesce(label, 'all') AS segment,
           count(*) FILTER (viewed) AS viewed_pairs,
           count(*) FILTER (viewed AND adds > 0) AS viewed_added_pairs,
           viewed_added_pairs / nullif(viewed_pairs, 0) AS add_rate,
           count(*) FILTER (adds > 0) AS added_pairs, count(*) FILTER (played) AS played_pairs,
           played_pairs / nullif(added_pairs, 0) AS play_rate
    FROM (SELECT *, coalesce(genre, 'unknown') AS label
          FROM user_titles LEFT JOIN films USING (content_id))
    GROUP BY ROLLUP (label)"""

WATCHLIST_BACKLOG = f"""
    WITH {_USER_TITLES}
    SELECT user_id, content_id, title, first_added, adds,
           date_diff('day', first_added, (SELECT max(event_time) FROM app_events))::INT
               AS days_waiting,
           row_number() OVER (PARTITION BY user_id ORDER BY first_added, content_id)::INT
               AS list_position
    FROM user_titles LEFT JOIN films USING (content_id) WHERE adds > 0 AND NOT played"""

VISIT_RECONSTRUCTION = """
    WITH spaced AS (
        SELECT *, date_diff('second', lag(event_time) OVER by_time, event_time) AS pause
        FROM app_events WINDOW by_time AS (PARTITION BY user_id ORDER BY event_time, event_id)),
    numbered AS (
        SELECT *, count(*) FILTER (coalesce(pause > 1800, true)) OVER by_time AS visit_number
        FROM spaced WINDOW by_time AS (PARTITION BY user_id ORDER BY event_time, event_id))
    SELECT user_id, visit_number, min(event_time) AS visit_start, max(event_time) AS visit_end,
           first(event_type ORDER BY event_time, event_id) AS entry_type,
           last(event_type ORDER BY event_time, event_id) AS exit_type,
           count(*) AS events, count(DISTINCT session_id) AS logged_sessions,
           first(pause ORDER BY event_time, event_id) AS seconds_away
    FROM numbered GROUP BY user_id, visit_number"""
