"""What each assignment and sample returns, stated in DuckDB SQL. The tests compare the two."""

from playledger.engagement.duckdb_sql import SEGMENT_PERCENT
from playledger.functions.duckdb_sql import draw
from playledger.sampling.experiments import FEATURED_GENRE_WEIGHTS

_GENRE_WEIGHTS = ", ".join(map(str, FEATURED_GENRE_WEIGHTS.items()))

WEIGHTED_USER_ASSIGNMENT = f"""
    WITH tickets AS (
        SELECT featured_genre, row_number() OVER (ORDER BY featured_genre)::INT AS roll
        FROM (SELECT featured_genre, unnest(range(weight))
              FROM (VALUES {_GENRE_WEIGHTS}) weights (featured_genre, weight)))
    SELECT user_id, roll, featured_genre
    FROM app_users JOIN tickets ON roll = 1 + {draw("genre", "user_id", 100)}"""

FEATURED_TITLE_ASSIGNMENT = f"""
    WITH tickets AS (
        SELECT content_id, row_number() OVER (ORDER BY content_id) AS roll
        FROM app_events JOIN films USING (content_id) WHERE event_type = 'play_start'),
    rolls AS (
        SELECT user_id,
               1 + ({draw("title_high", "user_id", 2**31)} * {2**32}
                    + {draw("title", "user_id", 2**32)}) % (SELECT max(roll) FROM tickets) AS roll
        FROM app_users)
    SELECT user_id, roll, content_id FROM rolls LEFT JOIN tickets USING (roll)"""

UNIFORM_SESSION_GROUPS = f"""
    SELECT session_id, user_id, (1 + {draw("group", "session_id", 20)})::INT AS group_number
    FROM app_sessions"""

SESSION_HOLDOUT_SAMPLE = f"""
    SELECT * FROM app_events WHERE {draw("holdout", "session_id", 100)} < 25"""

STRATIFIED_PLAY_SAMPLE = f"""
    SELECT *, 100 / sample_percent AS sample_weight
    FROM (SELECT event_id, e.user_id, session_id, content_id, current_plan, device_type,
                 {SEGMENT_PERCENT} AS sample_percent
          FROM app_events e JOIN app_users USING (user_id) JOIN app_sessions USING (session_id)
          WHERE event_type = 'play_start')
    WHERE {draw("stratum", "event_id", 100)} < sample_percent"""

MASK_EVENT_TIMES = f"""
    SELECT event_id, user_id, session_id, event_type,
           event_time - to_hours(24 * {draw("days", "user_id", 180)})
                      + to_seconds({draw("seconds", "session_id", 120)}) AS masked_time
    FROM app_events"""

IMPUTE_WATCH_TIME = f"""
    WITH bands (first_draw, low, width) AS (
        VALUES (0, 300, 900), (500, 900, 1800), (925, 1800, 3600))
    SELECT event_id,
           coalesce(logged, low + {draw("value", "event_id", "width")})::INT AS watch_time_seconds,
           logged IS NULL AS imputed
    FROM (SELECT event_id, watch_time_seconds AS logged, {draw("band", "event_id", 1000)} AS drawn
          FROM app_events WHERE event_type = 'play_start')
    ASOF JOIN bands ON drawn >= first_draw"""

FILL_CATALOG_GAPS = f"""
    WITH years (first_draw, low, high) AS (
        VALUES (0, 2000, 2009), (12, 2010, 2019), (38, 2020, 2023), (72, 2024, 2026)),
    minutes (first_draw, low, high) AS (VALUES (0, 85, 130), (70, 70, 85), (90, 130, 180)),
    latest AS (
        SELECT *, coalesce(title, 'Movie ' || right('000' || content_id, 3)) AS name,
               {draw("year_band", "content_id", 100)} AS year_draw,
               {draw("minutes_band", "content_id", 100)} AS minutes_draw
        FROM film_feed WHERE content_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY feed_id DESC) = 1)
    SELECT content_id, name AS title,
           coalesce(release_year, y.low + {draw("year", "content_id", "(y.high - y.low + 1)")})
               AS release_year,
           coalesce(duration_minutes,
                    m.low + {draw("minutes", "content_id", "(m.high - m.low + 1)")})
               AS duration_minutes,
           name || ' / ' || coalesce(genre, '') AS label
    FROM latest
    ASOF JOIN years y ON year_draw >= y.first_draw
    ASOF JOIN minutes m ON minutes_draw >= m.first_draw"""

EXPERIMENT_READOUT = f"""
    WITH per_user AS (
        SELECT {draw("arm", "user_id", 2)} = 0 AS control,
               unnest(['sessions', 'play_starts', 'completions', 'upgraded']) AS metric,
               unnest([count(DISTINCT session_id),
                       count(*) FILTER (event_type = 'play_start'),
                       count(*) FILTER (event_type = 'play_complete'),
                       least(1, count(*) FILTER (event_type = 'subscription_upgrade'))]) AS amount
        FROM app_users LEFT JOIN app_events USING (user_id) GROUP BY user_id)
    SELECT metric,
           count(*) FILTER (control) AS control_users,
           count(*) FILTER (NOT control) AS treatment_users,
           avg(amount) FILTER (control) AS control_mean,
           avg(amount) FILTER (NOT control) AS treatment_mean,
           sqrt(var_samp(amount) FILTER (control) / control_users
                + var_samp(amount) FILTER (NOT control) / treatment_users) AS standard_error,
           (treatment_mean - control_mean) / nullif(standard_error, 0) AS z_score
    FROM (SELECT unnest(['sessions', 'play_starts', 'completions', 'upgraded']) AS metric)
    LEFT JOIN per_user USING (metric)
    GROUP BY metric"""
