"""What each engagement report returns, stated in DuckDB SQL. The tests compare the two."""

from playledger.subscriptions.duckdb_sql import (
    FIRST_UPGRADES,
    PLAN_CHANGES,
    plan_at_sql,
)

PLAYS = """
    first_starts AS (
        SELECT session_id, content_id, user_id, event_time AS play_time
        FROM app_events
        WHERE event_type = 'play_start' AND content_id IS NOT NULL
        QUALIFY row_number()
            OVER (PARTITION BY session_id, content_id ORDER BY event_time, event_id) = 1),
    plays AS (
        SELECT session_id, content_id, first_starts.user_id, play_time,
               count(*) FILTER (event_type = 'play_start') AS starts,
               max(watch_time_seconds) FILTER (event_type <> 'ad_start') AS watch_seconds,
               max(percent_watched) FILTER (event_type <> 'ad_start') AS watch_percent,
               coalesce(watch_percent >= 80, false) AS completed,
               count(*) FILTER (event_type = 'ad_start' AND event_time >= play_time) AS ads
        FROM first_starts JOIN app_events USING (session_id, content_id)
        WHERE event_type IN ('play_start', 'play_complete', 'ad_start')
        GROUP BY session_id, content_id, first_starts.user_id, play_time)"""

_PLANNED_PLAYS = f"""{PLAYS}, {PLAN_CHANGES},
    planned_plays AS (SELECT *, {plan_at_sql("p.user_id", "p.play_time")} AS plan FROM plays p)"""

LOG_DAYS = """
    log_days AS (
        SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE,
                                      INTERVAL 1 DAY))::DATE AS day
        FROM app_events)"""

# The percentage of each audience segment. The first rule that fits applies; NULL fits anything.
SEGMENT_PERCENT = """(
    SELECT arg_min(percent, rule)
    FROM (VALUES (1, 'Premium', 'TV', 55), (2, 'Premium', NULL, 60), (3, NULL, 'TV', 65),
                 (4, NULL, 'Mobile', 75), (5, NULL, NULL, 70)) rules (rule, plan, device, percent)
    WHERE coalesce(plan = current_plan, true) AND coalesce(device = device_type, true))"""

PLAY_FACTS = f"""
    WITH {PLAYS}
    SELECT session_id, content_id, plays.user_id, play_time, starts, watch_seconds, watch_percent,
           completed, ads > 0 AS ad_exposed, device_type, genre
    FROM plays LEFT JOIN app_sessions USING (session_id) LEFT JOIN films USING (content_id)"""

ENRICHED_PLAY_STARTS = f"""
    SELECT event_id, e.user_id, session_id, content_id, event_time AS play_start_time,
           watch_time_seconds, percent_watched, current_plan, device_type, duration_minutes,
           {SEGMENT_PERCENT} AS threshold
    FROM app_events e
    JOIN app_users USING (user_id)
    JOIN app_sessions USING (session_id)
    JOIN films USING (content_id)
    WHERE event_type = 'play_start'"""

WATCH_PROGRESS_RECOMPUTE = """
    WITH exact AS (
        SELECT *,
               CASE WHEN duration_minutes > 0 THEN duration_minutes::HUGEINT * 60 END AS length,
               sign(watch_time_seconds)
                   * ((abs(watch_time_seconds::HUGEINT) * 20000 + length) // (2 * length))
                   AS hundredths,
               (percent_watched * 100)::HUGEINT * length // 10000 AS seconds
        FROM app_events JOIN films USING (content_id)
        WHERE event_type IN ('play_start', 'play_complete')),
    recomputed AS (
        SELECT *,
               if(event_type = 'play_start', watch_time_seconds, try_cast(seconds AS INT))
                   AS new_seconds,
               if(event_type = 'play_start',
                  try_cast(hundredths::DECIMAL(20, 0) * 0.01 AS DECIMAL(5, 2)), percent_watched)
                   AS new_percent
        FROM exact)
    SELECT event_id, event_type, content_id, duration_minutes,
           new_seconds AS watch_time_seconds, new_percent AS percent_watched,
           new_seconds IS DISTINCT FROM recomputed.watch_time_seconds
               OR new_percent IS DISTINCT FROM recomputed.percent_watched AS changed
    FROM recomputed"""

COMPLETION_RATE = f"""
    WITH {_PLANNED_PLAYS},
    labelled AS (
        SELECT completed,
               unnest(['all', 'plan', 'device', 'genre']) AS dimension,
               unnest(['all', plan, device_type, genre]) AS label
        FROM planned_plays
        LEFT JOIN app_sessions USING (session_id) LEFT JOIN films USING (content_id))
    SELECT dimension, coalesce(label, 'unknown') AS segment, count(*) AS plays,
           count(*) FILTER (completed) AS completed_plays,
           completed_plays / count(*) AS completion_rate
    FROM labelled GROUP BY dimension, segment"""

WATCH_DEPTH_CURVE = f"""
    WITH {PLAYS},
    labelled AS (
        SELECT watch_percent, unnest(['all', 'device', 'genre']) AS dimension,
               unnest(['all', device_type, genre]) AS label
        FROM plays LEFT JOIN app_sessions USING (session_id) LEFT JOIN films USING (content_id)
        WHERE watch_percent IS NOT NULL)
    SELECT dimension, coalesce(label, 'unknown') AS segment, count(*) AS plays, percent_mark,
           count(*) FILTER (watch_percent >= percent_mark) AS reached,
           reached / count(*) AS reach_rate
    FROM (SELECT *, unnest(range(10, 101, 10))::INT AS percent_mark FROM labelled)
    GROUP BY dimension, segment, percent_mark"""

AD_EXPOSURE_RATE = f"""
    WITH {_PLANNED_PLAYS},
    free AS (
        SELECT ads, coalesce(device_type, 'unknown') AS device
        FROM planned_plays LEFT JOIN app_sessions USING (session_id) WHERE plan = 'Free')
    SELECT if(device IS NULL, 'all', 'device') AS dimension, coalesce(device, 'all') AS segment,
           count(*) AS free_plays, count(*) FILTER (ads > 0) AS exposed_plays,
           exposed_plays / nullif(free_plays, 0) AS exposure_rate
    FROM free GROUP BY ROLLUP (device)"""

AD_LOAD_VS_COMPLETION = f"""
    WITH {_PLANNED_PLAYS}
    SELECT least(ads, 4)::INT AS ad_load, count(*) AS plays,
           count(*) FILTER (completed) AS completed_plays,
           completed_plays / count(*) AS completion_rate
    FROM planned_plays WHERE plan = 'Free' GROUP BY ad_load"""

MONETIZATION_METRICS = f"""
    WITH {_PLANNED_PLAYS}, {FIRST_UPGRADES},
    days AS (
        SELECT event_time::DATE AS day,
               count(*) FILTER (is_free_ad) AS free_ads,
               count(DISTINCT user_id) FILTER (is_free_ad) AS free_users_reached
        FROM (SELECT *, event_type = 'ad_start'
                        AND {plan_at_sql("e.user_id", "e.event_time")} = 'Free' AS is_free_ad
              FROM app_events e)
        GROUP BY day)
    SELECT day, free_ads, free_users_reached, free_plays,
           free_ads / nullif(free_plays, 0) AS ads_per_free_play,
           (SELECT count(*) FROM first_upgrades WHERE upgrade_time::DATE = day) AS first_upgrades
    FROM (SELECT *, (SELECT count(*) FROM planned_plays
                     WHERE plan = 'Free' AND play_time::DATE = day) AS free_plays
          FROM days)"""

ENGAGEMENT_KPIS = f"""
    WITH {PLAYS},
    moments AS (
        SELECT event_time AS moment, user_id, session_id FROM app_events
        UNION ALL BY NAME
        SELECT play_time AS moment, completed, watch_seconds FROM plays)
    SELECT grain, date_trunc(grain, moment)::DATE AS period_start,
           count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS active_sessions,
           count(completed) AS plays, count(*) FILTER (completed) AS completed_plays,
           coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM moments)
    GROUP BY grain, period_start"""

ROLLING_ACTIVE_USERS = f"""
    WITH {LOG_DAYS},
    active AS (SELECT DISTINCT user_id, event_time::DATE AS seen FROM app_events)
    SELECT day,
           count(DISTINCT user_id) FILTER (seen = day) AS daily_users,
           count(DISTINCT user_id) FILTER (seen > day - 7) AS weekly_users,
           count(DISTINCT user_id) AS monthly_users,
           daily_users / nullif(monthly_users, 0) AS stickiness
    FROM log_days LEFT JOIN active ON seen BETWEEN day - 27 AND day
    GROUP BY day"""

_ACTIVE_WEEKS = """
    active_weeks AS (
        SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week FROM app_events)"""

WEEKLY_USER_LIFECYCLE = f"""
    WITH {LOG_DAYS}, {_ACTIVE_WEEKS},
    states AS (
        SELECT week_start, bool_or(week = week_start) AS now,
               bool_or(week = week_start - 7) AS last_week, bool_or(week < week_start) AS ever
        FROM (SELECT DISTINCT date_trunc('week', day)::DATE AS week_start FROM log_days)
        JOIN active_weeks ON week <= week_start
        GROUP BY week_start, user_id)
    SELECT week_start, count(*) FILTER (now) AS active_users,
           count(*) FILTER (now AND NOT ever) AS new_users,
           count(*) FILTER (now AND last_week) AS retained_users,
           count(*) FILTER (now AND ever AND NOT last_week) AS returning_users,
           count(*) FILTER (last_week AND NOT now) AS lapsed_users
    FROM states GROUP BY week_start"""

COHORT_RETENTION = f"""
    WITH {_ACTIVE_WEEKS},
    member_weeks AS (
        SELECT user_id, date_trunc('week', signup_datetime)::DATE AS cohort_week,
               unnest(generate_series(date_trunc('week', signup_datetime),
                                      (SELECT max(week) FROM active_weeks),
                                      INTERVAL 7 DAY))::DATE AS week
        FROM app_users)
    SELECT cohort_week, ((m.week - cohort_week) // 7)::INT AS weeks_since, count(*) AS cohort_size,
           count(a.user_id) AS active_users, active_users / cohort_size AS retention_rate
    FROM member_weeks m LEFT JOIN active_weeks a ON a.user_id = m.user_id AND a.week = m.week
    GROUP BY cohort_week, m.week"""

VIEWING_AROUND_UPGRADE = f"""
    WITH {PLAYS}, {FIRST_UPGRADES}, {LOG_DAYS},
    user_weeks AS (
        SELECT user_id, signup_datetime, unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS week,
               upgrade_time::DATE + unnest([-28, -21, -14, -7, 1, 8, 15, 22]) AS first_day
        FROM first_upgrades JOIN app_users USING (user_id)),
    viewing AS (
        SELECT week, count(play_time) AS played, coalesce(sum(watch_seconds), 0) AS seconds,
               avg(count(play_time)) OVER (PARTITION BY w.user_id) AS usual
        FROM user_weeks w
        LEFT JOIN plays p
          ON p.user_id = w.user_id AND play_time::DATE BETWEEN first_day AND first_day + 6
        WHERE first_day >= signup_datetime::DATE
          AND first_day IN (FROM log_days) AND first_day + 6 IN (FROM log_days)
        GROUP BY w.user_id, week)
    SELECT week, count(*) AS users, count(*) FILTER (played > 0) AS viewers,
           avg(played / nullif(usual, 0)) AS relative_viewing,
           median(played)::DOUBLE AS median_plays, avg(played) AS plays_per_user,
           avg(seconds) AS watch_seconds_per_user,
           max(played) / nullif(sum(played), 0) AS largest_user_share
    FROM viewing GROUP BY week"""

USER_ENGAGEMENT_PROFILE = f"""
    WITH {PLAYS}
    SELECT user_id,
           (SELECT count(*) FROM app_sessions s WHERE s.user_id = u.user_id) AS sessions,
           (SELECT device_type FROM app_sessions s WHERE s.user_id = u.user_id
            GROUP BY device_type ORDER BY count(*) DESC, device_type LIMIT 1) AS main_device,
           (SELECT count(DISTINCT event_time::DATE) FROM app_events e WHERE e.user_id = u.user_id)
               AS active_days,
           (SELECT max(event_time) FROM app_events e WHERE e.user_id = u.user_id)
               AS last_event_time,
           (SELECT count(*) FROM plays p WHERE p.user_id = u.user_id) AS plays,
           (SELECT count(*) FROM plays p WHERE p.user_id = u.user_id AND completed)
               AS completed_plays,
           coalesce((SELECT sum(p.watch_seconds)::BIGINT FROM plays p
                     WHERE p.user_id = u.user_id), 0)
               AS watch_seconds,
           (SELECT genre FROM plays p JOIN films USING (content_id) WHERE p.user_id = u.user_id
            GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1) AS top_genre
    FROM app_users u"""

DEVICE_BREAKDOWN = """
    SELECT device_type, count(*) AS sessions, count(DISTINCT user_id) AS users,
           sum(sessions) OVER ()::BIGINT AS total_sessions,
           sessions / total_sessions AS session_share
    FROM app_sessions GROUP BY device_type"""

DEVICE_ENGAGEMENT = f"""
    WITH {PLAYS},
    facts AS (
        SELECT session_id, session_duration_seconds AS seconds FROM app_sessions
        UNION ALL BY NAME SELECT session_id, event_id FROM app_events
        UNION ALL BY NAME SELECT session_id, completed, watch_seconds FROM plays)
    SELECT device_type, count(seconds) AS sessions, avg(seconds) AS mean_session_seconds,
           count(event_id) AS events, events / sessions AS events_per_session,
           count(completed) AS plays, count(*) FILTER (completed) AS completed_plays,
           coalesce(sum(watch_seconds), 0)::BIGINT AS watch_seconds,
           completed_plays / nullif(count(completed), 0) AS completion_rate
    FROM facts JOIN app_sessions USING (session_id) GROUP BY device_type"""

SESSION_LENGTH_BANDS = """
    SELECT device_type,
           CASE WHEN session_duration_seconds <= 0 THEN 'empty'
                WHEN session_duration_seconds <= 299 THEN 'short'
                WHEN session_duration_seconds <= 1799 THEN 'medium'
                WHEN session_duration_seconds <= 6899 THEN 'long' ELSE 'overlong' END AS band,
           count(*) AS sessions, sum(session_duration_seconds)::BIGINT AS total_seconds,
           sessions / sum(sessions) OVER (PARTITION BY device_type) AS device_share
    FROM app_sessions GROUP BY device_type, band"""

USAGE_HOUR_GRID = """
    WITH weekdays AS (
        SELECT device_type AS device, unnest(range(1, 8))::INT AS weekday
        FROM (SELECT DISTINCT device_type FROM app_sessions)),
    grid AS (SELECT *, unnest(range(24))::INT AS start_hour FROM weekdays)
    SELECT device AS device_type, weekday, start_hour, count(session_id) AS sessions,
           count(DISTINCT user_id) AS users,
           sessions / sum(sessions) OVER (PARTITION BY device) AS device_share
    FROM grid LEFT JOIN app_sessions s
      ON s.device_type = device AND isodow(session_start) = weekday
     AND hour(session_start) = start_hour
    GROUP BY device, weekday, start_hour"""

DEVICE_SWITCHING = """
    WITH steps AS (
        SELECT user_id, device_type AS from_device, lead(device_type) OVER visits AS to_device,
               date_diff('second', session_start, lead(session_start) OVER visits) AS gap
        FROM app_sessions
        WINDOW visits AS (PARTITION BY user_id ORDER BY session_start, session_id))
    SELECT from_device, to_device, count(*) AS moves, count(DISTINCT user_id) AS users,
           moves / sum(moves) OVER (PARTITION BY from_device) AS share, avg(gap) AS mean_gap_seconds
    FROM steps WHERE to_device IS NOT NULL GROUP BY from_device, to_device"""

PEAK_CONCURRENT_SESSIONS = """
    WITH by_day AS (
        SELECT *, unnest(range(session_start::DATE, session_end, INTERVAL 1 DAY)) AS midnight
        FROM app_sessions WHERE session_end > session_start),
    spans AS (
        SELECT device_type, midnight::DATE AS day, greatest(session_start, midnight) AS opens,
               least(session_end, midnight + INTERVAL 1 DAY) AS closes
        FROM by_day),
    levels AS (
        SELECT *, (SELECT count(*) FROM spans other
                   WHERE other.device_type = spans.device_type AND other.day = spans.day
                     AND other.opens <= spans.opens AND other.closes > spans.opens) AS level
        FROM spans)
    SELECT device_type, day, max(level) AS peak_sessions,
           first(opens ORDER BY level DESC, opens) AS peak_time,
           sum(date_diff('second', opens, closes))::BIGINT AS open_seconds
    FROM levels GROUP BY device_type, day"""

GENRE_RUNNING_SHARE = """
    SELECT genre, count(event_id) AS weight,
           sum(weight) OVER (ORDER BY genre)::BIGINT AS running_weight,
           sum(weight) OVER ()::BIGINT AS total_weight,
           running_weight / nullif(total_weight, 0) AS running_share
    FROM films LEFT JOIN (FROM app_events WHERE event_type = 'play_start') USING (content_id)
    GROUP BY genre"""

WEEKLY_TOP_TITLES = """
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY week_start, genre
                                     ORDER BY viewers DESC, play_starts DESC, content_id)::INT
                  AS title_rank
        FROM (SELECT date_trunc('week', event_time)::DATE AS week_start, genre, content_id, title,
                     count(DISTINCT user_id) AS viewers, count(*) AS play_starts
              FROM app_events JOIN films USING (content_id)
              WHERE event_type = 'play_start' GROUP BY ALL))
    SELECT week_start, genre, title_rank, content_id, title, viewers, play_starts,
           (SELECT title_rank FROM ranked earlier
            WHERE earlier.content_id = ranked.content_id
              AND earlier.week_start = ranked.week_start - 7) AS previous_rank
    FROM ranked WHERE title_rank <= 5"""

_TITLE_PAIRS = """
    audiences AS (
        SELECT content_id, user_id, count(*) OVER (PARTITION BY content_id) AS viewers
        FROM (SELECT DISTINCT content_id, user_id FROM app_events
              WHERE event_type = 'play_start' AND content_id IS NOT NULL)),
    title_pairs AS (
        SELECT a.content_id, b.content_id AS other_content_id, count(*) AS shared_viewers,
               a.viewers + b.viewers - shared_viewers AS either
        FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.content_id <> b.content_id
        GROUP BY a.content_id, b.content_id, a.viewers, b.viewers)"""

CO_WATCHED_TITLES = f"""
    WITH {_TITLE_PAIRS}
    SELECT content_id,
           row_number() OVER (
               PARTITION BY content_id
               ORDER BY shared_viewers / either DESC, shared_viewers DESC, other_content_id)::INT
               AS neighbor_rank,
           other_content_id, shared_viewers, shared_viewers / either AS similarity
    FROM title_pairs WHERE shared_viewers >= 2
    QUALIFY neighbor_rank <= 10"""

RELATED_TITLE_GROUPS = f"""
    WITH RECURSIVE {_TITLE_PAIRS},
    titles AS (SELECT DISTINCT content_id, viewers FROM audiences),
    linked AS (FROM title_pairs WHERE shared_viewers >= 4 AND shared_viewers * 10 >= either),
    reach (content_id, reached) AS (
        SELECT content_id, content_id FROM titles
        UNION
        SELECT reach.content_id, other_content_id
        FROM reach JOIN linked ON linked.content_id = reached)
    SELECT content_id, viewers,
           (SELECT count(*) FROM linked WHERE linked.content_id = titles.content_id) AS links,
           group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM titles
    JOIN (SELECT content_id, min(reached) AS group_id FROM reach GROUP BY content_id)
         USING (content_id)"""

PARAMETERIZED_EVENT_REPORT = """
    SELECT region, event_type, count(*) AS events, count(DISTINCT user_id) AS users,
           count(DISTINCT content_id) AS titles,
           min(event_time) AS first_time, max(event_time) AS last_time
    FROM app_events JOIN app_users USING (user_id)
    WHERE event_type IN ('content_view', 'play_start', 'add_watchlist')
      AND event_time > TIMESTAMP '2025-02-01' AND event_time <= TIMESTAMP '2025-04-01'
      AND current_plan = 'Free' AND is_active
    GROUP BY region, event_type"""
