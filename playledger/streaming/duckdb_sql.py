"""DuckDB batch SQL for each stream's expected final output, used as a reference in tests."""

from playledger.journeys.duckdb_sql import SESSION_FUNNEL
from playledger.plans.duckdb_sql import COMPLETE_EVENT

STREAM_EVENT_INGEST = f"""
    SELECT event_id, * EXCLUDE (event_id)
    FROM event_feed
    WHERE {COMPLETE_EVENT} AND received_at <= event_time + INTERVAL 72 HOUR
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY feed_id) = 1"""

# ID assignment depends on batch boundaries. These IDs assume a single batch.
STREAM_PLAN_HISTORY = """
    SELECT (SELECT coalesce(max(plan_change_id), 0) FROM plan_history)
               + row_number() OVER (ORDER BY user_id, change_time) AS plan_change_id,
           user_id, change_time, 'Free' AS from_plan, 'Premium' AS to_plan,
           'Recovered From Event Log' AS change_reason
    FROM (SELECT user_id, event_time AS change_time
          FROM app_events WHERE event_type = 'subscription_upgrade'
          EXCEPT
          SELECT user_id, change_time FROM plan_history)"""

STREAM_CURRENT_PLAN = """
    SELECT user_id, coalesce(to_plan, current_plan) AS current_plan,
           plan_change_id AS last_change_id, change_time AS last_change_time
    FROM app_users LEFT JOIN plan_history USING (user_id)
    QUALIFY row_number()
        OVER (PARTITION BY user_id ORDER BY change_time DESC, plan_change_id DESC) = 1"""

STREAM_HOURLY_ENGAGEMENT = """
    SELECT date_trunc('hour', event_time) AS hour_start,
           coalesce(s.device_type, 'unknown') AS device_type,
           count(*) AS events, count(DISTINCT e.user_id) AS users,
           count(*) FILTER (event_type = 'play_start') AS play_starts,
           count(*) FILTER (event_type = 'play_complete') AS completions,
           count(*) FILTER (event_type = 'ad_start') AS ads,
           count(*) FILTER (event_type = 'subscription_upgrade') AS upgrades
    FROM app_events e LEFT JOIN app_sessions s USING (session_id) GROUP BY ALL"""

STREAM_SESSION_FUNNEL = f"""
    WITH {SESSION_FUNNEL}
    SELECT session_id, list_count([t1, t2, t3, t4, t5])::INT AS steps_reached,
           coalesce(t5, t4, t3, t2, t1) AS reached_time,
           count(*) AS events, max(event_time) AS last_event_time
    FROM app_events LEFT JOIN funnel USING (session_id) GROUP BY ALL"""

STREAM_AD_EXPOSURE = """
    SELECT s.event_id, s.user_id, s.session_id, s.content_id, s.event_time AS play_time,
           count(ad.event_id) AS ads, min(ad.event_time) AS first_ad_time
    FROM app_events s
    LEFT JOIN app_events ad
      ON ad.event_type = 'ad_start'
     AND ad.session_id = s.session_id AND ad.content_id = s.content_id
     AND date_diff('second', s.event_time, ad.event_time) BETWEEN 0 AND 419
    WHERE s.event_type = 'play_start' AND s.content_id IS NOT NULL
    GROUP BY ALL"""

STREAM_TRENDING_TITLES = """
    WITH windowed AS (
        SELECT content_id,
               time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
                   AS window_start
        FROM app_events WHERE event_type = 'play_start' AND content_id IS NOT NULL)
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, content_id)::INT
               AS title_rank,
           content_id, title, count(*) AS play_starts
    FROM windowed LEFT JOIN films USING (content_id)
    GROUP BY window_start, content_id, title
    QUALIFY title_rank <= 10"""
