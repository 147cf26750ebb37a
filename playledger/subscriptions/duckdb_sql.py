"""What each subscription report returns, stated in DuckDB SQL. The tests compare the two."""

from playledger.functions.duckdb_sql import draw

_RECORDED_CHANGES = """
    changes AS (
        SELECT user_id, change_time, plan_change_id, from_plan, to_plan FROM plan_history)"""

_ALL_CHANGES = """
    changes AS (
        SELECT user_id, change_time, plan_change_id, from_plan, to_plan FROM plan_history
        UNION ALL
        SELECT user_id, min(event_time), 0, 'Free', 'Premium'
        FROM app_events
        WHERE event_type = 'subscription_upgrade'
          AND user_id NOT IN (SELECT user_id FROM plan_history)
        GROUP BY user_id)"""

_INITIAL_PLANS = """
    openings AS (
        SELECT user_id, coalesce(from_plan, current_plan) AS opening_plan
        FROM app_users
        FULL JOIN (
            SELECT user_id, first(from_plan ORDER BY change_time, plan_change_id) AS from_plan
            FROM changes GROUP BY user_id) USING (user_id))"""

# The common table expressions that `plan_at` needs, with logged upgrades standing in for history.
PLAN_CHANGES = f"{_ALL_CHANGES}, {_INITIAL_PLANS}"

FIRST_UPGRADES = """
    first_upgrades AS (
        SELECT user_id, min(event_time) AS upgrade_time
        FROM app_events WHERE event_type = 'subscription_upgrade' GROUP BY user_id)"""


def _last_change_sql(column: str, user: str, time: str) -> str:
    return f"""(SELECT last(c.{column} ORDER BY c.change_time, c.plan_change_id)
                FROM changes c WHERE c.user_id = {user} AND c.change_time <= {time})"""


def plan_at_sql(user: str, time: str) -> str:
    """The plan of a user at a time."""
    opening = f"(SELECT opening_plan FROM openings o WHERE o.user_id = {user})"
    return f"coalesce({_last_change_sql('to_plan', user, time)}, {opening})"


_PLAN_STARTS = f"""
    moments AS (
        SELECT user_id, signup_datetime AS moment FROM app_users
        UNION
        SELECT user_id, change_time FROM changes JOIN app_users USING (user_id)
        WHERE change_time > signup_datetime),
    plan_starts AS (
        SELECT *, lag(plan) OVER (PARTITION BY user_id ORDER BY moment) AS previous
        FROM (SELECT *, {plan_at_sql("m.user_id", "m.moment")} AS plan FROM moments m)
        QUALIFY plan IS DISTINCT FROM previous)"""

PLAN_INTERVALS = f"""
    WITH {_RECORDED_CHANGES}, {_INITIAL_PLANS}, {_PLAN_STARTS}
    SELECT user_id, plan, moment AS valid_from,
           lead(moment) OVER (PARTITION BY user_id ORDER BY moment) AS valid_to
    FROM plan_starts"""

PLAN_AT_EVENT = f"""
    WITH {_RECORDED_CHANGES}, {_INITIAL_PLANS}
    SELECT event_id, user_id, event_time,
           {plan_at_sql("e.user_id", "e.event_time")} AS plan,
           {_last_change_sql("plan_change_id", "e.user_id", "e.event_time")} AS plan_change_id
    FROM app_events e"""

UPGRADE_CANDIDATES = f"""
    SELECT user_id, session_id, event_time AS anchor_time,
           event_time + to_seconds(300 + {draw("delay", "min(event_id)", 600)}) AS upgrade_time
    FROM app_events JOIN app_users USING (user_id)
    WHERE event_type = 'play_complete' AND current_plan = 'Free'
      AND {draw("upgrade", "event_id", 100)} < 5
    GROUP BY user_id, session_id, event_time"""

UPGRADES_WITHOUT_HISTORY = """
    SELECT event_id, user_id, session_id, event_time
    FROM app_events ANTI JOIN plan_history USING (user_id)
    WHERE event_type = 'subscription_upgrade'"""

UPGRADE_CONVERSION = f"""
    WITH {PLAN_CHANGES},
    active AS (
        SELECT user_id,
               bool_or(event_type = 'subscription_upgrade') AS upgraded,
               bool_or(event_type = 'play_complete'
                       AND {plan_at_sql("e.user_id", "e.event_time")} = 'Free') AS completer
        FROM app_events e GROUP BY user_id)
    SELECT CASE WHEN grouping(age_group) = 0 THEN 'age_group'
                WHEN grouping(region) = 0 THEN 'region' ELSE 'all' END AS dimension,
           coalesce(age_group, region, 'all') AS segment,
           count(*) AS eligible_users,
           count(*) FILTER (upgraded) AS upgraded_users,
           upgraded_users / nullif(eligible_users, 0) AS conversion_rate,
           count(*) FILTER (completer) AS completers,
           count(*) FILTER (completer AND upgraded) AS upgraded_completers,
           upgraded_completers / nullif(completers, 0) AS completer_rate
    FROM app_users JOIN active USING (user_id) JOIN openings USING (user_id)
    WHERE opening_plan = 'Free'
    GROUP BY GROUPING SETS ((), (age_group), (region))"""

SUBSCRIPTION_GROWTH = f"""
    WITH {PLAN_CHANGES}, {_PLAN_STARTS},
    moves AS (SELECT * FROM plan_starts WHERE previous IS NULL OR 'Premium' IN (plan, previous)),
    days AS (
        SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY))::DATE
               AS day
        FROM moves)
    SELECT day,
           count(*) FILTER (plan = 'Premium') AS entries,
           count(*) FILTER (previous = 'Premium') AS exits,
           entries - exits AS net_change,
           sum(net_change) OVER (ORDER BY day)::BIGINT AS premium_base
    FROM days LEFT JOIN moves ON moment::DATE = day
    GROUP BY day"""

UPGRADE_ATTRIBUTION = f"""
    WITH {FIRST_UPGRADES},
    lead_up AS (
        SELECT user_id, upgrade_time,
               last({{'film': content_id, 'time': event_time}} ORDER BY event_time, event_id)
                   FILTER (event_type = 'play_complete' AND content_id IS NOT NULL) AS finished,
               count(*) FILTER (event_type = 'play_complete') AS completions_before,
               count(*) FILTER (event_type = 'ad_start') AS ads_before
        FROM first_upgrades JOIN app_events USING (user_id)
        WHERE event_time <= upgrade_time
        GROUP BY user_id, upgrade_time)
    SELECT user_id, upgrade_time, finished.film AS content_id, genre,
           date_diff('second', finished.time, upgrade_time) AS seconds_since_completion,
           completions_before, ads_before
    FROM lead_up LEFT JOIN films ON films.content_id = finished.film"""

TIME_TO_UPGRADE_CURVE = f"""
    WITH {PLAN_CHANGES}, {FIRST_UPGRADES},
    span AS (
        SELECT min(event_time)::DATE AS first_day, max(event_time)::DATE AS last_day
        FROM app_events),
    followed AS (
        SELECT greatest(0, coalesce(upgrade_time::DATE, (SELECT last_day FROM span))
                           - signup_datetime::DATE)::INT AS days_since_signup,
               upgrade_time
        FROM app_users JOIN openings USING (user_id) LEFT JOIN first_upgrades USING (user_id)
        WHERE opening_plan = 'Free'
          AND signup_datetime::DATE
              BETWEEN (SELECT first_day FROM span) AND (SELECT last_day FROM span)),
    counted AS (
        SELECT days_since_signup,
               sum(count(*)) OVER (ORDER BY days_since_signup DESC)::BIGINT AS at_risk,
               count(upgrade_time) AS upgraded,
               count(*) - upgraded AS censored
        FROM followed GROUP BY days_since_signup)
    SELECT *, product(1 - upgraded / at_risk) OVER (ORDER BY days_since_signup) AS still_free
    FROM counted"""

PREMIUM_TENURE_CURVE = f"""
    WITH {PLAN_CHANGES}, {_PLAN_STARTS},
    spells AS (
        SELECT moment::DATE AS began, (SELECT max(event_time)::DATE FROM app_events) AS last_day,
               lead(moment) OVER (PARTITION BY user_id ORDER BY moment)::DATE AS stopped
        FROM plan_starts QUALIFY plan = 'Premium'),
    counted AS (
        SELECT (least(stopped, last_day) - began)::INT AS days_on_premium,
               sum(count(*)) OVER (ORDER BY days_on_premium DESC)::BIGINT AS at_risk,
               count(*) FILTER (stopped <= last_day) AS ended, count(*) - ended AS censored
        FROM spells WHERE began <= last_day GROUP BY days_on_premium)
    SELECT *, product(1 - ended / at_risk) OVER (ORDER BY days_on_premium) AS still_premium
    FROM counted"""
