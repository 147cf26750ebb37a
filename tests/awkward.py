"""Small edge-case tables. All values, including the unusual strings, are synthetic test data.

Ids and timestamps have low cardinality, so ties, duplicates and skewed keys are common. The
tables satisfy their key, not-null and size constraints, but make no other guarantees.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

_INT_MAX = 2**31 - 1

# Just before a daylight-saving gap and before week, month and reporting-period boundaries.
_TIMESTAMPS = (
    datetime(2025, 3, 9, 1, 59),
    datetime(2025, 3, 9, 1, 59),
    datetime(2025, 3, 9, 23, 59),
    datetime(2025, 3, 2, 1, 59),
    datetime(2025, 1, 31, 23, 59),
    datetime(2025, 3, 31, 23, 59),
)
_OFFSETS = (0, 0, 1, 59, 60, 61, 119, 120, 299, 300, 419, 420, 1860, 3660)

_EVENT_TYPES = (
    *("app_open", "browse", "search", "content_view", "play_start", "play_complete")
    * 4,
    *("content_view", "play_start", "ad_start", "ad_start", "add_watchlist") * 3,
    *("subscription_upgrade", "subscription_upgrade", "Play_Start", "browse ", ""),
)
_PLANS = ("Free", "Free", "Free", "Premium", "Premium", "free", "Premium ", "")
_DEVICES = ("Mobile", "Mobile", "Web", "TV", "TV", "TV ", "Téléviseur", "unknown", "")
_GENRES = ("Drama", "Drama", "drama", "", "Comédie", "unknown", "Ａ", "🎬")
_SEARCH_QUERIES = (
    None,
    "",
    "  ",
    "Owl",
    " owl\t",
    "OWL\r\n at",
    "ÉTÉ",
    "été",
    "\xa0owl",
    "'",
    "🎬" * 200,
)
_SECONDS = (None, 0, -1, 342, 5399, 86_400, _INT_MAX, -_INT_MAX - 1)
_PERCENTS = (
    None,
    *map(Decimal, ("0", "-0.01", "79.99", "80", "81", "128.55", "999.99")),
)
_FEED_PERCENTS = tuple(
    map(Decimal, ("999.994", "999.995", "-999.995", "-0.005", "7.125"))
)
_MICROSECONDS = (0, 0, 1, 499_999, 500_000, 999_999)


def generate_edge_case_tables(seed):
    """Generate rows for all nine datasets, keyed by dataset name."""
    rng = Random(seed)
    choice = rng.choice

    film_ids = [-7, 0, *range(1, 9), 1234, 2**40]
    user_ids = [-5, 0, *range(1, 37), 2**62]
    session_ids = [-(2**63), -3, 0, *range(1, 80), 2**63 - 1]

    def sample_skewed_key(ids):
        """Return one hot key a third of the time, and occasionally a key that does not exist."""
        return ids[2] if rng.random() < 1 / 3 else choice([*ids, 9001, 9002])

    def sample_timestamp():
        return choice(_TIMESTAMPS) + timedelta(seconds=choice(_OFFSETS))

    def make_film(content_id):
        return {
            "content_id": content_id,
            "title": choice(["Owl", "Owl", "", 'The "Sea"', "é" * 200]),
            "genre": choice(_GENRES),
            "release_year": choice([-1, 0, 1999, 2025]),
            "duration_minutes": choice([-5, 0, 1, 70, 71, 80, 80, _INT_MAX]),
        }

    def make_user(user_id):
        return {
            "user_id": user_id,
            "signup_datetime": sample_timestamp()
            + timedelta(days=choice([-40, -40, 0, 0, 9])),
            "age_group": choice(["18-24", "55+", "", "all"]),
            "region": choice(["West", "West ", "Île", "unknown"]),
            "current_plan": choice(_PLANS),
            "is_active": rng.random() < 0.8,
        }

    def make_session(session_id):
        start = sample_timestamp()
        duration = choice([-60, 0, 1, 60, 60, 299, 300, 1800, 6900, 86_460, 400_000])
        return {
            "session_id": session_id,
            "user_id": sample_skewed_key(user_ids),
            "session_start": start,
            "session_end": start + timedelta(seconds=duration),
            "device_type": choice(_DEVICES),
            "session_duration_seconds": choice(
                [duration, duration, duration - 1, _INT_MAX, -_INT_MAX - 1]
            ),
        }

    def make_plan_change(plan_change_id):
        return {
            "plan_change_id": plan_change_id,
            "user_id": sample_skewed_key(user_ids[:20]),
            "change_time": sample_timestamp(),
            "from_plan": choice(_PLANS),
            "to_plan": choice(_PLANS),
            "change_reason": choice([None, "Refund"]),
        }

    def make_event(event_id):
        return {
            "event_id": event_id,
            "user_id": sample_skewed_key(user_ids[:-3]),
            "session_id": sample_skewed_key(session_ids[:40]),
            "event_time": sample_timestamp(),
            "event_type": choice(_EVENT_TYPES),
            "content_id": (
                sample_skewed_key(film_ids[:-1]) if rng.random() < 0.9 else None
            ),
            "watch_time_seconds": choice(_SECONDS),
            "percent_watched": choice(_PERCENTS),
            "search_query": choice(_SEARCH_QUERIES),
        }

    def make_feed(rows, boundary_values):
        """Build feed records with nulls, limit violations, fractional seconds and duplicates."""
        feed_rows = []
        for feed_id, row in enumerate(rows, -2):
            row = dict(row)
            for column, value in row.items():
                if isinstance(value, datetime):
                    row[column] += timedelta(microseconds=choice(_MICROSECONDS))
                if column in boundary_values and rng.random() < 0.06:
                    row[column] = choice(boundary_values[column])
                if column != "received_at" and rng.random() < 0.05:
                    row[column] = None
            feed_rows += [{"feed_id": feed_id} | row] * choice([1, 1, 1, 1, 2, 3])
        return rng.sample(feed_rows, len(feed_rows))

    def add_received_at(row):
        delay = choice([-86_400 * 3650, -1, 0, 60, 60, 3600, 86_400, 259_200, 259_201])
        return row | {"received_at": row["event_time"] + timedelta(seconds=delay)}

    event_ids = rng.sample(range(-100, 3000), 1600)
    events = [make_event(event_id) for event_id in event_ids[:1500]]
    events += [
        choice(events[:20]) | {"event_id": event_id} for event_id in event_ids[1500:]
    ]
    int_overflows = (_INT_MAX + 1, -_INT_MAX - 2, 2**63 - 1, -(2**63))
    feed_event_ids = [*range(5000, 5150), *event_ids[:30]]
    return {
        "films": [make_film(content_id) for content_id in film_ids],
        "app_users": [make_user(user_id) for user_id in user_ids],
        "app_sessions": [make_session(session_id) for session_id in session_ids],
        "plan_history": [
            make_plan_change(change_id) for change_id in rng.sample(range(-20, 200), 90)
        ],
        "app_events": events,
        "film_feed": make_feed(
            [make_film(sample_skewed_key(film_ids)) for _ in range(80)],
            {
                "title": ["🎬" * 200, "x" * 200 + " "],
                "genre": ["g" * 50, "g" * 51],
                "release_year": int_overflows,
                "duration_minutes": int_overflows,
            },
        ),
        "user_feed": make_feed(
            [make_user(sample_skewed_key(user_ids)) for _ in range(140)],
            {
                "age_group": ["a" * 21],
                "region": ["Ö" * 50, "Ö" * 51],
                "current_plan": ["p" * 11],
            },
        ),
        "session_feed": make_feed(
            [make_session(sample_skewed_key(session_ids)) for _ in range(300)],
            {"device_type": ["d" * 11], "session_duration_seconds": int_overflows},
        ),
        "event_feed": make_feed(
            [
                add_received_at(make_event(sample_skewed_key(feed_event_ids)))
                for _ in range(600)
            ],
            {
                "event_type": [
                    "t" * 30,
                    "t" * 31,
                    "subscription_upgrade",
                    "subscription_upgrade",
                ],
                "watch_time_seconds": int_overflows,
                "percent_watched": _FEED_PERCENTS,
                "search_query": ["q" * 201],
            },
        ),
    }
