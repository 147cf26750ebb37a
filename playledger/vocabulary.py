"""Categorical values written by the service. Comparisons are case- and whitespace-sensitive."""

# Event types, in the order of a typical session.
APP_OPEN = "app_open"
BROWSE = "browse"
SEARCH = "search"
CONTENT_VIEW = "content_view"
ADD_WATCHLIST = "add_watchlist"
PLAY_START = "play_start"
AD_START = "ad_start"
PLAY_COMPLETE = "play_complete"
SUBSCRIPTION_UPGRADE = "subscription_upgrade"

# Subscription plans.
FREE = "Free"
PREMIUM = "Premium"

# Device types.
MOBILE = "Mobile"
WEB = "Web"
TV = "TV"

# Change reasons recorded in the plan history.
ENGAGEMENT_UPGRADE = "Engagement Upgrade"
RECOVERED_FROM_LOG = "Recovered From Event Log"

# Report placeholders for a missing value and for a rolled-up dimension.
UNKNOWN = "unknown"
ALL_VALUES = "*"

# Minimum percentage of a film that must be watched for a play to count as completed.
COMPLETION_PERCENT = 80
