"""Schemas for the five warehouse tables and their four source feeds.

Parquet does not enforce constraints, so keys, required columns, limits and defaults are declared
once here. The loaders and data quality checks all use these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
BOOLEAN = BooleanType()


class SchemaMismatch(ValueError):
    """Raised when columns or types do not match the declared schema."""


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. For a foreign key, `parent` is the referenced table."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    parent: TableSpec | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition, stored as `name` in a warehouse and as `dataset` in a data directory.

    The first column is the primary key. A warehouse partitions rows by the day of `dated_by`.
    """

    name: str
    dataset: str
    columns: tuple[ColumnSpec, ...]
    dated_by: str | None = None

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def parents(self) -> tuple[TableSpec, ...]:
        """The referenced tables. Each foreign key is named after its parent's primary key."""
        return tuple(column.parent for column in self.columns if column.parent)

    @property
    def schema(self) -> StructType:
        """The Spark schema, with the constraints as field metadata."""
        return StructType([self._field(column) for column in self.columns])

    def complete(self, df: DataFrame) -> DataFrame:
        """Add missing columns, filled with their default value or null."""
        input_columns = set(df.columns)
        missing = [
            column for column in self.columns if column.name not in input_columns
        ]
        if missing_required := [
            c.name for c in missing if c.required and c.default is None
        ]:
            raise SchemaMismatch(
                f"rows for {self.name} lack the columns {missing_required}"
            )
        return df.withColumns({c.name: lit(c.default).cast(c.type) for c in missing})

    def conform(self, df: DataFrame) -> DataFrame:
        """Project `df` to this table's columns, in the declared order and types."""
        return self.complete(df).select(
            *(col(c.name).cast(c.type) for c in self.columns)
        )

    def _field(self, column: ColumnSpec) -> StructField:
        constraints = {
            "primary_key": column.name == self.key,
            "foreign_key": column.parent.name if column.parent else None,
            "max_length": column.max_length,
            "default": column.default,
        }
        metadata = {
            name: value for name, value in constraints.items() if value is not None
        }
        return StructField(column.name, column.type, not column.required, metadata)


@dataclass(frozen=True)
class FeedSpec:
    """A feed of raw records for `table`, sequenced by `feed_id`, with wider types than the table.

    A later record for the same key is a correction, unless `first_delivery_wins` is set.
    """

    dataset: str
    table: TableSpec
    fields: tuple[tuple[str, DataType], ...]
    first_delivery_wins: bool = False

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(*field) for field in (("feed_id", BIGINT), *self.fields)]
        )


CONTENT = TableSpec(
    "content",
    "films",
    (
        ColumnSpec("content_id", BIGINT),
        ColumnSpec("title", STRING, max_length=200),
        ColumnSpec("genre", STRING, max_length=50),
        ColumnSpec("release_year", INT),
        ColumnSpec("duration_minutes", INT),
    ),
)

USERS = TableSpec(
    "users",
    "app_users",
    (
        ColumnSpec("user_id", BIGINT),
        ColumnSpec("signup_datetime", TIMESTAMP_NTZ),
        ColumnSpec("age_group", STRING, max_length=20),
        ColumnSpec("region", STRING, max_length=50),
        ColumnSpec("current_plan", STRING, max_length=10),
        ColumnSpec("is_active", BOOLEAN, default=True),
    ),
)

SESSIONS = TableSpec(
    "sessions",
    "app_sessions",
    (
        ColumnSpec("session_id", BIGINT),
        ColumnSpec("user_id", BIGINT, parent=USERS),
        ColumnSpec("session_start", TIMESTAMP_NTZ),
        ColumnSpec("session_end", TIMESTAMP_NTZ),
        ColumnSpec("device_type", STRING, max_length=10),
        ColumnSpec("session_duration_seconds", INT),
    ),
)

PLAN_HISTORY = TableSpec(
    "plan_history",
    "plan_history",
    (
        ColumnSpec("plan_change_id", BIGINT),
        ColumnSpec("user_id", BIGINT, parent=USERS),
        ColumnSpec("change_time", TIMESTAMP_NTZ),
        ColumnSpec("from_plan", STRING, max_length=10),
        ColumnSpec("to_plan", STRING, max_length=10),
        ColumnSpec("change_reason", STRING, required=False, max_length=50),
    ),
)

EVENTS = TableSpec(
    "events",
    "app_events",
    (
        ColumnSpec("event_id", BIGINT),
        ColumnSpec("user_id", BIGINT, parent=USERS),
        ColumnSpec("session_id", BIGINT, parent=SESSIONS),
        ColumnSpec("event_time", TIMESTAMP_NTZ),
        ColumnSpec("event_type", STRING, max_length=30),
        ColumnSpec("content_id", BIGINT, required=False, parent=CONTENT),
        ColumnSpec("watch_time_seconds", INT, required=False),
        ColumnSpec("percent_watched", DecimalType(5, 2), required=False),
        ColumnSpec("search_query", STRING, required=False, max_length=200),
    ),
    dated_by="event_time",
)

# Parent tables come before their children.
TABLES = (CONTENT, USERS, SESSIONS, PLAN_HISTORY, EVENTS)

FILM_FEED = FeedSpec(
    "film_feed",
    CONTENT,
    (
        ("content_id", BIGINT),
        ("title", STRING),
        ("genre", STRING),
        ("release_year", BIGINT),
        ("duration_minutes", BIGINT),
    ),
)

USER_FEED = FeedSpec(
    "user_feed",
    USERS,
    (
        ("user_id", BIGINT),
        ("signup_datetime", TIMESTAMP_NTZ),
        ("age_group", STRING),
        ("region", STRING),
        ("current_plan", STRING),
        ("is_active", BOOLEAN),
    ),
)

SESSION_FEED = FeedSpec(
    "session_feed",
    SESSIONS,
    (
        ("session_id", BIGINT),
        ("user_id", BIGINT),
        ("session_start", TIMESTAMP_NTZ),
        ("device_type", STRING),
        ("session_duration_seconds", BIGINT),
    ),
)

EVENT_FEED = FeedSpec(
    "event_feed",
    EVENTS,
    (
        ("received_at", TIMESTAMP_NTZ),
        ("event_id", BIGINT),
        ("user_id", BIGINT),
        ("session_id", BIGINT),
        ("event_time", TIMESTAMP_NTZ),
        ("event_type", STRING),
        ("content_id", BIGINT),
        ("watch_time_seconds", BIGINT),
        ("percent_watched", DecimalType(9, 3)),
        ("search_query", STRING),
    ),
    first_delivery_wins=True,
)

# In load order.
FEEDS = (FILM_FEED, USER_FEED, SESSION_FEED, EVENT_FEED)


def get_child_tables(spec: TableSpec) -> list[TableSpec]:
    """Return the tables that have a foreign key to `spec`."""
    return [child for child in TABLES if spec in child.parents]
