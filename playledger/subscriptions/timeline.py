"""Point-in-time plan lookups and validity intervals for each user.

`users.current_plan` is overwritten in place and keeps no history. The plan as of a given time is:

1. `to_plan` of the user's last change at or before it, by `change_time` and `plan_change_id`;
2. otherwise `from_plan` of their first change;
3. otherwise `current_plan`.

Many upgrades are missing from the plan history. As a fallback for users with no history, the first
upgrade event can be treated as a change from Free to Premium.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from playledger.functions.columns import is_event
from playledger.operators.as_of import TimeKey, as_of_join
from playledger.operators.ordered import nearest, group_and_sort
from playledger.operators.rows import union_by_name
from playledger.sources.scratch import stage
from playledger.vocabulary import FREE, PREMIUM, SUBSCRIPTION_UPGRADE

# Sources for a user's initial plan, highest priority first.
_HISTORY, _LOG, _ACCOUNT = 1, 2, 3

_EVENT_ORDER = TimeKey("event_time", "event_id")
_CHANGE_ORDER = TimeKey("change_time", "plan_change_id")


@dataclass(frozen=True)
class PlanTimeline:
    """Each user's plans over time. Pass `events` to infer missing history from upgrade events."""

    users: DataFrame
    history: DataFrame
    events: DataFrame | None = None

    def openings(self) -> DataFrame:
        """Return each user's initial plan (`opening_plan`) and fallback `logged_upgrade` time."""
        plan_sources = {
            _HISTORY: self.history.withColumnRenamed("from_plan", "plan"),
            _ACCOUNT: self.users.withColumnRenamed("current_plan", "plan"),
        }
        if self.events is not None:
            plan_sources[_LOG] = self.events.where(
                is_event(SUBSCRIPTION_UPGRADE)
            ).select(
                "user_id",
                col("event_time").alias("change_time"),
                lit(FREE).alias("plan"),
            )
        preferred = F.min(struct("source", "change_time", "plan_change_id", "plan"))
        return (
            union_by_name(
                df.withColumn("source", lit(source))
                for source, df in plan_sources.items()
            )
            .groupBy("user_id")
            .agg(
                preferred["plan"].alias("opening_plan"),
                when(preferred["source"] == _LOG, preferred["change_time"]).alias(
                    "logged_upgrade"
                ),
            )
        )

    @cached_property
    def entries(self) -> DataFrame:
        """Plan records, effective from `change_time`, which is null for a user's initial plan."""

        def build_entry(change_time: Column, plan: Column) -> Column:
            return struct(change_time.alias("change_time"), plan.alias("plan"))

        upgrade_time = col("logged_upgrade")
        initial_entry = build_entry(lit(None), col("opening_plan"))
        inferred = when(upgrade_time.isNull(), array(initial_entry)).otherwise(
            array(initial_entry, build_entry(upgrade_time, lit(PREMIUM)))
        )
        recorded = self.history.select(
            "user_id", col("to_plan").alias("plan"), *_CHANGE_ORDER
        )
        return stage(
            union_by_name(
                [recorded, self.openings().select("user_id", inline(inferred))]
            )
        )

    def attach(
        self,
        df: DataFrame,
        time_key: TimeKey = _EVENT_ORDER,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add the user's `plan` and its `plan_change_id` to each row with an as-of join.

        If `df` is expensive to compute, pass a plain scan with similar users and times as `like`.
        """
        return as_of_join(df, time_key, self.entries, _CHANGE_ORDER, "user_id", like)

    def intervals(self) -> DataFrame:
        """Return each known user's plan intervals from signup, merging consecutive equal plans.

        `valid_from` is inclusive and `valid_to` is exclusive; the last interval is open-ended.
        """
        entries = self.entries.join(
            self.users.select("user_id", "signup_datetime"), "user_id"
        )
        entries = entries.withColumn(
            "valid_from", greatest("change_time", "signup_datetime")
        )
        has_duration = col("replaced_at").isNull() | (
            col("replaced_at") > col("valid_from")
        )
        return (
            group_and_sort(entries, ["user_id"], _CHANGE_ORDER, like=self.history)
            .staged()
            .later(replaced_at=nearest("valid_from"))
            .where(has_duration)
            .earlier(previous_plan=nearest("plan"))
            .where(~col("plan").eqNullSafe(col("previous_plan")))
            .later(valid_to=nearest("valid_from"))
            .rows.select("user_id", "plan", "valid_from", "valid_to")
        )
