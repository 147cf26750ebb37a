"""Model journeys as an absorbing Markov chain that ends in an upgrade or a session exit.

Events are aggregated into transition counts per pair of event types. Given the transition
probability matrix Q, entry (i, j) of the fundamental matrix (I - Q)^-1 is the expected number of
visits to j starting from i. Every probability in the report derives from its start row, success
column and diagonal, which Spark computes for any number of event types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from playledger.functions.columns import is_event
from playledger.journeys.paths import order_session_events
from playledger.operators.inverse import TILE_SIZE, inverse_cells
from playledger.operators.numbering import add_row_numbers
from playledger.operators.ordered import running_max, nearest
from playledger.operators.rows import union_by_name
from playledger.sources.scratch import stage
from playledger.vocabulary import SUBSCRIPTION_UPGRADE

# Reserved indices for the start and success states. Event types are numbered after them.
_START, _SUCCESS = 0, 1


def build_journey_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from `from_type` to `event_type`, up to each session's first upgrade.

    A session's first event has a null `from_type`.
    """
    return (
        order_session_events(events)
        .earlier(
            from_type=nearest("event_type"),
            upgraded=running_max(is_event(SUBSCRIPTION_UPGRADE)),
        )
        .rows.where(~coalesce("upgraded", lit(False)))
        .groupBy("from_type", "event_type")
        .agg(count("*").alias("moves"))
    )


def journey_upgrade_probability(
    events: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute each event type's upgrade probability and the conversion rate if it were removed."""
    transitions = stage(build_journey_transitions(events))
    by_event_type = transitions.where(~is_event(SUBSCRIPTION_UPGRADE)).groupBy(
        "event_type"
    )
    visit_counts = by_event_type.agg(F.sum("moves").alias("visits"))
    states = stage(
        add_row_numbers(visit_counts, "state", ["event_type"], start=_SUCCESS + 1)
    )
    num_states = states.count() + 2

    state_ids = events.sparkSession.range(num_states)
    identity = state_ids.select(_cell("id", "id", lit(1.0)))
    slices = [(lit(_START), "id"), ("id", lit(_SUCCESS)), ("id", "id")]
    requested = union_by_name(
        state_ids.select(*coords).toDF("row", "column") for coords in slices
    )
    entries = identity.union(_build_negative_q_entries(transitions, states))
    inverse = stage(inverse_cells(entries, num_states, requested, tile_size))

    def value_where(condition: Column) -> Column:
        return F.max(when(condition, col("value")))

    from_start = col("row") == _START
    to_success = col("column") == _SUCCESS
    probabilities = inverse.groupBy(greatest("row", "column").alias("state")).agg(
        value_where(to_success).alias("success"),
        (value_where(from_start) / value_where(col("row") == col("column"))).alias(
            "reached"
        ),
    )
    baseline = inverse.select(
        least(value_where(from_start & to_success), lit(1.0))
    ).scalar()
    conversion = col("conversion")

    def clamp(prob: Column, upper_bound: Column) -> Column:
        """Remove floating-point noise by zeroing tiny values and capping at `upper_bound`."""
        return when(prob <= 1e-12 * conversion, 0.0).otherwise(least(prob, upper_bound))

    # Removal effect: dropping a state loses exactly the upgrades whose paths pass through it.
    conversion_without = conversion - col("reached") * col("success")
    return states.join(
        probabilities.withColumn("conversion", baseline), "state"
    ).select(
        "event_type",
        "visits",
        clamp(col("success"), lit(1.0)).alias("upgrade_probability"),
        "conversion",
        clamp(conversion_without, conversion).alias("conversion_without"),
    )


def _build_negative_q_entries(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Return the entries of -Q, the negated transition probability matrix."""
    session_count = (
        transitions.where(isnull("from_type")).select(F.sum("moves")).scalar()
    )
    probability = col("moves") / coalesce("leaving", session_count)
    return (
        transitions.join(
            states.toDF("from_type", "leaving", "origin"), "from_type", "left"
        )
        .join(states, "event_type", "left")
        .fillna({"origin": _START, "state": _SUCCESS})
        .select(_cell("origin", "state", -probability))
    )


def _cell(row: str, column: str, value: Column) -> list[Column]:
    return [col(row).alias("row"), col(column).alias("column"), value.alias("value")]
