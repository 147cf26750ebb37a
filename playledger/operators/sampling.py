"""Deterministic assignment, sampling, imputation and masking.

Each outcome depends only on a row's key, the salt and the seed (see `functions.draws`), so none
of these operators shuffles its input.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    shiftleft,
    try_divide,
)

from playledger.functions.bands import bucket_label, first_match
from playledger.functions.draws import (
    DEFAULT_SEED,
    Band,
    random_int_between,
    sample_from_bands,
    hash_random_int,
)
from playledger.functions.times import shift_time
from playledger.operators.lookup import broadcast_if_small
from playledger.operators.ordered import group_and_sort, total
from playledger.sources.scratch import stage

_MIN_LOOKUP_CELLS = 4_096


def uniform_assign(
    df: DataFrame,
    output_col: str,
    key: str,
    num_groups: int,
    salt: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `output_col`, a uniformly distributed group number from 1 to `num_groups`."""
    return df.withColumn(
        output_col, random_int_between(key, salt, 1, num_groups, seed).cast("int")
    )


def weighted_assign(
    df: DataFrame,
    output_col: str,
    key: str,
    weights: Mapping[str, int],
    salt: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `roll`, a random draw from 1 to the total weight, and its label as `output_col`.

    Labels are assigned cumulative weight ranges in sorted order.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    labels = sorted(weights)
    cumulative_weights = accumulate(weights[label] for label in labels)
    draw = random_int_between(key, salt, 1, sum(weights.values()), seed).cast("int")
    return df.withColumn("roll", draw).withColumn(
        output_col, bucket_label("roll", zip(cumulative_weights, labels))
    )


def assign_from_table(
    df: DataFrame,
    key: str,
    weights: DataFrame,
    label_col: str,
    salt: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign labels like `weighted_assign`, from a table of `label_col` and `weight` of any size.

    `roll` and the label are null if no weight is positive.
    """
    positive_weights = stage(
        weights.where(col("weight") > 0).select(label_col, "weight")
    )
    offset = coalesce("before", lit(0))
    bands = (
        group_and_sort(positive_weights, [], [label_col])
        .earlier(before=total("weight"))
        .rows.select(
            label_col, (offset + 1).alias("low"), (offset + col("weight")).alias("high")
        )
    )
    # Observed weights can sum to more than a 32-bit draw covers, so combine two draws.
    high_bits = hash_random_int(key, f"{salt}_high", 1 << 31, seed)
    combined_draw = shiftleft(high_bits, 32) + hash_random_int(key, salt, 1 << 32, seed)
    total_weight = positive_weights.agg(F.sum("weight")).first()[0]
    draw = combined_draw % lit(total_weight).cast("long") + 1
    return band_lookup(df.withColumn("roll", draw), "roll", bands)


def band_lookup(df: DataFrame, value_col: str, bands: DataFrame) -> DataFrame:
    """Left-join each row to the band whose `low` to `high` range contains the integer `value_col`.

    Bands must not overlap. Each band is exploded into the fixed-width bins it intersects, which
    turns the range join into an equi-join and distributes a wide band over several join keys.
    """
    low, high, num_bands = bands.agg(F.min("low"), F.max("high"), count("*")).first()
    num_bins = max(num_bands, _MIN_LOOKUP_CELLS)
    bin_width = (high - low) // num_bins + 1 if num_bands else 1

    def to_bin(column: str) -> Column:
        return call_function("div", col(column), lit(bin_width))

    binned_bands = bands.withColumn(
        "_cell", explode(sequence(to_bin("low"), to_bin("high")))
    )
    join_condition = (to_bin(value_col) == col("_cell")) & col(value_col).between(
        col("low"), col("high")
    )
    joined = df.join(
        broadcast_if_small(binned_bands, num_bands + num_bins), join_condition, "left"
    )
    return joined.drop("_cell", "low", "high")


def is_sampled(
    key: str, percent: Column | int, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate for the rows that `bernoulli_sample` keeps with these arguments."""
    return random_int_between(key, salt, 1, 100, seed) <= percent


def bernoulli_sample(
    df: DataFrame, key: str, percent: Column | int, salt: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample rows by key, keeping each key with probability `percent` / 100.

    Rows sharing a key are kept or dropped together, and a smaller sample is a subset of a larger
    one.
    """
    return df.where(is_sampled(key, percent, salt, seed))


def stratified_sample(
    df: DataFrame,
    key: str,
    rates: Iterable[tuple[Column, int]],
    salt: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each row at the rate of the first `(condition, percent)` that it matches.

    Adds `sample_percent` and `sample_weight`, the number of input rows a sampled row represents.
    """
    with_rates = df.withColumn("sample_percent", first_match(rates, 0))
    sampled = bernoulli_sample(with_rates, key, col("sample_percent"), salt, seed)
    return sampled.withColumn("sample_weight", try_divide(lit(100), "sample_percent"))


def impute_from_bands(
    df: DataFrame,
    column: str,
    key: str,
    bands: Sequence[Band],
    salts: tuple[str, str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Impute nulls in an integer column from a histogram. `salts` is (band salt, value salt)."""
    imputed = sample_from_bands(key, bands, *salts, seed).cast(
        df.schema[column].dataType
    )
    return df.withColumn(column, coalesce(column, imputed))


def jitter_time(
    df: DataFrame,
    time_col: str,
    key: str,
    unit: str,
    max_offset: int,
    salt: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Shift `time_col` by 0 to `max_offset` units, backward if `max_offset` is negative.

    Rows sharing a key get the same offset.
    """
    offset = random_int_between(key, salt, 0, abs(max_offset), seed)
    return df.withColumn(
        time_col, shift_time(time_col, unit, offset if max_offset > 0 else -offset)
    )
