"""Deterministic, hash-based random numbers.

Each value is a hash of a seed, a salt and a row key. Unlike `rand`, it does not depend on
partitioning or row order, so it is reproducible across task retries, reruns and SQL engines.
Use a distinct salt for each random variable, or the variables will be correlated.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

from playledger.functions.bands import bucket_label
from playledger.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 42


class Band(NamedTuple):
    """A weighted histogram bucket covering the integers `low` to `high`, inclusive."""

    low: int
    high: int
    weight: int


def hash_random_int(
    key: ColumnOrName, salt: str, n: Column | int, seed: int = DEFAULT_SEED
) -> Column:
    """Return an integer in `[0, n)`: the first 32 bits of `md5("seed|salt|key")`, modulo `n`."""
    digest = md5(concat(lit(f"{seed}|{salt}|"), as_column(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") % n


def random_int_between(
    key: ColumnOrName, salt: str, low: int, high: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a deterministic random integer from `low` to `high`, inclusive."""
    if high < low:
        raise ValueError(f"cannot draw from the empty range {low} to {high}")
    return hash_random_int(key, salt, high - low + 1, seed) + low


def sample_from_bands(
    key: ColumnOrName,
    bands: Sequence[Band],
    band_salt: str,
    value_salt: str,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Sample a band in proportion to its weight, then sample an integer uniformly within it."""
    cumulative_weights = list(accumulate(band.weight for band in bands))
    samples = [
        random_int_between(key, value_salt, band.low, band.high, seed) for band in bands
    ]
    return bucket_label(
        random_int_between(key, band_salt, 1, cumulative_weights[-1], seed),
        zip(cumulative_weights, samples),
    )
