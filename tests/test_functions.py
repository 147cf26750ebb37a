from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql.functions import expr, lit

from playledger.functions.bands import bucket_label, first_match
from playledger.functions.draws import (
    Band,
    random_int_between,
    sample_from_bands,
    hash_random_int,
)
from playledger.functions.progress import percent_watched, watch_seconds
from playledger.functions.text import concat_label, normalize_search_term, zero_pad
from playledger.functions.times import (
    hour_start,
    period_start,
    round_to_second,
    seconds_between,
    shift_time,
    timestamp_literal,
)


@pytest.fixture
def value(spark):
    return lambda column: spark.range(0, 1, 1, 1).select(column).first()[0]


def test_hash_random_int_uses_md5_prefix(value):
    assert value(hash_random_int(lit(7), "demo", 100)) == 14
    min_long = -(2**63)
    digest = md5(f"9|group|{min_long}".encode()).hexdigest()
    assert value(hash_random_int(lit(min_long), "group", 2**32, seed=9)) == int(
        digest[:8], 16
    )


def test_random_int_between_covers_exact_inclusive_range(spark):
    samples = (
        spark.range(2_000).select(random_int_between("id", "test", -2, 3)).distinct()
    )
    assert {row[0] for row in samples.collect()} == {-2, -1, 0, 1, 2, 3}
    with pytest.raises(ValueError):
        random_int_between("id", "test", 1, 0)


def test_sample_from_bands_respects_weights(spark):
    bands = [Band(1, 2, 3), Band(5, 5, 0), Band(10, 10, 1)]
    counts = (
        spark.range(20_000)
        .groupBy(sample_from_bands("id", bands, "band", "value"))
        .count()
    )
    assert dict(counts.collect()) == pytest.approx(
        {1: 7_500, 2: 7_500, 10: 5_000}, rel=0.05
    )


@pytest.mark.parametrize(
    ("number", "label"),
    [(-1, "low"), (5, "low"), (6, "high"), (10, "over"), (None, "over")],
)
def test_bucket_label_upper_bound_is_inclusive(value, number, label):
    assert value(bucket_label(lit(number), [(5, "low"), (9, "high")], "over")) == label


def test_first_match_returns_first_matching_value_or_default(value):
    assert value(first_match([(lit(False), 1), (lit(True), 2), (lit(True), 3)])) == 2
    assert value(first_match([(lit(False), 1)])) is None
    assert value(first_match([], "default")) == "default"


def test_concat_label_and_zero_pad(value):
    assert value(concat_label(lit("a"), lit(None), lit(3))) == "a3"
    assert [value(zero_pad(lit(n))) for n in (7, 1234, -7)] == ["007", "234", "0-7"]


@pytest.mark.parametrize(
    ("query", "term"),
    [
        (None, ""),
        (" \t", ""),
        ("\nThe \r\n OWL ", "the owl"),
        ("ÉTÉ", "été"),
        ("a\xa0b", "a\xa0b"),
    ],
)
def test_normalize_search_term(value, query, term):
    assert value(normalize_search_term(lit(query))) == term


@pytest.mark.parametrize(
    ("seconds", "minutes", "percent"),
    [
        (342, 80, "7.13"),
        (-342, 80, "-7.13"),
        (5399, 70, "128.55"),
        (599_996, 1000, "999.99"),
        (599_997, 1000, None),
        (10, 0, None),
        (10, -5, None),
        (2**31 - 1, 2**31 - 1, "1.67"),
    ],
)
def test_percent_watched(value, seconds, minutes, percent):
    assert value(percent_watched(lit(seconds), lit(minutes))) == (
        percent and Decimal(percent)
    )


def test_percent_watched_is_exact_for_typical_durations(spark):
    pairs = spark.range(6_000 * 180).selectExpr(
        "id % 6000 AS seconds", "id div 6000 + 1 AS minutes"
    )
    expected_hundredths = expr("(1000 * seconds + 3 * minutes) div (6 * minutes)")
    is_match = (percent_watched("seconds", "minutes") * 100).eqNullSafe(
        expected_hundredths
    )
    assert pairs.where((expected_hundredths < 100_000) & ~is_match).isEmpty()


@pytest.mark.parametrize(
    ("percent", "minutes", "seconds"),
    [("81", 71, 3450), ("-81", 71, -3450), ("50", 0, None), ("100", 2**31 - 1, None)],
)
def test_watch_seconds(value, percent, minutes, seconds):
    assert value(watch_seconds(lit(Decimal(percent)), lit(minutes))) == seconds


@pytest.mark.parametrize(
    ("time", "rounded"),
    [
        ("2025-01-01 00:00:00.499999", "2025-01-01 00:00:00"),
        ("2025-01-01 00:00:00.5", "2025-01-01 00:00:01"),
        ("2025-03-09 01:59:59.5", "2025-03-09 02:00:00"),
        ("1969-12-31 23:59:58.5", "1969-12-31 23:59:59"),
        ("1969-12-31 23:59:59.4", "1969-12-31 23:59:59"),
    ],
)
def test_round_to_second_rounds_half_up(value, time, rounded):
    assert (
        str(value(round_to_second(timestamp_literal(datetime.fromisoformat(time)))))
        == rounded
    )


def test_time_functions_ignore_daylight_saving(value):
    before_gap, in_gap = (
        timestamp_literal(datetime(2025, 3, 9, hour, 30)) for hour in (1, 2)
    )
    assert value(seconds_between(before_gap, in_gap)) == 3_600
    assert value(shift_time(before_gap, "minute", 60)) == datetime(2025, 3, 9, 2, 30)
    assert value(shift_time(in_gap, "day", -1)) == datetime(2025, 3, 8, 2, 30)
    assert value(hour_start(in_gap)) == datetime(2025, 3, 9, 2)
    assert value(period_start(in_gap, "week")) == date(2025, 3, 3)


def test_rejects_timezone_aware_datetimes_and_unknown_grains(spark):
    with pytest.raises(ValueError):
        timestamp_literal(datetime(2025, 1, 1, tzinfo=UTC))
    with pytest.raises(ValueError):
        period_start("time", "fortnight")
