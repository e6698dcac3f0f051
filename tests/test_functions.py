"""Test column expressions against Python's date, decimal and string operations."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import count, lit

from marquee.functions import wallclock
from marquee.functions.numbers import (
    floor_div,
    from_cents,
    money_sum,
    safe_divide,
    to_cents,
)
from marquee.functions.text import parse_genres, utf16_length
from tests.tables import create_df


def evaluate(spark, values, *expressions) -> list[tuple]:
    """Evaluate the expressions on each value as column ``x``, preserving input order."""
    result_df = create_df(spark, "x", zip(values)).select(*expressions)
    return [tuple(row) for row in result_df.collect()]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Pacific/Apia", "Asia/Kathmandu"]
)
def test_wall_clock_functions_ignore_session_time_zone(spark, zone):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.session.timeZone", zone)
    # The first timestamp falls in New York's DST gap, the second on a day that Apia skipped.
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2011, 12, 30, 23, 59, 59, 999_999),
    ]
    timestamps += [
        datetime(1900, 1, 1) + timedelta(days=rng.uniform(0, 73_000))
        for _ in range(200)
    ]

    actual = evaluate(
        session,
        timestamps,
        wallclock.date_key("x"),
        wallclock.hour_start("x"),
        wallclock.period_start("x", "week"),
        wallclock.bucket_start(
            wallclock.time_bucket("x", wallclock.MINUTE), wallclock.MINUTE
        ),
        *wallclock.calendar_fields("x").values(),
    )
    assert actual == [
        (
            f"{ts:%Y%m%d%H%M%S}",
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date() - timedelta(ts.weekday()),
            ts.replace(second=0, microsecond=0),
            ts.isoweekday(),
            f"{ts:%A}",
            f"{ts:%B}",
            ts.month,
            (ts.month + 2) // 3,
            ts.year,
        )
        for ts in timestamps
    ]


def test_floor_division_is_exact_beyond_double_precision(spark):
    numbers = [-8, -7, -1, 0, 6, 7, 2**62 + 1, -(2**62) - 1]
    assert evaluate(spark, numbers, floor_div("x", 7)) == [(n // 7,) for n in numbers]


def test_cents_conversion_round_trips(spark):
    amounts = [Decimal(text) for text in ("0.00", "-0.01", "1.15", "99999999.99")]
    assert evaluate(spark, amounts, from_cents(to_cents("x"))) == [
        (a,) for a in amounts
    ]


def test_empty_sum_is_zero_and_division_by_zero_is_null(spark):
    totals_df = spark.range(0).agg(money_sum("id"), safe_divide(lit(1), count("id")))
    assert tuple(totals_df.first()) == (0, None)


def test_length_counts_utf16_code_units(spark):
    texts = [None, "", "a ", "Rạp", "é", "🎬"]
    assert evaluate(spark, texts, utf16_length("x")) == [
        (None,),
        (0,),
        (2,),
        (3,),
        (2,),
        (2,),
    ]


def test_genres_are_split_trimmed_normalized_and_deduplicated(spark):
    genres = {
        None: ["unknown"],
        " , ,": ["unknown"],
        "Drama, DRAMA ,sci fi,": ["drama", "sci fi"],
        "Épico,épico": ["épico"],
        "\tDrama": ["\tdrama"],
    }
    assert evaluate(spark, list(genres), parse_genres("x")) == list(
        zip(genres.values())
    )
