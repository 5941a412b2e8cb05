"""Test column expressions against Python's decimal, json, datetime and math modules."""

import json
import math
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from cauris.functions import clock, money, stats, strict_json
from cauris.functions.columns import ceil_div, floor_div
from cauris.operators.reports import create_literal_table
from tests.helpers import collect_dicts, collect_tuples
from tests.rows import day, parse_utc_timestamp


def round_to_nine_decimals(value: Decimal) -> Decimal:
    return value.quantize(Decimal("1e-9"), ROUND_HALF_UP)


def test_decimal_arithmetic_rounds_half_up_once(spark):
    rng = random.Random(1)
    pairs = [
        (
            Decimal(rng.randint(-(10**digits), 10**digits)).scaleb(-9),
            Decimal(rate).scaleb(-9),
        )
        for digits in range(1, 25)
        for rate in (
            rng.randint(1, 10**19 - 1),
            rng.randint(-(10**12), -1),
            500_000_000,
        )
    ]
    # The first quotient is just below 0.5e-9, so double rounding would incorrectly round it up.
    pairs += [
        (Decimal(1), Decimal("2000000000.000000001")),
        (Decimal("-0.000000001"), Decimal(2)),
    ]
    result_df = create_literal_table(
        spark, pairs, "a decimal(38,9), b decimal(38,9)"
    ).select(
        "a",
        "b",
        money.divide("a", "b"),
        money.multiply("a", "b"),
        money.divide("a", Decimal("655.957")),
        money.multiply("a", Decimal("0.02")),
        money.difference("a", "b"),
        money.total("a", "b"),
    )
    assert {dtype for _, dtype in result_df.dtypes} == {"decimal(38,9)"}
    with localcontext(prec=80):
        for a, b, *results in collect_tuples(result_df):
            exact = (
                a / b,
                a * b,
                a / Decimal("655.957"),
                a * Decimal("0.02"),
                a - b,
                a + b,
            )
            assert results == [round_to_nine_decimals(value) for value in exact]


def test_division_by_zero_and_mean_of_nulls_return_null(spark):
    df = create_literal_table(
        spark, [(Decimal(5), None)], "a decimal(38,9), b decimal(38,9)"
    )
    zero = money.difference("a", "a")
    assert collect_tuples(
        df.select(money.divide("a", zero), money.ratio("a", zero))
    ) == [(None, None)]
    assert collect_tuples(df.agg(money.mean("a"), money.mean("b"))) == [(5, None)]


def test_decimal_overflow_raises(spark):
    df = create_literal_table(
        spark, [(Decimal(10) ** 28, Decimal(1500))], "a decimal(38,9), b decimal"
    )
    with pytest.raises(ArithmeticException):
        df.select(money.multiply("a", "b")).collect()


def test_integer_division_is_exact_for_positive_and_negative_values(spark):
    values = [-(2**62) - 1, -8, -7, -1, 0, 1, 7, 8, 2**62 + 1]
    df = create_literal_table(spark, [(value,) for value in values], "n bigint")
    expected = [(n, n // 7, -(-n // 7)) for n in values]
    assert (
        collect_tuples(df.select("n", floor_div("n", 7), ceil_div("n", 7))) == expected
    )


def test_date_and_time_parsing_is_strict(spark):
    dates = {"2024-02-29": day("2024-02-29")}
    times = {"00:00:00": 0, "23:59:59": 86_399}
    invalid = [
        "2025-02-29",
        "2024-1-2",
        "2024-01-02T10:00",
        " 2024-01-02",
        "2024-01-02\n",
    ]
    invalid += [
        "0000-01-01",
        "24:00:00",
        "10:60:00",
        "7:05",
        "10:00:00\n",
        "١٠:٠٠:٠٠",
        "",
    ]
    df = create_literal_table(
        spark, [(text,) for text in [*dates, *times, *invalid]], "text string"
    )
    parsed_df = df.select(
        "text", clock.parse_iso_date("text"), clock.parse_second_of_day("text")
    )
    for text, parsed_date, parsed_time in collect_tuples(parsed_df):
        assert (parsed_date, parsed_time) == (dates.get(text), times.get(text))


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        parse_utc_timestamp(text)
        for text in ("1969-12-31 23:59:59.5", "2024-06-30 23:59:59.999999")
    ]
    df = create_literal_table(spark, [(ts,) for ts in timestamps], "at timestamp")
    assert collect_tuples(df.select(clock.utc_date("at"))) == [
        (ts.date(),) for ts in timestamps
    ]


def test_json_validation_matches_python_parser(spark):
    # Corrupt synthetic documents by truncating them or by editing a single character.
    valid_docs = [
        '{"a": [1.5e3, "x\\"]"], "b": {"c": null}}',
        '[{"a": -0.5}, {"b": true}]',
    ]
    valid_docs += [" 12 ", "null"]
    texts = {text[:end] for text in valid_docs for end in range(len(text) + 1)}
    texts |= {
        text[:pos] + inserted + text[pos + num_deleted :]
        for text in valid_docs
        for pos in range(len(text) + 1)
        for inserted in ("", ",", "]", "}", '"', "'", "0", "\n")
        for num_deleted in (0, 1)
    }
    texts |= {
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1},{"_seal": "0"}]',
        "[] []",
        "[[]]",
        '"[]"',
        '""',
    }

    def reject_constant(constant: str):
        raise ValueError(constant)

    df = create_literal_table(spark, [(text,) for text in texts], "text string").select(
        "text",
        strict_json.is_json("text").alias("is_json"),
        strict_json.parse_object("text", "a: variant").isNotNull().alias("is_object"),
        strict_json.parse_array("text").isNotNull().alias("is_array"),
    )
    for text, *actual in collect_tuples(df):
        try:
            value = json.loads(text, parse_constant=reject_constant)
            expected = [True, isinstance(value, dict), isinstance(value, list)]
        except ValueError:
            expected = [False, False, False]
        assert actual == expected, text


def test_normal_cdf_has_full_precision(spark):
    points = [(z / 8,) for z in range(-400, 401)] + [(1e300,), (None,)]
    df = create_literal_table(spark, points, "z double").select(
        "z", stats.normal_cdf("z").alias("p")
    )
    for z, p in collect_tuples(df):
        assert p == (
            None if z is None else pytest.approx(math.erfc(-z / 2**0.5) / 2, abs=1e-14)
        )


def test_log_bins_preserve_order_and_sign(spark):
    values = sorted(
        sign * 1.7**power for sign in (-1, 0, 1) for power in range(-40, 120)
    )
    df = create_literal_table(spark, [(value,) for value in values], "v double")
    binned = collect_dicts(
        df.select("v", stats.log_bin(F.col("v"), 4).alias("bin")).orderBy("v")
    )
    assert [row["bin"] for row in binned] == sorted(row["bin"] for row in binned)
    assert all(
        (row["v"] > 0, row["v"] < 0) == (row["bin"] > 0, row["bin"] < 0)
        for row in binned
    )
