"""Edge-case tests for the column expression helpers."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from mixlake.functions import clock, fields, labels, numbers
from mixlake.functions.literals import quote_identifier, literal, is_in
from mixlake.functions.rules import (
    CaseRules,
    bucket_by_lower_bound,
    bucket_by_upper_bound,
)
from mixlake.operators.frames import create_local_df
from tests.odd_rows import SINGLE_LINE_STRINGS, EDGE_CASE_STRINGS
from tests.rows import csv_line


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(evaluate):
    inputs = [
        *EDGE_CASE_STRINGS,
        "${env:HOME}",
        None,
        -3,
        0.1,
        Decimal("1.50"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
    ]
    assert evaluate(*map(literal, inputs)) == inputs


def test_quote_identifier_escapes_special_characters(spark):
    assert (
        spark.range(1)
        .toDF("a.b `c`")
        .selectExpr(quote_identifier("a.b `c`"))
        .first()[0]
        == 0
    )


def test_is_in_handles_empty_lists_and_nulls(evaluate):
    assert evaluate(
        is_in("1", []), is_in("NULL", [2, None]), is_in("1", [1, None])
    ) == [False, True, True]


def test_case_rules_use_first_match_and_fall_through_on_null(evaluate):
    rules = CaseRules({"both": "{a} > 0 AND {b} > 0", "first": "{a} > 0"}, "none")
    assert (
        evaluate(
            rules.of(a="1", b="1"), rules.of(a="1", b="NULL"), rules.of(a="NULL", b="1")
        )
        == rules.labels
    )


def test_bucket_bounds_are_inclusive(evaluate):
    at_least = bucket_by_lower_bound({"in": 0.1}, "out")
    at_most = bucket_by_upper_bound({"in": 0.1}, "out")
    assert evaluate(
        at_least.of("0.1"), at_least.of("0.09"), at_most.of("0.1"), at_most.of("0.11")
    ) == ["in", "out", "in", "out"]


def test_rounded_percentages_match_exact_arithmetic(spark):
    rng = Random(1)
    denominators = [
        8,
        16,
        32,
        80,
        160,
        200,
        400,
        800,
        2000,
        4000,
        *(rng.randrange(1, 10**9) for _ in range(10)),
    ]
    pairs = [
        (Decimal(rng.randrange(-(10**8), 10**8)) / 100, Decimal(denominator))
        for denominator in denominators * 2000
    ]
    result_df = create_local_df(
        spark, pairs, "a decimal(20,2), b decimal(20,2)"
    ).selectExpr(numbers.percent("a", "b", 2))
    expected = [
        float((100 * a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)) for a, b in pairs
    ]
    assert [row[0] for row in result_df.collect()] == expected


def test_mean_rounds_half_away_from_zero(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1.00, -1.00), (1.01, -1.01), (NULL, NULL) AS t(a, b)"
    )
    assert tuple(df.selectExpr(numbers.mean("a", 2), numbers.mean("b", 2)).first()) == (
        1.01,
        -1.01,
    )


def test_ratios_with_invalid_denominator_are_null(evaluate):
    assert evaluate(numbers.percent("1", "0"), numbers.growth_percent("5", "-1")) == [
        None,
        None,
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(evaluate):
    before_dst = literal(datetime(2024, 3, 10, 1, 30, 0, 900000))
    in_dst_gap = literal(datetime(2024, 3, 10, 2, 30))
    expressions = (
        clock.delay_minutes(before_dst, in_dst_gap),
        clock.start_of_hour(in_dst_gap),
        clock.minute_label(in_dst_gap),
    )
    assert evaluate(*expressions) == [60.0, datetime(2024, 3, 10, 2), "202403100230"]


def test_most_frequent_breaks_ties_by_lowest_label(spark):
    labels_df = create_local_df(
        spark, [("c",), ("c",), ("b",), ("b",), ("a",)], "label string"
    )
    known_labels = ["d", "c", "b", "a"]
    result_df = labels_df.selectExpr(
        labels.most_frequent("label", known_labels),
        labels.count_distinct_labels("label", known_labels),
    )
    assert result_df.first() == ("b", 3)


# The invalid values (``misfits``) are synthetic test data.
@pytest.mark.parametrize(
    ("sql_type", "fitting", "misfits"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["7.0", "2147483648", " 7", "7 m3", "1e3"],
        ),
        (
            "decimal(4,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["99.995", "1,5", "NaN"],
        ),
        ("double", {"1e-3": 0.001, ".5": 0.5}, ["Infinity", "1e999", "1d", "S/ 1,5"]),
        ("boolean", {"Y": True, "false": False}, ["y", "t", "1", "TRUE"]),
        (
            "timestamp_ntz",
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01",
                "2024-01-01T00:00:00",
            ],
        ),
    ],
)
def test_safe_cast_parses_valid_values_and_returns_null_otherwise(
    evaluate, sql_type, fitting, misfits
):
    parsed = evaluate(
        *(fields.safe_cast(literal(text), sql_type) for text in [*fitting, *misfits])
    )
    assert parsed == [*fitting.values(), *[None] * len(misfits)]


def test_split_csv_record_round_trips_fields(evaluate):
    assert evaluate(
        fields.split_csv_record(literal(csv_line(SINGLE_LINE_STRINGS))),
        fields.split_csv_record("',a,'"),
    ) == [
        SINGLE_LINE_STRINGS,
        ["", "a", ""],
    ]


def test_rounding_preserves_large_values(evaluate):
    assert evaluate(numbers.percent("99999999.99", "0.01", 2)) == [999999999900]
