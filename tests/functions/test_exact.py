import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyhouse.functions.exact import (
    percent_index,
    percent,
    percent_change,
    quotient,
    round_half_even,
    round_to_integer,
)
from tallyhouse.sources.tables import create_local_df


def evaluate(spark, column, operands, data_type="decimal(38,0)"):
    names = "abcd"[: len(operands[0])]
    records = [
        {
            name: None if value is None else Decimal(value)
            for name, value in zip(names, row)
        }
        for row in operands
    ]
    df = create_local_df(
        spark, records, ", ".join(f"{name} {data_type}" for name in names)
    )
    return [row[0] for row in df.select(column).collect()]


def test_ties_round_to_even(spark):
    operands = [("10.25",), ("10.35",), ("-10.25",), ("-10.35",), ("1.15",), ("0.05",)]
    assert evaluate(
        spark, round_half_even(quotient("a"), 1), operands, "decimal(18,2)"
    ) == [10.2, 10.4, -10.2, -10.4, 1.2, 0.0]


def test_rounding_does_not_return_negative_zero(spark):
    assert (
        str(
            evaluate(
                spark, round_half_even(quotient("a"), 1), [("-0.01",)], "decimal(18,2)"
            )
        )
        == "[0.0]"
    )


def test_zero_divisors_and_null_operands_return_null(spark):
    change = round_half_even(percent_change("a", "b", 0), 1)
    assert evaluate(spark, change, [(1, 0), (0, 0), (None, 1), (1, None)]) == [None] * 4
    index = round_to_integer(percent_index(percent("a", "b", 0), percent("c", "d", 0)))
    assert evaluate(
        spark, index, [(1, 0, 1, 1), (1, 1, 0, 1), (1, 1, 1, 0), (2, 5, 1, 2)]
    ) == [None, None, None, 80]


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_rounding_small_ratios_and_differences_matches_fraction_arithmetic(
    spark, digits
):
    rng = random.Random(digits)
    divisors = [
        sign * value for sign in (1, -1) for value in (3, 6, 7, 8, 16, 48, 80, 160, 800)
    ]
    operands = [
        (
            rng.randint(-99, 99),
            rng.choice(divisors),
            rng.randint(-99, 99),
            rng.choice(divisors),
        )
        for _ in range(2000)
    ]
    first = percent("a", "b", 0)
    second = percent("c", "d", 0)
    assert evaluate(spark, round_half_even(first, digits), operands) == [
        float(round(Fraction(100 * a, b), digits)) for a, b, _, _ in operands
    ]
    assert evaluate(spark, round_half_even(first, digits, minus=second), operands) == [
        float(round(Fraction(100 * a, b) - Fraction(100 * c, d), digits))
        for a, b, c, d in operands
    ]


def test_near_ties_round_correctly_with_thirty_digit_operands(spark):
    rng = random.Random(7)
    operands = []
    for _ in range(1500):
        p, q, m, n = (rng.randrange(1, 10**16) for _ in range(4))
        midpoint_numerator = 2 * rng.randint(-9, 9) + 1
        sign = rng.choice([1, -1])
        a = (2 * p + midpoint_numerator * q) * m + rng.choice([-1, 0, 1])
        operands.append((sign * a, sign * 2 * q * m, p * n, q * n))
    difference = round_to_integer(quotient("a", "b", 0), minus=quotient("c", "d", 0))
    assert evaluate(spark, difference, operands) == [
        round(Fraction(a, b) - Fraction(c, d)) for a, b, c, d in operands
    ]
