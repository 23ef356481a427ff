from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from tallyhouse.functions import parsing, weeks
from tests.helpers import assert_maps

AMOUNT_CASES = {
    "$4,000 ": Decimal("4000"),
    "($1,000.50)": Decimal("-1000.50"),
    "-3": Decimal("-3"),
    "0.29": Decimal("0.29"),
    "999999999999.99": Decimal("999999999999.99"),
    **dict.fromkeys(
        [
            "",
            "$-",
            "#REF!",
            "1.234",
            "1e3",
            "+5",
            "5.",
            "(-5)",
            "5\n",
            "١٢",
            "1" * 13,
            None,
        ]
    ),
}


def test_parses_amounts_in_accounting_format(spark):
    assert_maps(spark, parsing.parse_amount("value"), AMOUNT_CASES)
    assert_maps(
        spark,
        parsing.parse_hundredths("value"),
        {text: n and n * 100 for text, n in AMOUNT_CASES.items()},
    )


def test_parse_decimal_keeps_twelve_decimal_places_and_rejects_spaces(spark):
    valid_cases = {"$1,200": 1200, "-0.123456789012": Decimal("-0.123456789012")}
    assert_maps(
        spark,
        parsing.parse_decimal("value"),
        valid_cases | dict.fromkeys(["-", "#DIV/0!", " 8", "(8)"]),
    )


def test_parse_week_end_requires_valid_date_after_first_hyphen(spark):
    valid_cases = {
        "Jul 16 2023 - Jul 22 2023": date(2023, 7, 22),
        "anything-Feb 04 2023 ": date(2023, 2, 4),
    }
    invalid_inputs = [
        "a - Feb 30 2023",
        "a - July 22 2023",
        "a - Jul 22 23",
        "a - b - Jul 22 2023",
        "Jul 22 2023",
        None,
    ]
    assert_maps(
        spark,
        parsing.parse_week_end("value"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_timestamp_accepts_only_one_format(spark):
    invalid_inputs = [
        "2020-06-01 25:61:00",
        "2020-02-30 10:00:00",
        "2020-1-1 1:1:1",
        "2020-01-01",
        "2020-01-01T10:00:00",
    ]
    cases = {
        "2020-11-03 23:59:59": datetime(2020, 11, 3, 23, 59, 59),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(spark, parsing.parse_timestamp("value"), cases)


def test_flag_is_set_only_for_unsigned_decimal_one(spark):
    cases = dict.fromkeys(["1", " 1", "1.0"], True) | dict.fromkeys(
        ["0", "yes", "+1", "1e0", "11", None], False
    )
    assert_maps(spark, parsing.flag_is_set("value"), cases)


def test_recode_replaces_only_exact_matches(spark):
    assert_maps(
        spark,
        parsing.recode("value", {"55": "55-58"}),
        {"55": "55-58", "55 ": "55 ", None: None},
    )


def test_report_week_adds_one_when_year_starts_in_december(spark):
    cases = {
        "YTD 2023 (Jan 1 2023 - Jul 22 2023)": 29,
        "YTD 2023 (Dec 29 2022 - Jul 22 2023)": 30,
        None: 29,
    }
    assert_maps(spark, weeks.report_week(lit(date(2023, 7, 22)), "value"), cases)


def test_week_ending_returns_saturday_on_or_after_date(spark):
    cases = {date(2023, 7, 17): date(2023, 7, 22), date(2023, 7, 22): date(2023, 7, 22)}
    assert_maps(spark, weeks.week_ending("value"), cases, "date")
