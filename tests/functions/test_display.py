from pyspark.sql.functions import col

from tallyhouse.functions import display
from tests.helpers import assert_maps


def test_format_signed_adds_plus_only_to_positive_values(spark):
    cases = {37.5: "+37.5", 0.0: "0.0", -2.0: "-2.0", None: None}
    assert_maps(spark, display.format_signed(col("value"), 1), cases, "double")


def test_format_percentage_drops_one_trailing_zero(spark):
    cases = {50.0: "50.0%", 54.55: "54.55%", 0.0: "0.0%", 100.0: "100.0%"}
    assert_maps(spark, display.format_percentage(col("value")), cases, "double")


def test_dollars_omits_trailing_decimal_zeros_and_exponent(spark):
    cases = {
        80.0: "$80",
        -40.0: "$-40",
        1204.5: "$1204.5",
        0.0: "$0",
        1e12: "$1000000000000",
    }
    assert_maps(spark, display.dollars(col("value")), cases, "double")
