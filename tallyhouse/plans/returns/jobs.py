"""Batch job entry point for the return rate test."""

from pyspark.sql import SparkSession

from tallyhouse.operators.proportions import ALPHA
from tallyhouse.plans.returns.rates import run_cohort_tests, format_test_results
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.outputs import Output, write_table
from tallyhouse.sources.tables import SCHEMAS


def publish_return_test(
    spark: SparkSession,
    returns: str,
    output: str,
    *,
    alpha: float = ALPHA,
    multiline: bool = False
) -> Output:
    """Test whether installation support affects the return rate, and publish the statistics and decision."""
    records = read_csv(spark, returns, SCHEMAS["product_returns"], multiline=multiline)
    results = write_table(run_cohort_tests(records, alpha=alpha), output, "return_test")
    write_table(
        format_test_results(results.read()), output, "return_test_report", "csv"
    )
    return results
