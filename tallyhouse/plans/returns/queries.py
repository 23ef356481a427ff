"""Return rate test queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.returns import rates
from tallyhouse.sources.tables import read_table


def _read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_returns")


def return_rate_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether return rates differ between sales with and without installation support."""
    return rates.run_cohort_tests(_read_returns(spark, data_dir))


def return_cause_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen installation support, promotion and home delivery as factors in each product's return rate."""
    return rates.screen_return_factors(_read_returns(spark, data_dir))


def return_stratified_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each factor's effect on return rates across all products, controlling for product mix."""
    return rates.run_stratified_tests(_read_returns(spark, data_dir))


def return_batch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each production batch's return rate against the product's other batches."""
    return rates.run_batch_tests(_read_returns(spark, data_dir))


def weekly_return_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which a product's return rate is significantly above its historical rate."""
    return rates.compute_weekly_alerts(_read_returns(spark, data_dir))
