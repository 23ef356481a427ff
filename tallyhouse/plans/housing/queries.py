"""Property register reports and price model queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.housing import evaluation, features, register, valuation
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table, table_path

_TRANSFERS_TABLE = "property_transfers"


def _read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, _TRANSFERS_TABLE)


def _read_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.prepare_model_input(_read_transfers(spark, data_dir))


def property_screening_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rows for the five cities into 25 consecutive shards."""
    transfers = _read_transfers(spark, data_dir).select(
        "line_id", "transaction_id", "price", "town_city"
    )
    return register.assign_screening_shards(transfers)


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values per column, before and after the city filter."""
    return register.profile_register(_read_transfers(spark, data_dir))


def town_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every town spelling and whether it passes the city filter."""
    return register.build_town_directory(_read_transfers(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per town and year."""
    return register.estimate_price_quantiles(_read_transfers(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each region's categorical values."""
    return features.category_index(_read_model_input(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each urban sale's feature vector, using encodings fitted on its whole region."""
    sales = _read_model_input(spark, data_dir).select(
        "line_id", "region", "price", *features.FEATURE_COLUMNS
    )
    encodings = features.Encodings.fit(
        sales, ["region"], create_scratch_folder(spark, "encodings")
    )
    return encodings.apply(sales).drop(*features.FEATURE_COLUMNS)


def nested_sample_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each urban sale its nested sample and train/test splits."""
    return evaluation.assign_sample_splits(_read_model_input(spark, data_dir))


def baseline_price_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of predicting the previous year's mean price, as a baseline for the models."""
    return evaluation.compute_baseline_errors(_read_model_input(spark, data_dir))


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's lasso coefficient per region."""
    return valuation.compute_lasso_coefficients(_read_model_input(spark, data_dir))


def price_accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient-boosted model's test errors per town and property type."""
    return valuation.evaluate_by_segment(_read_model_input(spark, data_dir))


def price_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three models on the latest year after training on earlier years."""
    return evaluation.backtest_models(_read_model_input(spark, data_dir))


def price_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the candidate models and hyperparameters, flagging the best for each region."""
    return evaluation.tune_models(_read_model_input(spark, data_dir))
