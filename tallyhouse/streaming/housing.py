"""Streaming price prediction for newly registered property sales."""

from pyspark.sql import SparkSession

from tallyhouse.plans.housing.register import prepare_model_input
from tallyhouse.plans.housing.valuation import Valuer
from tallyhouse.sources.outputs import Output
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import run_stream


def stream_price_scoring(
    spark: SparkSession,
    inbox: str,
    models: str,
    table: str,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> Output:
    """Score each urban sale arriving in `inbox` with the saved models and append its predicted price.

    Spark's file sink logs the files of each committed micro-batch, which makes the appends exactly-once.
    """
    input_df = prepare_model_input(
        stream_table(spark, inbox, "property_transfers", files_per_batch)
    )
    scored_df = Valuer.load(spark, models).value(input_df)
    predictions_df = scored_df.select(
        "line_id", "region", "release_month", "price", "predicted_price"
    )
    path = f"{table}/rows"
    run_stream(
        predictions_df.writeStream.format("parquet").option("path", path), table, every
    )
    return Output(spark, path, predictions_df.schema)
