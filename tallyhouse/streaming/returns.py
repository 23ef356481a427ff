"""Streaming z-test of return rates with and without installation support."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.proportions import ALPHA, two_proportion_ztest
from tallyhouse.plans.returns.rates import (
    build_cohort_aggregates,
    prepare_return_records,
)
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import run_updates

_KEYS = ("product", "outlet")
_SCHEMA = (
    "product string, outlet string, x1 bigint, n1 bigint, x2 bigint, n2 bigint, last_week date, z double, "
    "p_value double, reject boolean"
)


def stream_return_monitor(
    spark: SparkSession,
    inbox: str,
    table: str,
    *,
    alpha: float = ALPHA,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> KeyedTable:
    """Update the z-test of return rates with and without installation support for each product and outlet.

    No watermark is set, so late data is never dropped. The state holds one row per product and outlet.
    """
    monitor_table = KeyedTable(spark, table, _SCHEMA, _KEYS)
    counts_df = (
        prepare_return_records(
            stream_table(spark, inbox, "product_returns", files_per_batch)
        )
        .dropna(subset=[*_KEYS, "install_support"])
        .groupBy(*_KEYS)
        .agg(
            *build_cohort_aggregates("install_support"),
            F.max("week_end").alias("last_week"),
        )
    )
    run_updates(
        two_proportion_ztest(counts_df, alpha),
        monitor_table,
        monitor_table.upsert,
        every,
    )
    return monitor_table
