"""Streaming aggregation of point-of-sale lines into weekly brand totals and shares."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year

from tallyhouse.functions.exact import percent, round_half_even
from tallyhouse.plans.market.sales import TOTAL_TYPE, total, get_valid_lines
from tallyhouse.sources.stored_table import PartitionedTable
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import run_updates

_KEYS = ("week_end", "brand")
_SCHEMA = (
    f"week_end date, brand string, n_lines bigint, dollars {TOTAL_TYPE}, units {TOTAL_TYPE}, "
    "dollar_share double, sales_year int"
)


def stream_brand_share(
    spark: SparkSession,
    inbox: str,
    table: str,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> PartitionedTable:
    """Update each brand's weekly totals and dollar share as export files arrive in `inbox`.

    No watermark is set, so late data is never dropped. The state holds one row per week and brand.
    """
    share_table = PartitionedTable(spark, table, _SCHEMA, "sales_year")
    totals_df = (
        get_valid_lines(stream_table(spark, inbox, "pos_weekly", files_per_batch))
        .groupBy(*_KEYS)
        .agg(count("*").alias("n_lines"), total("dollars"), total("units"))
        .withColumn("sales_year", year("week_end"))
    )
    run_updates(
        totals_df,
        share_table,
        partial(share_table.merge, combine=_recompute_shares),
        every,
    )
    return share_table


def _recompute_shares(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Upsert the changed totals and recompute dollar shares.

    A change to one brand's total affects the share of every brand in that week.
    """
    totals_df = (
        stored.select(*changed.columns)
        .join(changed, list(_KEYS), "left_anti")
        .unionByName(changed)
    )
    market_df = totals_df.selectExpr(
        "*", "sum(dollars) over (partition by week_end) as market_dollars"
    )
    return market_df.withColumn(
        "dollar_share", round_half_even(percent("dollars", "market_dollars"), 1)
    )
