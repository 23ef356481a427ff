"""Incrementally merged market totals and point-in-time share report history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tallyhouse.functions.exact import percent, round_half_even
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.market.sales import (
    TOTAL_TYPE,
    total,
    get_valid_lines,
    weekly_totals,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored_table import PartitionedTable

_GROUP_KEYS = ("week_end", "size_cluster", "price_cluster", "brand", "outlet")
_TOTALS_SCHEMA = (
    "week_end date, size_cluster string, price_cluster string, brand string, outlet string, "
    f"dollars {TOTAL_TYPE}, units {TOTAL_TYPE}, n_lines bigint, first_export date, last_export date"
)


def market_totals_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of sales totals by week, size, price band, brand and outlet, partitioned by week."""
    return PartitionedTable(spark, path, _TOTALS_SCHEMA, "week_end")


def merge_exports(
    table: PartitionedTable, lines: DataFrame, exports_per_batch: int = 30
) -> None:
    """Merge unprocessed exports into the table, oldest first. Late-arriving lines count toward their sales week."""
    for export_dates in table.applied.pending_batches(
        lines.select("export_date"), exports_per_batch
    ):
        batch = get_valid_lines(
            lines.filter(col("export_date").isin(export_dates))
        ).selectExpr(
            "*",
            "1L as n_lines",
            "export_date as first_export",
            "export_date as last_export",
        )
        table.merge(
            export_dates,
            _aggregate_totals(batch),
            lambda stored, new: _aggregate_totals(stored.unionByName(new)),
        )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*_GROUP_KEYS).agg(
        total("dollars"),
        total("units"),
        F.sum("n_lines").alias("n_lines"),
        F.min("first_export").alias("first_export"),
        F.max("last_export").alias("last_export"),
    )


def build_share_report_history(lines: DataFrame) -> DataFrame:
    """Build each export date's year-to-date share report, both point-in-time and revised for late-arriving lines.

    All reports are computed in one pass by unioning the sales with a placeholder row per report and brand.
    Within each brand and year, a running sum by export date gives the point-in-time (`known`) total, and a
    running sum by week gives the revised (`final`) total.
    """
    totals = weekly_totals(lines, "export_date", "brand")
    sales = materialize(
        totals.selectExpr(
            "export_date",
            "week_end",
            "year(week_end) as sales_year",
            "brand",
            "dollars",
        ),
        "export-totals",
    )
    # The unpartitioned window processes only one row per export date.
    report_dates = (
        sales.groupBy("export_date")
        .agg(F.max("week_end").alias("newest"))
        .selectExpr(
            "export_date", "max(newest) over (order by export_date) as week_end"
        )
        .withColumn("sales_year", year("week_end"))
    )
    placeholders = lookup(
        sales.select("sales_year", "brand").distinct(), report_dates, ["sales_year"]
    )

    def running_sum(order_col: str) -> str:
        return f"cast(sum(dollars) over (partition by brand, sales_year order by {order_col}) as {TOTAL_TYPE})"

    prefixes = ("known", "final")
    return (
        union_all([sales, placeholders])
        .selectExpr(
            "*",
            f"{running_sum('export_date')} as known_dollars",
            f"{running_sum('week_end')} as final_dollars",
        )
        .filter("dollars is null")
        .selectExpr(
            "*",
            *(
                f"sum({prefix}_dollars) over (partition by export_date) as {prefix}_all"
                for prefix in prefixes
            ),
        )
        .filter("known_dollars is not null")
        .select(
            col("export_date").alias("run_date"),
            "brand",
            col("week_end").alias("as_of_week"),
            *(f"{prefix}_dollars" for prefix in prefixes),
            *(
                round_half_even(percent(f"{prefix}_dollars", f"{prefix}_all"), 2).alias(
                    f"{prefix}_share"
                )
                for prefix in prefixes
            ),
        )
    )
