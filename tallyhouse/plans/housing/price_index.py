"""A yearly like-for-like price index per town, adjusted for changes in the mix of properties sold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    product,
    substring_index,
    when,
    year,
)

from tallyhouse.plans.housing.releases import get_current_register

_CDC_COLUMNS = ("transaction_id", "release_month", "line_id", "record_status")
_REQUIRED_COLUMNS = ("town_city", "transfer_date", "postcode", "property_type", "price")


def price_index(transfers: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres price index (base 100) per town and year.

    Prices are compared within segments (property type and outward postcode) with sales in both the current and
    previous year. A year with no such segment starts a new chain. The windows run on aggregated data: one row
    per segment and year, or per town and year.
    """
    sales = (
        get_current_register(transfers.select(*_CDC_COLUMNS, *_REQUIRED_COLUMNS))
        .dropna(subset=list(_REQUIRED_COLUMNS))
        .filter("price > 0")
    )
    location = substring_index("postcode", " ", 1).alias("location")
    town_window = Window.partitionBy("town_city").orderBy("transfer_year")
    segment_window = Window.partitionBy("town_city", "property_type", "location")
    prev_year_window = segment_window.orderBy("transfer_year").rangeBetween(-1, -1)
    chain_window = Window.partitionBy("town_city", "base_year").orderBy("transfer_year")
    return (
        sales.groupBy(
            "town_city",
            "property_type",
            location,
            year("transfer_date").alias("transfer_year"),
        )
        .agg(count("*").alias("n"), avg("price").alias("mean"))
        .withColumns(
            {
                f"{name}_before": F.max(name).over(prev_year_window)
                for name in ("n", "mean")
            }
        )
        .groupBy("town_city", "transfer_year")
        .agg(
            expr("sum(n) as n_sales"),
            expr("count(n_before) as n_segments"),
            expr("sum(n_before * mean) / sum(n_before * mean_before) as price_ratio"),
        )
        .withColumn(
            "base_year",
            F.max(when(isnull("price_ratio"), col("transfer_year"))).over(town_window),
        )
        .withColumn(
            "price_index",
            100 * product(coalesce("price_ratio", lit(1.0))).over(chain_window),
        )
    )
