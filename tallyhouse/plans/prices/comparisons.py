"""Compare offer prices across crawls, retailers and brands, and against point-of-sale prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.exact import percent_change, round_half_even
from tallyhouse.functions.parsing import MONEY_TYPE
from tallyhouse.functions.weeks import week_ending
from tallyhouse.plans.market.sales import weekly_totals
from tallyhouse.plans.market.settings import OWN_BRAND
from tallyhouse.plans.prices.listings import BULKHAVEN, VOLTIQUA
from tallyhouse.plans.prices.watchlist import CRAWL_KEYS, MODEL_KEYS

# The point-of-sale export groups all screens above this size into one bucket.
LARGEST_NAMED_SIZE = 75


def detect_price_changes(offers: DataFrame) -> DataFrame:
    """Return offers whose price differs from the model's previous non-null price in the area, however old."""
    date_window = Window.partitionBy("area_id", *MODEL_KEYS).orderBy("crawl_date")
    lag_cols = {
        "previous_date": lag("crawl_date").over(date_window),
        "previous_price": lag("price").over(date_window),
    }
    change_pct = round_half_even(percent_change("price", "previous_price"), 1).alias(
        "change_pct"
    )
    return (
        offers.filter("price is not null")
        .withColumns(lag_cols)
        .filter("price != previous_price")
        .select(
            "area_id",
            *MODEL_KEYS,
            "crawl_date",
            "previous_date",
            "price",
            "previous_price",
            change_pct,
            "clearance",
        )
    )


def channel_price_gap(
    offers: DataFrame,
    channel_a: str = VOLTIQUA.channel,
    channel_b: str = BULKHAVEN.channel,
) -> DataFrame:
    """Aggregate the price gap (`channel_a` minus `channel_b`) per date and model, over areas with both prices."""
    price_a, price_b = (
        F.max(when(col("channel") == name, col("price")))
        for name in (channel_a, channel_b)
    )
    return (
        offers.groupBy(*CRAWL_KEYS, "brand", "model")
        .agg((price_a - price_b).cast(MONEY_TYPE).alias("gap"))
        .filter("gap is not null")
        .groupBy("crawl_date", "brand", "model")
        .agg(
            count("*").alias("n_areas"),
            expr("count_if(gap < 0)").alias(f"n_{channel_a.lower()}_cheaper"),
            expr("count_if(gap > 0)").alias(f"n_{channel_b.lower()}_cheaper"),
            F.min("gap").alias("min_gap"),
            F.max("gap").alias("max_gap"),
            expr("double(sum(gap)) / count(*)").alias("mean_gap"),
        )
    )


def competitor_price_match(
    priced_offers: DataFrame, own_brand: str = OWN_BRAND
) -> DataFrame:
    """Match each own-brand offer to the cheapest in-stock competitor with the same retailer, category and size.

    Uses a window instead of a self-join. Each window partition is bounded by the size of the watchlist.
    """
    segment_window = Window.partitionBy(*CRAWL_KEYS, "channel", "category", "size_inch")
    is_own_brand = col("brand") == own_brand
    is_rival = ~is_own_brand & expr(
        "status = '' and category is not null and size_inch is not null"
    )
    cheapest_rival = F.min(
        when(is_rival, struct("price", "row_order", "brand", "model"))
    )
    return (
        priced_offers.withColumns(
            {
                "n_rivals": count_if(is_rival).over(segment_window),
                "rival": cheapest_rival.over(segment_window),
            }
        )
        .filter(is_own_brand)
        .selectExpr(
            *CRAWL_KEYS,
            "channel",
            "model",
            "price",
            "n_rivals",
            *(f"rival.{name} as rival_{name}" for name in ("brand", "model", "price")),
            f"cast(price - rival.price as {MONEY_TYPE}) as price_gap",
        )
    )


def compare_shelf_to_market_price(
    priced_offers: DataFrame, sales_lines: DataFrame
) -> DataFrame:
    """Compare the mean advertised price with the average selling price per week, brand and screen size."""
    keys = ["week_end", "brand", "size_cluster"]
    size_cluster_expr = f"if(size_inch > {LARGEST_NAMED_SIZE}, '>{LARGEST_NAMED_SIZE}', string(size_inch))"
    shelf_prices = (
        priced_offers.filter("size_inch is not null")
        .withColumns(
            {
                "week_end": week_ending("crawl_date"),
                "size_cluster": expr(size_cluster_expr),
            }
        )
        .groupBy(*keys)
        .agg(
            expr("count(*) as n_offers"),
            expr("double(sum(price)) / count(*) as shelf_price"),
        )
    )
    avg_selling_price = expr(
        "try_divide(double(sum(dollars)), double(sum(units))) as market_price"
    )
    market_prices = (
        weekly_totals(sales_lines, "brand", "size_cluster")
        .groupBy(*keys)
        .agg(avg_selling_price)
    )
    shelf_index = try_divide("shelf_price", "market_price") * 100
    return shelf_prices.join(market_prices, keys, "left").withColumn(
        "shelf_index", shelf_index
    )
