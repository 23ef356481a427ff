"""Batch job entry points for the price monitor."""

from pyspark.sql import SparkSession

from tallyhouse.plans.prices import history, listings
from tallyhouse.plans.prices.watchlist import build_price_monitor_report
from tallyhouse.sources.csv_files import read_lookup
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.outputs import Output, write_partitioned
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_parquet


def publish_price_monitor(
    spark: SparkSession, pages: str, watchlist: str, output: str
) -> Output:
    """Publish each watched model's price per crawl, from a Parquet table of pages and a CSV watchlist.

    Also writes counts of tiles without a model. Both outputs overwrite only the `crawl_date` partitions
    present in the input.
    """
    pages_df = read_parquet(spark, pages, "listing_pages")
    watchlist_df = read_lookup(spark, watchlist, "watchlist")
    tiles = materialize(listings.tiles(pages_df), "tiles")
    write_partitioned(
        listings.count_tiles(tiles),
        output,
        "tile_counts",
        "crawl_date",
        keep_others=True,
    )
    report = build_price_monitor_report(
        pages_df, tiles.filter("model is not null"), watchlist_df
    )
    return write_partitioned(
        report, output, "price_monitor", "crawl_date", keep_others=True
    )


def merge_price_history(
    spark: SparkSession, pages: str, table: str, *, dates_per_batch: int = 2
) -> KeyedTable:
    """Merge a Parquet table of crawled pages into the price history table, processing each date once."""
    history_table = history.price_history_table(spark, table)
    history.merge_crawls(
        history_table, read_parquet(spark, pages, "listing_pages"), dates_per_batch
    )
    return history_table
