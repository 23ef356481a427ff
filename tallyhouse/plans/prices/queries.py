"""Price monitor report queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.prices import comparisons, jobs, listings, watchlist
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table, table_path


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.extract_observations(_read_pages(spark, data_dir))


def _read_priced_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlist.get_priced_offers(
        _read_observations(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def sku_tile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations from the retailer whose tiles have an explicit model field."""
    return listings.extract_observations(
        _read_pages(spark, data_dir), [listings.VOLTIQUA]
    )


def title_tile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations from the retailer whose models are parsed from titles."""
    return listings.extract_observations(
        _read_pages(spark, data_dir), [listings.BULKHAVEN]
    )


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected, stored and missing result pages for each listing."""
    return listings.page_coverage(_read_pages(spark, data_dir))


def price_monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crawl and watched model, with placeholders for models not found."""
    pages = _read_pages(spark, data_dir)
    return watchlist.build_price_monitor_report(
        pages,
        listings.extract_observations(pages),
        read_table(spark, data_dir, "watchlist"),
    )


def watchlist_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize found, unavailable, clearance and missing watched models per crawl, retailer and brand."""
    return watchlist.watchlist_gaps(price_monitor_report(spark, data_dir))


def unwatched_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed models that are not on the watchlist."""
    return watchlist.find_unwatched_models(
        _read_observations(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def stale_watchlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist entries that never matched, with the observed spelling for mistyped ones."""
    return watchlist.find_stale_entries(
        _read_observations(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price increases and decreases between crawls."""
    return comparisons.detect_price_changes(
        listings.deduplicate_offers(_read_observations(spark, data_dir))
    )


def channel_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two retailers' prices for the same model, area and crawl date."""
    return comparisons.channel_price_gap(
        listings.deduplicate_offers(_read_observations(spark, data_dir))
    )


def competitor_price_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest comparable competitor for each own-brand offer."""
    return comparisons.competitor_price_match(_read_priced_offers(spark, data_dir))


def shelf_vs_market_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare advertised prices with average selling prices."""
    sales_lines = read_table(spark, data_dir, "pos_weekly")
    return comparisons.compare_shelf_to_market_price(
        _read_priced_offers(spark, data_dir), sales_lines
    )


def price_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all crawls in batches into a new price history table and return its contents."""
    scratch_dir = create_scratch_folder(spark, "price-history")
    return jobs.merge_price_history(
        spark, table_path(data_dir, "listing_pages"), scratch_dir
    ).read()
