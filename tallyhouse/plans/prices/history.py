"""Maintain a table of each model's latest and lowest price per area and retailer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.functions.parsing import MONEY_TYPE
from tallyhouse.plans.prices.listings import (
    OFFER_COLUMNS,
    deduplicate_offers,
    extract_observations,
)
from tallyhouse.plans.prices.watchlist import MODEL_KEYS
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import materialize, release

_KEYS = ("area_id", *MODEL_KEYS)
_SCHEMA = (
    "area_id bigint, channel string, brand string, model string, first_seen date, last_seen date, "
    f"n_crawls bigint, price {MONEY_TYPE}, lowest_price {MONEY_TYPE}, status string, clearance string"
)


def price_history_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _SCHEMA, _KEYS)


def merge_crawls(table: KeyedTable, pages: DataFrame, dates_per_batch: int = 2) -> None:
    """Upsert all unprocessed crawl dates. A late-arriving crawl never overwrites a newer price."""
    for dates in table.applied.pending_batches(
        pages.select("crawl_date"), dates_per_batch
    ):
        batch = materialize(
            deduplicate_offers(
                extract_observations(pages.filter(col("crawl_date").isin(dates)))
            )
            .withColumnRenamed("crawl_date", "last_seen")
            .selectExpr(
                "*",
                "last_seen as first_seen",
                "1L as n_crawls",
                "price as lowest_price",
            ),
            "offers",
        )
        table.upsert(dates, _merge_batch(table.read(only=batch), batch))
        release(batch)


def _merge_batch(existing_rows: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        existing_rows.unionByName(batch)
        .groupBy(*_KEYS)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("n_crawls").alias("n_crawls"),
            F.min("lowest_price").alias("lowest_price"),
            F.max(struct("last_seen", *OFFER_COLUMNS)).alias("latest"),
        )
        .select("*", "latest.*")
    )
