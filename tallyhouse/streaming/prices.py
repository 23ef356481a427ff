"""Track the latest price of each watchlist model from a stream of retailer pages."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from tallyhouse.functions.parsing import MONEY_TYPE
from tallyhouse.plans.prices.listings import (
    OBSERVATION_ORDER,
    OFFER_COLUMNS,
    extract_observations,
)
from tallyhouse.plans.prices.watchlist import MODEL_KEYS, filter_watched_observations
from tallyhouse.sources.csv_files import read_lookup
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import run_updates

_KEYS = ("area_id", *MODEL_KEYS)
_SCHEMA = (
    f"area_id bigint, channel string, brand string, model string, crawl_date date, price {MONEY_TYPE}, "
    "status string, clearance string, n_sightings bigint"
)


def stream_price_board(
    spark: SparkSession,
    inbox: str,
    watchlist: str,
    table: str,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> KeyedTable:
    """Upsert each watchlist model's latest price and stock status as page files arrive in `inbox`.

    The state holds each model's top-ranked observation (latest crawl date first), so arrival order does not matter.
    """
    price_table = KeyedTable(spark, table, _SCHEMA, _KEYS)
    priced_df = extract_observations(
        stream_table(spark, inbox, "listing_pages", files_per_batch)
    ).filter("price is not null")
    sort_key = struct(
        expr("-unix_date(crawl_date) as age"),
        *OBSERVATION_ORDER,
        "crawl_date",
        *OFFER_COLUMNS,
    )
    latest_df = (
        filter_watched_observations(
            priced_df, read_lookup(spark, watchlist, "watchlist")
        )
        .groupBy(*_KEYS)
        .agg(F.min(sort_key).alias("latest"), count("*").alias("n_sightings"))
        .select(*_KEYS, "latest.*", "n_sightings")
    )
    run_updates(latest_df, price_table, price_table.upsert, every)
    return price_table
