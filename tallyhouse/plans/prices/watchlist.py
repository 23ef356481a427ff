"""Reconcile observations with the manually maintained watchlist. A crawl covers one area on one date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, expr, lit, trim, upper

from tallyhouse.operators.joins import add_missing_rows, lookup
from tallyhouse.operators.rows import keep_first, union_all
from tallyhouse.plans.prices.listings import (
    CLEARANCE,
    LISTING_KEYS,
    OFFER_COLUMNS,
    deduplicate_offers,
)

CRAWL_KEYS = ("area_id", "crawl_date")
MODEL_KEYS = ("channel", "brand", "model")
PRODUCT_DIVISION = "TV"


def deduplicate_watchlist(watchlist: DataFrame) -> DataFrame:
    """Keep the first entry for each model and assign a sequential `row_order` in watchlist order."""
    models = keep_first(
        watchlist.dropna(subset=list(MODEL_KEYS)), MODEL_KEYS, ["ordinal"]
    )
    return models.withColumn(
        "row_order", expr("row_number() over (order by ordinal)")
    ).drop("ordinal")


def filter_watched_observations(
    observations: DataFrame, watchlist: DataFrame
) -> DataFrame:
    return lookup(observations, watchlist.select(*MODEL_KEYS), MODEL_KEYS, "left_semi")


def get_priced_offers(observations: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return watched models' offers with a non-null price, enriched with watchlist attributes."""
    priced_offers = deduplicate_offers(
        filter_watched_observations(observations, watchlist)
    ).filter("price is not null")
    return lookup(priced_offers, deduplicate_watchlist(watchlist), MODEL_KEYS)


def build_price_monitor_report(
    pages: DataFrame, observations: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return one row per crawl in `pages` and watched model: its offer, or a placeholder with `found` false."""
    matched_offers = deduplicate_offers(
        filter_watched_observations(observations, watchlist)
    ).withColumn("found", lit(True))
    return add_missing_rows(
        matched_offers,
        pages.select(*CRAWL_KEYS).distinct(),
        deduplicate_watchlist(watchlist),
        MODEL_KEYS,
    ).selectExpr(
        *CRAWL_KEYS,
        f"'{PRODUCT_DIVISION}' as product_division",
        *MODEL_KEYS,
        "weekofyear(crawl_date) as week_of_year",
        "category",
        "coalesce(model_year, 0) as model_year",
        "series",
        "size_inch",
        *OFFER_COLUMNS,
        "'' as note",
        "coalesce(found, false) as found",
        "row_order",
    )


def watchlist_gaps(report: DataFrame) -> DataFrame:
    """Aggregate `build_price_monitor_report` output into model counts and missing models per listing.

    The `missing_models` array is in watchlist order and bounded by the size of the watchlist.
    """
    missing_models_expr = (
        "sort_array(collect_list(if(found, null, struct(row_order, model)))).model"
    )
    return report.groupBy(*LISTING_KEYS).agg(
        expr("count(*) as n_watched"),
        expr("count_if(found) as n_found"),
        expr("count_if(status != '') as n_unavailable"),
        expr(f"count_if(clearance = '{CLEARANCE}') as n_clearance"),
        expr(f"{missing_models_expr} as missing_models"),
    )


def find_unwatched_models(observations: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return models not on the watchlist, with their observation and area counts, date range and price range."""
    return (
        lookup(
            observations.select(*MODEL_KEYS, *CRAWL_KEYS, "price"),
            watchlist.select(*MODEL_KEYS),
            MODEL_KEYS,
            "left_anti",
        )
        .groupBy(*MODEL_KEYS)
        .agg(
            count("*").alias("n_sightings"),
            count_distinct("area_id").alias("n_areas"),
            F.min("crawl_date").alias("first_seen"),
            F.max("crawl_date").alias("last_seen"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def find_stale_entries(observations: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return watchlist entries that match no observation and therefore only produce placeholder rows.

    If an entry matches after normalizing case and trimming spaces, `seen_as` is the observed model and
    `n_sightings` counts the observations a corrected entry would match. The rest are presumably discontinued.
    """
    normalized_key = array(*(upper(trim(name)) for name in MODEL_KEYS)).alias("loose")
    observation_counts = observations.groupBy(*MODEL_KEYS).agg(
        count("*").alias("n_sightings")
    )
    key_variants = (
        union_all(
            [
                observation_counts,
                deduplicate_watchlist(watchlist).select(*MODEL_KEYS, "row_order"),
            ]
        )
        .groupBy(*MODEL_KEYS, normalized_key)
        .agg(
            F.max("row_order").alias("row_order"), F.max("n_sightings").alias("n_exact")
        )
    )
    window_clause = "over (partition by loose)"
    return (
        key_variants.selectExpr(
            "*",
            f"min(if(n_exact > 0, model, null)) {window_clause} as seen_as",
            f"coalesce(sum(n_exact) {window_clause}, 0) as n_sightings",
        )
        .filter("n_exact is null")
        .select(*MODEL_KEYS, "row_order", "seen_as", "n_sightings")
    )
