"""Parse product tiles from stored search pages and check crawls for missing pages.

A listing is one crawl's search results for a brand at a retailer. An observation is a tile with a non-null model.
An offer is the first observation of a model in a listing.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    translate,
    try_element_at,
    when,
)

from tallyhouse.functions.parsing import MONEY_TYPE, lookup_value, match_or_null
from tallyhouse.operators.markup import Layout, Selector, extract_blocks
from tallyhouse.operators.rows import (
    filter_without_pushdown,
    keep_first,
    repartition_if_small,
    union_all,
)

LISTING_KEYS = ("area_id", "crawl_date", "channel", "brand")
OBSERVATION_ORDER = ("page_no", "page_id", "tile_pos")
OFFER_COLUMNS = ("price", "status", "clearance")
CLEARANCE = "Clearance"

# Matches a screen size like `65"` or a series code like `U75K`.
_TITLE_PARTS_PATTERN = '([0-9]+)"|([A-Z]+[0-9]+[A-Z]*)'


def extract_price(text: Column | str) -> Column:
    """Extract the first number from text like `Your price is $1,299.99`."""
    number = regexp_substr(replace(text, lit(",")), lit(r"[0-9]+(?:\.[0-9]{1,2})?"))
    return number.try_cast(MONEY_TYPE)


def extract_model(title: Column | str) -> Column:
    """Concatenate a title's size and series (both required): `Acme 65" Class - U75K Series` becomes `65U75K`."""
    sizes, series_codes = (
        regexp_extract_all(title, lit(_TITLE_PARTS_PATTERN), group) for group in (1, 2)
    )
    return concat(get(sizes, 0), get(series_codes, 1))


def _parse_sku_tile() -> dict[str, Column]:
    stock_text = col("stock_text")
    return {
        "model": col("label"),
        "price": extract_price("price_text"),
        "status": when(
            stock_text.isin("Sold Out", "Unavailable nearby"), stock_text
        ).otherwise(""),
        "clearance": when(isnotnull("sale_text"), CLEARANCE).otherwise(""),
    }


def _parse_title_tile() -> dict[str, Column]:
    # The stock text has the form `Delivery <status>`, e.g. `Delivery Available` or `Delivery Out of Stock`.
    is_available = substr("stock_text", lit(len("Delivery ") + 1)) == "Available"
    amount = match_or_null(
        translate("price_text", "$,", ""), r"[0-9]+(?:\.[0-9]{1,2}0*)?"
    )
    return {
        "model": extract_model("label"),
        "price": amount.try_cast(MONEY_TYPE),
        "status": when(is_available, "").when(~is_available, "Out of Stock"),
        "clearance": lit(""),
    }


@dataclass(frozen=True)
class Retailer:
    """A channel's page layout and the parser that converts its tile text to model and offer columns.

    `count_word` is the 1-based word index of the count in the `result_count` element. Negative values
    index from the end.
    """

    channel: str
    tiles: Layout
    read_tile: Callable[[], dict[str, Column]]
    page_size: int
    result_count: Selector
    count_word: int


VOLTIQUA = Retailer(
    channel="Voltiqua",
    tiles=Layout(
        Selector("li", "sku-item"),
        {
            "label": Selector("span", "sku-value"),
            "price_text": Selector("span", "sr-only"),
            "stock_text": Selector("div", "fulfillment-fulfillment-summary"),
            "sale_text": Selector("div", "pricing-price__sale-message"),
        },
    ),
    read_tile=_parse_sku_tile,
    page_size=18,
    result_count=Selector("div", "left-side"),
    count_word=3,
)
BULKHAVEN = Retailer(
    channel="Bulkhaven",
    tiles=Layout(
        Selector("div", "col-xs-6 col-lg-4 col-xl-3 product", exact=True),
        {
            "label": Selector("span", "description"),
            "price_text": Selector("div", "price"),
            "stock_text": Selector("p", "stock_status_msg"),
        },
    ),
    read_tile=_parse_title_tile,
    page_size=24,
    result_count=Selector("div", "results"),
    count_word=-1,
)
RETAILERS = (VOLTIQUA, BULKHAVEN)


def tiles(pages: DataFrame, retailers: Sequence[Retailer] = RETAILERS) -> DataFrame:
    """Extract the retailers' product tiles in one pass over the HTML. `model` is null if a tile has none."""
    blocks = extract_blocks(
        repartition_if_small(pages),
        {retailer.channel: retailer.tiles for retailer in retailers},
        by="channel",
    )
    channel_fields = [
        (col("channel") == retailer.channel, retailer.read_tile())
        for retailer in retailers
    ]
    columns = (
        coalesce(
            *(
                when(matches_channel, fields[name])
                for matches_channel, fields in channel_fields
            )
        ).alias(name)
        for name in ("model", *OFFER_COLUMNS)
    )
    return blocks.select(
        "page_id",
        col("block_pos").alias("tile_pos"),
        *LISTING_KEYS,
        "page_no",
        *columns,
    )


def extract_observations(
    pages: DataFrame, retailers: Sequence[Retailer] = RETAILERS
) -> DataFrame:
    return filter_without_pushdown(tiles(pages, retailers), "model is not null")


def deduplicate_offers(observations: DataFrame) -> DataFrame:
    """Keep the first observation of each model per listing."""
    return keep_first(observations, [*LISTING_KEYS, "model"], OBSERVATION_ORDER).drop(
        *OBSERVATION_ORDER
    )


def count_tiles(all_tiles: DataFrame) -> DataFrame:
    """Count total tiles and tiles skipped for a null model, per listing."""
    return all_tiles.groupBy(*LISTING_KEYS).agg(
        count("*").alias("n_tiles"), count_if(isnull("model")).alias("n_without_model")
    )


def page_coverage(
    pages: DataFrame, retailers: Sequence[Retailer] = RETAILERS
) -> DataFrame:
    """Compute each listing's expected and missing page counts from its result count.

    A page counts as present only if it shows a result count, which excludes responses to blocked requests.
    """
    page_sizes = {retailer.channel: retailer.page_size for retailer in retailers}
    stored_pages = pages.filter(col("channel").isin(*page_sizes)).selectExpr(
        *LISTING_KEYS, "page_no", "1 as n_stored"
    )
    page_counts = (
        union_all([_extract_result_counts(pages, retailers), stored_pages])
        .groupBy(*LISTING_KEYS, "page_no")
        .agg(
            F.sum("n_stored").alias("n_stored"),
            _first_result_count("page_id").alias("shown"),
        )
    )
    n_present = "count_if(shown is not null and page_no between 1 and expected_pages)"
    return (
        page_counts.withColumn(
            "result_count",
            _first_result_count("page_no").over(Window.partitionBy(*LISTING_KEYS)),
        )
        .withColumn(
            "expected_pages",
            ceil(col("result_count") / lookup_value("channel", page_sizes)).cast("int"),
        )
        .groupBy(*LISTING_KEYS, "result_count", "expected_pages")
        .agg(
            F.sum("n_stored").alias("n_stored"),
            expr(f"int(expected_pages - {n_present}) as n_missing"),
        )
        .select(
            *LISTING_KEYS, "n_stored", "result_count", "expected_pages", "n_missing"
        )
        .withColumn("is_complete", col("n_missing").eqNullSafe(0))
    )


def _extract_result_counts(
    pages: DataFrame, retailers: Sequence[Retailer]
) -> DataFrame:
    """Parse `shown` from each page that has a result count element, or null if the count is not numeric."""
    layouts = {
        retailer.channel: Layout(retailer.result_count, {"text": None})
        for retailer in retailers
    }
    token_index = lookup_value(
        "channel", {retailer.channel: retailer.count_word for retailer in retailers}
    )
    token = try_element_at(split("text", r"(?U)\s+"), token_index)
    return (
        extract_blocks(repartition_if_small(pages), layouts, by="channel")
        .filter("block_pos = 1")
        .select(
            *LISTING_KEYS,
            "page_no",
            "page_id",
            match_or_null(token, "[0-9]{1,9}").cast("int").alias("shown"),
        )
    )


def _first_result_count(order_col: str) -> Column:
    return min_by("shown", when(isnotnull("shown"), col(order_col)))
