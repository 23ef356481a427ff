"""Pure-Python reference implementation of the price monitor's rules, used to verify the Spark plans."""

import re
from collections import defaultdict
from decimal import Decimal
from functools import cache
from operator import itemgetter

from tests import html_tree
from tests.awkward_tables import read_records

MODEL_KEYS = ("channel", "brand", "model")
CRAWL_KEYS = ("area_id", "crawl_date")


def group_records(records, *keys) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[itemgetter(*keys)(record)].append(record)
    return dict(groups)


def _parse_price(match):
    value = match and Decimal(match[0])
    return value if match and value < 10**16 and value == round(value, 2) else None


def _parse_sku_tile(tile):
    stock_status = tile.field("div", "fulfillment-fulfillment-summary")
    return {
        "model": tile.field("span", "sku-value"),
        "price": _parse_price(
            re.search(
                r"\d+(\.\d\d?)?", (tile.field("span", "sr-only") or "").replace(",", "")
            )
        ),
        "status": (
            stock_status if stock_status in ("Sold Out", "Unavailable nearby") else ""
        ),
        "clearance": (
            ""
            if tile.field("div", "pricing-price__sale-message") is None
            else "Clearance"
        ),
    }


def _parse_title_tile(tile):
    parts = re.findall(
        r'([0-9]+)"|([A-Z]+[0-9]+[A-Z]*)', tile.field("span", "description") or ""
    )
    stock_status = tile.field("p", "stock_status_msg")
    return {
        "model": parts[0][0] + parts[1][1] if len(parts) > 1 else None,
        "price": _parse_price(
            re.fullmatch(
                r"\d+(\.\d+)?", re.sub("[$,]", "", tile.field("div", "price") or "")
            )
        ),
        "status": (
            None
            if stock_status is None
            else {"Available": ""}.get(stock_status[9:], "Out of Stock")
        ),
        "clearance": "",
    }


_TILE_PARSERS = {
    "Voltiqua": ("li", "sku-item", _parse_sku_tile),
    "Bulkhaven": ("div", "col-xs-6 col-lg-4 col-xl-3 product", _parse_title_tile),
}


@cache
def pages(data_dir):
    """Return both retailers' pages ordered by page number and ID, with the parsed HTML in `tree`."""
    records = sorted(
        read_records(data_dir, "listing_pages"), key=itemgetter("page_no", "page_id")
    )
    return [
        {**page, "tree": html_tree.parse(page["html"])}
        for page in records
        if page["channel"] in _TILE_PARSERS
    ]


@cache
def tiles(data_dir):
    return [
        {**page, "tile_pos": position, **_TILE_PARSERS[page["channel"]][2](tile)}
        for page in pages(data_dir)
        for position, tile in enumerate(
            page["tree"].find_all(*_TILE_PARSERS[page["channel"]][:2]), 1
        )
    ]


def expected_sightings(data_dir):
    return [tile for tile in tiles(data_dir) if tile["model"] is not None]


def expected_offers(data_dir):
    """Return the first listing of each model per crawl, ordered by crawl date."""
    offers = (
        group[0]
        for group in group_records(
            expected_sightings(data_dir), *CRAWL_KEYS, *MODEL_KEYS
        ).values()
    )
    return sorted(offers, key=itemgetter("crawl_date"))


def filter_priced(records):
    return [record for record in records if record["price"] is not None]


def load_watchlist(data_dir):
    """Return the first watchlist entry for each model, keyed by (channel, brand, model)."""
    entries = group_records(
        sorted(read_records(data_dir, "watchlist"), key=itemgetter("ordinal")),
        *MODEL_KEYS
    )
    valid_keys = [key for key in entries if None not in key]
    return {
        key: {**entries[key][0], "row_order": row_order}
        for row_order, key in enumerate(valid_keys, 1)
    }


def expected_report(data_dir):
    offers = group_records(expected_offers(data_dir), *CRAWL_KEYS, *MODEL_KEYS)
    watchlist = load_watchlist(data_dir)
    return [
        {
            **dict.fromkeys(["price", "status", "clearance"]),
            **offers.get((area_id, crawl_date, *model_key), [{}])[0],
            **entry,
            **{
                "area_id": area_id,
                "crawl_date": crawl_date,
                "product_division": "TV",
                "note": "",
            },
            "week_of_year": crawl_date.isocalendar().week,
            "model_year": entry["model_year"] or 0,
            "found": (area_id, crawl_date, *model_key) in offers,
        }
        for area_id, crawl_date in group_records(
            read_records(data_dir, "listing_pages"), *CRAWL_KEYS
        )
        for model_key, entry in watchlist.items()
    ]


def expected_price_board(data_dir):
    """Return the expected price board rows after all pages have been ingested."""
    watchlist = load_watchlist(data_dir)
    get_offer_fields = itemgetter("crawl_date", "price", "status", "clearance")
    return [
        (*key, *get_offer_fields(max(group, key=itemgetter("crawl_date"))), len(group))
        for key, group in group_records(
            filter_priced(expected_sightings(data_dir)), "area_id", *MODEL_KEYS
        ).items()
        if key[1:] in watchlist
    ]
