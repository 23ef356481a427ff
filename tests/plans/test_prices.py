"""Test the price monitor against a pure-Python reference implementation on typical, edge-case and empty tables."""

import math
import re
from datetime import date, timedelta
from fractions import Fraction
from itertools import pairwise
from operator import itemgetter
from statistics import mean

import pytest

from tallyhouse.plans.market.sql import MARKET_TOTALS
from tallyhouse.plans.prices import jobs, queries
from tallyhouse.sources import folders
from tallyhouse.sources.tables import table_path
from tests import price_rules as rules
from tests.awkward_tables import read_records, write_parquet
from tests.helpers import assert_has_records, assert_same_rows, run_sql, stopping_at
from tests.price_rules import CRAWL_KEYS, MODEL_KEYS, group_records, filter_priced


def column(records, name):
    return [record[name] for record in records]


@pytest.mark.parametrize(
    ("query", "channel"),
    [
        (queries.sku_tile_listings, "Voltiqua"),
        (queries.title_tile_listings, "Bulkhaven"),
    ],
)
def test_tile_listings(spark, data_dir, query, channel):
    assert_has_records(
        query(spark, data_dir),
        group_records(rules.expected_sightings(data_dir), "channel").get(channel, []),
    )


def test_page_coverage(spark, data_dir):
    def parse_result_count(page, css_class, word_slice):
        words = (page["tree"].field("div", css_class) or "").split()
        return (
            int(words[word_slice][0])
            if re.fullmatch("[0-9]{1,9}", "".join(words[word_slice]))
            else None
        )

    layouts = {
        "Voltiqua": (18, "left-side", slice(2, 3)),
        "Bulkhaven": (24, "results", slice(-1, None)),
    }
    expected = []
    for key, pages in group_records(
        rules.pages(data_dir), *CRAWL_KEYS, "channel", "brand"
    ).items():
        page_size, *count_locator = layouts[key[2]]
        pages_with_count = [
            page
            for page in pages
            if parse_result_count(page, *count_locator) is not None
        ]
        metrics = [None] * 3
        if pages_with_count:
            n_results = parse_result_count(pages_with_count[0], *count_locator)
            page_range = range(1, math.ceil(n_results / page_size) + 1)
            metrics = [
                n_results,
                len(page_range),
                len(set(page_range) - set(column(pages_with_count, "page_no"))),
            ]
        expected.append((*key, len(pages), *metrics, metrics[2] == 0))
    assert_same_rows(queries.page_coverage(spark, data_dir).collect(), expected)


def test_price_monitor_report(spark, data_dir):
    assert_has_records(
        queries.price_monitor_report(spark, data_dir), rules.expected_report(data_dir)
    )


def test_watchlist_gaps(spark, data_dir):
    expected = [
        (
            *key,
            len(rows),
            *(
                sum(map(bool, column(rows, name)))
                for name in ("found", "status", "clearance")
            ),
            [row["model"] for row in rows if not row["found"]],
        )
        for key, rows in group_records(
            rules.expected_report(data_dir), *CRAWL_KEYS, "channel", "brand"
        ).items()
    ]
    assert_same_rows(queries.watchlist_gaps(spark, data_dir).collect(), expected)


def test_unwatched_models(spark, data_dir):
    watchlist = rules.load_watchlist(data_dir)
    expected = [
        (
            *model_key,
            len(listings),
            len(set(column(listings, "area_id"))),
            *(agg(column(listings, "crawl_date")) for agg in (min, max)),
            *(
                agg(column(filter_priced(listings), "price"), default=None)
                for agg in (min, max)
            ),
        )
        for model_key, listings in group_records(
            rules.expected_sightings(data_dir), *MODEL_KEYS
        ).items()
        if model_key not in watchlist
    ]
    assert_same_rows(queries.unwatched_models(spark, data_dir).collect(), expected)


def test_stale_watchlist_entries(spark, data_dir):
    def normalize(key):
        return [part.strip(" ").upper() for part in key]

    by_model = group_records(rules.expected_sightings(data_dir), *MODEL_KEYS)
    expected = []
    for model_key, entry in rules.load_watchlist(data_dir).items():
        if model_key not in by_model:
            matches = [
                row
                for key in by_model
                if normalize(key) == normalize(model_key)
                for row in by_model[key]
            ]
            expected.append(
                (
                    *model_key,
                    entry["row_order"],
                    min(column(matches, "model"), default=None),
                    len(matches),
                )
            )
    assert_same_rows(
        queries.stale_watchlist_entries(spark, data_dir).collect(), expected
    )


def test_price_changes(spark, data_dir):
    def compute_change_pct(new, old):
        return (
            float(round((Fraction(new) / Fraction(old) - 1) * 100, 1)) if old else None
        )

    expected = [
        {
            **new,
            "previous_date": old["crawl_date"],
            "previous_price": old["price"],
            "change_pct": compute_change_pct(new["price"], old["price"]),
        }
        for series in group_records(
            filter_priced(rules.expected_offers(data_dir)), "area_id", *MODEL_KEYS
        ).values()
        for old, new in pairwise(series)
        if new["price"] != old["price"]
    ]
    assert_has_records(queries.price_changes(spark, data_dir), expected)


def test_channel_price_gap(spark, data_dir):
    gaps_by_model = {}
    for (_, *key), offers in group_records(
        filter_priced(rules.expected_offers(data_dir)), *CRAWL_KEYS, "brand", "model"
    ).items():
        prices = {offer["channel"]: offer["price"] for offer in offers}
        if len(prices) == 2:
            gaps_by_model.setdefault(tuple(key), []).append(
                prices["Voltiqua"] - prices["Bulkhaven"]
            )
    expected = [
        (
            *key,
            len(gaps),
            sum(gap < 0 for gap in gaps),
            sum(gap > 0 for gap in gaps),
            min(gaps),
            max(gaps),
            float(mean(gaps)),
        )
        for key, gaps in gaps_by_model.items()
    ]
    assert_same_rows(queries.channel_price_gap(spark, data_dir).collect(), expected)


def test_competitor_price_match(spark, data_dir):
    expected = []
    for segment, rows in group_records(
        filter_priced(rules.expected_report(data_dir)),
        *CRAWL_KEYS,
        "channel",
        "category",
        "size_inch",
    ).items():
        competitors = [
            row
            for row in rows
            if None not in segment and row["brand"] != "Aurvex" and row["status"] == ""
        ]
        cheapest = min(competitors, key=itemgetter("price", "row_order"), default=None)
        for own_offer in group_records(rows, "brand").get("Aurvex", []):
            match = (
                [
                    cheapest["brand"],
                    cheapest["model"],
                    cheapest["price"],
                    own_offer["price"] - cheapest["price"],
                ]
                if cheapest
                else [None] * 4
            )
            expected.append(
                (
                    *segment[:3],
                    own_offer["model"],
                    own_offer["price"],
                    len(competitors),
                    *match,
                )
            )
    assert_same_rows(
        queries.competitor_price_match(spark, data_dir).collect(), expected
    )


def test_shelf_vs_market_price(spark, data_dir):
    market_price_sql = f"""SELECT week_end, brand, size_cluster, sum(dollars) / nullif(sum(units), 0)
               FROM ({MARKET_TOTALS}) GROUP BY ALL"""
    market_prices = {row[:3]: row[3] for row in run_sql(market_price_sql, data_dir)[1]}
    shelf_prices = {}
    for row in filter_priced(rules.expected_report(data_dir)):
        if row["size_inch"] is not None:
            saturday = row["crawl_date"] + timedelta(
                (5 - row["crawl_date"].weekday()) % 7
            )
            size_cluster = ">75" if row["size_inch"] > 75 else str(row["size_inch"])
            shelf_prices.setdefault((saturday, row["brand"], size_cluster), []).append(
                float(row["price"])
            )
    expected = [
        (
            *key,
            len(prices),
            mean(prices),
            market_prices.get(key),
            mean(prices) / market_prices[key] * 100 if market_prices.get(key) else None,
        )
        for key, prices in shelf_prices.items()
    ]
    assert_same_rows(queries.shelf_vs_market_price(spark, data_dir).collect(), expected)


def expected_price_history(data_dir):
    return [
        {
            **series[-1],
            "first_seen": series[0]["crawl_date"],
            "last_seen": series[-1]["crawl_date"],
            "n_crawls": len(series),
            "lowest_price": min(column(filter_priced(series), "price"), default=None),
        }
        for series in group_records(
            rules.expected_offers(data_dir), "area_id", *MODEL_KEYS
        ).values()
    ]


def test_price_history(spark, data_dir):
    assert_has_records(
        queries.price_history_upsert(spark, data_dir), expected_price_history(data_dir)
    )


def test_price_history_handles_late_arriving_crawls_and_restarts(
    spark, awkward_dir, tmp_path
):
    by_date = group_records(read_records(awkward_dir, "listing_pages"), "crawl_date")
    latest_crawl_path = write_parquet(
        tmp_path / "newest.parquet", "listing_pages", by_date[max(by_date)]
    )
    all_crawls_path = table_path(awkward_dir, "listing_pages")
    history_dir = str(tmp_path / "history")
    jobs.merge_price_history(spark, latest_crawl_path, history_dir)
    with stopping_at(folders, "overwrite_note", call=2):
        jobs.merge_price_history(spark, all_crawls_path, history_dir, dates_per_batch=1)
    history = jobs.merge_price_history(spark, all_crawls_path, history_dir)
    assert_has_records(history.read(), expected_price_history(awkward_dir))


def test_monitor_job_overwrites_only_input_dates(spark, tmp_path):
    def publish(*days, price):
        tile = f'<li class="sku-item"><span class="sku-value">65A1</span><span class="sr-only">Now ${price}</span></li>'
        html = tile + '<li class="sku-item">A tile without a model'
        page = {
            "area_id": 1,
            "channel": "Voltiqua",
            "brand": "Aurvex",
            "page_no": 1,
            "html": html,
        }
        records = [
            {**page, "page_id": day, "crawl_date": date(2023, 6, day)} for day in days
        ]
        pages_path = write_parquet(
            tmp_path / f"{price}.parquet", "listing_pages", records
        )
        return jobs.publish_price_monitor(
            spark, pages_path, str(watchlist_path), str(tmp_path)
        ).read()

    watchlist_path = tmp_path / "watchlist.csv"
    watchlist_path.write_text(
        "header\nVoltiqua,Aurvex,99Z,,,,\nVoltiqua,Aurvex,65A1,,,,\n"
    )
    publish(12, 19, price=500)
    report_df = publish(19, price=450).selectExpr(
        "day(crawl_date)", "row_order", "model", "price"
    )
    expected = [
        (12, 1, "99Z", None),
        (12, 2, "65A1", 500),
        (19, 1, "99Z", None),
        (19, 2, "65A1", 450),
    ]
    assert sorted(report_df.collect()) == expected
    assert (
        spark.read.parquet(f"{tmp_path}/tile_counts")
        .select("n_tiles", "n_without_model")
        .collect()
        == [(2, 1)] * 2
    )
