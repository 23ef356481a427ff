"""Stream recovery tests: interrupt each stream mid-batch, restart it, then add more input files."""

import math

import numpy as np
import pytest

from tallyhouse.plans.forum import sql as forum_sql
from tallyhouse.plans.housing.register import prepare_model_input
from tallyhouse.plans.market.sql import WEEKLY_BRAND_SHARE
from tallyhouse.plans.returns.sql import SUPPORT_TEST_BY_OUTLET
from tallyhouse.sources import folders
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.streaming.forum import stream_location_vote, stream_news_link_counts
from tallyhouse.streaming.market import stream_brand_share
from tallyhouse.streaming.prices import stream_price_board
from tallyhouse.streaming.returns import stream_return_monitor
from tests import price_rules
from tests.awkward_tables import read_records, write_parquet
from tests.helpers import assert_matches_sql, assert_same_rows, stopping_at


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path):
    """Return a function that runs a stream with an injected mid-batch failure.

    Tables write a metadata file after each step, so `stop_at_note` selects the write at which the batch fails.
    """

    def run(stream_fn, table_name, *lookup_tables, stop_at_note=2):
        def write_input_files(*parts):
            for part in parts:
                write_parquet(
                    tmp_path / f"inbox/{part}.parquet",
                    table_name,
                    read_records(awkward_dir, table_name)[part::4],
                )

        def process_available_files():
            lookup_paths = (table_path(awkward_dir, lookup) for lookup in lookup_tables)
            return stream_fn(
                spark,
                f"{tmp_path}/inbox",
                *lookup_paths,
                f"{tmp_path}/table",
                files_per_batch=1,
            )

        write_input_files(0)
        process_available_files()
        write_input_files(1, 2)
        with stopping_at(folders, "overwrite_note", stop_at_note):
            process_available_files()
        process_available_files()
        write_input_files(3)
        return process_available_files().read()

    return run


def test_brand_share(run_with_a_stop, awkward_dir):
    shares_df = run_with_a_stop(stream_brand_share, "pos_weekly")
    assert_matches_sql(shares_df.drop("sales_year"), WEEKLY_BRAND_SHARE, awkward_dir)


def test_price_board(run_with_a_stop, awkward_dir):
    board_df = run_with_a_stop(
        stream_price_board, "listing_pages", "watchlist", stop_at_note=1
    )
    assert_same_rows(board_df.collect(), price_rules.expected_price_board(awkward_dir))


def test_return_monitor(spark, run_with_a_stop, awkward_dir, set_conf, tmp_path):
    shuffle_partitions = spark.sparkContext.defaultParallelism + 9
    set_conf("spark.sql.shuffle.partitions", shuffle_partitions)
    results_df = run_with_a_stop(stream_return_monitor, "product_returns")
    assert_matches_sql(results_df, SUPPORT_TEST_BY_OUTLET, awkward_dir)
    assert (
        len(list(tmp_path.glob("table/checkpoint/state/0/[0-9]*")))
        == shuffle_partitions
    )


def test_location_vote(run_with_a_stop, awkward_dir):
    leading_places_df = run_with_a_stop(
        stream_location_vote, "community_posts", "gazetteer"
    )
    assert_matches_sql(
        leading_places_df.drop("places"), forum_sql.LEADING_PLACES, awkward_dir
    )


@pytest.mark.parametrize("stop_at_note", [1, 2, 3])
def test_news_link_counts(run_with_a_stop, awkward_dir, stop_at_note):
    counts_df = run_with_a_stop(
        stream_news_link_counts,
        "forum_comments",
        "news_sites",
        stop_at_note=stop_at_note,
    )
    assert_matches_sql(
        counts_df.drop("link_month"), forum_sql.DAILY_NEWS_LINKS, awkward_dir
    )
