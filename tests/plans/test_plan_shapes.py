"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import udf

from tallyhouse.cli import QUERIES
from tallyhouse.plans.market.jobs import load_sales_facts, publish_value_map
from tallyhouse.sources import csv_files
from tests.helpers import get_physical_plan

RUN_DATE = date(2023, 7, 25)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("size_price_index", "pos_weekly"),
        ("premium_share", "pos_weekly"),
        ("pos_export_audit", "pos_weekly"),
        ("return_cause_screen", "product_returns"),
        ("author_location_vote", "community_posts"),
        ("place_residents", "community_posts"),
        ("approx_community_authors", "community_posts"),
        ("community_top_domains", "forum_comments"),
        ("property_profile", "property_transfers"),
    ],
)
def test_large_table_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, sample_dir, set_conf, name, table
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count(f"{table}.parquet") == 1
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop", plan)


def test_export_audit_shuffles_on_date_and_single_string_key(spark, sample_dir):
    plan = get_physical_plan(QUERIES["pos_export_audit"](spark, sample_dir))
    assert [
        keys.count("#")
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ] == [1, 2]
    assert "min(line_id" not in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "name",
    ["watchlist_gaps", "competitor_price_match", "channel_price_gap", "page_coverage"],
)
def test_pages_are_parsed_once_without_cross_joins(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("MapInArrow") == 1
    assert not re.search("Cartesian|NestedLoop", plan)


def test_city_filter_is_pushed_down_and_columns_are_pruned(spark, sample_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    scan = get_physical_plan(QUERIES["category_index"](spark, sample_dir)).split(
        "PushedFilters"
    )[1]
    assert "In(town_city" in scan and "street" not in scan


@pytest.mark.parametrize("job", [load_sales_facts])
def test_job_parses_csv_once(spark, tmp_path, monkeypatch, job):
    (tmp_path / "in.csv").write_text("".join(f"{i},{RUN_DATE}\n" for i in range(10)))
    parsed_count = spark.sparkContext.accumulator(0)
    read_csv = csv_files.read_csv
    count_udf = udf(lambda: parsed_count.add(1) is None, "boolean").asNondeterministic()
    monkeypatch.setattr(
        csv_files,
        "read_csv",
        lambda *args, **options: read_csv(*args, **options).filter(count_udf()),
    )
    job(spark, f"{tmp_path}/in.csv", str(tmp_path))
    assert 0 < parsed_count.value <= 10


def test_value_map_job_skips_line_numbering_for_raw_export(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in.csv").write_text("header\n")
    monkeypatch.setattr(csv_files, "number_lines", None)
    assert (
        publish_value_map(
            spark, f"{tmp_path}/in.csv", str(tmp_path), RUN_DATE, export_date=RUN_DATE
        )
        .read()
        .isEmpty()
    )


def test_links_to_unlisted_sites_are_dropped_before_any_shuffle(spark, sample_dir):
    site_join_subplan = get_physical_plan(
        QUERIES["author_news_profile"](spark, sample_dir)
    ).split("BroadcastHashJoin")[1]
    assert "Exchange" not in site_join_subplan.split("FileScan")[0]
