"""Schemas and Parquet readers for the raw input tables."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "pos_weekly": (
        "line_id bigint, export_date date, time_period string, size_cluster string, quantum_dot string, "
        "tv_series string, brand string, outlet string, price_cluster string, software_service string, "
        "dollars string, units string"
    ),
    "report_sheets": "workbook_id bigint, sheet string, row_no int, cells array<string>",
    "outlet_units": (
        "row_id bigint, time_period string, outlet string, units_total double, brand string, "
        "software_service string"
    ),
    "listing_pages": (
        "page_id bigint, area_id bigint, crawl_date date, channel string, brand string, page_no int, "
        "html string"
    ),
    "watchlist": (
        "ordinal bigint, channel string, brand string, model string, category string, model_year int, "
        "series string, size_inch int"
    ),
    "product_returns": (
        "row_id bigint, week_end date, product string, outlet string, batch_code string, "
        "install_support boolean, on_promotion boolean, home_delivery boolean, units_returned bigint, "
        "units_sold bigint"
    ),
    "community_posts": (
        "file_name string, has_time boolean, author string, subreddit string, subreddit_id string, "
        "utc_datetime_str string"
    ),
    "forum_comments": (
        "comment_id string, parent_id string, author string, author_fullname string, body string, "
        "score bigint, subreddit string, subreddit_id string, created_utc timestamp_ntz"
    ),
    "news_sites": "site_domain string, site_name string, leaning string, credibility string",
    "gazetteer": (
        "ordinal bigint, subreddit string, place_name string, state_name string, is_city string, "
        "is_district string, is_state string"
    ),
    "property_transfers": (
        "line_id bigint, release_month date, transaction_id string, price bigint, "
        "transfer_date timestamp_ntz, postcode string, property_type string, old_new string, tenure string, "
        "paon string, saon string, street string, locality string, town_city string, district string, "
        "county string, ppd_category string, record_status string"
    ),
    "model_runs": (
        "run_id bigint, location_name string, dataset_size string, model string, rmse double, "
        "duration_s double, cluster_label string"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or folder under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from any path using the schema of the named table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` in arrival order, using the schema of the named table."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame whose size is known to the optimizer. Missing values become null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
