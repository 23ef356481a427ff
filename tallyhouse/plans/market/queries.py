"""Market report queries over a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.market import (
    brief,
    jobs,
    outlets,
    sales,
    trends,
    value_map,
    workbooks,
)
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table, table_path

DASHBOARD_AS_OF_DATE = date(2023, 7, 18)


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_weekly")


def _read_brand_totals(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return sales.weekly_totals(_read_sales_lines(spark, data_dir), "brand", *keys)


def _read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_sheets")


def pos_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sales lines with typed columns and recoded clusters."""
    return sales.sales_facts(sales.classify_lines(_read_sales_lines(spark, data_dir)))


def pos_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected, late and duplicate line counts and dropped dollars for each weekly export."""
    return sales.audit_exports(_read_sales_lines(spark, data_dir))


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's weeks grouped into 52-week years, with each week numbering scheme in use."""
    return sales.build_period_calendar(_read_sales_lines(spark, data_dir))


def value_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven value map tables in long format, one row per cell."""
    return value_map.value_map(_read_sales_lines(spark, data_dir))


def value_map_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value map formatted for display, with entities and periods pivoted to columns."""
    return value_map.to_wide(value_map_report(spark, data_dir))


def size_share_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dollar and unit share by screen size, year to date and for the last four weeks."""
    return value_map.build_size_share_map(_read_sales_lines(spark, data_dir))


def channel_share_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit share by screen size within each outlet."""
    return value_map.build_channel_share_map(_read_sales_lines(spark, data_dir))


def price_band_share_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dollar share by price band, with the premium subtotal."""
    return value_map.build_price_band_share_map(_read_sales_lines(spark, data_dir))


def price_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand price index by screen size."""
    return value_map.build_price_index_map(_read_sales_lines(spark, data_dir))


def volume_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, dollars and average selling price by screen size."""
    return value_map.build_volume_price_map(_read_sales_lines(spark, data_dir))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales growth for each brand and the industry."""
    return trends.compute_sales_growth(_read_brand_totals(spark, data_dir))


def growth_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each brand's year-over-year dollar change into volume, size mix and price effects."""
    return trends.decompose_growth(_read_brand_totals(spark, data_dir, "size_cluster"))


def share_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly brand shares and their percentage point changes."""
    return trends.compute_share_movement(_read_brand_totals(spark, data_dir))


def premium_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly brand shares of the $500+ and $1,000+ tiers."""
    return trends.premium_share(_read_brand_totals(spark, data_dir, "price_cluster"))


def brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's weekly price index relative to the market."""
    return trends.compute_brand_price_index(_read_brand_totals(spark, data_dir))


def size_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's weekly price index by screen size, with the annual targets."""
    return trends.size_price_index(_read_brand_totals(spark, data_dir, "size_cluster"))


def monthly_share_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly brand shares within each outlet and their percentage point changes."""
    return trends.compute_monthly_share_growth(
        _read_brand_totals(spark, data_dir, "outlet")
    )


def weekly_brand_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default brands' dashboard as of `DASHBOARD_AS_OF_DATE` to a scratch directory and read it back."""
    scratch_dir = create_scratch_folder(spark, "dashboard")
    return jobs.publish_brand_dashboard(
        spark,
        table_path(data_dir, "pos_weekly"),
        scratch_dir,
        as_of=DASHBOARD_AS_OF_DATE,
    )


def weekly_sales_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English and Chinese brief for each week, built directly from the sales lines."""
    return brief.build_sales_brief(_read_sales_lines(spark, data_dir))


def workbook_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report workbooks with a missing sheet or no parseable week."""
    return workbooks.find_invalid_workbooks(_read_sheets(spark, data_dir))


def report_sheet_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report sheet as a rectangular grid with its title, blank rows and blank columns removed."""
    return workbooks.clean_sheets(_read_sheets(spark, data_dir))


def report_grid_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the positional report sheets into a single long-format measures table."""
    return workbooks.unpivot_period_blocks(_read_sheets(spark, data_dir))


def grid_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth and share movement from each workbook's summary sheet."""
    sheets = _read_sheets(spark, data_dir)
    return workbooks.with_week_no(workbooks.compute_summary_movement(sheets), sheets)


def grid_premium_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premium tier shares and their movement from each workbook's tier sheets."""
    return workbooks.compute_tier_movement(_read_sheets(spark, data_dir))


def weekly_market_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English and Chinese brief for each workbook."""
    return brief.build_workbook_brief(_read_sheets(spark, data_dir))


def weekly_price_index_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the own-brand and rival-brand price indices for each workbook, with the annual targets."""
    return workbooks.build_price_index_chart(_read_sheets(spark, data_dir))


def outlet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units per week and outlet, with online stores rolled up to their parent retailer."""
    return outlets.consolidate_outlets(read_table(spark, data_dir, "outlet_units"))


def market_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all exports into a new table in batches and return the stored weekly totals."""
    scratch_dir = create_scratch_folder(spark, "market-totals")
    return jobs.merge_market_totals(
        spark, table_path(data_dir, "pos_weekly"), scratch_dir
    ).read()


def share_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill share reports for all export dates into a scratch directory and return them with their revisions."""
    scratch_dir = create_scratch_folder(spark, "share-reports")
    return jobs.backfill_share_reports(
        spark, table_path(data_dir, "pos_weekly"), scratch_dir
    ).read()
