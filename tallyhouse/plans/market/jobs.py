"""Job entry points that read input files and write the market reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit

from tallyhouse.operators.rows import repartition_for_write
from tallyhouse.plans.market import history, sales, workbooks
from tallyhouse.plans.market.brief import build_workbook_brief
from tallyhouse.plans.market.dashboard import build_brand_dashboard
from tallyhouse.plans.market.outlets import consolidate_outlets
from tallyhouse.plans.market.settings import (
    BRANDS,
    OVERALL,
    OWN_BRAND,
    RIVAL_BRAND,
    TARGETS,
)
from tallyhouse.plans.market.value_map import Scope, to_wide, value_map
from tallyhouse.sources import folders
from tallyhouse.sources.csv_files import WINDOWS_1252, read_ordered_csv
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.outputs import (
    Output,
    run_date_partition_path,
    replace_where,
    write_run_date_partition,
    write_partitioned,
    write_table,
)
from tallyhouse.sources.scratch import materialize, release
from tallyhouse.sources.sheets import read_sheets
from tallyhouse.sources.stored_table import PartitionedTable
from tallyhouse.sources.tables import SCHEMAS, read_parquet

# A generated line ID is the export date as yyyymmdd, followed by the line's position padded to this many digits.
LINE_DIGITS = 10

_GRID_SCHEMA = (
    "workbook_id bigint, sheet string, row_no int, measure string, entity string, segment string, "
    "ly double, lw double, cw double, ytd double"
)


@dataclass(frozen=True)
class ShareReports:
    """Point-in-time share reports by run date, and their latest revisions."""

    known: Output
    revisions: Output

    def read(self) -> DataFrame:
        reports = self.known.read().join(
            self.revisions.read(), ["run_date", "brand"], "left"
        )
        metric_cols = (
            f"{prefix}_{metric}"
            for metric in ("dollars", "share")
            for prefix in ("known", "final")
        )
        return reports.select("run_date", "brand", "as_of_week", *metric_cols)


def publish_value_map(
    spark: SparkSession,
    export: str,
    output: str,
    run_date: date,
    *,
    as_of: date | None = None,
    brands: Sequence[str] = BRANDS,
    year_size: int | None = None,
    wide: bool = False,
    export_date: date | None = None,
    encoding: str = WINDOWS_1252,
    multiline: bool = False,
) -> Output:
    """Publish the seven value map tables from a point-of-sale CSV export to the run date partition.

    If `wide` is set, also write them to a single CSV file in wide format for display.
    """
    lines = read_export(
        spark,
        export,
        export_date,
        encoding,
        multiline,
        needs_order=year_size is not None,
    )
    report = value_map(lines, Scope(brands, as_of, year_size))
    tables = write_partitioned(
        report,
        output,
        run_date_partition_path("value_map", run_date),
        "report",
        keep_others=False,
    )
    if wide:
        wide_report = (
            to_wide(tables.read(), brands)
            .coalesce(1)
            .sortWithinPartitions("report_no", "row_order")
        )
        write_run_date_partition(wide_report, output, "value_map_wide", run_date, "csv")
    return tables


def publish_brand_dashboard(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    as_of: date | None = None,
    brands: Sequence[str] = BRANDS,
    own_brand: str = OWN_BRAND,
    targets: Mapping[str, int] = TARGETS,
) -> DataFrame:
    """Publish one week's dashboard (default: the latest) from a Parquet table of raw lines to its week partition.

    Returns the published rows. If no week ends on or before `as_of`, nothing is written and the result is empty.
    """
    week, dashboard = build_brand_dashboard(
        read_parquet(spark, lines, "pos_weekly"), as_of, brands, own_brand, targets
    )
    return (
        write_table(dashboard, output, f"brand_dashboard/week={week}").read()
        if week
        else dashboard
    )


def load_sales_facts(
    spark: SparkSession,
    export: str,
    output: str,
    *,
    export_date: date | None = None,
    encoding: str = WINDOWS_1252,
    multiline: bool = False,
) -> Output:
    """Load a point-of-sale CSV export into a fact table partitioned by week and export date.

    Invalid lines are quarantined. The files are parsed once, and only rows with the same export dates are overwritten.
    """
    lines = materialize(
        sales.classify_lines(
            read_export(spark, export, export_date, encoding, multiline)
        ),
        "lines",
    )
    dates = (
        {export_date}
        if export_date
        else {row[0] for row in lines.select("export_date").distinct().collect()}
    )
    is_replaced = coalesce(
        col("export_date").isin(list(dates)), isnull("export_date") & lit(None in dates)
    )
    facts_by_week = repartition_for_write(sales.sales_facts(lines), "week_end")
    facts = replace_where(
        facts_by_week, output, "sales_facts", ["week_end", "export_date"], is_replaced
    )
    quarantine = replace_where(
        sales.rejected_lines(lines),
        output,
        "sales_quarantine",
        ["export_date"],
        is_replaced,
    )
    n_lines = lines.count()
    n_loaded, n_quarantined = (
        table.read().filter(is_replaced).count() for table in (facts, quarantine)
    )
    release(lines)
    if n_loaded + n_quarantined != n_lines:
        raise RuntimeError(
            f"{n_loaded} loaded and {n_quarantined} quarantined lines differ from the {n_lines} read"
        )
    return facts


def merge_market_totals(
    spark: SparkSession, lines: str, table: str, *, exports_per_batch: int = 30
) -> PartitionedTable:
    """Merge a Parquet table of raw lines into the stored weekly totals, applying each export exactly once."""
    totals = history.market_totals_table(spark, table)
    history.merge_exports(
        totals, read_parquet(spark, lines, "pos_weekly"), exports_per_batch
    )
    return totals


def backfill_share_reports(
    spark: SparkSession, lines: str, output: str, *, rebuild: date | None = None
) -> ShareReports:
    """Backfill the share report for every export date that lacks one, and rewrite it for the `rebuild` date.

    Point-in-time values never change. Late-arriving lines do revise a period's totals, so revisions are stored
    in a small separate dataset that is refreshed on every run.
    """
    dataset = "share_reports"
    revision_cols = ("final_dollars", "final_share")
    existing_dates = {
        date.fromisoformat(value)
        for value in folders.list_partition_values(
            spark, f"{output}/{dataset}", "run_date"
        )
    }
    reports = materialize(
        history.build_share_report_history(read_parquet(spark, lines, "pos_weekly")),
        "share-reports",
    )
    missing = reports.filter(
        ~col("run_date").isin(sorted(existing_dates - {rebuild}))
    ).drop(*revision_cols)
    snapshots = write_partitioned(
        repartition_for_write(missing, "run_date"),
        output,
        dataset,
        "run_date",
        keep_others=True,
    )
    return ShareReports(
        snapshots,
        write_table(
            reports.select("run_date", "brand", *revision_cols),
            output,
            "share_revisions",
        ),
    )


def publish_weekly_brief(
    spark: SparkSession,
    sheets: str,
    output: str,
    run_date: date,
    *,
    brands: Sequence[str] = BRANDS,
) -> Output:
    """Publish the weekly brief as UTF-8 CSV, and a list of invalid workbooks, to their run date partitions."""
    sheet_rows = materialize(read_sheets(spark, sheets), "sheets")
    invalid_workbooks = workbooks.find_invalid_workbooks(sheet_rows).withColumn(
        "missing_sheets", concat_ws(" ", "missing_sheets")
    )
    write_run_date_partition(
        invalid_workbooks, output, "workbook_problems", run_date, "csv"
    )
    return write_run_date_partition(
        build_workbook_brief(sheet_rows, brands),
        output,
        "weekly_brief",
        run_date,
        "csv",
    )


def publish_price_index_chart(
    spark: SparkSession,
    sheets: str,
    output: str,
    run_date: date,
    *,
    own_brand: str = OWN_BRAND,
    rival_brand: str = RIVAL_BRAND,
    targets: Mapping[str, int] = TARGETS,
) -> Output:
    """Publish price indices for `own_brand` and `rival_brand` from exported sheets to the run date partition."""
    sheet_rows = materialize(read_sheets(spark, sheets), "sheets")
    size_targets = {size: target for size, target in targets.items() if size != OVERALL}
    chart = workbooks.build_price_index_chart(
        sheet_rows, own_brand, rival_brand, targets.get(OVERALL), size_targets
    )
    sorted_chart = chart.repartition("workbook_id").sortWithinPartitions(
        "workbook_id", "row_order"
    )
    return write_run_date_partition(
        sorted_chart, output, "price_index_chart", run_date, "csv"
    )


def load_report_grid(spark: SparkSession, sheets: str, table: str) -> KeyedTable:
    """Upsert exported sheets into the long-format measures table, replacing all rows of reloaded workbooks."""
    grid = KeyedTable(spark, table, _GRID_SCHEMA, ["workbook_id"])
    sheet_rows = materialize(read_sheets(spark, sheets), "sheets")
    workbook_ids = sheet_rows.select("workbook_id").distinct()
    grid.upsert(
        [grid.applied.next_number],
        workbooks.unpivot_period_blocks(sheet_rows),
        removed=workbook_ids,
    )
    release(sheet_rows)
    return grid


def publish_outlet_summary(
    spark: SparkSession,
    sheet: str,
    output: str,
    *,
    numbered: bool = False,
    multiline: bool = False,
) -> Output:
    """Publish units per week and outlet, in source order, from an exported sheet that starts with a title line."""
    schema = SCHEMAS["outlet_units"]
    units = read_ordered_csv(
        spark, sheet, schema, numbered=numbered, skip_lines=2, multiline=multiline
    )
    return write_table(
        consolidate_outlets(units).orderBy("report_order"),
        output,
        "outlet_summary",
        "csv",
    )


def read_export(
    spark: SparkSession,
    path: str,
    export_date: date | None,
    encoding: str,
    multiline: bool,
    needs_order: bool = True,
) -> DataFrame:
    """Read a point-of-sale CSV export that has a header row.

    If `export_date` is given, the files are in the panel provider's raw ten-column format. Otherwise they are
    in archive format, where each line starts with its `line_id` and `export_date`.
    """
    lines = read_ordered_csv(
        spark,
        path,
        SCHEMAS["pos_weekly"],
        numbered=export_date is None,
        constants={"export_date": export_date},
        needs_order=needs_order,
        encoding=encoding,
        multiline=multiline,
    )
    id_offset = int(f"{export_date:%Y%m%d}") * 10**LINE_DIGITS if export_date else 0
    return lines.withColumn("line_id", col("line_id") + id_offset)
