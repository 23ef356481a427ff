"""Value map reports: share, price index, volume and average price by segment, entity and period.

An entity is a reported brand or the whole industry; the periods are the year to date and its last four
weeks. Sales lines are scanned once and aggregated into weekly totals. Every table is derived from those
totals and has a cell for each segment, entity and period, including combinations with no sales.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions import display
from tallyhouse.functions.exact import percent, quotient, round_to_integer, steps
from tallyhouse.functions.parsing import lookup_value
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.market.sales import merge_clusters, total, weekly_totals
from tallyhouse.plans.market.settings import (
    BANDS,
    BRANDS,
    CHANNEL_OUTLET,
    INDUSTRY,
    SIZES,
    TIERS,
)
from tallyhouse.sources.scratch import materialize

TOTAL = "Total"
RECENT_WEEKS = 4
REPORTS = (
    "dollar_share",
    "unit_share",
    "channel_share",
    "price_index",
    "price_band_share",
    "units",
    "average_price",
)

_MEASURES = ("dollars", "units")


@dataclass(frozen=True)
class Axis:
    """Row dimension of a report: a column's listed values in ascending order, and subtotals over them."""

    column: str
    listed: Sequence[str]
    subtotals: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def segments(self) -> list[str]:
        """All segment labels in display order."""
        return [TOTAL, *reversed(self.listed), *self.subtotals]


SIZE_AXIS = Axis("size_cluster", SIZES)
BAND_AXIS = Axis("price_cluster", BANDS, {"500$+": TIERS["500$+"]})


@dataclass(frozen=True)
class Scope:
    """Brands and date range included in a value map.

    Weeks after `as_of` are excluded. The year to date defaults to the latest week's calendar year. If
    `year_size` is set, weeks are split into chunks of that size in the order they first appear in the export,
    and the last (possibly partial) chunk is used.
    """

    brands: Sequence[str] = BRANDS
    as_of: date | None = None
    year_size: int | None = None


@dataclass(frozen=True)
class _YearToDate:
    """Year-to-date weekly totals, with period labels for the year and its most recent weeks."""

    totals: DataFrame
    label: str | None
    recent: Mapping[date, str]


def build_size_share_map(sales_df: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Compute each brand's dollar and unit share per size, and each size's share of the industry."""
    metrics_df = _compute_cell_metrics(
        _aggregate_year_to_date(sales_df, scope, "size_cluster"), SIZE_AXIS, scope
    )
    return metrics_df.select(
        "segment", "entity", "period", "dollar_share", "unit_share"
    )


def build_channel_share_map(sales_df: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Compute the unit shares of `build_size_share_map` separately for each outlet."""
    metrics_df = _compute_cell_metrics(
        _aggregate_year_to_date(sales_df, scope, "size_cluster", "outlet"),
        SIZE_AXIS,
        scope,
        within=["outlet"],
    )
    return metrics_df.select("outlet", "segment", "entity", "period", "unit_share")


def build_price_band_share_map(
    sales_df: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Compute each brand's dollar share of each price band and of the premium subtotal."""
    metrics_df = _compute_cell_metrics(
        _aggregate_year_to_date(sales_df, scope, "price_cluster"), BAND_AXIS, scope
    )
    return metrics_df.select("segment", "entity", "period", "dollar_share")


def build_price_index_map(sales_df: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Compute the price index per size as dollar share / unit share * 100, using the published (rounded) shares."""
    metrics_df = _compute_cell_metrics(
        _aggregate_year_to_date(sales_df, scope, "size_cluster"), SIZE_AXIS, scope
    )
    return metrics_df.select("segment", "entity", "period", "price_index")


def build_volume_price_map(sales_df: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Compute units, dollars and average selling price per size. The total covers listed sizes only."""
    metrics_df = _compute_cell_metrics(
        _aggregate_year_to_date(sales_df, scope, "size_cluster"), SIZE_AXIS, scope
    )
    return metrics_df.select(
        "segment", "entity", "period", "units", "dollars", "average_price"
    )


def value_map(
    sales_df: DataFrame, scope: Scope = Scope(), channel: str = CHANNEL_OUTLET
) -> DataFrame:
    """Build all seven reports in long format, with one `cell_value` per report, segment, entity and period."""
    ytd = _aggregate_year_to_date(
        sales_df,
        scope,
        "size_cluster",
        "price_cluster",
        in_channel=col("outlet") == channel,
    )
    channel_ytd = replace(ytd, totals=ytd.totals.filter("in_channel"))
    size_metrics = (
        "dollar_share",
        "unit_share",
        "price_index",
        "units",
        "average_price",
    )
    return union_all(
        [
            _build_report_rows(
                ytd, SIZE_AXIS, scope, dict(zip(size_metrics, size_metrics))
            ),
            _build_report_rows(
                channel_ytd, SIZE_AXIS, scope, {"channel_share": "unit_share"}
            ),
            _build_report_rows(
                ytd, BAND_AXIS, scope, {"price_band_share": "dollar_share"}
            ),
        ]
    )


def to_wide(report_df: DataFrame, brands: Sequence[str] = BRANDS) -> DataFrame:
    """Pivot `value_map` output to one row per report and segment and one column per entity and period.

    Values are formatted for display. Columns are named like `industry_ytd` and `industry_w1` to
    `industry_w4`, where `w4` is the latest week.
    """
    value = col("cell_value")
    report_name = col("report")
    formatted_value = (
        when(report_name.endswith("_share"), display.format_percentage(value))
        .when(report_name == "average_price", display.dollars(value))
        .otherwise(display.format_trimmed(value))
    )
    week_offset = "max(week_no) over (partition by report, segment) - week_no"
    suffixes = ["ytd", *(f"w{week_no}" for week_no in range(1, RECENT_WEEKS + 1))]
    pivot_values = [
        f"{entity}_{suffix}" for entity in (INDUSTRY, *brands) for suffix in suffixes
    ]
    wide_df = (
        report_df.withColumn(
            "week_no", expr("try_cast(substring_index(period, 'W', -1) as int)")
        )
        .withColumn(
            "suffix",
            expr(f"coalesce('w' || ({RECENT_WEEKS} - ({week_offset})), 'ytd')"),
        )
        .withColumns(
            {"heading": concat_ws("_", "entity", "suffix"), "text": formatted_value}
        )
        .groupBy("report", "segment", "report_no", "row_order")
        .pivot("heading", pivot_values)
        .agg(F.max("text"))
    )
    return wide_df.toDF(*(column.lower() for column in wide_df.columns))


def _aggregate_year_to_date(
    sales_df: DataFrame, scope: Scope, *keys: str, **derived_keys: Column
) -> _YearToDate:
    """Aggregate YTD sales by week, reported brand and the given keys, grouping other brands under null.

    Only the calendar (one row per week) is collected to the driver.
    """
    reported_brand = when(col("brand").isin(*scope.brands), col("brand"))
    keyed_df = sales_df.withColumns({"reported_brand": reported_brand, **derived_keys})
    totals_df = materialize(
        weekly_totals(keyed_df, "reported_brand", *keys, *derived_keys), "weekly-totals"
    )
    if scope.as_of:
        totals_df = totals_df.filter(col("week_end") <= scope.as_of)

    first_line_by_week = dict(
        totals_df.groupBy("week_end").agg(F.min("first_line")).collect()
    )
    if not first_line_by_week:
        return _YearToDate(totals_df, None, {})
    if scope.year_size:
        weeks_in_export_order = sorted(first_line_by_week, key=first_line_by_week.get)
        weeks = weeks_in_export_order[
            (len(weeks_in_export_order) - 1) // scope.year_size * scope.year_size :
        ]
    else:
        latest_week = max(first_line_by_week)
        weeks = sorted(
            week for week in first_line_by_week if week.year == latest_week.year
        )
    year = weeks[-1].year
    week_labels = [
        (week, f"{year % 100:02d}W{week_no}") for week_no, week in enumerate(weeks, 1)
    ]
    ytd_df = merge_clusters(totals_df.filter(col("week_end").isin(weeks)))
    return _YearToDate(ytd_df, f"{year}YTD", dict(week_labels[-RECENT_WEEKS:]))


def _compute_cell_metrics(
    ytd: _YearToDate, axis: Axis, scope: Scope, within: Sequence[str] = ()
) -> DataFrame:
    """Compute all metrics per cell. The price index uses the published shares, rounded to two decimal places."""
    cell_totals_df = _with_share_denominators(
        _aggregate_cells(ytd, axis, scope, within), axis, within
    )
    scaled_shares = {
        f"{name}_part": steps(percent(f"all_{name}", f"base_{name}"), 2)
        for name in _MEASURES
    }
    clamped_shares = {
        name: expr(f"if({name} < 0, 0, {name})") for name in scaled_shares
    }
    metrics = {
        "dollar_share": expr("dollars_part / 100"),
        "unit_share": expr("units_part / 100"),
        "price_index": zeroifnull(
            round_to_integer(percent("dollars_part", "units_part", places=0))
        ),
        "average_price": zeroifnull(round_to_integer(quotient("dollars", "units"))),
    }
    return (
        cell_totals_df.withColumns(scaled_shares)
        .withColumns(clamped_shares)
        .withColumns(metrics)
    )


def _with_share_denominators(
    cell_totals_df: DataFrame, axis: Axis, within: Sequence[str]
) -> DataFrame:
    """Add `base_dollars` and `base_units`, the denominators for each cell's shares.

    Brand rows use the industry total for the same segment. Industry rows use the industry grand total,
    which for a subtotal row covers the listed segments only.
    """
    period_window = Window.partitionBy(*within, "period")
    segment_window = Window.partitionBy(*within, "period", "segment")
    is_industry = col("entity") == INDUSTRY
    is_grand_total = is_industry & (col("segment") == TOTAL)
    is_subtotal = col("segment").isin(list(axis.subtotals))

    def build_denominator(measure: str) -> Column:
        listed_total = col(measure)
        overall_total = col(f"all_{measure}")
        return (
            when(
                ~is_industry,
                F.max(when(is_industry, overall_total)).over(segment_window),
            )
            .when(
                is_subtotal,
                F.max(when(is_grand_total, listed_total)).over(period_window),
            )
            .otherwise(F.max(when(is_grand_total, overall_total)).over(period_window))
        )

    return cell_totals_df.repartition(*within, "period").withColumns(
        {f"base_{measure}": build_denominator(measure) for measure in _MEASURES}
    )


def _aggregate_cells(
    ytd: _YearToDate, axis: Axis, scope: Scope, within: Sequence[str]
) -> DataFrame:
    """Sum sales per cell over listed segments (`dollars`, `units`) and all segments (`all_dollars`, `all_units`)."""
    axis_value = col(axis.column)
    is_listed = axis_value.isin(list(axis.listed))
    subtotal_labels = (
        when(axis_value.isin(list(members)), name)
        for name, members in axis.subtotals.items()
    )
    cell_sales_df = (
        ytd.totals.withColumn(
            "period", _explode_non_null(ytd.label, lookup_value("week_end", ytd.recent))
        )
        .withColumn("entity", _explode_non_null(INDUSTRY, col("reported_brand")))
        .withColumn(
            "segment",
            _explode_non_null(TOTAL, when(is_listed, axis_value), *subtotal_labels),
        )
        .withColumn("is_listed", is_listed)
    )
    groups_df = (
        ytd.totals.select(*within).distinct()
        if within
        else ytd.totals.sparkSession.sql("select 1")
    )
    scaffold_df = (
        groups_df.select(
            *within, _explode_non_null(ytd.label, *ytd.recent.values()).alias("period")
        )
        .withColumn("entity", _explode_non_null(INDUSTRY, *scope.brands))
        .withColumn("segment", _explode_non_null(*axis.segments))
    )
    return (
        union_all([cell_sales_df, scaffold_df])
        .groupBy(*within, "period", "segment", "entity")
        .agg(
            total("dollars", "all_dollars"),
            total("units", "all_units"),
            total("if(is_listed, dollars, 0)", "dollars"),
            total("if(is_listed, units, 0)", "units"),
        )
    )


def _explode_non_null(*labels: Column | str | None) -> Column:
    """Explode the labels into one row each, skipping nulls."""
    return explode(array_compact(array(*map(lit, labels)).cast("array<string>")))


def _build_report_rows(
    ytd: _YearToDate, axis: Axis, scope: Scope, metric_by_report: Mapping[str, str]
) -> DataFrame:
    """Unpivot `_compute_cell_metrics` output into long-format rows for each report in `metric_by_report`."""
    stack_args = [
        f"'{name}', {REPORTS.index(name) + 1}, double({column})"
        for name, column in metric_by_report.items()
    ]
    return (
        _compute_cell_metrics(ytd, axis, scope)
        .withColumn(
            "row_order", array_position(lit(axis.segments), col("segment")).cast("int")
        )
        .selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) as (report, report_no, cell_value)",
        )
        .select(
            "report",
            "segment",
            "entity",
            "period",
            "report_no",
            "row_order",
            "cell_value",
        )
    )
