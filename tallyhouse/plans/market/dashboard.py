"""Weekly dashboard of growth, share and price index for selected brands, with annual targets."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyhouse.operators.rows import union_all
from tallyhouse.plans.market import trends
from tallyhouse.plans.market.sales import weekly_totals
from tallyhouse.plans.market.settings import (
    BRANDS,
    INDUSTRY,
    OVERALL,
    OWN_BRAND,
    SIZE_TARGETS,
    TARGETS,
    TIERS,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_local_df

_KEYS = ["week_end", "is_industry", "entity", "segment", "metric"]
_LAYOUT_SCHEMA = "week_end date, is_industry boolean, entity string, segment string, metric string, annual_target int"
_SALES_METRICS = ("dollars", "units")
_SHARE_METRICS = ("dollar_share", "unit_share")


def build_brand_dashboard(
    lines: DataFrame,
    as_of: date | None = None,
    brands: Sequence[str] = BRANDS,
    own_brand: str = OWN_BRAND,
    targets: Mapping[str, int] = TARGETS,
) -> tuple[date | None, DataFrame]:
    """Return the latest week with sales up to `as_of` and its dashboard, or None and an empty DataFrame.

    Every brand gets the same rows, with null metrics where it has no sales. The industry gets sales metrics only.
    `targets` maps segments to the price index targets of `own_brand`. The input is scanned once, and all metrics
    are computed by `trends`.
    """
    totals = materialize(
        weekly_totals(lines, "brand", "size_cluster", "price_cluster"), "weekly-totals"
    )
    week = (
        totals.filter(col("week_end") <= (as_of or date.max))
        .agg(F.max("week_end"))
        .first()[0]
    )
    sizes = dict.fromkeys(size for size in (*SIZE_TARGETS, *targets) if size != OVERALL)
    segment_metrics = [
        *((OVERALL, metric) for metric in (*_SALES_METRICS, *_SHARE_METRICS, "bpi")),
        *((tier, "dollar_share") for tier in TIERS),
        *((size, "bpi") for size in sizes),
    ]
    row_keys = [(True, INDUSTRY, OVERALL, metric) for metric in _SALES_METRICS]
    row_keys += [
        (False, brand, *pair)
        for brand in dict.fromkeys(brands)
        for pair in segment_metrics
    ]
    targets_by_key = {
        (False, own_brand, segment, "bpi"): target
        for segment, target in targets.items()
    }
    layout = [
        dict(zip(_KEYS, (week, *key)), annual_target=targets_by_key.get(key))
        for key in row_keys
        if week
    ]
    metrics = _compute_metrics(totals).filter(col("week_end") == week)
    dashboard = create_local_df(lines.sparkSession, layout, _LAYOUT_SCHEMA).join(
        metrics, _KEYS, "left"
    )
    return week, dashboard.select(
        "week_end", *_KEYS[2:], "figure", "wow", "yoy", "ytd", "annual_target"
    )


def _compute_metrics(totals: DataFrame) -> DataFrame:
    overall = lit(OVERALL)
    price_index_metrics = [_metric_struct("bpi", "bpi", "bpi_ytd")]
    reports = [
        (
            trends.compute_sales_growth(totals),
            overall,
            [_metric_struct(name, name) for name in _SALES_METRICS],
        ),
        (
            trends.compute_share_movement(totals),
            overall,
            [_metric_struct(name, name) for name in _SHARE_METRICS],
        ),
        (
            trends.premium_share(totals),
            col("tier"),
            [_metric_struct("dollar_share", "share")],
        ),
        (trends.compute_brand_price_index(totals), overall, price_index_metrics),
        (trends.size_price_index(totals), col("size_cluster"), price_index_metrics),
    ]
    unpivoted = union_all(
        report.withColumnRenamed("brand", "entity").select(
            "*", segment.alias("segment"), inline(array(*metrics))
        )
        for report, segment, metrics in reports
    )
    return unpivoted.fillna({"is_industry": False}).select(
        *_KEYS, "figure", "wow", "yoy", "ytd"
    )


def _metric_struct(metric: str, change_prefix: str, ytd_expr: str = "null") -> Column:
    fields = {
        "figure": metric,
        "wow": f"{change_prefix}_wow",
        "yoy": f"{change_prefix}_yoy",
        "ytd": ytd_expr,
    }
    value_cols = (
        F.expr(f"double({expr}) as {alias}") for alias, expr in fields.items()
    )
    return struct(lit(metric).alias("metric"), *value_cols)
