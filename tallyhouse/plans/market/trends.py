"""Period-over-period growth, market share and price index metrics derived from the sales lines.

Each function takes `sales.weekly_totals` grouped by brand and the dimensions it reports on (size, price cluster
or outlet); finer-grained totals also work. Windows therefore run over one row per period, market and brand.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    trunc,
    when,
    year,
)

from tallyhouse.functions.exact import (
    Ratio,
    percent_index,
    percent,
    percent_change,
    round_half_even,
    round_to_integer,
    steps,
)
from tallyhouse.functions.parsing import lookup_value, recode
from tallyhouse.operators.periods import MONTH_LAGS, WEEK_LAGS, with_lagged_measures
from tallyhouse.plans.market.sales import TOTAL_TYPE, merge_clusters
from tallyhouse.plans.market.settings import (
    INDUSTRY,
    OUTLET_ALIASES,
    OWN_BRAND,
    SIZE_TARGETS,
    TIERS,
)

_MEASURES = ("dollars", "units")


def compute_sales_growth(totals_df: DataFrame) -> DataFrame:
    """Compute weekly sales and WoW and YoY percent growth for each brand and the industry."""
    entity_totals_df = totals_df.selectExpr(
        "week_end",
        *_MEASURES,
        f"stack(2, false, brand, true, '{INDUSTRY}') as (is_industry, entity)",
    )
    return (
        with_lagged_measures(entity_totals_df, "week_end", _MEASURES, WEEK_LAGS)
        .filter("dollars is not null")
        .select(
            "week_end",
            "is_industry",
            "entity",
            *(col(measure).cast(TOTAL_TYPE) for measure in _MEASURES),
            *(
                round_half_even(percent_change(measure, f"{measure}_{lag}"), 1).alias(
                    f"{measure}_{suffix}"
                )
                for measure in _MEASURES
                for lag, suffix in (("lw", "wow"), ("ly", "yoy"))
            ),
        )
    )


def decompose_growth(totals_df: DataFrame) -> DataFrame:
    """Decompose the YoY change in each brand's weekly dollar sales into additive price, volume and mix effects.

    The volume effect is the change in units at last year's average price. The price effect is the change in
    price within sizes sold in both weeks. The mix effect is the residual, reflecting shifts between sizes.
    Rows are returned only when the brand has positive unit sales in both weeks.
    """
    size_totals_df = totals_df.select("week_end", "brand", "size_cluster", *_MEASURES)
    dollars_at_ly_price = "double(units) * dollars_ly / units_ly"
    return (
        with_lagged_measures(
            size_totals_df, "week_end", _MEASURES, {"ly": WEEK_LAGS["ly"]}
        )
        .groupBy("week_end", "brand")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("dollars", "units", "dollars_ly", "units_ly")
            ),
            expr(
                f"sum(if(units > 0 and units_ly > 0, dollars - {dollars_at_ly_price}, 0)) as price_effect"
            ),
        )
        .filter("units > 0 and units_ly > 0")
        .selectExpr(
            "week_end",
            "brand",
            f"cast(dollars - dollars_ly as {TOTAL_TYPE}) as dollars_change",
            f"{dollars_at_ly_price} - dollars_ly as volume_effect",
            "dollars_change - volume_effect - price_effect as mix_effect",
            "price_effect",
        )
    )


def compute_share_movement(totals_df: DataFrame) -> DataFrame:
    """Compute each brand's weekly dollar and unit share, with WoW and YoY changes in percentage points."""
    return _compare_to_market(totals_df).select(
        "week_end",
        "brand",
        *_share_columns(
            "dollars", "dollar_share", lw="dollar_share_wow", ly="dollar_share_yoy"
        ),
        *_share_columns(
            "units", "unit_share", lw="unit_share_wow", ly="unit_share_yoy"
        ),
    )


def premium_share(
    totals_df: DataFrame, tiers: Mapping[str, Sequence[str]] = TIERS
) -> DataFrame:
    """Compute each brand's weekly dollar share per premium tier, with changes in percentage points."""
    tier_labels = (
        when(col("price_cluster").isin(list(bands)), tier)
        for tier, bands in tiers.items()
    )
    totals_df = merge_clusters(totals_df).withColumn(
        "tier", explode(array_compact(array(*tier_labels)))
    )
    return _compare_to_market(totals_df, ["tier"]).select(
        "week_end",
        "tier",
        "brand",
        *_share_columns("dollars", "dollar_share", lw="share_wow", ly="share_yoy"),
    )


def compute_monthly_share_growth(
    totals_df: DataFrame, aliases: Mapping[str, str] = OUTLET_ALIASES
) -> DataFrame:
    """Compute each brand's monthly dollar share per outlet. Weeks are assigned to months by their end date."""
    totals_df = totals_df.withColumns(
        {"sales_month": trunc("week_end", "month"), "outlet": recode("outlet", aliases)}
    )
    return _compare_to_market(totals_df, ["outlet"], "sales_month", MONTH_LAGS).select(
        "sales_month",
        "outlet",
        "brand",
        col("dollars").cast(TOTAL_TYPE),
        *_share_columns("dollars", "dollar_share", lm="share_mom", ly="share_yoy"),
    )


def compute_brand_price_index(totals_df: DataFrame) -> DataFrame:
    """Compute each brand's weekly price index as dollar share / unit share * 100.

    An index above 100 indicates an above-average price. The current week's index uses the published shares,
    rounded to one decimal place; the lagged and YTD indices use unrounded shares.
    """
    rounded_shares = {
        f"{measure}_tenths": steps(_share_ratio(measure), 1) for measure in _MEASURES
    }
    comparison_df = _compare_to_market(totals_df).withColumns(rounded_shares)
    return comparison_df.select(
        "week_end", "brand", *_price_index_columns(percent(*rounded_shares, places=0))
    )


def size_price_index(
    totals_df: DataFrame,
    own_brand: str = OWN_BRAND,
    targets: Mapping[str, int] = SIZE_TARGETS,
) -> DataFrame:
    """Compute each brand's weekly price index per raw size cluster, with the annual target for `own_brand`."""
    comparison_df = _compare_to_market(totals_df, ["size_cluster"])
    target = when(
        col("brand") == own_brand, lookup_value("size_cluster", targets)
    ).cast("int")
    return comparison_df.select(
        "week_end",
        "brand",
        "size_cluster",
        *_price_index_columns(_price_index_ratio("")),
        target.alias("annual_target"),
    )


def _compare_to_market(
    totals_df: DataFrame,
    market_keys: Sequence[str] = (),
    period: str = "week_end",
    lags: Mapping[str, str] = WEEK_LAGS,
) -> DataFrame:
    """Return brand and market totals, with one row per period, market and brand that has sales.

    The output has `dollars` and `units`, plus a suffixed column for each lag and for `_ytd`. Each of these
    has a `market_`-prefixed counterpart summed across all brands.
    """
    lagged_df = with_lagged_measures(
        totals_df.select(period, *market_keys, "brand", *_MEASURES),
        period,
        _MEASURES,
        lags,
    )
    partition_keys = ", ".join([*market_keys, "sales_year"])
    measure_columns = [name for name in lagged_df.columns if name.startswith(_MEASURES)]
    return (
        lagged_df.withColumn("sales_year", year(period))
        .repartition(*market_keys, "sales_year")
        .selectExpr(
            "*",
            *(
                f"sum({name}) over (partition by {partition_keys}, {period}) as market_{name}"
                for name in measure_columns
            ),
            *(
                f"sum({m}) over (partition by {partition_keys} order by {period}) as market_{m}_ytd"
                for m in _MEASURES
            ),
            *(
                f"sum({m}) over (partition by {partition_keys}, brand order by {period}) as {m}_ytd"
                for m in _MEASURES
            ),
        )
        .filter("dollars is not null")
    )


def _share_ratio(measure: str) -> Ratio:
    """Return the brand's percent share of the market total, treating null brand sales as 0."""
    return percent(f"coalesce({measure}, 0)", f"market_{measure}")


def _share_columns(
    measure: str, share_alias: str, **change_aliases: str
) -> list[Column]:
    """Return the share column followed by its change against each lag, named by `change_aliases`."""
    changes = [
        round_half_even(
            _share_ratio(measure), 1, minus=_share_ratio(f"{measure}_{lag}")
        ).alias(alias)
        for lag, alias in change_aliases.items()
    ]
    return [round_half_even(_share_ratio(measure), 1).alias(share_alias), *changes]


def _price_index_ratio(suffix: str) -> Ratio:
    return percent_index(
        _share_ratio(f"dollars{suffix}"), _share_ratio(f"units{suffix}")
    )


def _price_index_columns(current: Ratio) -> list[Column]:
    return [
        round_to_integer(current).alias("bpi"),
        round_to_integer(current, minus=_price_index_ratio("_lw")).alias("bpi_wow"),
        round_to_integer(current, minus=_price_index_ratio("_ly")).alias("bpi_yoy"),
        round_to_integer(_price_index_ratio("_ytd")).alias("bpi_ytd"),
    ]
