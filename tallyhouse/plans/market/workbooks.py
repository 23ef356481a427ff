"""Parse the weekly report workbooks, locating values by cell position or by a dynamically detected header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    explode,
    get,
    lit,
    when,
)

from tallyhouse.functions.exact import (
    Ratio,
    percent,
    percent_change,
    quotient,
    round_half_even,
    round_to_integer,
    steps,
)
from tallyhouse.functions.parsing import (
    DECIMAL_SCALE,
    lookup_value,
    parse_decimal,
    parse_week_end,
    recode,
)
from tallyhouse.functions.weeks import report_week
from tallyhouse.operators.rows import (
    drop_empty,
    filter_without_pushdown,
    keep_first,
    union_all,
)
from tallyhouse.plans.market.settings import (
    BRANDS,
    INDUSTRY,
    OVERALL,
    OVERALL_TARGET,
    OWN_BRAND,
    RIVAL_BRAND,
    SIZE_TARGETS,
)

SUMMARY_SHEET = "summary"
BY_SIZE_SHEET = "by_size"
TIER_SHEETS = {"500+": "500$+", "1000+": "1000$+"}
LABEL_ROW = 4
GRAND_TOTAL = "Grand Total"

# Each measure spans a block of six columns. These map each measure to its start column, and each period
# (last year, last week, current week, year to date) to its offset within the block.
BLOCK_START_COLUMNS = {
    SUMMARY_SHEET: {"dollars": 1, "units": 7, "dollar_share": 13, "unit_share": 19},
    BY_SIZE_SHEET: {"dollar_share": 2, "unit_share": 8},
}
PERIOD_OFFSETS = {"ly": 1, "lw": 2, "cw": 3, "ytd": 5}
COMPARISON_PERIODS = {"wow": "lw", "yoy": "ly"}

# Tier sheet column headers, exactly as the panel provider spells them.
TIER_HEADINGS = {
    "brand": "Brands",
    "cw": "Dollar Share",
    "lw": "Dollar Share LW",
    "ly": "Dollars Share LY",
}


def unpivot_period_blocks(sheets: DataFrame) -> DataFrame:
    """Unpivot the summary and size sheets to one row per data row and measure, with a column per period.

    Rows with no entity name or no numeric values, such as footnotes, are dropped.
    """

    def unpivot_sheet(sheet: str) -> DataFrame:
        measure_cols = _parse_measures(sheet)
        data_rows = _get_data_rows(sheets, sheet).withColumns(measure_cols)
        stack_args = (
            f"'{measure}', "
            + ", ".join(f"double({measure}_{period})" for period in PERIOD_OFFSETS)
            for measure in BLOCK_START_COLUMNS[sheet]
        )
        stack_expr = f"stack({len(BLOCK_START_COLUMNS[sheet])}, {', '.join(stack_args)}) as (measure, {', '.join(PERIOD_OFFSETS)})"
        return (
            filter_without_pushdown(data_rows, coalesce(*measure_cols).isNotNull())
            .selectExpr("*", stack_expr)
            .select(
                "workbook_id",
                "sheet",
                "row_no",
                "measure",
                "entity",
                "segment",
                *PERIOD_OFFSETS,
            )
        )

    return union_all(map(unpivot_sheet, BLOCK_START_COLUMNS))


def extract_workbook_weeks(sheets: DataFrame) -> DataFrame:
    """Return `week_no` for each workbook with a period label row, or null if the week cannot be parsed."""
    start = BLOCK_START_COLUMNS[SUMMARY_SHEET]["dollars"]
    week_label, ytd_label = (
        get("cells", start + PERIOD_OFFSETS[period]) for period in ("cw", "ytd")
    )
    label_rows = sheets.filter(f"sheet = '{SUMMARY_SHEET}' and row_no = {LABEL_ROW}")
    return label_rows.select(
        "workbook_id",
        report_week(parse_week_end(week_label), ytd_label).alias("week_no"),
    )


def find_invalid_workbooks(sheets: DataFrame) -> DataFrame:
    """Return workbooks with a missing sheet or no parseable week, reported in `missing_sheets` and `has_week`."""
    missing_sheets = (
        when(~bool_or(col("sheet") == name), name)
        for name in (*BLOCK_START_COLUMNS, *TIER_SHEETS)
    )
    return (
        sheets.groupBy("workbook_id")
        .agg(array_compact(array(*missing_sheets)).alias("missing_sheets"))
        .join(extract_workbook_weeks(sheets), "workbook_id", "left")
        .selectExpr("workbook_id", "missing_sheets", "week_no is not null as has_week")
        .filter("size(missing_sheets) > 0 or not has_week")
    )


def compute_summary_movement(
    sheets: DataFrame, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Compute percent sales growth, shares and percentage-point share changes per workbook and entity."""
    metrics = {}
    for measure in ("dollars", "units"):
        for comparison, base_period in COMPARISON_PERIODS.items():
            metrics[f"{measure}_{comparison}"] = percent_change(
                f"{measure}_cw", f"{measure}_{base_period}", DECIMAL_SCALE
            )
    for share in ("dollar_share", "unit_share"):
        metrics[share] = quotient(f"{share}_cw", places=DECIMAL_SCALE)
        for comparison, base_period in COMPARISON_PERIODS.items():
            metrics[f"{share}_{comparison}"] = quotient(
                f"{share}_cw - {share}_{base_period}", places=DECIMAL_SCALE
            )
    return _get_first_rows(sheets, SUMMARY_SHEET, [GRAND_TOTAL, *brands]).select(
        "workbook_id",
        recode("entity", {GRAND_TOTAL: INDUSTRY}).alias("entity"),
        *(round_half_even(value, 1).alias(name) for name, value in metrics.items()),
    )


def with_week_no(df: DataFrame, sheets: DataFrame) -> DataFrame:
    """Insert the workbook's `week_no` after the first two columns (`workbook_id` and a name column)."""
    joined = df.join(extract_workbook_weeks(sheets), "workbook_id", "left")
    return joined.select(*df.columns[:2], "week_no", *df.columns[2:])


def compute_tier_movement(
    sheets: DataFrame, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Compute percent dollar share and its percentage-point changes per workbook, premium tier and brand.

    A tier sheet's header is the first non-empty row after the title. Rows are deduplicated to the first
    per brand and cell position before joining to the header, so the join keys are unique on both sides.
    """
    sheet_keys = ["workbook_id", "sheet"]
    tier_rows = sheets.filter(col("sheet").isin(*TIER_SHEETS)).filter("row_no > 1")
    header_positions = {
        f"{name}_at": array_position("cells", heading) - 1
        for name, heading in TIER_HEADINGS.items()
    }
    non_empty_rows = (
        tier_rows.filter("array_max(cells) is not null")
        .withColumns(header_positions)
        .drop("cells")
    )
    headers = keep_first(non_empty_rows, sheet_keys, ["row_no"]).drop("row_no")
    brand_rows = tier_rows.selectExpr(
        "*", "posexplode(cells) as (brand_at, brand)"
    ).filter(col("brand").isin(*brands))
    first_brand_rows = keep_first(
        brand_rows, [*sheet_keys, "brand_at", "brand"], ["row_no"]
    )
    share_fractions = {
        name: parse_decimal(F.expr(f"get(cells, int({name}_at))"))
        for name in ("cw", "lw", "ly")
    }
    share_exprs = {"dollar_share": "cw", "share_wow": "cw - lw", "share_yoy": "cw - ly"}
    return (
        first_brand_rows.join(headers, [*sheet_keys, "brand_at"])
        .withColumns(share_fractions)
        .select(
            "workbook_id",
            lookup_value("sheet", TIER_SHEETS).alias("tier"),
            "brand",
            *(
                round_half_even(percent(expr, "1", DECIMAL_SCALE), 1).alias(name)
                for name, expr in share_exprs.items()
            ),
        )
    )


def build_price_index_chart(
    sheets: DataFrame,
    own_brand: str = OWN_BRAND,
    rival_brand: str = RIVAL_BRAND,
    overall_target: int | None = OVERALL_TARGET,
    size_targets: Mapping[str, int] = SIZE_TARGETS,
) -> DataFrame:
    """Pivot both brands' price indices into an overall row and one row per target size for each workbook.

    The current week's overall index uses shares rounded to one decimal, as published. All other indices
    use unrounded shares.
    """
    brands_by_prefix = {"own": own_brand, "rival": rival_brand}
    targets = {
        OVERALL: overall_target,
        **{f"{size} inches": target for size, target in size_targets.items()},
    }

    def compute_index(period: str) -> Ratio:
        return percent(f"dollar_share_{period}", f"unit_share_{period}", DECIMAL_SCALE)

    rounded_shares = {
        name: steps(quotient(name, places=DECIMAL_SCALE), 1).cast(
            f"decimal(26,{DECIMAL_SCALE})"
        )
        for name in ("dollar_share_cw", "unit_share_cw")
    }
    overall_rows = _get_first_rows(sheets, SUMMARY_SHEET, [own_brand, rival_brand])
    size_rows = _get_first_rows(
        sheets, BY_SIZE_SHEET, [own_brand, rival_brand], list(targets)[1:]
    )
    index_cols = {
        "bpi": round_to_integer(compute_index("cw")),
        "wow": round_to_integer(compute_index("cw"), minus=compute_index("lw")),
        "yoy": round_to_integer(compute_index("cw"), minus=compute_index("ly")),
        "ytd": round_to_integer(compute_index("ytd")),
    }
    index_rows = union_all(
        [overall_rows.withColumns(rounded_shares), size_rows]
    ).withColumns(index_cols)
    placeholder_rows = (
        sheets.select("workbook_id")
        .distinct()
        .withColumn("segment", explode(lit(list(targets))))
    )
    return (
        union_all(
            [
                index_rows.select("workbook_id", "segment", "entity", *index_cols),
                placeholder_rows,
            ]
        )
        .groupBy("workbook_id", "segment")
        .agg(
            array_position(lit(list(targets)), col("segment"))
            .cast("int")
            .alias("row_order"),
            lookup_value("segment", targets).alias("annual_target"),
            *(
                F.max(when(col("entity") == brand, col(name))).alias(f"{prefix}_{name}")
                for prefix, brand in brands_by_prefix.items()
                for name in index_cols
            ),
        )
    )


def clean_sheets(sheets: DataFrame) -> DataFrame:
    """Drop each sheet's title row, then its empty rows and columns, returning rows of equal width."""
    return drop_empty(sheets.filter("row_no > 1"), ["workbook_id", "sheet"], "row_no")


def _get_data_rows(sheets: DataFrame, sheet: str) -> DataFrame:
    segment = lit(OVERALL) if sheet == SUMMARY_SHEET else get("cells", 1)
    rows = sheets.filter(f"sheet = '{sheet}' and row_no > {LABEL_ROW}")
    return rows.withColumns({"entity": get("cells", 0), "segment": segment}).filter(
        "entity is not null"
    )


def _get_first_rows(
    sheets: DataFrame,
    sheet: str,
    entities: list[str],
    segments: Sequence[str] = (OVERALL,),
) -> DataFrame:
    """Return each workbook's first data row per requested entity and segment, with its measures parsed."""
    rows = _get_data_rows(sheets, sheet).filter(
        col("entity").isin(entities) & col("segment").isin(*segments)
    )
    return keep_first(
        rows, ["workbook_id", "entity", "segment"], ["row_no"]
    ).withColumns(_parse_measures(sheet))


def _parse_measures(sheet: str) -> dict[str, Column]:
    return {
        f"{measure}_{period}": parse_decimal(get("cells", start + offset))
        for measure, start in BLOCK_START_COLUMNS[sheet].items()
        for period, offset in PERIOD_OFFSETS.items()
    }
