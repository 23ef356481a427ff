"""Validation of the raw point-of-sale export, and the weekly totals that every sales report is built on.

A line is valid if none of its columns is null and its week, dollars and units can be parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    nullif,
    replace,
    split,
    weekofyear,
    when,
)

from tallyhouse.functions.parsing import (
    parse_amount,
    parse_hundredths,
    parse_week_end,
    recode,
)
from tallyhouse.functions.weeks import brief_week
from tallyhouse.operators.rows import filter_without_pushdown
from tallyhouse.plans.market.settings import BAND_MERGES, SIZE_MERGES

TOTAL_TYPE = "decimal(28,2)"
DIMENSION_COLUMNS = (
    "size_cluster",
    "quantum_dot",
    "tv_series",
    "brand",
    "outlet",
    "price_cluster",
    "software_service",
)
LATE_AFTER_DAYS = 7

_TEXT_COLUMNS = ("time_period", *DIMENSION_COLUMNS, "dollars", "units")
_CONTENT_COLUMNS = ("export_date", *_TEXT_COLUMNS)
_IS_COMPLETE = " and ".join(
    f"{name} is not null" for name in ("line_id", *_CONTENT_COLUMNS)
)


def total(amount_expr: str, name: str | None = None) -> Column:
    """Sum a dollar or unit expression, returning 0 if there are no non-null values."""
    return expr(
        f"cast(coalesce(sum({amount_expr}), 0) as {TOTAL_TYPE}) as {name or amount_expr}"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `week_end`, `dollar_amount`, `unit_amount` and `reject_reason`, which is null for valid lines."""
    reason_expr = f"""case when not ({_IS_COMPLETE}) then 'incomplete'
                      when week_end is null then 'bad_period'
                      when dollar_amount is null or unit_amount is null then 'bad_amount' end"""
    parsed_cols = {
        "week_end": parse_week_end("time_period"),
        "dollar_amount": parse_amount("dollars"),
        "unit_amount": parse_amount("units"),
    }
    return lines.withColumns(parsed_cols).withColumn("reject_reason", expr(reason_expr))


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines with typed columns and their original size and price clusters."""
    return _select_valid_typed_lines(classify_lines(lines))


def sales_facts(classified: DataFrame) -> DataFrame:
    """Return the valid classified lines with typed columns and clusters recoded to reporting sizes and price bands."""
    return merge_clusters(_select_valid_typed_lines(classified))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the invalid classified lines with their raw values and `reject_reason`."""
    return classified.filter("reject_reason is not null").select(
        "line_id", *_CONTENT_COLUMNS, "reject_reason"
    )


def _select_valid_typed_lines(classified: DataFrame) -> DataFrame:
    return filter_without_pushdown(classified, "reject_reason is null").selectExpr(
        "line_id",
        "export_date",
        "week_end",
        *DIMENSION_COLUMNS,
        "dollar_amount as dollars",
        "unit_amount as units",
    )


def merge_clusters(df: DataFrame) -> DataFrame:
    """Recode `size_cluster` and `price_cluster`, where present, to the reporting sizes and price bands."""
    mappings = {"size_cluster": SIZE_MERGES, "price_cluster": BAND_MERGES}
    return df.withColumns(
        {name: recode(name, mappings[name]) for name in df.columns if name in mappings}
    )


def weekly_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate valid lines by week label and `keys` into `week_end`, `dollars`, `units`, `n_lines` and `first_line`.

    Grouping by label means the date is parsed once per group rather than once per line. A week with two different
    labels produces two rows, which the caller must aggregate.
    """
    amount_cols = ("dollars", "units")
    parsed = lines.filter(_IS_COMPLETE).withColumns(
        {name: parse_hundredths(name) for name in amount_cols}
    )
    totals_by_label = (
        filter_without_pushdown(parsed, "dollars is not null and units is not null")
        .groupBy("time_period", *keys)
        .agg(
            *map(_sum_hundredths, amount_cols),
            count("*").alias("n_lines"),
            F.min("line_id").alias("first_line"),
        )
        .withColumn("week_end", parse_week_end("time_period"))
    )
    return filter_without_pushdown(totals_by_label, "week_end is not null").drop(
        "time_period"
    )


def _sum_hundredths(name: str) -> Column:
    """Sum the high and low digits separately, since wide decimal sums are slow and a single bigint could overflow."""
    hundredths = f"sum({name} div 10000000) * 10000000BD + sum({name} % 10000000)"
    return expr(f"cast(({hundredths}) * 0.01 as {TOTAL_TYPE}) as {name}")


def audit_exports(lines: DataFrame) -> DataFrame:
    """Count each export's loaded, rejected (by reason), late and duplicate lines; sum loaded and dropped dollars."""
    by_export = classify_lines(_count_occurrences(lines)).groupBy("export_date")
    is_valid = "reject_reason is null"

    def count_lines(condition: str, name: str, weight: str = "copies") -> Column:
        return expr(f"sum(if({condition}, {weight}, 0)) as {name}")

    return by_export.agg(
        count_lines("true", "n_lines"),
        *(
            count_lines(f"reject_reason = '{reason}'", f"n_{reason}")
            for reason in ("incomplete", "bad_period", "bad_amount")
        ),
        count_lines(is_valid, "n_loaded"),
        count_lines(
            f"{is_valid} and datediff(export_date, week_end) > {LATE_AFTER_DAYS}",
            "n_late",
        ),
        count_lines(is_valid, "n_repeated", weight="copies - 1"),
        total(f"if({is_valid}, dollar_amount * copies, 0)", "dollars_loaded"),
        total(f"if({is_valid}, 0, dollar_amount * copies)", "dollars_dropped"),
    )


def _count_occurrences(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by content, counting occurrences in `copies`. `line_id` is 0, or null if no copy has an ID.

    Nearly all lines are distinct, so nearly all are shuffled. To avoid the offset, length and padding overhead of each
    short string column, the columns are packed into one tab-separated string and split again after the shuffle.
    """
    packed = concat_ws("\t", *map(_escape, _TEXT_COLUMNS))
    return (
        lines.groupBy("export_date", packed.alias("texts"))
        .agg(
            F.min(when(isnotnull("line_id"), 0)).alias("line_id"),
            count("*").alias("copies"),
        )
        .withColumn("texts", split("texts", "\t"))
        .withColumns(
            {
                name: _unescape(col("texts")[index])
                for index, name in enumerate(_TEXT_COLUMNS)
            }
        )
        .drop("texts")
    )


def _escape(name: str) -> Column:
    """Percent-encode tabs and percent signs in a string column. Null is encoded as a single percent sign."""
    text = replace(replace(name, lit("%"), lit("%25")), lit("\t"), lit("%09"))
    return coalesce(text, lit("%"))


def _unescape(escaped: Column) -> Column:
    text = nullif(escaped, lit("%"))
    return replace(replace(text, lit("%09"), lit("\t")), lit("%25"), lit("%"))


def build_period_calendar(
    lines: DataFrame, year_size: int = 52, recent_weeks: int = 4
) -> DataFrame:
    """Number the export's weeks in order of first appearance and group them into years of `year_size` weeks.

    The last year is flagged as the year to date. The unpartitioned windows process only one row per week.
    """
    return (
        weekly_totals(lines)
        .groupBy("week_end")
        .agg(F.sum("n_lines").alias("n_lines"), F.min("first_line").alias("first_line"))
        .selectExpr(
            "*",
            "row_number() over (order by first_line) as seen_order",
            "count(*) over () as n_weeks",
        )
        .selectExpr(
            "week_end",
            "n_lines",
            "seen_order",
            f"int((seen_order - 1) div {year_size} + 1) as year_no",
            f"(seen_order - 1) % {year_size} + 1 as week_in_year",
            f"year_no * {year_size} >= n_weeks as is_ytd",
            f"is_ytd and seen_order > n_weeks - {recent_weeks} as is_recent",
        )
        .withColumns(
            {"brief_week": brief_week("week_end"), "iso_week": weekofyear("week_end")}
        )
    )
