"""Categorical and frequency encodings, fitted for many groups at once and stored as plain DataFrames.

They produce the same vectors as MLlib's `StringIndexer` and `OneHotEncoder`, but support row weights and fit
every region, sample and fold in a single pass, whereas MLlib would fit each separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lead, row_number


def index_categories(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Index each `category` from 0 per group and column, by descending `n_rows` with ties broken by code point.

    `is_dropped` marks the last category, which gets no one-hot slot. Nulls are ignored.
    """
    counts = (
        df.selectExpr(*group_cols, *columns, f"{weight} as n_rows")
        .unpivot([*group_cols, "n_rows"], list(columns), "column_name", "category")
        .filter("category is not null")
        .groupBy(*group_cols, "column_name", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    frequency_window = Window.partitionBy(*group_cols, "column_name").orderBy(
        desc("n_rows"), "category"
    )
    return counts.withColumns(
        {
            "category_index": row_number().over(frequency_window) - 1,
            "is_dropped": lead("category").over(frequency_window).isNull(),
        }
    )


def category_slots(
    index_df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Aggregate `index_categories` output to one row per group, listing the one-hot categories in `<column>_slots`.

    Each row is the size of one feature vector.
    """
    slot_exprs = (
        f"""sort_array(collect_list(struct(category_index, category))
                       filter (where column_name = '{column}' and not is_dropped)).category as {column}_slots"""
        for column in columns
    )
    return index_df.groupBy(*group_cols).agg(*map(expr, slot_exprs))


def one_hot(column: str) -> Column:
    """One-hot encode the column using its `category_slots`. Dropped and unseen categories encode as all zeros."""
    return expr(f"transform({column}_slots, slot -> if(slot = {column}, 1D, 0D))")


def count_frequencies(
    df: DataFrame, group_cols: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    """Return the weighted row count per group and column value as `<column>_frequency`."""
    return df.groupBy(*group_cols, column).agg(
        expr(f"sum({weight}) as {column}_frequency")
    )
