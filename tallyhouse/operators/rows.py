"""Row operators: filtering, deduplication, per-group modes, unions and repartitioning."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.operators.joins import estimated_bytes

_SMALL_INPUT_BYTES = 32 * 2**20


def filter_without_pushdown(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter like `where`, but prevent predicate pushdown. Use for conditions on expensive derived columns.

    Catalyst pushes a plain filter toward the scan by inlining the expressions it depends on, so every row
    is parsed twice, or before an aggregation instead of after it. A generator is not pushed down.
    """
    condition = expr(condition) if isinstance(condition, str) else condition
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by `order_by`, using an aggregate so hot keys are reduced map-side."""
    return _keep_one_per_group(df, keys, order_by, F.min)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row of each group by `order_by`."""
    return _keep_one_per_group(df, keys, order_by, F.max)


def _keep_one_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def modes_by(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's sorted `modes`, their frequency `top_count` and distinct count `n_values`, ignoring nulls."""
    group_window = f"over (partition by {', '.join(keys)})"
    return (
        df.dropna(subset=[column])
        .groupBy(*keys, column)
        .agg(count("*").alias("n_rows"))
        .selectExpr(
            "*",
            f"count(*) {group_window} as n_values",
            f"max(n_rows) {group_window} as top_count",
        )
        .filter("n_rows = top_count")
        .groupBy(*keys, "n_values", "top_count")
        .agg(sort_array(collect_list(column)).alias("modes"))
    )


def drop_empty(df: DataFrame, grid_keys: Sequence[str], order_by: str) -> DataFrame:
    """Drop all-null rows and columns from grids stored as one `cells` array per row.

    `grid_keys` identify a grid, which must fit in one task. A grid's output rows have equal length and include
    `row_pos`, a 1-based row number by `order_by`, and `source_columns`, the original positions of their cells.
    """
    partition_clause = f"partition by {', '.join(grid_keys)}"
    non_null_indices = "array_compact(transform(cells, (cell, place) -> if(cell is null, null, place)))"
    return (
        filter_without_pushdown(
            df.withColumn("_filled", expr(non_null_indices)), "size(_filled) > 0"
        )
        .withColumn(
            "_patterns", expr(f"collect_set(_filled) over ({partition_clause})")
        )
        .withColumn(
            "row_pos",
            expr(f"row_number() over ({partition_clause} order by {order_by})"),
        )
        .withColumn("source_columns", sort_array(array_distinct(flatten("_patterns"))))
        .withColumn(
            "cells", transform("source_columns", lambda index: get("cells", index))
        )
        .select(*df.drop("cells").columns, "row_pos", "source_columns", "cells")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough splits."""
    return df.repartition(_default_parallelism(df)) if _is_small(df) else df


def repartition_for_write(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` before a write with many partitions, to limit the number of files in each.

    Rebalancing splits a hot key across tasks, but would make a single task write all files of a small DataFrame.
    """
    return (
        df.repartition(_default_parallelism(df), key)
        if _is_small(df)
        else df.hint("rebalance", key)
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _is_small(df: DataFrame) -> bool:
    return not df.isStreaming and estimated_bytes(df) < _SMALL_INPUT_BYTES
