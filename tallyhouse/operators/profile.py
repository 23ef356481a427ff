"""Exact column profiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, expr, inline, lit, struct

from tallyhouse.operators.rows import union_all


def profile_columns(
    df: DataFrame, columns: Sequence[str], scopes: Mapping[str, Column]
) -> DataFrame:
    """Compute `n_rows`, `n_null` and `n_distinct` per column and scope (a named filter) in a single scan.

    Values are aggregated once, with one count column per scope, so extra scopes add no rows to the shuffle.
    """
    flags = {
        f"in_{index}": condition for index, condition in enumerate(scopes.values())
    }
    value_counts = (
        df.withColumns(flags)
        .selectExpr(*flags, *(f"string({name}) as {name}" for name in columns))
        .unpivot(list(flags), list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(*(count_if(flag).alias(flag) for flag in flags))
    )
    all_columns = df.sparkSession.sql(
        "select explode(?) as column_name", [list(columns)]
    )
    scope_metrics = (
        struct(
            lit(scope).alias("scope"),
            expr(f"coalesce(sum({flag}), 0) as n_rows"),
            expr(f"coalesce(sum(if(value is null, {flag}, 0)), 0) as n_null"),
            expr(f"count_if(value is not null and {flag} > 0) as n_distinct"),
        )
        for scope, flag in zip(scopes, flags)
    )
    return (
        union_all([value_counts, all_columns])
        .groupBy("column_name")
        .agg(array(*scope_metrics).alias("scopes"))
        .select("column_name", inline("scopes"))
        .select("scope", "column_name", "n_rows", "n_null", "n_distinct")
    )
