"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    when,
)

from tallyhouse.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based global row number as `output_column`. The `order_by` columns must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return number_runs(sorted_df, spark_partition_id(), output_column)


def number_runs(
    df: DataFrame, run_id: Column, output_column: str, skip: Column | int = 0
) -> DataFrame:
    """Add a 1-based row number to already ordered rows, after dropping the first `skip` rows of each run.

    A run is a sequence of rows that one task reads in order, such as a sorted partition or a file split.
    Runs are ordered by `run_id`. Each row's position within its run is materialized, so it is stable
    across task retries. Only the run lengths go through a window.
    """
    helper_columns = {
        "_run": run_id,
        "_skip": lit(skip),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(helper_columns), "runs")
    run_offsets = (
        indexed.groupBy("_run")
        .agg(
            expr("greatest(count(*) - max(_skip), 0) as length"),
            expr("max(_place) as last"),
        )
        .selectExpr(
            "_run",
            "last - length as _last_skipped",
            "sum(length) over (order by _run) - last as _shift",
        )
    )
    # Safe to broadcast: one row per input task or file split, no more than Spark already holds to plan the scan.
    filtered = indexed.join(broadcast(run_offsets), "_run").filter(
        "_place > _last_skipped"
    )
    return filtered.select(*df.columns, expr("_place + _shift").alias(output_column))


def split_into_shards(df: DataFrame, sort_key: str, n_shards: int) -> DataFrame:
    """Add `shard` and `shard_row` for contiguous, equal-sized shards, with the remainder in the last shard.

    `sort_key` must be a unique integer column. Only that column is ranked, to find the boundaries of equal-length
    runs, one per shuffle partition. The full rows are then shuffled once, into ordered range partitions.
    """
    ranks = number_rows(df.select(sort_key), [sort_key], "_rank")
    n_rows = ranks.count()
    run_length = max(
        1, ceil(n_rows / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    upper_bounds = sorted(
        row[0]
        for row in ranks.filter(
            f"_rank % {run_length} = 0 and _rank < {n_rows}"
        ).collect()
    )
    shard_size = n_rows // n_shards
    shard = (
        f"least((_rank - 1) div {shard_size} + 1, {n_shards})"
        if shard_size
        else n_shards
    )
    return (
        df.withColumn("_run", count_below(upper_bounds, col(sort_key)))
        .repartitionById(len(upper_bounds) + 1, "_run")
        .selectExpr(
            "*",
            f"_run * {run_length}L + row_number() over (partition by _run order by {sort_key}) as _rank",
        )
        .selectExpr(
            *df.columns,
            f"int({shard}) as shard",
            f"_rank - ({shard} - 1) * {shard_size}L as shard_row",
        )
    )


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the integers in `sorted_values` (ascending) that are less than `value`, using binary search."""
    bounds = integer_array_literal(sorted_values)
    steps = lit([2**power for power in range(len(sorted_values).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )


def integer_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from a single string, since `lit` would make one JVM call per element."""
    string_array = split(lit(",".join(map(str, values))), ",") if values else array()
    return string_array.cast("array<long>")


def mean_sort_key(total: str, count: str) -> Column:
    """Return an exact sort key for the mean `total / count`, where both are integers.

    Doubles can tie or misorder the means of large groups. Two distinct means differ by at least one over
    the product of their counts, so long division to 36 decimal places always distinguishes them.
    """
    first_dividend = f"cast({total} % {count} as decimal(19,0)) * {10**18}BD"
    second_dividend = f"cast({first_dividend} % {count} as decimal(19,0)) * {10**18}BD"
    return expr(
        f"array({total} div {count}, {first_dividend} div {count}, {second_dividend} div {count})"
    )
