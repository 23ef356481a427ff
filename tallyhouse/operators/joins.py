"""Skew-resistant joins using broadcasting and key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from tallyhouse.functions.names import unique_column_name

SALT_BUCKETS = 32
HOT_KEY_THRESHOLD = 0.01


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters and aggregations."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table measures at most the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join batch or streaming facts to a much smaller lookup table. `how` must be inner or a left join type.

    The table is broadcast if it fits. Otherwise every join key is salted with a hash of the `spread_by` columns
    (default: all). Duplicate fact rows get the same salt, so pre-aggregate them if there can be many.
    """
    if fits_broadcast(table):
        return facts.join(broadcast(table), list(on), how)
    return _salted_join(
        facts, table, on, how, lit(SALT_BUCKETS), spread_by or facts.columns
    )


def skew_join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join like `lookup`, but salt only the `hot` keys, for tables too large to replicate in full.

    If `hot` is omitted, detecting the hot keys takes an extra scan, so `facts` should be cheap to read twice.
    """
    if fits_broadcast(table):
        return facts.join(broadcast(table), key, how)
    is_hot = col(key).isin(find_hot_keys(facts, key) if hot is None else hot)
    n_salts = max(SALT_BUCKETS, facts.sparkSession.sparkContext.defaultParallelism)
    return _salted_join(
        facts, table, [key], how, when(is_hot, n_salts).otherwise(1), facts.columns
    )


def find_hot_keys(facts: DataFrame, key: str) -> list:
    """Return up to 1 / `HOT_KEY_THRESHOLD` key values, including all that exceed that fraction of the rows."""
    return facts.dropna(subset=[key]).freqItems([key], HOT_KEY_THRESHOLD).first()[0]


def add_missing_rows(
    observed: DataFrame, groups: DataFrame, expected: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return exactly one row per group and expected item, with nulls where `observed` has no match.

    The `on` columns identify an item, and `observed` must be unique per group and item. Items are hashed
    into buckets and each group is joined to every bucket, so the cost is proportional to the output size.
    """
    bucketed = expected.withColumn("_block", pmod(F.hash(*on), lit(SALT_BUCKETS)))
    spine = lookup(
        groups.withColumn("_block", _explode_range(lit(SALT_BUCKETS))),
        bucketed,
        ["_block"],
    ).drop("_block")
    return spine.join(observed, [*groups.columns, *on], "left")


def _salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    n_salts: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join by splitting each key's facts into `n_salts` buckets and replicating its table rows to each bucket.

    The salt is a hash of the fact row's values, so it is deterministic across task retries.
    """
    salt_column = unique_column_name(facts, "_salt")
    salted = facts.withColumn(salt_column, pmod(F.hash(*spread_by), n_salts))
    return salted.join(
        table.withColumn(salt_column, _explode_range(n_salts)), [*on, salt_column], how
    ).drop(salt_column)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
