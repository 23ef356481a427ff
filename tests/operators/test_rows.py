from pyspark.sql.functions import col, md5

from tallyhouse.operators.rows import (
    filter_without_pushdown,
    keep_first,
    keep_last,
    modes_by,
)
from tests.helpers import assert_same_rows, get_physical_plan


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = spark.createDataFrame(
        [(2, "k", "late", None), (1, "k", None, "early")], ["position", "key", "a", "b"]
    )
    assert keep_first(df, ["key"], ["position"]).collect() == [(1, "k", None, "early")]
    assert keep_last(df, ["key"], ["position"]).collect() == [(2, "k", "late", None)]


def test_modes_by_returns_all_ties_and_ignores_nulls(spark):
    values = {
        "tie": ["b", "a", "b", "a", "c", None, None, None],
        "clear": ["z"],
        "blank": [None],
    }
    df = spark.createDataFrame(
        [(key, value) for key in values for value in values[key]],
        "key string, value string",
    )
    assert_same_rows(
        modes_by(df, ["key"], "value").collect(),
        [("tie", 3, 2, ["a", "b"]), ("clear", 1, 1, ["z"])],
    )


def test_filter_without_pushdown_evaluates_computed_column_once(spark):
    filtered_df = filter_without_pushdown(
        spark.range(30).withColumn("digest", md5(col("id").cast("string"))),
        "digest < '8'",
    )
    assert get_physical_plan(filtered_df).count("md5") == 1
    assert 0 < filtered_df.count() < 30
