from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyhouse.operators.ordering import split_into_shards, mean_sort_key, number_rows
from tallyhouse.sources.tables import create_local_df


def test_row_numbers_are_consecutive_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).selectExpr(
        "if(id % 3 = 0, 0, id % 11) as major", "-id as minor"
    )
    numbered_rows = sorted(number_rows(df, ["major", "minor"], "position").collect())
    assert [row.position for row in numbered_rows] == list(range(1, 5001))


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(103, {**dict.fromkeys(range(1, 25), 4), 25: 7}), (24, {25: 24}), (0, {})],
)
def test_remainder_rows_are_assigned_to_last_shard(spark, n_rows, sizes):
    rows = sorted(split_into_shards(spark.range(n_rows), "id", 25).collect())
    assert Counter(row.shard for row in rows) == sizes
    assert [row[1:] for row in rows] == [
        (shard, n + 1) for shard, size in sizes.items() for n in range(size)
    ]


def test_mean_sort_key_is_exact_beyond_double_precision(spark):
    scale = 10**12
    totals = [
        (scale * scale + 1, scale),
        ((scale + 1) * scale + 1, scale + 1),
        (scale * 3, 3),
        (-7, 2),
        (-10, 3),
        (1, 3),
        (-1, 3),
    ]
    df = create_local_df(
        spark,
        [{"total": Decimal(t), "n": n} for t, n in totals],
        "total decimal(38,0), n bigint",
    )
    assert df.orderBy(mean_sort_key("total", "n")).collect() == sorted(
        totals, key=lambda pair: Fraction(*pair)
    )
