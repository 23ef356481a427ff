import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators import joins
from tests.helpers import assert_same_rows, get_physical_plan

SALTING_JOINS = [(joins.lookup, ["key"]), (joins.skew_join, "key")]


@pytest.fixture
def facts(spark):
    """Skewed fact table in which a third of the rows have key 0."""
    return spark.range(6000).selectExpr(
        "id", "case when id % 3 = 0 then 0 when id % 50 > 1 then id % 50 end as key"
    )


@pytest.fixture
def names(spark):
    """Lookup table with duplicate rows for keys 1 to 4 and no rows for keys 30 and above."""
    return spark.range(1, 35).selectExpr("id % 30 as key", "string(id) as name")


@pytest.fixture
def nothing_is_small(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")


def test_lookup_broadcasts_up_to_session_threshold(facts, names, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", joins.estimated_bytes(names))
    plan = get_physical_plan(joins.lookup(facts, names, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
    set_conf("spark.sql.autoBroadcastJoinThreshold", joins.estimated_bytes(names) - 1)
    assert "_salt" in get_physical_plan(joins.lookup(facts, names, ["key"]))


@pytest.mark.parametrize(("join", "on"), SALTING_JOINS)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    facts, names, nothing_is_small, join, on, how
):
    salted_df = join(facts, names, on, how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), facts.join(names, "key", how).collect())


@pytest.mark.parametrize(("join", "on"), SALTING_JOINS)
def test_salting_distributes_hot_key_across_partitions(
    facts, names, nothing_is_small, join, on
):
    key_partitions = (
        join(facts, names, on).select("key", spark_partition_id()).collect()
    )
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 4


def test_missing_items_get_placeholder_rows(spark):
    observed_df = spark.sql(
        "select * from values (0L, 1L, 'kept'), (0L, 9L, 'unexpected') as found(crawl, item, note)"
    )
    result_df = joins.add_missing_rows(
        observed_df, spark.range(2).toDF("crawl"), spark.range(2).toDF("item"), ["item"]
    )
    assert_same_rows(
        result_df.collect(), [(0, 0, None), (0, 1, "kept"), (1, 0, None), (1, 1, None)]
    )
