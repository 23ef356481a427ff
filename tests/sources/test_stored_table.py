import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import folders, stored_table
from tallyhouse.sources.ledger import BatchLedger
from tallyhouse.sources.stored_table import PartitionedTable
from tallyhouse.sources.tables import create_local_df
from tests.helpers import stopping_at

SCHEMA = "key string, n bigint, part int"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: PartitionedTable(spark, str(tmp_path), SCHEMA, "part")


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from key=count arguments, using key length as the partition value."""
    return lambda **counts: create_local_df(
        spark, [{"key": k, "n": n, "part": len(k)} for k, n in counts.items()], SCHEMA
    )


def add(stored, changes):
    return stored.unionByName(changes).groupBy("key", "part").agg(F.sum("n").alias("n"))


def content(table):
    return sorted(table.read().select("key", "n").collect())


def test_merge_is_idempotent_after_reopening(open_table, rows):
    for batch_id in (1, 2, 1, 2):
        open_table().merge([batch_id], rows(a=batch_id), add)
    assert content(open_table()) == [("a", 3)]
    assert [batch_id in open_table().applied for batch_id in (1, 2, 3)] == [
        True,
        True,
        False,
    ]


def test_merge_does_not_rewrite_unaffected_partitions(open_table, rows, tmp_path):
    open_table().merge([1], rows(a=1, bb=1), add)
    before = set((tmp_path / "rows/part=2").iterdir())
    open_table().merge([2], rows(a=4, c=1), add)
    assert set((tmp_path / "rows/part=2").iterdir()) == before
    assert content(open_table()) == [("a", 5), ("bb", 1), ("c", 1)]


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (folders, "write_note"),
        (folders, "move"),
        (stored_table, "write_partitioned"),
        (BatchLedger, "record"),
    ],
)
def test_merge_applies_exactly_once_after_failure_at_any_step(
    open_table, rows, owner, step
):
    open_table().merge([1], rows(a=1), add)
    with stopping_at(owner, step):
        open_table().merge([2], rows(a=10, bb=10), add)
    open_table().merge([2], rows(a=10, bb=10), add)
    assert content(open_table()) == [("a", 11), ("bb", 10)]


def test_interrupted_insert_completes_on_retry_without_duplicates(open_table, rows):
    open_table().insert_unseen(["x"], rows(a=1).union(rows(a=1)), ["key"])
    with stopping_at(BatchLedger, "record"):
        open_table().insert_unseen(["y"], rows(a=1, b=2), ["key"])
    open_table().insert_unseen(["y"], rows(a=1, b=2), ["key"])
    assert content(open_table()) == [("a", 1), ("b", 2)]


def test_merge_rejects_partially_applied_batch(open_table, rows):
    open_table().merge([1], rows(a=1), add)
    with pytest.raises(ValueError, match="mixes"):
        open_table().merge([1, 2], rows(a=1), add)
