import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.ledger import BatchLedger
from tests.helpers import stopping_at


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(
        spark, str(tmp_path), "id bigint, version int", ["id"], max_layers=3
    )


@pytest.fixture
def rows(spark):
    return lambda version, *range_args: spark.range(*range_args).selectExpr(
        "id", f"{version} as version"
    )


def test_upsert_writes_only_rows_in_batch(open_table, rows, tmp_path):
    open_table().upsert([0], rows(0, 1_000_000))
    before = set(tmp_path.rglob("*.parquet"))
    open_table().upsert([1], rows(1, 0, 1_000_000, 10_000))
    after = set(tmp_path.rglob("*.parquet"))
    assert (
        before < after
        and sum(pq.read_metadata(path).num_rows for path in after - before) == 100
    )
    assert dict(open_table().read().groupBy("version").count().collect()) == {
        0: 999_900,
        1: 100,
    }


def test_failures_replays_and_compaction_preserve_data_with_bounded_layers(
    open_table, rows, tmp_path
):
    expected = {}
    for batch_id in range(7):
        upsert_args = (
            [batch_id],
            rows(batch_id, batch_id, batch_id + 3),
            rows(batch_id, batch_id - 2, batch_id + 1, 2),
        )
        with stopping_at(BatchLedger, "record"):
            open_table().upsert(*upsert_args)
        assert sorted(open_table().read().collect()) == sorted(expected.items())
        open_table().upsert(*upsert_args)
        open_table().upsert([0], rows(-1, 50))
        expected.pop(batch_id - 2, None)
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
    assert sorted(open_table().read(only=rows(0, 7)).collect()) == [(5, 5), (6, 6)]
    assert len(list((tmp_path / "layers").iterdir())) == 4


def test_ledger_stays_small_and_recovers_from_partial_write(spark, tmp_path):
    ledger = BatchLedger(spark, str(tmp_path))
    for batch_id in range(50):
        ledger.record([batch_id])
    ledger_files = sorted(tmp_path.glob("*.json"))
    assert len(ledger_files) == 2 and all(
        path.stat().st_size < 100 for path in ledger_files
    )
    # Truncated JSON simulates a crash during the last write.
    ledger_files[0].write_text('{"sequence": 5')
    (tmp_path / f".{ledger_files[0].name}.crc").unlink()
    reopened = BatchLedger(spark, str(tmp_path))
    assert 48 in reopened and 49 not in reopened
