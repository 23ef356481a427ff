from datetime import date
from types import SimpleNamespace

import pytest

from tallyhouse.sources import folders, outputs
from tallyhouse.sources.scratch import materialize, release, create_scratch_folder
from tallyhouse.sources.tables import create_local_df
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.helpers import assert_same_rows, read_csv_records


def test_csv_round_trips_special_characters_in_values_and_keys(spark, tmp_path):
    records = [
        {"key": text, "text": text}
        for text in [*EDGE_CASE_STRINGS, "行业", "a/b=c%", None]
    ]
    df = create_local_df(spark, records, "key string, text string")
    assert_same_rows(
        outputs.write_keyed(df, str(tmp_path), "out", ["key"]).read().collect(),
        df.collect(),
    )


def test_sort_order_is_preserved_across_files_in_name_order(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).selectExpr("id % 2 key", "-id n").repartitionByRange("n")
    outputs.write_keyed(df, str(tmp_path), "out", ["key"], ["n"])
    assert len(list((tmp_path / "out/by_key=0").glob("*.csv"))) > 1
    assert [
        int(record["n"]) for record in read_csv_records(tmp_path / "out/by_key=0")
    ] == list(range(-898, 1, 2))


def test_rerun_overwrites_only_its_run_date_partition(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    first = outputs.write_run_date_partition(
        spark.range(3), str(tmp_path), "report", date(2023, 1, 1)
    )
    outputs.write_run_date_partition(
        spark.range(5), str(tmp_path), "report", date(2023, 1, 8)
    )
    second = outputs.write_run_date_partition(
        spark.range(0), str(tmp_path), "report", date(2023, 1, 8)
    )
    assert (first.read().count(), second.read().count()) == (3, 0)
    assert (tmp_path / "unrelated.txt").exists()


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_only_scratch_folders_from_current_run_can_be_removed(spark, tmp_path):
    scratch_df = materialize(spark.range(3), "numbers")
    release(scratch_df)
    assert not any(folders.exists(spark, path) for path in scratch_df.inputFiles())
    with pytest.raises(ValueError, match="not a temporary folder"):
        folders.remove_temp_folder(spark, str(tmp_path))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )
