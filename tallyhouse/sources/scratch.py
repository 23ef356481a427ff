"""Intermediate tables on shared storage that survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import setting
from tallyhouse.sources import folders

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_FOLDER_BY_DF: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir`, kept until the application ends."""
    folder = f"{_get_scratch_root(spark)}/tallyhouse-{label}-{uuid.uuid4().hex}"
    folders.create_temp_folder(spark, folder)
    return folder


def materialize(
    df: DataFrame, label: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and, unlike `checkpoint()`, gives the optimizer accurate size statistics and
    allows column pruning. Upstream shuffle files are cleaned up after the write. The `partition_by` columns
    come last in the result, and filters on them use partition pruning.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    with setting(spark, _SHUFFLE_CLEANUP_CONF_KEY, "true"):
        df.write.parquet(f"{folder}/table", partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/table")
    _SCRATCH_FOLDER_BY_DF[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables of DataFrames returned by `materialize`. Call only once they are no longer read."""
    for df in dfs:
        folders.remove_temp_folder(df.sparkSession, _SCRATCH_FOLDER_BY_DF.pop(df))


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
