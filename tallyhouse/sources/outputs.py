"""Output writers. Each one overwrites only its own named dataset inside the output folder.

The writers do not shuffle, so each task writes one file per output partition it has rows for. If there are
many partitions, call `rows.repartition_for_write` on the DataFrame first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.sources import folders
from tallyhouse.sources.csv_files import build_csv_reader

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Output:
    """A dataset that has been written."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        reader = (
            build_csv_reader(self.spark, multiline=True)
            if self.file_format == "csv"
            else self.spark.read
        )
        return reader.load(self.path, self.file_format, self.schema).select(
            *self.schema.names
        )


def build_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Build a lossless CSV writer with a header. Timestamps use `yyyy-MM-dd HH:mm:ss` plus any fractional seconds."""
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(timestamp_casts).write.format("csv")
    return writer.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_table(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> Output:
    """Overwrite `<folder>/<name>`. If `df` is sorted, reading the files in name order preserves its order."""
    path = f"{folder}/{name}"
    writer = (
        build_csv_writer(df) if file_format == "csv" else df.write.format(file_format)
    )
    writer.mode("overwrite").save(path)
    return Output(df.sparkSession, path, df.schema, file_format)


def write_run_date_partition(
    df: DataFrame, folder: str, name: str, run_date: date, file_format: str = "parquet"
) -> Output:
    """Overwrite one `run_date` partition of a report, leaving the others unchanged."""
    return write_table(df, folder, run_date_partition_path(name, run_date), file_format)


def run_date_partition_path(name: str, run_date: date) -> str:
    return f"{name}/run_date={run_date.isoformat()}"


def write_keyed(
    df: DataFrame,
    folder: str,
    name: str,
    keys: Sequence[str],
    sort_columns: Sequence[str] = (),
) -> Output:
    """Overwrite `<folder>/<name>` with CSV partitioned by `keys` into `by_<key>=<value>` folders.

    Each file includes a header and the key columns, so it is self-contained. If `df` is range-partitioned, pass
    those columns as `sort_columns` so that each key's rows are sorted when its files are read in name order.
    """
    path = f"{folder}/{name}"
    partition_columns = {f"by_{key}": col(key) for key in keys}
    keyed_df = df.withColumns(partition_columns)
    writer = build_csv_writer(
        keyed_df.sortWithinPartitions(*partition_columns, *sort_columns)
        if sort_columns
        else keyed_df
    ).partitionBy(*partition_columns)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)
    return Output(df.sparkSession, path, df.schema, "csv")


def write_partitioned(
    df: DataFrame, folder: str, name: str, partition_column: str, *, keep_others: bool
) -> Output:
    """Write Parquet partitioned by `partition_column`. With `keep_others`, partitions not in `df` are preserved."""
    path = f"{folder}/{name}"
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.mode("overwrite").partitionBy(partition_column).parquet(path)
    return Output(df.sparkSession, path, df.schema)


def replace_where(
    df: DataFrame,
    folder: str,
    name: str,
    date_columns: Sequence[str],
    predicate: Column,
) -> Output:
    """Overwrite the partitions present in `df`, and empty any others that match `predicate`.

    The table is partitioned by `date_columns`, and `predicate` must be a condition on those columns.
    """
    table = Output(df.sparkSession, f"{folder}/{name}", df.schema)
    stale_partitions = []
    if folders.exists(df.sparkSession, table.path):
        stale_partitions = (
            table.read()
            .filter(predicate)
            .select(*date_columns)
            .subtract(df.select(*date_columns))
            .collect()
        )
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        table.path, "overwrite", list(date_columns)
    )
    for values in stale_partitions:
        partition_path = "/".join(
            f"{column}={value or _NULL_PARTITION}"
            for column, value in zip(date_columns, values)
        )
        write_table(df.drop(*date_columns).limit(0), table.path, partition_path)
    return table
