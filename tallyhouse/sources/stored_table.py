"""A partitioned Parquet table that applies each batch of changes exactly once."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.rows import repartition_for_write
from tallyhouse.sources import folders
from tallyhouse.sources.ledger import BatchLedger, collect_distinct_values
from tallyhouse.sources.outputs import write_partitioned, write_table
from tallyhouse.sources.tables import create_local_df

_BATCH_METADATA_FILE = "_batch.json"


class PartitionedTable:
    """A single-writer, plain Parquet table under `<folder>/rows`, partitioned by a date or numeric column.

    Use it for changes that affect few partitions, such as recent weeks; otherwise see `KeyedTable`. A batch
    rewrites only the affected partitions, in three steps that are each safe to retry after a crash:

    1. Stage the changes in `incoming`, and the new partition contents and batch metadata in `pending`.
    2. Overwrite the affected partitions with the staged contents.
    3. Commit the batch to the ledger.

    Opening a table with an uncommitted pending batch completes steps 2 and 3.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partition_by: str
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._rows = f"{folder}/rows"
        self._pending = f"{folder}/pending"
        self.applied = BatchLedger(spark, f"{folder}/ledger")
        self._publish_pending()

    def read(self) -> DataFrame:
        return self._read(
            [self._rows] if folders.exists(self.spark, self._rows) else []
        )

    def merge(
        self,
        batch: Sequence[object],
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `changes_df` with `combine(their existing rows, changes_df)`."""
        self._publish_pending()
        if not self.applied.is_new(batch):
            return
        changes_df = write_table(changes_df, self.folder, "incoming").read()
        affected_partitions = collect_distinct_values(
            changes_df.select(self.partition_by)
        )
        combine(self._partitions(affected_partitions), changes_df).to(
            self.schema
        ).write.parquet(self._pending, "overwrite")
        folders.write_note(
            self.spark,
            self._pending,
            _BATCH_METADATA_FILE,
            json.dumps(list(batch), default=str),
        )
        self._publish_pending()

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate `df` by `keys` and drop keys already stored, checking only the partitions present in `df`."""
        existing_df = self._partitions(
            collect_distinct_values(df.select(self.partition_by))
        )
        return df.dropDuplicates(list(keys)).join(existing_df, list(keys), "left_anti")

    def insert_unseen(
        self, batch: Sequence[object], df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Append one row for each key not yet stored. This is idempotent, so no staging is needed."""
        if not self.applied.is_new(batch):
            return
        new_df = self.unseen(df, keys).to(self.schema)
        repartition_for_write(new_df, self.partition_by).write.parquet(
            self._rows, "append", self.partition_by
        )
        self.applied.record(batch)

    def _partitions(self, partition_values: list) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        existing_values = set(
            folders.list_partition_values(self.spark, self._rows, self.partition_by)
        )
        return self._read(
            [
                self._partition_path(value)
                for value in map(str, partition_values)
                if value in existing_values
            ]
        )

    def _partition_path(self, value: str) -> str:
        return f"{self._rows}/{self.partition_by}={value}"

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema.toDDL())
        return self.spark.read.load(
            paths, "parquet", self.schema, basePath=self._rows
        ).select(*self.schema.names)

    def _publish_pending(self) -> None:
        if not folders.exists(self.spark, f"{self._pending}/{_BATCH_METADATA_FILE}"):
            return
        batch = json.loads(
            folders.read_metadata_file(self.spark, self._pending, _BATCH_METADATA_FILE)
        )
        if self.applied.is_new(batch):
            pending_df = repartition_for_write(
                self.spark.read.schema(self.schema).parquet(self._pending),
                self.partition_by,
            )
            write_partitioned(
                pending_df, self.folder, "rows", self.partition_by, keep_others=True
            )
            self.applied.record(batch)
