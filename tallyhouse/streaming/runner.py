"""Run streaming queries that write to a table directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.stored_table import PartitionedTable


def run_stream(writer: DataStreamWriter, table_dir: str, every: str | None) -> None:
    """Process the available files and stop, or keep running if `every` is a trigger interval like '5 minutes'.

    The checkpoint is stored in the table directory because batch IDs are only meaningful with the data they wrote.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{table_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_updates(
    aggregated_df: DataFrame,
    table: KeyedTable | PartitionedTable,
    write_batch: Callable[[list, DataFrame], None],
    every: str | None,
) -> None:
    """Update the table from a streaming aggregation by passing each batch's ID and changed rows to `write_batch`.

    The number of state partitions is fixed by `spark.sql.shuffle.partitions` when the stream first starts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.applied:
            # This batch was applied before a restart. Replay it to the noop sink so Spark still updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch([batch_id], batch_df)

    run_stream(
        aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch),
        table.folder,
        every,
    )
