"""Tracking of the batches that have been applied to a stored table."""

import json
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import folders


class BatchLedger:
    """A record of applied batches, each identified by its delivery IDs: dates, file names or a micro-batch ID.

    Integer IDs increase monotonically, so only their high-water mark is stored and the ledger stays small for a
    stream of any length. Writes alternate between two state files; if a crash corrupts one, the other is used.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        states = [{"sequence": 0, "last_number": -1, "names": [], "facts": {}}]
        for name in folders.list_names(spark, folder):
            with suppress(ValueError):
                states.append(
                    json.loads(folders.read_metadata_file(spark, folder, name))
                )
        self._note = max(states, key=lambda state: state["sequence"])

    def __contains__(self, delivery_id: object) -> bool:
        return (
            delivery_id <= self._note["last_number"]
            if isinstance(delivery_id, int)
            else str(delivery_id) in self.names
        )

    @property
    def names(self) -> list[str]:
        """The applied non-integer delivery IDs, as sorted strings."""
        return self._note["names"]

    @property
    def next_number(self) -> int:
        return self._note["last_number"] + 1

    @property
    def facts(self) -> dict:
        """The table metadata recorded with the latest batch."""
        return self._note["facts"]

    def is_new(self, batch: Sequence[object]) -> bool:
        applied_ids = [str(delivery_id) for delivery_id in batch if delivery_id in self]
        if 0 < len(applied_ids) < len(batch):
            raise ValueError(
                f"the batch mixes new deliveries with applied ones: {applied_ids}"
            )
        return not applied_ids

    def pending_batches(self, deliveries_df: DataFrame, batch_size: int) -> list[list]:
        """Split the distinct unapplied IDs of a single-column DataFrame into batches, in ascending order."""
        pending_ids = [
            delivery_id
            for delivery_id in collect_distinct_values(deliveries_df)
            if delivery_id not in self
        ]
        return [
            pending_ids[start : start + batch_size]
            for start in range(0, len(pending_ids), batch_size)
        ]

    def record(self, batch: Sequence[object], **facts: object) -> None:
        numeric_ids = [
            delivery_id for delivery_id in batch if isinstance(delivery_id, int)
        ]
        state = {
            "sequence": self._note["sequence"] + 1,
            "last_number": max([self._note["last_number"], *numeric_ids]),
            "names": sorted(
                {
                    *self.names,
                    *(
                        str(delivery_id)
                        for delivery_id in batch
                        if delivery_id not in numeric_ids
                    ),
                }
            ),
            "facts": facts,
        }
        folders.overwrite_note(
            self._spark,
            self._folder,
            f"{state['sequence'] % 2}.json",
            json.dumps(state),
        )
        self._note = state


def collect_distinct_values(df: DataFrame) -> list:
    """Collect the sorted distinct values of a single-column DataFrame; meant for partition values and delivery IDs."""
    return sorted(row[0] for row in df.distinct().collect())
