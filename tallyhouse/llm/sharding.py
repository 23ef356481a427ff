"""Partition records into shards of nearly equal byte size using a fixed set of virtual slots.

Each record is hashed to one of thousands of slots, and a small versioned map assigns each slot to a shard.
Rebalancing updates the map, so only records in reassigned slots move to another shard.
"""

import heapq
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallyhouse.functions.names import unique_column_name
from tallyhouse.operators.rows import repartition_for_write
from tallyhouse.sources import folders
from tallyhouse.sources.outputs import Output, write_partitioned

SLOTS = 8192

_UNASSIGNED = -1
_RUNS = 2**13


@dataclass(frozen=True)
class SlotMap:
    """A slot-to-shard mapping. Records are hashed by `group_col`, so equal values share a shard.

    The exception is `scattered`, the hot slots that exceeded a whole shard: their records are rehashed by `id_col`.
    """

    group_col: str
    id_col: str
    shard_of: Sequence[int]
    n_shards: int = 0
    scattered: Sequence[int] = ()
    version: int = 0

    @classmethod
    def blank(
        cls, group_col: str = "text", id_col: str = "doc_id", n_slots: int = SLOTS
    ) -> "SlotMap":
        """Create a map with all slots unassigned. The number of slots cannot be changed later."""
        return cls(group_col, id_col, [_UNASSIGNED] * n_slots)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version, defaulting to the latest."""
        names = [
            name
            for name in folders.list_names(spark, folder)
            if name.startswith("version-")
        ]
        if not names:
            raise FileNotFoundError(f"{folder} holds no slot map")
        return cls(
            **json.loads(
                folders.read_metadata_file(
                    spark, folder, _file_name(version) if version else names[-1]
                )
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version to `folder`. Existing versions are never overwritten."""
        if folders.exists(spark, f"{folder}/{_file_name(self.version)}"):
            raise FileExistsError(f"{folder} already holds version {self.version}")
        folders.write_note(
            spark, folder, _file_name(self.version), json.dumps(asdict(self))
        )

    def slot(self) -> Column:
        group_slot, id_slot = (
            pmod(xxhash64(name), lit(len(self.shard_of))).cast("int")
            for name in (self.group_col, self.id_col)
        )
        return when(group_slot.isin(list(self.scattered)), id_slot).otherwise(
            group_slot
        )


def rebalance(
    slot_map: SlotMap,
    records: DataFrame,
    size: Column,
    n_shards: int,
    tolerance: float = 0.05,
) -> SlotMap:
    """Return the next version of the map, rebalanced by bytes per slot. Only per-slot totals are shuffled.

    A slot is reassigned only if its shard was removed or is overloaded: above the target size by more than
    `tolerance`, or by any amount if the shard count changes. Slots move to the least-loaded shard, largest first.

    A null size counts as 0, and null is treated as a regular group or id. Duplicate rows are each counted.
    Unassigned slots with no records, as with an empty table, are assigned round-robin.
    """
    totals = _slot_totals(slot_map, records, size)
    target_bytes = sum(row.n_bytes for row in totals) / n_shards
    hot_slots = {
        row.slot
        for row in totals
        if row.n_rows > 1 and row.n_bytes > target_bytes * (1 + tolerance)
    }
    slot_map = replace(slot_map, scattered=sorted(hot_slots.union(slot_map.scattered)))
    if hot_slots:
        totals = _slot_totals(slot_map, records, size)
    max_bytes = (
        target_bytes * (1 + tolerance)
        if n_shards == slot_map.n_shards
        else target_bytes
    )
    slot_to_shard = _assign_slots(
        slot_map.shard_of,
        {row.slot: row.n_bytes for row in totals},
        n_shards,
        max_bytes,
    )
    return replace(
        slot_map,
        shard_of=slot_to_shard,
        n_shards=n_shards,
        version=slot_map.version + 1,
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot` and `shard` without a shuffle, overwriting existing columns with those names."""
    columns = {
        "virtual_slot": range(len(slot_map.shard_of)),
        "shard": slot_map.shard_of,
    }
    shard_lookup = records.sparkSession.createDataFrame(
        pa.table(columns), "virtual_slot int, shard int"
    )
    with_slots = records.withColumn("virtual_slot", slot_map.slot()).drop("shard")
    return with_slots.join(broadcast(shard_lookup), "virtual_slot")


def number_within_shards(sharded: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add a zero-based `position` within each shard, in a pseudorandom order derived from the id hash.

    Each shard is split into buckets (about `_RUNS` across all shards) that are numbered independently and offset
    by the preceding buckets' row counts. Rows that share an id get consecutive positions. `sharded` is read twice.
    """
    bucket_col = unique_column_name(sharded, "run")
    offset_col = unique_column_name(sharded, "start")
    id_hash = xxhash64(lit("position"), slot_map.id_col)
    bucketed = sharded.withColumn(
        bucket_col, pmod(id_hash, lit(max(1, _RUNS // slot_map.n_shards)))
    )
    bucket_counts = bucketed.groupBy("shard", bucket_col).count()
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    offsets = bucket_counts.select(
        "shard", bucket_col, (running_count - col("count")).alias(offset_col)
    )
    rank = (
        row_number().over(
            Window.partitionBy("shard", bucket_col).orderBy(id_hash, "virtual_slot")
        )
        - 1
    )
    numbered = bucketed.join(broadcast(offsets), ["shard", bucket_col]).withColumn(
        "position", col(offset_col) + rank
    )
    return numbered.drop(bucket_col, offset_col)


def write_shards(records: DataFrame, slot_map: SlotMap, folder: str) -> Output:
    """Write the records as Parquet to `<folder>/shards-v<version>`, partitioned by shard."""
    sharded = repartition_for_write(assign_shards(records, slot_map), "shard")
    return write_partitioned(
        sharded, folder, f"shards-v{slot_map.version}", "shard", keep_others=False
    )


def _file_name(version: int) -> str:
    return f"version-{version:06d}.json"


def _slot_totals(slot_map: SlotMap, records: DataFrame, size: Column) -> list[Row]:
    sizes = records.select(
        slot_map.slot().alias("slot"), coalesce(size, lit(0)).alias("size")
    )
    return (
        sizes.groupBy("slot")
        .agg(count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))
        .collect()
    )


def _assign_slots(
    current: Sequence[int],
    slot_bytes: Mapping[int, int],
    n_shards: int,
    max_bytes: float,
) -> list[int]:
    slot_to_shard = [shard if shard < n_shards else _UNASSIGNED for shard in current]
    slots_by_size_desc = sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot))
    target_bytes = sum(slot_bytes.values()) / n_shards
    loads = dict.fromkeys(range(_UNASSIGNED, n_shards), 0)
    for slot, n_bytes in slot_bytes.items():
        loads[slot_to_shard[slot]] += n_bytes

    overloaded_shards = {shard for shard in range(n_shards) if loads[shard] > max_bytes}
    for slot in slots_by_size_desc:
        shard = slot_to_shard[slot]
        if (
            shard in overloaded_shards
            and loads[shard] - slot_bytes[slot] >= target_bytes
        ):
            loads[shard] -= slot_bytes[slot]
            slot_to_shard[slot] = _UNASSIGNED

    load_heap = sorted((loads[shard], shard) for shard in range(n_shards))
    for slot in slots_by_size_desc:
        if slot_to_shard[slot] == _UNASSIGNED:
            load, slot_to_shard[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], slot_to_shard[slot]))
    return [
        slot % n_shards if shard == _UNASSIGNED else shard
        for slot, shard in enumerate(slot_to_shard)
    ]
