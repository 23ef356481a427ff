"""A merge-on-read Parquet table for upserts whose keys are too scattered for partitioning to limit rewrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.rows import union_all
from tallyhouse.sources.ledger import BatchLedger
from tallyhouse.sources.outputs import write_table
from tallyhouse.sources.tables import create_local_df

MAX_LAYERS = 32


class KeyedTable:
    """A table that stores each batch as a delta layer under `<folder>/layers` and reads each key's latest layer.

    A batch that would exceed `max_layers` compacts all layers into one instead, and later layers reuse the
    folders. A layer becomes visible only once committed to the ledger, so neither a crash nor a concurrent read
    exposes a partial batch. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        max_layers: int = MAX_LAYERS,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self.applied = BatchLedger(spark, f"{folder}/ledger")
        self._layer_schema = f"{schema}, is_removal boolean"
        self._max_layers = max_layers

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in `only`."""
        layers = self._layers()
        if only is not None:
            layers = [
                layer_df.join(only.select(*self.keys), self.keys, "left_semi")
                for layer_df in layers
            ]
        return self._resolve(layers).drop("is_removal")

    def upsert(
        self,
        batch: Sequence[object],
        updates_df: DataFrame,
        removed: DataFrame | None = None,
    ) -> None:
        """Replace all rows whose key is in `updates_df` or `removed` with `updates_df`. Replaying a batch is a no-op."""
        if not self.applied.is_new(batch):
            return
        layer_df = updates_df.select(*self.columns, lit(False).alias("is_removal"))
        if removed is not None:
            layer_df = union_all(
                [layer_df, removed.select(*self.keys, lit(True).alias("is_removal"))]
            )
        retained_ids = active_ids = self.applied.facts.get("layers", [])
        if len(active_ids) >= self._max_layers:
            layer_df = self._resolve([*self._layers(), layer_df])
            retained_ids = []
        new_layer_id = min(set(range(len(active_ids) + 1)) - set(active_ids))
        write_table(
            layer_df.to(StructType.fromDDL(self._layer_schema)),
            self.folder,
            f"layers/{new_layer_id}",
        )
        self.applied.record(batch, layers=[*retained_ids, new_layer_id])

    def _layers(self) -> list[DataFrame]:
        reader = self.spark.read.schema(self._layer_schema)
        layers = [
            reader.parquet(f"{self.folder}/layers/{layer_id}")
            for layer_id in self.applied.facts.get("layers", [])
        ]
        return layers or [create_local_df(self.spark, [], self._layer_schema)]

    def _resolve(self, layers: list[DataFrame]) -> DataFrame:
        """Merge the layers, keeping each key's latest rows and dropping tombstones.

        The base layer holds most rows, so it is anti-joined against the deltas rather than included in the window.
        """
        snapshot_df, *delta_layers = layers
        if delta_layers:
            deltas_df = union_all(
                layer_df.withColumn("_layer", lit(index))
                for index, layer_df in enumerate(delta_layers)
            )
            windowed_df = deltas_df.withColumn(
                "_newest", F.max("_layer").over(Window.partitionBy(*self.keys))
            )
            snapshot_df = union_all(
                [
                    snapshot_df.join(deltas_df, self.keys, "left_anti"),
                    windowed_df.filter("_layer = _newest"),
                ]
            )
        return snapshot_df.filter("not is_removal").select(*self.columns, "is_removal")
