"""Change data capture (CDC) for the register: apply inserts, updates and deletes from monthly releases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.rows import keep_last
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.outputs import write_table
from tallyhouse.sources.scratch import materialize, release
from tallyhouse.sources.tables import SCHEMAS

_IS_DELETION = "record_status = 'D'"
_COUNTS_SCHEMA = (
    "release_month date, n_inserted bigint, n_updated bigint, n_deleted bigint"
)


def get_current_register(transfers: DataFrame) -> DataFrame:
    """Return each transaction's latest record across all releases in one pass, excluding deleted transactions."""
    return keep_last(
        transfers, ["transaction_id"], ["release_month", "line_id"]
    ).filter(f"not {_IS_DELETION}")


class StoredRegister:
    """The register stored as a keyed table. Each release writes only the transactions it changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._table = KeyedTable(
            spark, folder, SCHEMAS["property_transfers"], ["transaction_id"]
        )

    def applied(self) -> list[date]:
        return [date.fromisoformat(month) for month in self._table.applied.names]

    def read(self) -> DataFrame:
        return self._table.read()

    def release_counts(self) -> DataFrame:
        """Return the number of transactions inserted, updated and deleted by each applied release."""
        counts = self.spark.read.schema(_COUNTS_SCHEMA).parquet(
            f"{self.folder}/release_counts"
        )
        return counts.filter(col("release_month").isin(self.applied()))

    def merge(self, transfers: DataFrame) -> None:
        """Apply each pending release in `transfers`, oldest first."""
        for [month] in self._table.applied.pending_batches(
            transfers.select("release_month"), 1
        ):
            if month < max(self.applied(), default=month):
                raise ValueError(
                    f"release {month} is older than the stored register of {self.applied()[-1]}"
                )
            self._apply(month, transfers.filter(col("release_month") == month))

    def _apply(self, month: date, transfers: DataFrame) -> None:
        changes = materialize(
            keep_last(transfers, ["transaction_id"], ["line_id"]), "release"
        )
        existing_keys = self._table.read(only=changes).selectExpr(
            "transaction_id", "true as is_known"
        )
        counts = changes.join(existing_keys, "transaction_id", "left").selectExpr(
            f"count_if(is_known is null and not {_IS_DELETION}) as n_inserted",
            f"count_if(is_known and not {_IS_DELETION}) as n_updated",
            f"count_if(is_known and {_IS_DELETION}) as n_deleted",
        )
        write_table(counts, self.folder, f"release_counts/release_month={month}")
        self._table.upsert(
            [month],
            changes.filter(f"not {_IS_DELETION}"),
            removed=changes.filter(_IS_DELETION),
        )
        release(changes)
