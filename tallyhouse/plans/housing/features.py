"""Feature encoding for the price models.

The feature vector contains, in order: one-hot encoded town, location frequency, month, year, and one-hot
encoded property type, age and tenure. A region with a single town has no town feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from tallyhouse.operators.encoding import (
    category_slots,
    count_frequencies,
    index_categories,
    one_hot,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.housing.register import CAPITAL_REGION
from tallyhouse.sources.outputs import write_table

TOWN_COLUMN = "town_city"
BUILDING_COLUMNS = ("property_type", "old_new", "tenure")
CATEGORICAL_COLUMNS = (TOWN_COLUMN, *BUILDING_COLUMNS)
# All input columns that a sale's feature vector depends on.
FEATURE_COLUMNS = (*CATEGORICAL_COLUMNS, "location", "transfer_month")

_NUMERIC_FEATURES = {
    "location_frequency": "location_frequency",
    "month": "month(transfer_month)",
    "year": "year(transfer_month)",
}


def category_index(sales: DataFrame) -> DataFrame:
    """Index each region's categorical values in descending order of frequency."""
    index = index_categories(sales, ["region"], CATEGORICAL_COLUMNS)
    return index.filter(
        f"region != '{CAPITAL_REGION}' or column_name != '{TOWN_COLUMN}'"
    )


@dataclass(frozen=True)
class Encodings:
    """One-hot slots and location frequencies fitted on each `by` group of training rows."""

    by: Sequence[str]
    slots: DataFrame
    locations: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, by: Sequence[str], folder: str, weight: str = "1"
    ) -> "Encodings":
        """Fit the encodings for all groups and write them to `folder`."""
        slots = category_slots(
            index_categories(train_df, by, CATEGORICAL_COLUMNS, weight),
            by,
            CATEGORICAL_COLUMNS,
        )
        locations = count_frequencies(train_df, by, "location", weight)
        return cls(
            by,
            write_table(slots, folder, "slots").read(),
            write_table(locations, folder, "locations").read(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encodings":
        slots, locations = (
            spark.read.parquet(f"{folder}/{name}") for name in ("slots", "locations")
        )
        return cls(
            [name for name in slots.columns if name in locations.columns],
            slots,
            locations,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `location_frequency` (0 for an unseen location) and `features` (null for an unseen group)."""
        numeric_array = F.expr(
            f"array({', '.join(f'double({expr})' for expr in _NUMERIC_FEATURES.values())})"
        )
        with_frequency = lookup(
            df, self.locations, [*self.by, "location"], "left"
        ).fillna({"location_frequency": 0})
        return (
            lookup(with_frequency, self.slots, self.by, "left")
            .withColumn(
                "features",
                concat(
                    one_hot(TOWN_COLUMN), numeric_array, *map(one_hot, BUILDING_COLUMNS)
                ),
            )
            .select(*df.columns, "location_frequency", "features")
        )

    def terms(self) -> DataFrame:
        """Return each group's feature names in vector order, such as `year` or `property_type=F`."""
        town, *building = (
            F.expr(f"transform({name}_slots, slot -> '{name}=' || slot)")
            for name in CATEGORICAL_COLUMNS
        )
        return self.slots.select(
            *self.by,
            concat(town, lit(list(_NUMERIC_FEATURES)), *building).alias("terms"),
        )
