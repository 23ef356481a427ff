"""Train, save, load and apply one price model per region."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyhouse.functions.sampling import assign_train_test
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.housing.features import Encodings
from tallyhouse.plans.housing.training import (
    BOOSTED,
    LASSO,
    SEED,
    ModelSpec,
    aggregate_to_cells,
    fit_model,
    predict,
    run_concurrently,
)
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import create_local_df

# Fitting a regression requires at least two rows.
MIN_LASSO_ROWS = 2


@dataclass(frozen=True)
class Valuer:
    """Fitted encodings and a price model for each region with enough training rows."""

    encodings: Encodings
    models: Mapping[str, Model]

    @classmethod
    def fit(
        cls,
        sales: DataFrame,
        spec: ModelSpec,
        folder: str,
        seed: int = SEED,
        min_rows: int = 1,
    ) -> "Valuer":
        """Train on all of `sales` and write the encodings to `folder`. Call `save_models` to save the models."""
        cells = aggregate_to_cells(sales, [spec])
        region_counts = cells.groupBy("region").agg(
            count("*").alias("n_cells"), F.sum("n_rows").alias("n_rows")
        )
        cell_counts = {
            row.region: row.n_cells
            for row in region_counts.collect()
            if row.n_rows >= min_rows
        }
        cells = cells.filter(col("region").isin(list(cell_counts)))
        encodings = Encodings.fit(cells, ["region"], folder, weight="n_rows")
        encoded = encodings.apply(cells)
        fit_tasks = [
            partial(
                fit_model, spec, encoded.filter(col("region") == region), n_cells, seed
            )
            for region, n_cells in cell_counts.items()
        ]
        return cls(
            encodings,
            dict(zip(cell_counts, run_concurrently(sales.sparkSession, fit_tasks))),
        )

    def save_models(self, folder: str) -> None:
        save_tasks = [
            partial(
                PipelineModel([model]).write().overwrite().save,
                f"{folder}/models/{region}",
            )
            for region, model in self.models.items()
        ]
        run_concurrently(self.encodings.slots.sparkSession, save_tasks)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Valuer":
        encodings = Encodings.load(spark, folder)
        regions = [row.region for row in encodings.slots.select("region").collect()]
        load_tasks = [
            partial(PipelineModel.load, f"{folder}/models/{region}")
            for region in regions
        ]
        return cls(encodings, dict(zip(regions, run_concurrently(spark, load_tasks))))

    def value(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_price` to batch or streaming model input; it is null for regions without a model."""
        region = col("region")
        encoded = self.encodings.apply(sales)
        scored_dfs = [
            predict(model, encoded.filter(region == name))
            for name, model in self.models.items()
        ]
        unscored_df = sales.filter(~region.isin(list(self.models))).selectExpr(
            "*", "double(null) as predicted_price"
        )
        return union_all([*scored_dfs, unscored_df]).select(*unscored_df.columns)


def evaluate_by_segment(
    sales: DataFrame,
    spec: ModelSpec = BOOSTED,
    tolerance: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Compute a model's test errors per town and property type.

    A single region-wide metric is dominated by the most expensive properties. `bias` is the mean overprediction,
    and `close_pct` is the percentage of predictions with a relative error of at most `tolerance`.
    """
    is_train = assign_train_test("line_id", seed, spec.test_share) == "train"
    valuer = Valuer.fit(
        sales.filter(is_train),
        spec,
        create_scratch_folder(sales.sparkSession, "encodings"),
        seed,
    )
    return (
        valuer.value(sales.filter(~is_train))
        .withColumn("miss", expr("predicted_price - price"))
        .groupBy("town_city", "property_type")
        .agg(
            expr("count(*) as n_test"),
            expr("avg(miss) as bias"),
            expr("sqrt(avg(miss * miss)) as rmse"),
            expr(
                f"count_if(abs(miss) <= {tolerance}D * price) / count(*) * 100 as close_pct"
            ),
        )
    )


def compute_lasso_coefficients(sales: DataFrame) -> DataFrame:
    """Compute each region's lasso coefficients on the original feature scale. Slot 0 is the intercept."""
    spark = sales.sparkSession
    valuer = Valuer.fit(
        sales, LASSO, create_scratch_folder(spark, "encodings"), min_rows=MIN_LASSO_ROWS
    )
    coefficient_records = [
        {"region": region, "weights": [model.intercept, *model.coefficients.toArray()]}
        for region, model in valuer.models.items()
    ]
    region_counts = valuer.encodings.locations.groupBy("region").agg(
        F.sum("location_frequency").alias("n_rows")
    )
    return (
        create_local_df(
            spark, coefficient_records, "region string, weights array<double>"
        )
        .join(valuer.encodings.terms(), "region")
        .join(region_counts, "region")
        .selectExpr(
            "*", "posexplode(array_prepend(terms, 'intercept')) as (slot, term)"
        )
        .selectExpr("region", "slot", "term", "weights[slot] as coefficient", "n_rows")
    )
