"""Train price models on pre-aggregated sales.

Every feature is discrete, so sales with identical features are aggregated into a cell: one row holding their
count, mean price and variance. Squared error decomposes exactly into a between-cell term and a constant
within-cell term. Fitting on count-weighted cells therefore minimises the same loss as fitting on individual
sales, error metrics are exact, and the register is scanned once regardless of the number of models.

Random forests bootstrap individual sales for each tree, which aggregation cannot preserve, so they use one
cell per sale.
"""

import math
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, var_pop, xxhash64

from tallyhouse.plans.housing.features import FEATURE_COLUMNS
from tallyhouse.plans.housing.forests import truncate_forest
from tallyhouse.sources.scratch import materialize

SEED = 2023

_CELLS_PER_TASK = 1_000
_MAX_CONCURRENT_FITS = 8
# A running fit caches its cells in memory, plus a per-tree sample count for forests: roughly 550 bytes per cell.
_MAX_CELLS_PER_CORE = 1_500_000


@dataclass(frozen=True)
class ModelSpec:
    """An MLlib regressor, its hyperparameters, and the fraction of sales held out for testing."""

    name: str
    regressor: type
    params: Mapping[str, float]
    test_share: float

    def with_params(self, **params: float) -> "ModelSpec":
        return replace(self, params={**self.params, **params})


LASSO = ModelSpec(
    "lasso",
    LinearRegression,
    {"elasticNetParam": 1.0, "regParam": 0.1, "maxIter": 100},
    0.3,
)
FOREST = ModelSpec(
    "forest",
    RandomForestRegressor,
    {"numTrees": 100, "maxDepth": 5, "maxBins": 32},
    0.2,
)
BOOSTED = ModelSpec(
    "boosted", GBTRegressor, {"maxIter": 10, "maxDepth": 5, "stepSize": 0.1}, 0.2
)
MODELS = {spec.name: spec for spec in (LASSO, FOREST, BOOSTED)}


def aggregate_to_cells(
    df: DataFrame, specs: Iterable[ModelSpec], **strata: Column
) -> DataFrame:
    """Materialize cells compatible with all `specs`, each holding `n_rows`, mean `price` and `variance`.

    Sales from different regions or strata are never aggregated together.
    """
    sales = df.withColumns(strata).select(
        "line_id", "region", *FEATURE_COLUMNS, *strata, col("price").cast("double")
    )
    if any(spec.regressor is RandomForestRegressor for spec in specs):
        cells = sales.selectExpr(
            "*", "1L as n_rows", "0D as variance"
        ).withColumnRenamed("line_id", "cell_id")
    else:
        cells = (
            sales.groupBy("region", *FEATURE_COLUMNS, *strata)
            .agg(
                count("*").alias("n_rows"),
                avg("price").alias("price"),
                var_pop("price").alias("variance"),
            )
            .withColumn("cell_id", xxhash64(*FEATURE_COLUMNS, *strata))
        )
    return materialize(cells, "cells")


def fit_model(spec: ModelSpec, cells: DataFrame, n_cells: int, seed: int) -> Model:
    """Fit one distributed model on encoded cells."""
    with _persist_training_data(cells, n_cells) as train_df:
        return _fit(spec, train_df, seed)


def fit_models(
    specs: Sequence[ModelSpec], cell_sets: Sequence[tuple[DataFrame, int]], seed: int
) -> list[tuple[Model, ...]]:
    """Fit every spec on each (encoded cells, cell count) pair, producing the same models as `fit_model`.

    Each dataset is partitioned and persisted once for all its models, and forests that differ only in depth are
    trained once. Fits run concurrently as far as memory allows; a large fit saturates the cores on its own.
    """
    if not (specs and cell_sets):
        return [()] * len(cell_sets)
    spark = cell_sets[0][0].sparkSession
    specs_to_fit = [
        spec for spec in specs if _find_deepest_matching_spec(spec, specs) == spec
    ]
    max_fits = (
        spark.sparkContext.defaultParallelism
        * _MAX_CELLS_PER_CORE
        // max(n_cells for _, n_cells in cell_sets)
    )

    def fit_depth_variants(
        deepest_spec: ModelSpec, train_df: DataFrame
    ) -> dict[int, Model]:
        model = _fit(deepest_spec, train_df, seed)
        return {
            i: (
                model
                if spec == deepest_spec
                else truncate_forest(spark, model, spec.params["maxDepth"])
            )
            for i, spec in enumerate(specs)
            if _find_deepest_matching_spec(spec, specs) == deepest_spec
        }

    with ExitStack() as stack:
        train_dfs = [
            stack.enter_context(_persist_training_data(*cell_set))
            for cell_set in cell_sets
        ]
        fit_tasks = [
            partial(fit_depth_variants, spec, train_df)
            for train_df in train_dfs
            for spec in specs_to_fit
        ]
        fit_results = run_concurrently(
            spark, fit_tasks, at_once=max(1, min(max_fits, _MAX_CONCURRENT_FITS))
        )
    models_per_dataset = (
        ChainMap(*batch) for batch in batched(fit_results, len(specs_to_fit))
    )
    return [
        tuple(models[i] for i in range(len(specs))) for models in models_per_dataset
    ]


def predict(model: Model, encoded: DataFrame) -> DataFrame:
    """Add `predicted_price` to encoded sales or cells."""
    return model.transform(_with_vector(encoded)).drop("vector")


def rmse(prediction: str) -> Column:
    """Return an aggregate expression over cells for the RMSE of `prediction` on the underlying sales."""
    return expr(
        f"sqrt(sum(n_rows * (variance + pow(price - {prediction}, 2))) / sum(n_rows))"
    )


def run_concurrently[Result](
    spark: SparkSession,
    tasks: Iterable[Callable[[], Result]],
    at_once: int = _MAX_CONCURRENT_FITS,
) -> list[Result]:
    """Run independent tasks in a thread pool. A single fit is a series of short jobs that leaves cores idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def _persist_training_data(cells: DataFrame, n_cells: int) -> Iterator[DataFrame]:
    """Persist the cells to disk as regressor input within the context, since each fit makes several passes.

    Partitioning and row order depend only on the cell ids and count, so tree sampling is deterministic across
    clusters and task retries. Every task adds its own histograms to each pass, so both the number and size of
    partitions scale with the square root of the cell count.
    """
    n_partitions = math.ceil(math.sqrt(n_cells / _CELLS_PER_TASK))
    sorted_cells = cells.repartition(n_partitions, "cell_id").sortWithinPartitions(
        "cell_id"
    )
    train_df = (
        _with_vector(sorted_cells)
        .select("vector", "price", "n_rows")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        yield train_df
    finally:
        train_df.unpersist()


def _fit(spec: ModelSpec, train_df: DataFrame, seed: int) -> Model:
    regressor = spec.regressor(
        featuresCol="vector",
        labelCol="price",
        weightCol="n_rows",
        predictionCol="predicted_price",
        **spec.params,
    )
    if regressor.hasParam("seed"):
        regressor.setSeed(seed)
    return regressor.fit(train_df)


def _find_deepest_matching_spec(
    spec: ModelSpec, specs: Sequence[ModelSpec]
) -> ModelSpec:
    """Return the deepest forest spec that differs from `spec` only in depth, or `spec` itself for other models."""
    if spec.regressor is not RandomForestRegressor or "maxDepth" not in spec.params:
        return spec
    depth_variants = (
        other
        for other in specs
        if other.with_params(maxDepth=spec.params["maxDepth"]) == spec
    )
    return max(depth_variants, key=lambda other: other.params.get("maxDepth", -1))


def _with_vector(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("vector", array_to_vector("features"))
