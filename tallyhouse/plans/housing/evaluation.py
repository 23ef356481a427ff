"""Price model evaluation: learning curves, backtesting, cross-validation and a baseline.

Each split divides one region's sales into training and test rows. Encodings are fitted on the training
rows only, and every test row is scored, including rows with unseen categories or locations.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.ml import Model
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit, year

from tallyhouse.functions.parsing import lookup_value
from tallyhouse.functions.sampling import (
    random_group,
    smallest_sample,
    assign_train_test,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.housing.features import Encodings
from tallyhouse.plans.housing.register import REGIONS
from tallyhouse.plans.housing.training import (
    BOOSTED,
    FOREST,
    LASSO,
    MODELS,
    SEED,
    ModelSpec,
    aggregate_to_cells,
    fit_model,
    fit_models,
    predict,
    rmse,
    run_concurrently,
)
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import create_local_df

SAMPLE_PERCENTS = (10, 25, 50, 100)
CANDIDATES = (
    *(
        (f"penalty={penalty}", LASSO.with_params(regParam=penalty))
        for penalty in (0.1, 1000)
    ),
    *(
        (f"depth={depth}", spec.with_params(maxDepth=depth))
        for spec in (FOREST, BOOSTED)
        for depth in (3, 5)
    ),
)
MIN_TUNING_ROWS = 30

_CURVE_SCHEMA = (
    "region string, dataset_size string, region_rows bigint, n_train bigint, n_test bigint, rmse double, "
    "baseline_rmse double, duration_s double"
)
_BACKTEST_SCHEMA = "region string, model string, test_year int, n_train bigint, n_test bigint, baseline_rmse double, rmse double"
_FOLD_SCHEMA = "region string, model string, setting string, n_train bigint, n_test bigint, rmse double"


@dataclass(frozen=True)
class TrainTestSplit:
    """One region's encoded training and test cells, with their counts and mean training price."""

    region: str
    label: int
    cells: DataFrame | None = None
    n_train: int = 0
    n_test: int = 0
    n_train_cells: int = 0
    train_mean: float | None = None

    def fit(self, spec: ModelSpec, seed: int) -> "Fit":
        """Fit and time a model. Fitting is skipped if the training or test set is empty."""
        if not (self.n_train and self.n_test):
            return Fit(self, spec.name, None, 0.0)
        start_time = time.perf_counter()
        model = fit_model(spec, self.cells.filter("is_train"), self.n_train_cells, seed)
        return Fit(self, spec.name, model, time.perf_counter() - start_time)

    def score(self, models: Sequence[Model | None]) -> list[dict]:
        """Return a record per model with its test RMSE and the training-mean baseline RMSE, in one pass."""
        record = {"region": self.region, "n_train": self.n_train, "n_test": self.n_test}
        if not (self.n_train and self.n_test):
            return [record] * len(models)
        test_cells = self.cells.filter("not is_train").withColumn(
            "train_mean", lit(self.train_mean)
        )
        prediction_cols = [f"prediction_{i}" for i in range(len(models))]
        for prediction_col, model in zip(prediction_cols, models):
            test_cells = predict(model, test_cells).withColumnRenamed(
                "predicted_price", prediction_col
            )
        baseline_rmse, *model_rmses = test_cells.agg(
            rmse("train_mean"), *map(rmse, prediction_cols)
        ).first()
        return [
            {**record, "rmse": model_rmse, "baseline_rmse": baseline_rmse}
            for model_rmse in model_rmses
        ]


@dataclass(frozen=True)
class Fit:
    """A model fitted on a split's training cells."""

    trial: TrainTestSplit
    name: str
    model: Model | None
    seconds: float

    def score(self, **extra_fields: object) -> dict:
        """Return a record with the test RMSE, training-mean baseline RMSE, fit duration and `extra_fields`."""
        [record] = self.trial.score([self.model])
        return {
            **record,
            "model": self.name,
            "duration_s": self.seconds,
            **extra_fields,
        }


def assign_sample_splits(sales: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each sale the nested sample and the two train/test splits used by the learning curves."""
    return sales.select(
        "line_id",
        "region",
        smallest_sample("line_id", seed, SAMPLE_PERCENTS).alias("smallest_sample"),
        assign_train_test("line_id", seed, FOREST.test_share).alias("tree_split"),
        assign_train_test("line_id", seed, LASSO.test_share).alias("linear_split"),
    )


def compute_learning_curve(
    sales: DataFrame,
    spec: ModelSpec,
    seed: int = SEED,
    percents: Sequence[int] = SAMPLE_PERCENTS,
) -> DataFrame:
    """Compute test RMSE and fit time by region and sample size. Fits run sequentially to keep timings accurate."""
    is_train = assign_train_test("line_id", seed, spec.test_share) == "train"
    cells = aggregate_to_cells(
        sales,
        [spec],
        sample=smallest_sample("line_id", seed, percents),
        is_train=is_train,
    )
    region_counts = dict(cells.groupBy("region").agg(F.sum("n_rows")).collect())
    samples = cells.withColumn("label", explode(lit(list(percents)))).filter(
        "sample <= label"
    )
    splits = {(split.region, split.label): split for split in _prepare_splits(samples)}
    fits = [
        splits.get(key, TrainTestSplit(*key)).fit(spec, seed)
        for key in product(REGIONS, percents)
    ]
    score_tasks = [
        partial(
            fit.score,
            dataset_size=f"{fit.trial.label}%",
            region_rows=region_counts.get(fit.trial.region, 0),
        )
        for fit in fits
    ]
    return create_local_df(
        sales.sparkSession,
        run_concurrently(sales.sparkSession, score_tasks),
        _CURVE_SCHEMA,
    )


def backtest_models(
    sales: DataFrame, specs: Mapping[str, ModelSpec] = MODELS, seed: int = SEED
) -> DataFrame:
    """Compute each model's RMSE on each region's latest year after training on all earlier years."""
    cells = aggregate_to_cells(sales, specs.values()).withColumn(
        "transfer_year", year("transfer_month")
    )
    latest_year_by_region = dict(
        cells.groupBy("region").agg(F.max("transfer_year")).collect()
    )
    cells = cells.withColumn(
        "label", lookup_value("region", latest_year_by_region).cast("int")
    )
    splits = _prepare_splits(
        cells.withColumn("is_train", expr("transfer_year < label"))
    )
    splits = [split for split in splits if split.n_train]
    records = [
        {**score, "model": spec.name, "test_year": split.label}
        for split, scores in zip(
            splits,
            _evaluate_models(sales.sparkSession, splits, list(specs.values()), seed),
        )
        for spec, score in zip(specs.values(), scores)
    ]
    return create_local_df(sales.sparkSession, records, _BACKTEST_SCHEMA)


def tune_models(
    sales: DataFrame,
    candidates: Sequence[tuple[str, ModelSpec]] = CANDIDATES,
    n_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Compute each candidate's cross-validated RMSE per region, using the same folds for all candidates."""
    cells = aggregate_to_cells(
        sales,
        (spec for _, spec in candidates),
        fold=random_group("line_id", seed, "fold", n_folds),
    )
    folds = cells.withColumn("label", explode(lit(list(range(n_folds)))))
    splits = _prepare_splits(folds.withColumn("is_train", expr("fold != label")))
    eligible_splits = [
        split for split in splits if split.n_train + split.n_test >= MIN_TUNING_ROWS
    ]
    records = [
        {**score, "model": spec.name, "setting": setting}
        for scores in _evaluate_models(
            sales.sparkSession, eligible_splits, [spec for _, spec in candidates], seed
        )
        for (setting, spec), score in zip(candidates, scores)
    ]
    rank_expr = "row_number() over (partition by region order by cv_rmse nulls last, model, setting)"
    return (
        create_local_df(sales.sparkSession, records, _FOLD_SCHEMA)
        .groupBy("region", "model", "setting")
        .agg(expr("max(n_train + n_test) as n_rows"), expr("avg(rmse) as cv_rmse"))
        .selectExpr("*", f"{rank_expr} = 1 as is_best")
    )


def compute_baseline_errors(sales: DataFrame) -> DataFrame:
    """Compute errors per region and year when predicting the prior year's mean price by town and property type."""
    join_keys = ["town_city", "property_type", "transfer_year"]
    actuals = sales.withColumn("transfer_year", year("transfer_date")).select(
        "region", *join_keys, "price"
    )
    mean_prices = actuals.groupBy(*join_keys).agg(avg("price").alias("prediction"))
    predictions = materialize(
        mean_prices.withColumn("transfer_year", col("transfer_year") + 1), "mean-prices"
    )
    return (
        lookup(actuals, predictions, join_keys, "left")
        .groupBy("region", "transfer_year")
        .agg(
            expr("count(*) as n_rows"),
            expr("count(prediction) as n_scored"),
            expr("sqrt(avg(pow(price - prediction, 2))) as rmse"),
            expr("avg(abs(price - prediction)) as mae"),
        )
    )


def _evaluate_models(
    spark: SparkSession,
    splits: Sequence[TrainTestSplit],
    specs: Sequence[ModelSpec],
    seed: int,
) -> list[list[dict]]:
    """Fit and score every spec on every split. Splits with an empty training or test set get no error metrics."""
    valid_splits = [split for split in splits if split.n_train and split.n_test]
    cell_sets = [
        (split.cells.filter("is_train"), split.n_train_cells) for split in valid_splits
    ]
    models = dict(zip(valid_splits, fit_models(specs, cell_sets, seed)))
    return run_concurrently(
        spark,
        [
            partial(split.score, models.get(split, [None] * len(specs)))
            for split in splits
        ],
    )


def _prepare_splits(cells: DataFrame) -> list[TrainTestSplit]:
    """Encode all splits together. `cells` has one row per cell and split, with the split identified by `label`."""
    keys = ["region", "label"]
    folder = create_scratch_folder(cells.sparkSession, "encodings")
    encodings = Encodings.fit(cells.filter("is_train"), keys, folder, weight="n_rows")
    encoded = encodings.apply(cells).select(
        *keys, "is_train", "cell_id", "features", "n_rows", "price", "variance"
    )
    encoded = materialize(encoded, "trials", partition_by=[*keys, "is_train"])
    split_stats = encoded.groupBy(*keys).agg(
        expr("sum(if(is_train, n_rows, 0)) as n_train"),
        expr("sum(if(is_train, 0, n_rows)) as n_test"),
        expr("count_if(is_train) as n_train_cells"),
        expr(
            "try_divide(sum(if(is_train, n_rows * price, 0)), sum(if(is_train, n_rows, 0))) as train_mean"
        ),
    )

    def build_split(stats: Row) -> TrainTestSplit:
        split_cells = encoded.filter(
            (col("region") == stats.region) & (col("label") == stats.label)
        )
        return TrainTestSplit(cells=split_cells, **stats.asDict())

    return [build_split(stats) for stats in sorted(split_stats.collect())]
