"""Tests for the price models: holdout accuracy, no test data leakage, and parity with row-level calculations."""

import math
import threading
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql.functions import col

from tallyhouse.plans.housing import evaluation, queries, sql, valuation
from tallyhouse.plans.housing.register import prepare_model_input
from tallyhouse.plans.housing.training import BOOSTED, FOREST, LASSO, SEED, fit_models
from tallyhouse.plans.housing.valuation import Valuer
from tallyhouse.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_by_key, run_sql, create_table_df

REGIONS = ("London", "Non_London")
SALE = {
    "town_city": "LONDON",
    "transfer_date": datetime(2020, 1, 1),
    "postcode": "AB1",
    "property_type": "F",
    "old_new": "N",
    "tenure": "L",
}


def load_model_rows(spark, data_dir):
    return prepare_model_input(read_table(spark, data_dir, "property_transfers"))


@pytest.fixture(scope="module")
def sales(spark, sample_dir):
    """Return the sample model input with its sample and split assignments as a pandas DataFrame."""
    splits_df = queries.nested_sample_split(spark, sample_dir)
    return (
        load_model_rows(spark, sample_dir)
        .join(splits_df, ["line_id", "region"])
        .toPandas()
    )


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def is_within_binomial_tolerance(successes, trials, probability):
    return abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_sample_and_split_proportions_hold_across_line_id_ranges(spark):
    df = spark.range(90_000).selectExpr("id as line_id", "id div 30000 as region")
    counts = Counter(evaluation.assign_sample_splits(df).drop("line_id").collect())
    for region in range(3):
        for percent in evaluation.SAMPLE_PERCENTS:
            sample = {
                row: n
                for row, n in counts.items()
                if row.region == region and row.smallest_sample <= percent
            }
            assert is_within_binomial_tolerance(
                sum(sample.values()), 30_000, percent / 100
            )
            for split, test_fraction in (("tree_split", 0.2), ("linear_split", 0.3)):
                n_test = sum(n for row, n in sample.items() if row[split] == "test")
                assert is_within_binomial_tolerance(
                    n_test, sum(sample.values()), test_fraction
                )


def test_split_assignments_depend_on_seed_but_not_partitioning(spark, awkward_dir):
    df = load_model_rows(spark, awkward_dir)
    splits = set(evaluation.assign_sample_splits(df).collect())
    assert (
        set(
            evaluation.assign_sample_splits(
                df.repartition(5).sortWithinPartitions("price")
            ).collect()
        )
        == splits
    )
    assert set(evaluation.assign_sample_splits(df, seed=1).collect()) != splits


def test_lasso_coefficients_match_least_squares_accuracy(spark, data_dir):
    terms = sorted(queries.lasso_coefficients(spark, data_dir).collect())
    vectors = run_sql(sql.FEATURE_VECTORS, data_dir)[1]
    assert {row.region for row in terms} == {row[1] for row in vectors}
    for region in {row.region for row in terms}:
        region_terms = [row for row in terms if row.region == region]
        features = np.array([[1, *row[4]] for row in vectors if row[1] == region])
        prices = np.array([row[2] for row in vectors if row[1] == region])
        predictions = features @ [row.coefficient for row in region_terms]
        ols_predictions = features @ np.linalg.lstsq(features, prices)[0]
        assert (
            rmse(predictions - prices)
            <= rmse(ols_predictions - prices) + 0.001 * prices.std()
        )
        assert predictions.mean() == pytest.approx(prices.mean(), rel=0.001)
        assert {row.n_rows for row in region_terms} == {len(prices)}
        assert (
            region_terms[0].term == "intercept"
            and features[:, [row.term for row in region_terms].index("year")].min()
            > 1990
        )


def test_gbt_on_aggregated_sales_matches_gbt_on_individual_sales(spark, tmp_path):
    profiles = [
        ("F", 1, "AB1"),
        ("F", 6, "AB1"),
        ("F", 6, "AB2"),
        ("T", 1, "AB1"),
        ("D", 1, "AB2"),
        ("F", 1, "AB1"),
    ] * 50
    records = (
        {
            **SALE,
            "line_id": n,
            "price": (n % 6) ** 3 * 999 + n * n % 701,
            "property_type": property_type,
            "postcode": postcode,
        }
        | {"transfer_date": datetime(2020, month, 1)}
        for n, (property_type, month, postcode) in enumerate(profiles)
    )
    df = prepare_model_input(create_table_df(spark, "property_transfers", records))
    spec = BOOSTED.with_params(maxIter=3, maxDepth=2)
    valuer = Valuer.fit(df, spec, str(tmp_path))
    features_df = valuer.encodings.apply(df).withColumn(
        "features", array_to_vector("features")
    )
    expected_df = (
        GBTRegressor(labelCol="price", **spec.params)
        .fit(features_df)
        .transform(features_df)
    )
    actual_df = valuer.value(df).select("line_id", "predicted_price")
    assert_same_rows(
        actual_df.collect(), expected_df.select("line_id", "prediction").collect()
    )


def test_random_forest_matches_spark_ml_on_duplicate_feature_vectors(spark, tmp_path):
    records = (
        {
            **SALE,
            "line_id": n,
            "price": n % 3 * 999 + n * n % 701,
            "property_type": "FTD"[n % 3],
        }
        for n in range(900)
    )
    df = prepare_model_input(create_table_df(spark, "property_transfers", records))
    spec = FOREST.with_params(numTrees=5)
    valuer = Valuer.fit(df, spec, str(tmp_path))
    features_df = valuer.encodings.apply(df).withColumn(
        "features", array_to_vector("features")
    )
    regressor = RandomForestRegressor(labelCol="price", seed=SEED, **spec.params)
    expected_df = regressor.fit(
        features_df.coalesce(1).sortWithinPartitions("line_id")
    ).transform(features_df)
    actual_df = valuer.value(df).select("line_id", "predicted_price")
    assert_same_rows(
        actual_df.collect(), expected_df.select("line_id", "prediction").collect()
    )


def test_random_forest_error_is_independent_of_parallelism(
    spark, sample_dir, set_conf, monkeypatch
):
    def compute_errors(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        set_conf("spark.sql.shuffle.partitions", cores)
        df = load_model_rows(spark, sample_dir).repartition(cores)
        curve_df = evaluation.compute_learning_curve(
            df, FOREST.with_params(numTrees=5), percents=[100]
        )
        return curve_df.drop("duration_s").collect()

    assert_same_rows(compute_errors(1), compute_errors(4))


@pytest.mark.parametrize(
    "spec", [LASSO, FOREST.with_params(numTrees=3), BOOSTED.with_params(maxIter=2)]
)
def test_model_trained_on_constant_features_handles_unseen_categories(
    spark, tmp_path, spec
):
    training = [{**SALE, "line_id": n, "price": 100 + n} for n in range(3)]
    training += [{**SALE, "line_id": 3, "price": 0, "town_city": "LEEDS"}]
    valuer = Valuer.fit(
        prepare_model_input(create_table_df(spark, "property_transfers", training)),
        spec,
        str(tmp_path),
    )
    unseen = [{**sale, "postcode": "ZZ9", "property_type": "?"} for sale in training]
    predictions = valuer.value(
        prepare_model_input(create_table_df(spark, "property_transfers", unseen))
    ).collect()
    assert len(predictions) == 4 and all(
        math.isfinite(row.predicted_price) for row in predictions
    )


def test_region_without_training_rows_predicts_null_despite_stale_model(
    spark, tmp_path
):
    records = [
        {**SALE, "line_id": n, "price": n, "town_city": town}
        for n, town in enumerate(["LONDON", "LEEDS"] * 2)
    ]
    df = prepare_model_input(create_table_df(spark, "property_transfers", records))
    for train_df in (df, df.where("region = 'London'")):
        Valuer.fit(train_df, LASSO, str(tmp_path)).save_models(str(tmp_path))
    predictions_df = Valuer.load(spark, str(tmp_path)).value(df)
    prices = dict(predictions_df.select("region", "predicted_price").collect())
    assert prices == {"London": pytest.approx(1), "Non_London": None}


def test_backtest_trains_on_earlier_years_only(spark, sample_dir, sales):
    results = collect_by_key(
        queries.price_forecast_backtest(spark, sample_dir), "region", "model"
    )
    assert set(results) == {
        (region, model)
        for region in REGIONS
        for model in ("lasso", "forest", "boosted")
    }
    for (region, _), result in results.items():
        region_sales = sales[sales.region == region]
        years = region_sales.transfer_date.dt.year
        train = region_sales[years < years.max()].price
        test = region_sales[years == years.max()].price
        assert (result.test_year, result.n_train, result.n_test) == (
            years.max(),
            len(train),
            len(test),
        )
        assert (
            result.rmse
            < result.baseline_rmse
            == pytest.approx(rmse(test - train.mean()))
        )


def test_tuning_flags_best_of_six_candidates(spark, sample_dir, sales):
    results = queries.price_model_tuning(spark, sample_dir).collect()
    for region in REGIONS:
        ranked = sorted(
            (row for row in results if row.region == region),
            key=lambda row: row.cv_rmse,
        )
        prices = sales[sales.region == region].price
        assert [row.is_best for row in ranked] == [True] + [False] * 5
        assert {row.setting for row in ranked} == {
            "penalty=0.1",
            "penalty=1000",
            "depth=3",
            "depth=5",
        }
        assert ranked[0].cv_rmse < prices.std() and {row.n_rows for row in ranked} == {
            len(prices)
        }


def test_tuning_reuses_one_forest_across_depths_and_matches_separate_fits(
    spark, monkeypatch
):
    records = (
        {
            **SALE,
            "line_id": n,
            "price": n % 3 * 999 + n * n % 701,
            "property_type": "FTD"[n % 3],
        }
        | {"transfer_date": datetime(2000 + n % 17, 1 + n % 11, 1)}
        for n in range(300)
    )
    df = prepare_model_input(create_table_df(spark, "property_transfers", records))
    grid = [(10, 2), (10, 4), (5, 1)]
    candidates = [
        (f"{trees}x{depth}", FOREST.with_params(numTrees=trees, maxDepth=depth))
        for trees, depth in grid
    ]
    expected = [
        evaluation.tune_models(df, [candidate], n_folds=2).first()[:-1]
        for candidate in candidates
    ]
    fit_calls = []
    persisted_by_df = {}
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, train_df):
        fit_calls.append((regressor.getNumTrees(), regressor.getMaxDepth()))
        persisted_by_df[train_df] = train_df.storageLevel.useDisk
        return original_fit(regressor, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    assert_same_rows(
        evaluation.tune_models(df, candidates, n_folds=2).drop("is_best").collect(),
        expected,
    )
    assert Counter(fit_calls) == {(10, 4): 2, (5, 1): 2}
    assert list(persisted_by_df.values()) == [True, True] and not any(
        train_df.storageLevel.useDisk for train_df in persisted_by_df
    )


def test_fits_run_sequentially_when_too_large_to_share_memory(spark, monkeypatch):
    monkeypatch.setattr(
        LinearRegression, "fit", lambda regressor, df: threading.get_ident()
    )
    train_df = spark.range(3).selectExpr(
        "id as cell_id", "array(1D) as features", "1D as price", "1L as n_rows"
    )
    specs = [LASSO.with_params(regParam=penalty) for penalty in range(4)]
    [thread_ids] = fit_models(specs, [(train_df, 10**10)], SEED)
    assert len(thread_ids) == 4 and len(set(thread_ids)) == 1


def test_regions_with_insufficient_data_are_excluded(spark):
    df = prepare_model_input(
        create_table_df(
            spark,
            "property_transfers",
            ({**SALE, "line_id": n, "price": n} for n in range(29)),
        )
    )
    assert evaluation.tune_models(df).isEmpty()
    assert evaluation.backtest_models(df).isEmpty()
    assert valuation.compute_lasso_coefficients(df.where(col("line_id") == 0)).isEmpty()
