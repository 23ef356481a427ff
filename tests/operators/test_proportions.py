import math

import pytest

from tallyhouse.functions.stats import two_sided_p_value
from tallyhouse.operators.proportions import two_proportion_ztest
from tallyhouse.sources.tables import create_local_df


def run_ztests(spark, *counts, alpha=0.05):
    records = [dict(zip(("x1", "n1", "x2", "n2"), row)) for row in counts]
    return two_proportion_ztest(
        create_local_df(spark, records, "x1 long, n1 long, x2 long, n2 long"), alpha
    ).collect()


def test_p_value_keeps_relative_accuracy_for_extreme_z_scores(spark):
    scores_df = spark.range(-3000, 3001).selectExpr("id / 100 as z")
    for z, p_value in scores_df.select("z", two_sided_p_value("z")).collect():
        assert math.isclose(p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-11)


def test_ztest_matches_known_values(spark):
    [result] = run_ztests(spark, (30, 1000, 140, 2000))
    assert (result.p1, result.p2, result.pooled) == pytest.approx(
        (0.03, 0.07, 0.056667), rel=1e-4
    )
    assert (result.se, result.z) == pytest.approx((0.008955, -4.467), rel=1e-4)
    assert result.p_value == pytest.approx(7.9e-6, rel=0.01) and result.reject
    assert not run_ztests(spark, (30, 1000, 140, 2000), alpha=1e-6)[0].reject


def test_negligible_p_values_are_zero(spark):
    assert run_ztests(spark, (0, 1000, 500, 1000))[0].p_value == 0


def test_degenerate_counts_return_null_statistics(spark):
    for row in run_ztests(
        spark,
        (1, 0, 1, 9),
        (0, 5, 0, 5),
        (5, 5, 5, 5),
        (-3, 5, 1, 5),
        (1, -5, 1, 9),
        (0, 0, 0, 0),
    ):
        assert (row.se, row.z, row.p_value, row.reject) == (None,) * 4


def test_invalid_significance_level_raises(spark):
    with pytest.raises(ValueError, match="significance level"):
        run_ztests(spark, (1, 2, 1, 2), alpha=5)
