"""Two-proportion z-tests of return rates between cohorts, production batches and weeks.

In all results, `x1` and `x2` are units returned and `n1` and `n2` are units sold. Records are pre-aggregated
before any shuffle, so a high-volume product's shuffle cost depends only on its number of batches or weeks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.operators.proportions import (
    ALPHA,
    two_proportion_ztest,
    with_significance,
)

TEST_RESULT_COLUMNS = ("z", "p_value", "reject")
FACTORS = ("install_support", "on_promotion", "home_delivery")

# SQL predicates: true for cohort 1, false for cohort 2 and null for neither. The threshold rule infers support
# from the return count, for records without the flag. It splits on the outcome, so its test is biased.
COHORT_RULES = {
    "threshold": "nullif(units_returned, -50) > -50",
    "install_support": "install_support",
}


def prepare_return_records(records: DataFrame) -> DataFrame:
    """Drop records with null `units_returned`, then add `returned` (negated) and `sold` (0 if null)."""
    valid_records = records.filter("units_returned is not null")
    return valid_records.selectExpr(
        "*", "-units_returned as returned", "coalesce(units_sold, 0) as sold"
    )


def build_cohort_aggregates(rule: str) -> list[Column]:
    """Build a cohort rule's `x1`, `n1`, `x2` and `n2` aggregates over `prepare_return_records` output."""
    return [
        expr(
            f"coalesce(sum(if({negation}({rule}), {units_col}, 0)), 0) as {prefix}{cohort}"
        )
        for cohort, negation in ((1, ""), (2, "not "))
        for prefix, units_col in (("x", "returned"), ("n", "sold"))
    ]


def run_cohort_tests(
    records: DataFrame, rules: Mapping[str, str] = COHORT_RULES, alpha: float = ALPHA
) -> DataFrame:
    """Run one z-test over all records for each cohort rule."""
    return two_proportion_ztest(
        _aggregate_counts_by_rule(
            prepare_return_records(records), [], rules, "cohort_rule"
        ),
        alpha,
    )


def screen_return_factors(
    records: DataFrame, factors: Sequence[str] = FACTORS, alpha: float = ALPHA
) -> DataFrame:
    """Run one z-test per product and factor, without correcting for multiple comparisons."""
    valid_records = prepare_return_records(records).dropna(subset=["product"])
    counts = _aggregate_counts_by_rule(
        valid_records, ["product"], dict(zip(factors, factors)), "factor"
    )
    return two_proportion_ztest(counts, alpha).select(
        *counts.columns, *TEST_RESULT_COLUMNS
    )


def run_stratified_tests(
    records: DataFrame, factors: Sequence[str] = FACTORS, alpha: float = ALPHA
) -> DataFrame:
    """Run one test per factor, stratified by product.

    A pooled test can be confounded by product mix. Cochran's test instead sums each product's
    `excess_returns`: cohort 1's observed returns minus those expected at the product's overall rate.
    """
    valid_records = prepare_return_records(records).dropna(subset=["product"])
    strata = two_proportion_ztest(
        _aggregate_counts_by_rule(
            valid_records, ["product"], dict(zip(factors, factors)), "factor"
        )
    )
    factor_stats = (
        strata.filter("se is not null")
        .selectExpr("*", "double(n1) * n2 / (n1 + n2) as weight")
        .groupBy("factor")
        .agg(
            expr("count(*) as n_products"),
            expr("sum(weight * (p1 - p2)) as excess_returns"),
            expr("sum(weight * (p1 - p2)) / sum(weight) as rate_difference"),
            expr("sum(weight * (p1 - p2)) / sqrt(sum(pow(weight * se, 2))) as z"),
        )
    )
    return with_significance(factor_stats, alpha)


def run_batch_tests(records: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Test each production batch against the product's other batches. Positive `z` means a higher return rate."""
    other_batch_totals = (
        f"sum({prefix}1) over (partition by product) - {prefix}1 as {prefix}2"
        for prefix in "xn"
    )
    counts = _aggregate_product_counts(records, "batch_code").selectExpr(
        "*", *other_batch_totals
    )
    return two_proportion_ztest(counts, alpha).select(
        *counts.columns, *TEST_RESULT_COLUMNS
    )


def compute_weekly_alerts(records: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Test each week against the product's prior weeks, setting `alert` if its rate is significantly higher."""
    cumulative_window = "over (partition by product order by week_end)"
    prior_totals = (
        f"sum({prefix}1) {cumulative_window} - {prefix}1 as {prefix}2"
        for prefix in "xn"
    )
    counts = _aggregate_product_counts(records, "week_end").selectExpr(
        "*", *prior_totals
    )
    return two_proportion_ztest(counts, alpha).selectExpr(
        *counts.columns,
        "p1 as return_rate",
        "z",
        "coalesce(z > 0 and reject, false) as alert",
    )


def format_test_results(results: DataFrame) -> DataFrame:
    """Format `run_cohort_tests` output with statistics to four decimals and a human-readable decision."""
    formatted_stats = (
        when(isnull(name), "n/a").otherwise(format_string("%.4f", name)).alias(name)
        for name in ("p1", "p2", "pooled", "se", "z", "p_value")
    )
    decision = (
        when(col("reject"), "The return rates differ: reject the null hypothesis.")
        .when(~col("reject"), "No difference is shown: keep the null hypothesis.")
        .otherwise("The cohorts cannot be tested.")
    )
    return results.select("cohort_rule", *formatted_stats, decision.alias("decision"))


def _aggregate_counts_by_rule(
    records: DataFrame, keys: list[str], rules: Mapping[str, str], label_col: str
) -> DataFrame:
    """Compute `x1`, `n1`, `x2` and `n2` for each group and rule in a single aggregation."""
    rule_structs = (
        struct(lit(name).alias(label_col), *build_cohort_aggregates(rule))
        for name, rule in rules.items()
    )
    return (
        records.groupBy(*keys)
        .agg(array(*rule_structs).alias("counts"))
        .select(*keys, inline("counts"))
    )


def _aggregate_product_counts(records: DataFrame, group_col: str) -> DataFrame:
    valid_records = prepare_return_records(records).dropna(
        subset=["product", group_col]
    )
    return valid_records.groupBy("product", group_col).agg(
        F.sum("returned").alias("x1"), F.sum("sold").alias("n1")
    )
